"""What the corpus operators share: Arrow-batched row functions, stored intermediates, word hashing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.session import new_run_folder

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}


def map_batches(
    df: DataFrame, work: Callable[..., Sequence], columns: dict[str, str], given: list[str] | None = None, size: int = 8_000_000
) -> DataFrame:
    """Apply ``work`` to the rows of ``df``, in parts of about ``size`` bytes: it gets one list per column (or per column
    named in ``given``) and returns one list or array per output column. Parts are independent, so memory is bounded by a
    part and a lost task is simply run again. A worker outlives its task, so it gives back what Arrow no longer needs."""
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in columns.items()])

    def run(batches):
        for batch in (part for whole in batches for part in parts_of(whole, size)):
            made = work(*(batch[name].to_pylist() for name in given or batch.schema.names))
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(made, schema)], schema=schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in columns.items()))


def parts_of(batch: pa.RecordBatch, size: int) -> list[pa.RecordBatch]:
    """``batch`` in parts of equally many rows and about ``size`` bytes."""
    rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
    return [batch.slice(at, rows) for at in range(0, batch.num_rows, rows)]


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns that the text operators read, whatever else ``docs`` carries."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


#: Column that holds places in a document's text while an operator works on them.
MARKS = "_marks"


def text_version():
    """A small hash of the text. It keeps rows apart that share an id but not a text, and costs little in a shuffle."""
    return F.pmod(F.xxhash64("text"), F.lit(2**15))


def versioned(docs: DataFrame) -> DataFrame:
    """``doc_id, version, text`` of each row."""
    return texts_of(docs).select("doc_id", text_version().alias("version"), "text")


def with_marks(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with the marks of their text, null where it has none."""
    keyed = docs.select("*", F.col("doc_id").cast("long").alias("_id"), text_version().alias("_version"))
    theirs = marks.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), MARKS)
    return keyed.join(theirs, ["_id", "_version"], "left").drop("_id", "_version")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder under the session's shared checkpoint folder and read it back.

    This cuts the lineage: if an executor is lost, later stages read the files again instead of recomputing. Hexadecimal
    text takes half the room with ``zstd``."""
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class WordHashes(dict):
    """64-bit hashes of words, remembered; ``trim`` keeps the memory bounded between batches."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def trim(self, most: int = 500_000) -> None:
        if len(self) > most:
            self.clear()

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive word hashes; none if there are fewer words."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    made = words[:n].copy()
    for i in range(1, size):
        made ^= made >> np.uint64(32)
        made *= np.uint64(0x9E3779B97F4A7C15)
        made += words[i : i + n]
    return mixed(made)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted and without repeats; on integers this is far faster than the library's own function."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def among(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Which values are in ``members``, sorted and distinct."""
    if not len(members):
        return np.zeros(len(values), bool)
    return members[np.minimum(np.searchsorted(members, values), len(members) - 1)] == values


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order and low bits look random."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))
