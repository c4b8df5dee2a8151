"""Removal of lines that many documents share: navigation, notices, headers."""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.llm.common import MARKS, map_batches, read_table, stored, versioned, with_marks

SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of the line without white space at its ends, A-Z lower-cased; None if it is shorter than ``min_chars``."""
    key = line.strip(SPACE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def repeated_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """``doc_id, version`` and marks: the positions of lines to drop, for documents that lose any.

    A line whose key occurs in at least ``min_documents`` documents stays only in the smallest ``doc_id`` holding it.
    ``version`` hashes the text, so rows that share an id but not a text are kept apart. Rows without id lose nothing."""

    def work(ids, versions, texts):
        out = [], [], [], [], []
        for doc_id, version, text in zip(ids, versions, texts):
            seen = set()
            for position, line in enumerate(text.encode().split(b"\n")):
                if key := line_key(line, min_chars):
                    for column, value in zip(out, (doc_id, version, position, key, key not in seen)):
                        column.append(value)
                    seen.add(key)
        return out

    given = versioned(docs).where("doc_id is not null and text is not null").select("doc_id", "version", "text")
    columns = {"doc_id": "long", "version": "long", "position": "int", "key": "binary", "first": "boolean"}
    lines = stored(map_batches(given, work, columns), "lines")
    holders = (
        lines.where("first")
        .groupBy("key")
        .agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"), F.count("*").alias("documents"))
        .where((F.col("documents") >= min_documents) & (F.col("holder") < F.col("last")))
    )
    return (
        lines.join(holders, "key")
        .where("doc_id > holder")
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.col("position").cast("long")).alias(MARKS))
    )


def without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """Each text without the lines at the given positions; texts without positions stay as they are."""

    def kept(text: str, positions) -> str:
        gone = set(positions)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([t if d is None else kept(t, d) for t, d in zip(texts, dropped)], dtype=object)


def kept_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """``docs`` with its text less the repeated lines, and the columns ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line and stays as it is. Columns of these names in ``docs`` are replaced."""
    marked = with_marks(docs, repeated_lines(docs, min_chars, min_documents))
    counts = {
        "n_lines": F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)).cast("long") + 1,
        "n_dropped": F.coalesce(F.size(MARKS), F.lit(0)).cast("long"),
    }
    return marked.withColumns(counts).withColumn("text", F.pandas_udf(without_lines, "string")("text", MARKS)).drop(MARKS)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``: how many lines it has and loses, and a digest of what stays."""
    return kept_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
