"""Tables that streaming jobs keep, written from ``foreachBatch``.

Structured Streaming may run a micro-batch again after a failure, with the
same batch id and the same input. So each batch adds rows of its own to a
table, in a partition named by its batch id, and Spark overwrites just this
partition if the batch runs again. Readers merge the rows of all batches.
What a batch writes follows from what it brings, however large the table is.

Batch ids restart with a new checkpoint, so a table folder belongs to one
checkpoint; :class:`JobFolders` keeps them side by side.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.session import new_run_folder

BATCH = "batch_id"
BUCKET = "key_bucket"
#: Parts into which :func:`upsert` divides a table; only those with new rows are written.
BUCKETS = 16


@dataclass(frozen=True)
class JobFolders:
    """The checkpoint and the state tables of one streaming job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def table(self, name: str) -> str:
        return os.path.join(self.root, name)


def overwrite_partitions(rows: DataFrame, path: str, *by: str) -> None:
    """Write ``rows`` in place of the partitions that they belong to; other partitions stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table. The filter tells Spark that it is empty, so no task looks for its rows."""
    return spark.createDataFrame([], schema).where(F.lit(False))


def rows_at(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return no_rows(spark, schema)


class BatchTable:
    """A table to which every batch adds rows, and a base into which those of earlier batches are rolled up.

    ``merge`` makes one row of all that share a key; merging merged rows again must change nothing. ``opening`` has the
    rows that the table starts from. ``order`` names the columns that the base is sorted by, so that readers of a range
    skip the rest."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        opening: DataFrame | None = None,
        order: Sequence[str] = (),
    ):
        self.spark, self.path, self.schema, self.merge, self.order = spark, path, schema, merge, order
        self.nothing = no_rows(spark, schema)
        self.columns = [F.col(field.name).cast(field.dataType) for field in self.nothing.schema]
        self.opening = self.nothing if opening is None else opening.select(self.columns)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """File the rows of a batch, in place of what an earlier run of the same batch filed."""
        keyed = rows.select(*self.columns, F.lit(batch_id).cast("bigint").alias(BATCH))
        overwrite_partitions(keyed, os.path.join(self.path, "added"), BATCH)

    def rows(self, before: int | None = None) -> DataFrame:
        """All rows, not yet merged; with ``before``, those of earlier batches only, as a replay must not see its own."""
        turn, through = self._last_turn()
        added = self._added().where(F.col(BATCH) > through)
        if before is not None:
            added = added.where(F.col(BATCH) < before)
        return (self._base(turn) if turn else self.opening).unionByName(added.drop(BATCH))

    def read(self, before: int | None = None) -> DataFrame:
        return self.merge(self.rows(before))

    def compact(self, through: int) -> None:
        """Roll the batches up to ``through`` up into a new base and remove what it replaces. Do that between runs.

        Two bases take turns. A new one counts once its turn is noted, after it has been written, so an interruption
        loses nothing. Rows of later batches are unfinished ones; they run again."""
        turn, _ = self._last_turn()
        merged = self.merge(self.rows(through + 1))
        (merged.sort(*self.order) if self.order else merged).write.mode("overwrite").parquet(self._base_path(turn + 1))
        note = self.spark.createDataFrame([(turn + 1, through)], "turn int, through bigint")
        note.coalesce(1).write.mode("append").parquet(os.path.join(self.path, "turns"))
        self.nothing.write.mode("overwrite").parquet(self._base_path(turn))
        empty = self.spark.createDataFrame([], f"{self.schema}, {BATCH} bigint")
        empty.write.mode("overwrite").partitionBy(BATCH).parquet(os.path.join(self.path, "added"))

    def stored(self) -> DataFrame:
        """Every row in storage, replaced ones included."""
        return self._base(0).unionByName(self._base(1)).unionByName(self._added().drop(BATCH))

    def _last_turn(self) -> tuple[int, int]:
        """The number of the current base, 0 before the first, and the last batch that it covers."""
        turns = rows_at(self.spark, os.path.join(self.path, "turns"), "turn int, through bigint").collect()
        return tuple(max(turns)) if turns else (0, -1)

    def _base_path(self, turn: int) -> str:
        return os.path.join(self.path, f"base_{turn % 2}")

    def _base(self, turn: int) -> DataFrame:
        return rows_at(self.spark, self._base_path(turn), self.schema)

    def _added(self) -> DataFrame:
        return rows_at(self.spark, os.path.join(self.path, "added"), f"{self.schema}, {BATCH} bigint")


def upsert(spark: SparkSession, path: str, rows: DataFrame, key: str | list[str]) -> DataFrame:
    """Put ``rows`` into the table at ``path``, in place of those with the same ``key``, and return the table.

    The table is divided by the hash of the key, and only the parts with new rows are written anew, so it holds one copy
    of each row. The new state of these parts is complete in a folder of its own before it replaces the old one."""
    keys = [key] if isinstance(key, str) else key
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")
    fresh_folder, merged_folder = (new_run_folder(spark, name) for name in ("upsert-rows", "upsert-merged"))
    rows.withColumn(BUCKET, bucket).write.parquet(fresh_folder)
    fresh = spark.read.parquet(fresh_folder)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fresh.schema)
    touched = rows_at(spark, path, schema).join(fresh.select(BUCKET).distinct(), BUCKET, "left_semi")
    fresh.unionByName(touched.join(fresh, keys, "left_anti")).repartition(BUCKET).write.parquet(merged_folder)
    overwrite_partitions(spark.read.schema(schema).parquet(merged_folder), path, BUCKET)
    return rows_at(spark, path, schema).drop(BUCKET)
