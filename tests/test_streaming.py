"""The streaming jobs equal their batch form, across restarts and a replayed batch."""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import data_folder, rows_of
from pyspark.sql import functions as F
from epiwatch.sources import tables
from epiwatch.streaming import store

FOLDER = data_folder("odd")


def _split(spark, name: str, parts: int) -> list[str]:
    """The topic table cut by arrival time into ``parts`` folders."""
    root = tempfile.mkdtemp(prefix="epiwatch-split-")
    df = tables.read_topic(spark, FOLDER, name).withColumn("_ms", F.unix_millis("arrival_ts"))
    cuts = df.approxQuantile("_ms", [i / parts for i in range(1, parts)], 0.01)
    out = []
    for i, (low, high) in enumerate(zip([float("-inf"), *cuts], [*cuts, float("inf")])):
        out.append(os.path.join(root, f"part-{i}"))
        df.where((F.col("_ms") > low) & (F.col("_ms") <= high)).drop("_ms").coalesce(1).write.parquet(out[-1])
    return out


def summed(spark, path: str) -> store.BatchTable:
    merge = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    return store.BatchTable(spark, path, "k string, n bigint", merge, spark.createDataFrame([("a", 10), ("z", 1)], "k string, n bigint"))


def test_batches_add_their_own_rows_and_survive_new_objects(spark):
    """Each batch runs twice, with a new table object each time, and compactions come in between."""
    path = tempfile.mkdtemp(prefix="epiwatch-table-")
    for batch_id in range(6):
        for _ in range(2):
            rows = spark.createDataFrame([("a", 1), (f"b{batch_id}", 2)], "k string, n bigint")
            summed(spark, path).add(rows, batch_id)
            assert rows_of(summed(spark, path).read(batch_id), "k", "n") == sorted(
                [("a", 10 + batch_id), ("z", 1), *((f"b{i}", 2) for i in range(batch_id))]
            )
        if batch_id in (2, 3):
            summed(spark, path).compact(batch_id)
            assert summed(spark, path).stored().count() == batch_id + 3
    table = summed(spark, path)
    expected = sorted([("a", 16), ("z", 1), *((f"b{i}", 2) for i in range(6))])
    assert rows_of(table.read(), "k", "n") == expected
    for _ in range(2):
        summed(spark, path).compact(5)
        assert rows_of(table.stored(), "k", "n") == expected == rows_of(table.read(), "k", "n")


def test_rows_of_an_unfinished_batch_are_not_rolled_up(spark):
    path = tempfile.mkdtemp(prefix="epiwatch-table-")
    rows = spark.createDataFrame([("a", 1)], "k string, n bigint")
    for batch_id in (0, 1):
        summed(spark, path).add(rows, batch_id)
    summed(spark, path).compact(0)
    assert rows_of(summed(spark, path).read(), "k", "n") == [("a", 11), ("z", 1)]
    summed(spark, path).add(rows, 1)
    assert rows_of(summed(spark, path).read(), "k", "n") == [("a", 12), ("z", 1)]


def test_upsert_replaces_rows_of_the_same_key(spark):
    path = tempfile.mkdtemp(prefix="epiwatch-upsert-")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "location string, counter long")
    second = spark.createDataFrame([("b", 5), ("c", 3)], "location string, counter long")
    for rows in (first, *[second] * 5):
        table = store.upsert(spark, path, rows, "location")
    assert rows_of(table, "location", "counter") == [("a", 1), ("b", 5), ("c", 3)]
    assert spark.read.parquet(path).count() == 3
