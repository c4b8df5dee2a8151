"""Ordered scans per key that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task, so a location holding a third of the stream would run on one core. These
helpers split each key's rows into time chunks (a chunk column the caller
derives from the order, e.g. the hour), scan each ``(key, chunk)`` on its own,
and carry state across chunks through a small per-``(key, chunk)`` summary.
The summary has one row per key and chunk, so its size is bounded by the
number of keys times the covered time span, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: str,
    value: str,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
) -> DataFrame:
    """Running sum or max of ``value`` per key in ``order``, over the rows up to and
    including the current one (or strictly before it when not ``inclusive``).

    ``chunk`` must be non-decreasing in ``order`` (a coarser bucket of the order
    column), and ``order`` must be unique within a key. An exclusive running
    value is null for a key's first row.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    keys = list(keys)
    per_chunk = df.groupBy(*keys, chunk).agg(agg(value).alias("_chunk_value"))
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*keys, chunk, agg("_chunk_value").over(before).alias("_carried"))
    inside = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    scanned = with_carried(df, carried, [*keys, chunk]).withColumn("_inside", agg(value).over(inside))
    if how == "sum" and inclusive:
        result = F.coalesce(F.col("_carried"), F.lit(0)) + F.col("_inside")
    elif how == "sum":
        result = F.when(
            F.col("_carried").isNotNull() | F.col("_inside").isNotNull(),
            F.coalesce(F.col("_carried"), F.lit(0)) + F.coalesce(F.col("_inside"), F.lit(0)),
        )
    else:
        result = F.greatest(F.col("_carried"), F.col("_inside"))
    return scanned.withColumn(out, result).drop("_carried", "_inside")


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: str,
    values: Sequence[str],
    out: str = "_prev",
) -> DataFrame:
    """Add ``out``: a struct of ``values`` from the preceding row of the same key, null for the first.

    ``order`` must be a total order within a key and ``chunk`` non-decreasing in it.
    """
    keys = list(keys)
    vals = F.struct(*[F.col(v) for v in values])
    ordering = F.struct(*[F.col(o) for o in order])
    last = df.groupBy(*keys, chunk).agg(F.max_by(vals, ordering).alias("_last"))
    w_chunks = Window.partitionBy(*keys).orderBy(chunk)
    carried = last.select(*keys, chunk, F.lag("_last").over(w_chunks).alias("_carried"))
    inside = Window.partitionBy(*keys, chunk).orderBy(*order)
    return (
        with_carried(df, carried, [*keys, chunk])
        .withColumn(out, F.coalesce(F.lag(vals).over(inside), F.col("_carried")))
        .drop("_carried")
    )


def with_carried(df: DataFrame, carried: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with the values that ``carried`` has for its chunk.

    Keys are compared null-safely. A plain comparison would let Spark filter nulls on one side only, and the two sides,
    which come from the same rows, could no longer share one shuffle."""
    theirs = carried.select(*[F.col(k).alias(f"_key_{k}") for k in keys], "_carried")
    same = reduce(and_, (df[k].eqNullSafe(theirs[f"_key_{k}"]) for k in keys))
    return df.join(theirs, same).drop(*theirs.columns[:-1])
