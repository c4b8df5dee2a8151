"""Tumbling and sliding window aggregations on arrival time.

Windows are half-open ``[start, start + size)``, aligned to the Unix epoch, in
UTC, and exist only where they hold a row. The bucket is computed with integer
arithmetic on epoch milliseconds, so these aggregations are plain hash
aggregates with a map-side partial step: a hot location is summed in every
task before the shuffle instead of in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwatch.functions.timebuckets import bucket_start, bucket_start_ms, epoch_second

ARRIVAL_ORDER = ("arrival_ts", "part", "seq")


def arrival_order():
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def with_window(df: DataFrame, seconds: int, ts: str = "arrival_ts") -> DataFrame:
    return df.withColumn("window_start", bucket_start(F.col(ts), seconds)).withColumn(
        "window_end", bucket_start(F.col(ts), seconds) + F.expr(f"INTERVAL {seconds} SECONDS")
    )


def weight_by_window(
    posts: DataFrame,
    seconds: int,
    keys: Sequence[str] = ("location",),
    with_count: bool = False,
    weight: str = "mentions",
) -> DataFrame:
    """Sum of ``counter`` per window and key; ``posts`` is added when ``with_count``."""
    aggs = [F.sum("counter").alias(weight)]
    if with_count:
        aggs.insert(0, F.count(F.lit(1)).alias("posts"))
    grouped = with_window(posts, seconds).groupBy("window_start", "window_end", *keys).agg(*aggs)
    return grouped


def posts_per_second(posts: DataFrame) -> DataFrame:
    """Rows per UTC epoch second; ``counter`` is ignored."""
    return posts.groupBy(epoch_second(F.col("arrival_ts")).alias("epoch_second")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def weight_with_first_created(posts: DataFrame, seconds: int) -> DataFrame:
    """Per window and raw location: summed ``counter`` and the ``created_at`` of the first
    post in arrival order (not the smallest ``created_at``)."""
    return (
        with_window(posts, seconds)
        .groupBy("window_start", "window_end", "location")
        .agg(
            F.sum("counter").alias("counter"),
            F.min_by("created_at", arrival_order()).alias("created_at"),
        )
    )


def sliding_weight(posts: DataFrame, size_seconds: int, slide_seconds: int, keys=("location",)) -> DataFrame:
    """Posts and weight per sliding window ``[s, s + size)`` for every ``s`` on the slide grid.

    Rows are first summed into slide-sized buckets; each bucket then feeds the
    ``size / slide`` windows that cover it. The fan-out applies to bucket sums,
    not to raw rows.
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    fan = size_seconds // slide_seconds
    buckets = posts.groupBy(
        bucket_start_ms(F.col("arrival_ts"), slide_seconds).alias("_bucket"), *keys
    ).agg(F.count(F.lit(1)).alias("_posts"), F.sum("counter").alias("_mentions"))
    starts = F.explode(
        F.sequence(
            F.col("_bucket") - F.lit((fan - 1) * slide_seconds * 1000),
            F.col("_bucket"),
            F.lit(slide_seconds * 1000).cast("bigint"),
        )
    )
    expanded = buckets.select("*", starts.alias("_start"))
    return expanded.groupBy("_start", *keys).agg(
        F.sum("_posts").alias("posts"), F.sum("_mentions").alias("mentions")
    ).select(
        F.timestamp_millis("_start").alias("window_start"),
        F.timestamp_millis(F.col("_start") + F.lit(size_seconds * 1000)).alias("window_end"),
        *keys,
        "posts",
        "mentions",
    )
