"""Activity patterns of symptom posts: sessions, spikes, trends and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwatch.functions.scans import previous_values, running_aggregate
from epiwatch.functions.timebuckets import bucket_start, bucket_start_ms, epoch_ms


def posts_per_instant(kept: DataFrame) -> DataFrame:
    """Posts and their weight per ``location`` and arrival instant ``_ms``, however many posts share one."""
    return kept.groupBy("location", epoch_ms(F.col("arrival_ts")).alias("_ms")).agg(
        F.count(F.lit(1)).alias("_posts"), F.sum("counter").alias("_mentions")
    )


def sessions(instants: DataFrame, gap_seconds: int = 30, chunk_seconds: int = 3600) -> DataFrame:
    """Bursts per location: a post joins the current session when it arrives less than
    ``gap_seconds`` after the previous post, else it opens a new one.

    ``instants`` comes from :func:`posts_per_instant` and is read several times. The ordered scans run per
    ``(location, chunk)``.
    """
    gap_ms = gap_seconds * 1000
    instants = instants.withColumn("_chunk", F.col("_ms") - F.pmod("_ms", F.lit(chunk_seconds * 1000).cast("bigint")))
    prev = previous_values(instants, ["location"], ["_ms"], "_chunk", ["_ms"], "_prev")
    starts = prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col("_ms") - F.col("_prev._ms") >= gap_ms), F.col("_ms"))
    ).drop("_prev")
    opened = running_aggregate(starts, ["location"], ["_ms"], "_chunk", "_start", "_session", how="max")
    return opened.groupBy("location", "_session").agg(
        F.sum("_posts").alias("posts"),
        F.sum("_mentions").alias("mentions"),
        F.max("_ms").alias("_last"),
    ).select(
        "location",
        F.timestamp_millis("_session").alias("session_start"),
        F.timestamp_millis(F.col("_last") + F.lit(gap_ms)).alias("session_end"),
        "posts",
        "mentions",
    )


def spikes(counts: DataFrame, min_posts: int = 10, factor: float = 3.0, lookback: int = 15) -> DataFrame:
    """Minutes where a location's posts reach ``min_posts`` and ``factor`` times the mean of its
    previous ``lookback`` minutes (zeros included).

    ``counts`` comes from :func:`posts_per_minute` and is read twice. Each per-minute count is sent forward to the ``lookback`` minutes it is a
    baseline for; the fan-out applies to per-minute counts, not to posts, and
    needs no ordered scan per location.
    """
    minute_ms = 60_000
    counts = counts.withColumnRenamed("_c", "posts")
    forward = counts.select(
        "location",
        F.explode(F.sequence(F.col("_m") + minute_ms, F.col("_m") + lookback * minute_ms, F.lit(minute_ms).cast("bigint"))).alias("_m"),
        F.col("posts").alias("_p"),
    )
    baseline = forward.groupBy("location", "_m").agg((F.sum("_p") / F.lit(float(lookback))).alias("baseline"))
    candidates = counts.where(F.col("posts") >= min_posts)
    joined = candidates.join(baseline, ["location", "_m"], "left").withColumn(
        "baseline", F.coalesce(F.col("baseline"), F.lit(0.0))
    )
    return joined.where(F.col("posts") >= F.lit(factor) * F.col("baseline")).select(
        F.timestamp_millis("_m").alias("minute_start"), "location", "posts", "baseline"
    )


def posts_per_minute(kept: DataFrame) -> DataFrame:
    """``location, _m`` (start of the minute in epoch ms) and the number of posts ``_c``."""
    return kept.groupBy("location", bucket_start_ms(F.col("arrival_ts"), 60).alias("_m")).agg(
        F.count(F.lit(1)).alias("_c")
    )


def trends(counts: DataFrame, first_minute_ms: int, last_minute_ms: int, min_active: int = 30) -> DataFrame:
    """Least-squares line of posts per minute for each location active in ``min_active`` minutes.

    ``counts`` comes from :func:`posts_per_minute`. Minutes without posts count as zeros over the whole span, so the
    sums over the span have closed forms and only active minutes need aggregating.
    """
    n = (last_minute_ms - first_minute_ms) // 60_000 + 1
    sx = n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    x = (F.col("_m") - F.lit(first_minute_ms)) / F.lit(60_000)
    per_loc = counts.groupBy("location").agg(
        F.count(F.lit(1)).alias("active_minutes"),
        F.sum("_c").cast("double").alias("_sc"),
        F.sum(x * F.col("_c")).alias("_sxc"),
    )
    denom = n * sxx - sx * sx
    slope = (F.lit(float(n)) * F.col("_sxc") - F.lit(sx) * F.col("_sc")) / F.lit(denom) if denom else F.lit(None)
    return per_loc.where(F.col("active_minutes") >= min_active).select(
        "location",
        "active_minutes",
        slope.cast("double").alias("slope"),
        ((F.col("_sc") - slope * F.lit(sx)) / F.lit(float(n))).cast("double").alias("intercept"),
    )


def hourly_distinct_locations(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct locations (HyperLogLog++) and exact posts per UTC hour."""
    return kept.groupBy(bucket_start(F.col("arrival_ts"), 3600).alias("hour_start")).agg(
        F.approx_count_distinct("location", rsd).alias("locations"), F.count(F.lit(1)).alias("posts")
    )


def heavy_locations(kept: DataFrame, share: float = 0.01) -> DataFrame:
    """Locations holding at least ``share`` of all posts.

    Per-location counts come from a partially aggregated group-by, which is
    exact and as cheap as a sketch here: the result is one row per location.
    The total is the sum of those counts, compared by a join on a constant
    key; no row reaches the Spark driver.
    """
    per_loc = kept.groupBy("location").agg(F.count(F.lit(1)).alias("posts")).withColumn("_k", F.lit(1))
    total = per_loc.groupBy("_k").agg(F.sum("posts").alias("_n"))
    return (
        per_loc.join(F.broadcast(total), "_k")
        .where(F.col("posts") >= F.lit(share) * F.col("_n"))
        .select("location", "posts")
    )


def hourly_aqi_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of reported aqi per UTC hour."""
    q = F.percentile_approx("aqi", [0.5, 0.95], accuracy)
    return (
        readings.where(F.col("aqi").isNotNull())
        .groupBy(bucket_start(F.col("arrival_ts"), 3600).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("hour_start", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )
