"""Outbreak episodes: neighbouring spike minutes of a location taken together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiwatch.functions.timebuckets import bucket_start_ms
from epiwatch.operators.activity import posts_per_minute, spikes
from epiwatch.operators.windows import arrival_order

MINUTE = 60_000


def episode_spans(spike_minutes: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """``location, start, end`` (epoch ms) and ``peak_posts``; a spike minute joins the episode before it when it starts
    at most ``gap_minutes`` after that one's last. A location has one row per spike minute, however many posts."""
    in_time = Window.partitionBy("location").orderBy("minute")
    minutes = spike_minutes.select("location", F.unix_millis("minute_start").alias("minute"), "posts")
    since = F.col("minute") - F.lag("minute").over(in_time)
    opening = minutes.withColumn("_since", since).withColumn(
        "_opens", F.when(F.col("_since").isNull() | (F.col("_since") > gap_minutes * MINUTE), F.col("minute"))
    )
    return (
        opening.withColumn("start", F.max("_opens").over(in_time))
        .groupBy("location", "start")
        .agg((F.max("minute") + MINUTE).alias("end"), F.max("posts").alias("peak_posts"))
    )


def air_quality_at_end(spans: DataFrame, readings: DataFrame, seed: DataFrame) -> DataFrame:
    """``location, start, air``: the air-quality row of the location when the episode ended, null without one.

    Episodes end on full minutes, so the last reading of each minute is enough."""
    state = F.struct("aqi", "severity")
    known = readings.groupBy("location", (bucket_start_ms(F.col("arrival_ts"), 60) + MINUTE).alias("at")).agg(
        F.max_by(state, arrival_order()).alias("air")
    )
    before = seed.select("location", F.lit(0).cast("bigint").alias("at"), state.alias("air"))
    states = known.unionByName(before).join(spans.select("location").distinct(), "location", "left_semi")
    asked = spans.select("location", F.col("end").alias("at"), "start")
    so_far = Window.partitionBy("location").orderBy("at", F.col("start").isNotNull())
    return (
        states.unionByName(asked, allowMissingColumns=True)
        .withColumn("air", F.last("air", ignorenulls=True).over(so_far))
        .where("start is not null")
        .select("location", "start", "air")
    )


def outbreak_episodes(posts: DataFrame, readings: DataFrame, seed: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """One row per episode with its size, peak, most frequent term and the air quality at its end.

    ``posts`` has one row per symptom post with its normalised ``location`` and the ``terms`` it contains; ``readings``
    are in stored form. Posts are summed per minute before they meet the episodes."""
    spans = episode_spans(spikes(posts_per_minute(posts)), gap_minutes)
    key, minute = ["location", "start"], bucket_start_ms(F.col("arrival_ts"), 60).alias("minute")
    covered = spans.select(
        *key, F.explode(F.sequence("start", F.col("end") - MINUTE, F.lit(MINUTE).cast("bigint"))).alias("minute")
    )
    per_minute = posts.groupBy("location", minute).agg(F.count(F.lit(1)).alias("n"), F.sum("counter").alias("weight"))
    sizes = (
        covered.join(per_minute, ["location", "minute"])
        .groupBy(*key)
        .agg(F.sum("n").alias("posts"), F.sum("weight").alias("mentions"))
    )
    term_minutes = (
        posts.select("location", minute, F.explode("terms").alias("term"))
        .groupBy("location", "minute", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    leading = (
        covered.join(term_minutes, ["location", "minute"])
        .groupBy(*key, "term")
        .agg(F.sum("n").alias("n"))
        .groupBy(*key)
        .agg(F.min_by("term", F.struct(-F.col("n"), F.col("term"))).alias("top_term"))
    )
    return (
        spans.join(sizes, key)
        .join(leading, key)
        .join(air_quality_at_end(spans, readings, seed), key)
        .select(
            "location",
            F.timestamp_millis("start").alias("start_ts"),
            F.timestamp_millis("end").alias("end_ts"),
            "posts",
            "mentions",
            "peak_posts",
            "top_term",
            "air.aqi",
            "air.severity",
        )
    )
