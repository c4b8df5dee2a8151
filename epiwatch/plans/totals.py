"""Running totals, day history and post-rate queries (batch form of the streaming jobs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiwatch.functions.scans import previous_values
from epiwatch.operators import totals, windows
from epiwatch.operators.decode import one_per_message
from epiwatch.plans import common
from epiwatch.session import new_run_folder
from epiwatch.streaming import store

DEFAULT_AS_OF = dt.datetime(2026, 3, 15, 0, 0, tzinfo=dt.timezone.utc)


def _epoch_ms(instant: dt.datetime) -> int:
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return int(instant.timestamp() * 1000)


def lookup_prior_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Each 5-second raw-location window with the prior stored total of its normalised key."""
    kept = common.kept_posts(spark, folder, normalized=False)
    w = windows.weight_by_window(kept, 5)
    return totals.lookup_prior(w, common.seed_totals(spark, folder)).select(
        "window_start", "window_end", "location", "mentions", "prior"
    )


def running_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5-second window and normalised location: the window's weight and the all-time total."""
    return totals.running_totals(common.kept_posts(spark, folder), common.seed_totals(spark, folder))


def symptom_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The running totals table after the posts: seed plus every kept weight per normalised location."""
    return totals.merge_totals(common.kept_posts(spark, folder), common.seed_totals(spark, folder))


def mention_totals_as_of(spark: SparkSession, folder: str, instant: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Totals as they stood at ``instant``: only windows ending at or before it count."""
    return totals.totals_as_of(
        common.kept_posts(spark, folder), common.seed_totals(spark, folder), _epoch_ms(instant)
    )


def mention_history(spark: SparkSession, folder: str) -> DataFrame:
    """The day history with every running total filed under the day its window ends."""
    new_rows = totals.history_rows(running_mentions(spark, folder))
    return totals.file_history(common.day_history(spark, folder), new_rows)


def daily_max_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Day history compacted to one row per day and location: highest total and number of versions."""
    return mention_history(spark, folder).groupBy("epoch_day", "location").agg(
        F.max("mentions").alias("mentions"), F.count(F.lit(1)).alias("versions")
    )


def posts_by_location_30s(spark: SparkSession, folder: str) -> DataFrame:
    """Located post weight per raw location in 30-second windows, no keyword filter, with the
    first-arriving post's ``created_at``."""
    posts = common.located_posts(spark, folder, ("part", "seq", "arrival_ts", "location", "counter", "created_at"))
    return windows.weight_with_first_created(posts, 30).select(
        "window_start", "window_end", "location", "counter", "created_at"
    )


def running_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw location: seed total of its key plus all located weights, and the latest
    30-second window's first ``created_at``."""
    w30 = posts_by_location_30s(spark, folder)
    per_raw = w30.groupBy("location").agg(
        F.sum("counter").alias("counter"), F.max_by("created_at", "window_start").alias("created_at")
    )
    rows = totals.seeded_raw_totals(per_raw, common.seed_totals(spark, folder))
    table = new_run_folder(spark, "location-totals")
    return store.upsert(spark, table, rows.select("location", "created_at", "counter"), "location")


def location_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw location, the weight and first ``created_at`` of its latest 5-second window."""
    posts = common.located_posts(spark, folder, ("part", "seq", "arrival_ts", "location", "counter", "created_at"))
    w5 = windows.weight_with_first_created(posts, 5)
    rows = totals.latest_window(w5, ["created_at", "counter"]).select("location", "created_at", "counter")
    return store.upsert(spark, new_run_folder(spark, "location-counts"), rows, "location")


def post_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Valid posts per UTC arrival second; no location or keyword filter, counter ignored."""
    msgs = one_per_message(common.valid_posts(spark, folder).select("part", "seq", "arrival_ts"))
    return windows.posts_per_second(msgs)


def peak_post_seconds(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest arrival seconds (posts descending, then second ascending)."""
    ranked = post_rate(spark, folder).orderBy(F.desc("posts"), F.asc("epoch_second")).limit(k)
    w = Window.orderBy(F.desc("posts"), F.asc("epoch_second"))
    return ranked.select(F.row_number().over(w).alias("rank"), "epoch_second", "posts")


def silent_periods(spark: SparkSession, folder: str, min_seconds: int = 10) -> DataFrame:
    """Gaps of at least ``min_seconds`` between consecutive seconds holding a valid post.

    The rate table has one row per active second, so the ordered scan is
    bounded by the covered time span; it is split by hour and stitched.
    """
    rate = post_rate(spark, folder).select(
        "epoch_second", (F.col("epoch_second") - F.pmod("epoch_second", F.lit(3600))).alias("_hour"), F.lit(0).alias("_k")
    )
    prev = previous_values(rate, ["_k"], ["epoch_second"], "_hour", ["epoch_second"], "_prev")
    gaps = prev.select(
        (F.col("_prev.epoch_second") + 1).alias("first_silent"),
        (F.col("epoch_second") - 1).alias("last_silent"),
        (F.col("epoch_second") - F.col("_prev.epoch_second") - 1).alias("seconds"),
    )
    return gaps.where(F.col("seconds") >= min_seconds)
