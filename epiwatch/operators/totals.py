"""Running mention totals per location, merged over a prior totals table.

The stored totals are absolute values (prior total plus every kept weight), so
writing the same result twice changes nothing. Raw spellings that normalise to
one key are summed together before accumulating, so no count is lost when
``Paris`` and ``PARIS`` post in the same window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwatch.functions.locations import normalize_location
from epiwatch.functions.scans import running_aggregate
from epiwatch.functions.timebuckets import bucket_start_ms, epoch_day
from epiwatch.operators.windows import weight_by_window

MENTION_WINDOW_SECONDS = 5


def lookup_prior(windows: DataFrame, seed: DataFrame) -> DataFrame:
    """Attach ``prior``: the stored total of each window row's normalised location, 0 if none.

    An equi-join on the normalised key; the raw location is never a pattern.
    """
    prior = seed.select(F.col("location").alias("_key"), F.col("mentions").alias("_prior"))
    keyed = windows.withColumn("_key", normalize_location(F.col("location")))
    return (
        keyed.join(prior, "_key", "left")
        .withColumn("prior", F.coalesce(F.col("_prior"), F.lit(0).cast("bigint")))
        .drop("_key", "_prior")
    )


def running_totals(
    kept: DataFrame, seed: DataFrame, seconds: int = MENTION_WINDOW_SECONDS, chunk_seconds: int = 3600
) -> DataFrame:
    """Per window and normalised location: ``window_mentions`` and the all-time ``total``.

    ``kept`` holds one row per kept post with a normalised ``location``.
    """
    per_window = weight_by_window(kept, seconds, weight="window_mentions")
    return running_from_windows(per_window, seed, chunk_seconds)


def running_from_windows(per_window: DataFrame, opening: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Add ``total`` = opening ``mentions`` of the location (null counts 0) plus its window
    weights up to and including each window.

    The running sum is chunked by ``chunk_seconds`` so a busy location is
    scanned by many tasks (see :mod:`epiwatch.functions.scans`).
    """
    chunked = per_window.withColumn("_chunk", bucket_start_ms(F.col("window_start"), chunk_seconds))
    scanned = running_aggregate(
        chunked, ["location"], ["window_start"], "_chunk", "window_mentions", "_running"
    )
    start = opening.select("location", F.col("mentions").alias("_seed"))
    return scanned.join(start, "location", "left").select(
        "window_start",
        "window_end",
        "location",
        "window_mentions",
        (F.coalesce(F.col("_seed"), F.lit(0)) + F.col("_running")).alias("total"),
    )


def merge_totals(kept: DataFrame, seed: DataFrame, seconds: int = MENTION_WINDOW_SECONDS) -> DataFrame:
    """The totals table after ``kept``: one row per seed or kept location.

    ``mentions`` = seed (null counts 0) + kept weights; ``updated_ms`` = end of the
    location's last window holding a kept post, else the seed's value.
    """
    width = seconds * 1000
    per_loc = kept.groupBy("location").agg(
        F.sum("counter").alias("_added"),
        (bucket_start_ms(F.max("arrival_ts"), seconds) + F.lit(width)).alias("_updated"),
    )
    return merge_partial_totals(per_loc, seed)


def merge_partial_totals(per_loc: DataFrame, seed: DataFrame) -> DataFrame:
    """Combine per-location ``_added``/``_updated`` with the seed table (full outer on location)."""
    s = seed.select("location", F.col("mentions").alias("_seed"), F.col("updated_ms").alias("_seed_ms"))
    return per_loc.join(s, "location", "full_outer").select(
        "location",
        (F.coalesce(F.col("_seed"), F.lit(0)) + F.coalesce(F.col("_added"), F.lit(0))).alias("mentions"),
        F.coalesce(F.col("_updated"), F.col("_seed_ms")).alias("updated_ms"),
    )


def history_rows(running: DataFrame) -> DataFrame:
    """``(epoch_day, mentions, location)`` per running-total row, filed under the day its window ends."""
    return running.select(
        epoch_day(F.col("window_end")).alias("epoch_day"),
        F.col("total").alias("mentions"),
        "location",
    ).distinct()


def file_history(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Existing history plus new rows it does not hold yet; existing rows are never changed.

    Only the days the new rows touch are compared, so the untouched part of a
    large history is read once and never shuffled.
    """
    touched = new_rows.select("epoch_day").distinct()
    existing = history.join(touched, "epoch_day", "left_semi")
    fresh = new_rows.join(existing, ["epoch_day", "mentions", "location"], "left_anti")
    return history.select("epoch_day", "mentions", "location").unionByName(fresh)


def totals_as_of(kept: DataFrame, seed: DataFrame, cutoff_ms: int, seconds: int = MENTION_WINDOW_SECONDS) -> DataFrame:
    """Totals counting only kept posts whose window ends at or before ``cutoff_ms``."""
    width = seconds * 1000
    ends = bucket_start_ms(F.col("arrival_ts"), seconds) + F.lit(width)
    counted = kept.where(ends <= F.lit(cutoff_ms))
    return merge_totals(counted, seed).select("location", "mentions")


def latest_window(windowed: DataFrame, value_cols: list[str]) -> DataFrame:
    """Per location, the values of its latest window (``window_start`` is unique per location)."""
    return windowed.groupBy("location").agg(
        *[F.max_by(c, "window_start").alias(c) for c in value_cols]
    )


def seeded_raw_totals(per_raw: DataFrame, seed: DataFrame) -> DataFrame:
    """Per raw location: its summed ``counter`` plus the seed total of its normalised key."""
    prior = seed.select(F.col("location").alias("_key"), F.col("mentions").alias("_prior"))
    return (
        per_raw.withColumn("_key", normalize_location(F.col("location")))
        .join(prior, "_key", "left")
        .withColumn("counter", F.coalesce(F.col("_prior"), F.lit(0)) + F.col("counter"))
        .drop("_key", "_prior")
    )
