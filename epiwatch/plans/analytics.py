"""Outbreak-watch analytics over symptom posts and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.functions import lexicon as L
from epiwatch.functions.locations import normalize_location
from epiwatch.functions.timebuckets import bucket_start_ms
from epiwatch.operators import activity, episodes, filters, outbreak_scan
from epiwatch.operators.decode import one_per_message
from epiwatch.plans import common, decoding
from epiwatch.session import new_run_folder
from epiwatch.streaming import store


def activity_sessions_by_location(spark: SparkSession, folder: str, gap_seconds: int = 30) -> DataFrame:
    instants = activity.posts_per_instant(common.kept_posts(spark, folder))
    return activity.sessions(common.stored(instants, "posts-per-instant"), gap_seconds)


def mention_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return activity.spikes(common.stored(activity.posts_per_minute(common.kept_posts(spark, folder)), "posts-per-minute"))


def outbreak_episodes(spark: SparkSession, folder: str, gap_minutes: int = 5, table: str | None = None) -> DataFrame:
    """Outbreak episodes per location, written to ``table`` (a new one if not given) by location and start.

    Symptom posts are decoded once and stored with their terms, as several steps read them."""
    terms = L.terms_by_topic(common.lexicon(spark, folder), [L.SYMPTOMS])[L.SYMPTOMS]
    located = filters.with_lowered_text(filters.located(common.valid_posts(spark, folder)))
    tagged = located.where(L.mentions_any(F.col("_ltext"), terms)).select(
        "part",
        "seq",
        "arrival_ts",
        normalize_location(F.col("location")).alias("location"),
        "counter",
        L.term_hits(F.col("_ltext"), terms).alias("terms"),
    )
    found = episodes.outbreak_episodes(
        common.stored(one_per_message(tagged), "symptom-posts"),
        decoding.air_quality_defaults(spark, folder),
        common.seed_air_quality(spark, folder),
        gap_minutes,
    )
    return store.upsert(spark, table or new_run_folder(spark, "outbreak-episodes"), found, ["location", "start_ts"])


def mention_trend_by_location(spark: SparkSession, folder: str, min_active: int = 30) -> DataFrame:
    """Linear trend of symptom posts per minute. The counts are stored, as both their time span and the trends need them."""
    counts = common.stored(activity.posts_per_minute(common.kept_posts(spark, folder)), "posts-per-minute")
    span = counts.agg(F.min("_m").alias("first"), F.max("_m").alias("last")).first()
    return activity.trends(counts, span["first"] or 0, span["last"] or 0, min_active)


def outbreak_scan_by_location(spark: SparkSession, folder: str, longest: int = 60, least: int = 10) -> DataFrame:
    """Each location's most unusual stretch of symptom posts, to rank possible outbreaks. Counts per minute are stored first."""
    posts = common.kept_posts(spark, folder, ("part", "seq", "arrival_ts", "location"))
    minute = (bucket_start_ms(F.col("arrival_ts"), 60) / 60_000).cast("bigint").alias("minute")
    counts = posts.groupBy("location", minute).agg(F.count(F.lit(1)).alias("posts"))
    return outbreak_scan.unusual_stretches(common.stored(counts, "posts-per-minute"), longest, least)


def approx_distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    return activity.hourly_distinct_locations(common.kept_posts(spark, folder))


def approx_heavy_locations(spark: SparkSession, folder: str) -> DataFrame:
    return activity.heavy_locations(common.kept_posts(spark, folder))


def approx_aqi_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return activity.hourly_aqi_quantiles(one_per_message(common.valid_readings(spark, folder)))
