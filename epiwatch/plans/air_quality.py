"""Air-quality queries: the latest-reading table, as-of views, change log and summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.functions import lexicon as L
from epiwatch.functions.locations import normalize_location
from epiwatch.functions.timebuckets import bucket_start
from epiwatch.operators import air_quality as AQ
from epiwatch.operators import exposure, filters
from epiwatch.operators.decode import one_per_message
from epiwatch.plans import common, decoding
from epiwatch.plans.totals import DEFAULT_AS_OF, symptom_totals


def stored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings, one per message, in stored form (defaults applied, normalised key)."""
    return decoding.air_quality_defaults(spark, folder)


def air_quality_table(spark: SparkSession, folder: str) -> DataFrame:
    """The latest reading per normalised location, merged over the prior air-quality table."""
    latest = AQ.latest_per_location(stored_readings(spark, folder))
    return AQ.merge_over_seed(latest, common.seed_air_quality(spark, folder))


def air_quality_as_of(spark: SparkSession, folder: str, instant: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The air-quality table as it stood at ``instant`` (readings strictly before it)."""
    before = stored_readings(spark, folder).where(F.col("arrival_ts") < F.lit(instant))
    return AQ.merge_over_seed(AQ.latest_per_location(before), common.seed_air_quality(spark, folder))


def air_quality_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return AQ.change_log(stored_readings(spark, folder), common.seed_air_quality(spark, folder))


def air_quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that take their location to another alert level, with the reading before."""
    return AQ.alerts(stored_readings(spark, folder), common.seed_air_quality(spark, folder))


def air_quality_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    return AQ.severity_summary(air_quality_table(spark, folder))


def air_quality_series_5m(spark: SparkSession, folder: str) -> DataFrame:
    """Per five-minute arrival window and normalised location: reading count and aqi statistics
    over readings that report one (no -99 default)."""
    r = one_per_message(common.valid_readings(spark, folder))
    return r.groupBy(
        bucket_start(F.col("arrival_ts"), 300).alias("window_start"),
        normalize_location(F.col("location")).alias("location"),
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("aqi").alias("with_aqi"),
        F.min("aqi").alias("min_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.avg("aqi").alias("avg_aqi"),
    )


def mentions_with_air_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join of the totals table and the air-quality table on location."""
    t = symptom_totals(spark, folder).select("location", "mentions")
    a = air_quality_table(spark, folder).select("location", "aqi", "severity")
    return t.join(a, "location", "full_outer").select("location", "mentions", "aqi", "severity")


def mentions_and_aqi_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and normalised location: symptom posts and weight beside valid readings and mean aqi."""
    hour = bucket_start(F.col("arrival_ts"), 3600).alias("hour_start")
    posts = common.kept_posts(spark, folder).groupBy(hour, "location").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("counter").alias("mentions")
    )
    reads = (
        one_per_message(common.valid_readings(spark, folder))
        .withColumn("location", normalize_location(F.col("location")))
        .groupBy(hour, "location")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("aqi").alias("avg_aqi"))
    )
    return posts.join(reads, ["hour_start", "location"], "full_outer").select(
        "hour_start",
        "location",
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        "avg_aqi",
    )


def symptom_risk_by_air_quality(
    spark: SparkSession, folder: str, thresholds: Sequence[int] = AQ.ALERT_THRESHOLDS
) -> DataFrame:
    """Whether people report symptoms more often while the air around them is bad, each location compared with itself."""
    terms = L.terms_by_topic(common.lexicon(spark, folder), [L.SYMPTOMS])[L.SYMPTOMS]
    located = filters.with_lowered_text(filters.located(common.valid_posts(spark, folder)))
    posts = one_per_message(
        located.select("part", "seq", "arrival_ts", "location", L.mentions_any(F.col("_ltext"), terms).alias("symptom"))
    )
    instants = exposure.instants(filters.with_norm_location(posts), stored_readings(spark, folder))
    counts = exposure.posts_by_level(
        common.stored(instants, "posts-and-readings"), common.seed_air_quality(spark, folder), thresholds
    )
    return exposure.risk_by_level(counts)


def aqi_mention_correlation(spark: SparkSession, folder: str, min_hours: int = 3) -> DataFrame:
    """Pearson correlation of hourly symptom posts with hourly mean aqi, per location."""
    hourly = mentions_and_aqi_hourly(spark, folder).where(F.col("avg_aqi").isNotNull())
    agg = hourly.groupBy("location").agg(
        F.count(F.lit(1)).alias("hours"),
        F.covar_pop(F.col("posts").cast("double"), "avg_aqi").alias("_cov"),
        F.stddev_pop(F.col("posts").cast("double")).alias("_sp"),
        F.stddev_pop("avg_aqi").alias("_sa"),
        (F.min("posts") == F.max("posts")).alias("_flat_posts"),
        (F.min("avg_aqi") == F.max("avg_aqi")).alias("_flat_aqi"),
    )
    return agg.where(F.col("hours") >= min_hours).select(
        "location",
        "hours",
        F.when(F.col("_flat_posts") | F.col("_flat_aqi"), F.lit(None).cast("double"))
        .otherwise(F.try_divide(F.col("_cov"), F.col("_sp") * F.col("_sa")))
        .alias("correlation"),
    )
