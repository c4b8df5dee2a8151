"""Queries over decoded messages: accepted posts and readings, rejects, spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.functions.locations import normalize_location
from epiwatch.functions.timebuckets import bucket_start
from epiwatch.operators import filters
from epiwatch.operators.decode import (
    POST_COLUMNS,
    READING_COLUMNS,
    classify_posts,
    classify_readings,
    one_per_message,
    rejected,
)
from epiwatch.plans import common
from epiwatch.session import new_run_folder
from epiwatch.sources import tables


def decoded_table(classified: DataFrame, name: str) -> DataFrame:
    """Write a decoded topic once, accepted and quarantined messages in folders of their own, and read it back.

    Each message is there once, by its offset; only quarantined ones keep their body."""
    refused = F.col("reason").isNotNull()
    rows = one_per_message(
        classified.withColumns({"value": F.when(refused, F.col("value")), "quarantined": refused.cast("int")})
    )
    folder = new_run_folder(classified.sparkSession, name)
    rows.write.partitionBy("quarantined").parquet(folder)
    return classified.sparkSession.read.schema(rows.schema).parquet(folder)


def validated_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed posts, one row per distinct ``(part, seq)`` whose body is a valid post, from the table they are written to."""
    decoded = decoded_table(classify_posts(tables.posts(spark, folder)), "decoded-posts")
    return decoded.where("quarantined = 0").select(*POST_COLUMNS)


def validated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings, one row per distinct ``(part, seq)`` whose body is a valid reading, from their written table."""
    decoded = decoded_table(classify_readings(tables.readings(spark, folder)), "decoded-readings")
    return decoded.where("quarantined = 0").select(*READING_COLUMNS)


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every quarantined message of both topics, with reason ``malformed_json`` or ``schema_mismatch``."""
    posts, readings = classify_posts(tables.posts(spark, folder)), classify_readings(tables.readings(spark, folder))
    return rejected(posts, "posts").unionByName(rejected(readings, "readings"))


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per topic, reason and UTC arrival hour."""
    return (
        rejected_messages(spark, folder)
        .groupBy("topic", "reason", bucket_start(F.col("arrival_ts"), 3600).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def air_quality_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings in stored form: aqi -99 and severity '' when missing, normalised location."""
    return filters.air_quality_defaults(one_per_message(common.valid_readings(spark, folder)))


def location_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw location spelling of valid posts, its table key and how many posts use it."""
    msgs = one_per_message(common.valid_posts(spark, folder).select("part", "seq", "location"))
    return msgs.groupBy("location").agg(F.count(F.lit(1)).alias("posts")).select(
        "location", normalize_location(F.col("location")).alias("normalized"), "posts"
    )
