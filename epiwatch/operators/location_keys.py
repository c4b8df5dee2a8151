"""Review of the location key: spellings of one place that today's key keeps apart."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiwatch.functions.locations import normalize_location

CURLY_APOSTROPHE = "’"
OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def composed(texts: pd.Series) -> pd.Series:
    """Unicode form NFC, for which Spark has no function."""
    return texts.str.normalize("NFC")


def merged_key(key: Column) -> Column:
    """A table key without curly apostrophes and outer white space, its accents composed."""
    bare = F.regexp_replace(F.replace(key, F.lit(CURLY_APOSTROPHE), F.lit("")), OUTER_SPACE, "")
    return F.pandas_udf(composed, "string")(bare)


def merge_candidates(posts: DataFrame, readings: DataFrame) -> DataFrame:
    """Raw locations whose merged key belongs to several of today's keys, with their posts and readings.

    Messages are counted per spelling first, so only distinct spellings are normalised and compared."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    spellings = (
        posts.select("location", one.alias("posts"), none.alias("readings"))
        .unionByName(readings.select("location", none.alias("posts"), one.alias("readings")))
        .groupBy("location")
        .agg(F.sum("posts").alias("posts"), F.sum("readings").alias("readings"))
        .withColumn("normalized", normalize_location(F.col("location")))
        .withColumn("merged", merged_key(F.col("normalized")))
    )
    place = Window.partitionBy("merged")
    return (
        spellings.withColumn("_several", F.min("normalized").over(place) < F.max("normalized").over(place))
        .where("_several")
        .select("location", "normalized", "merged", "posts", "readings")
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """The totals table under merged keys: mentions add up and the latest write time stays."""
    return totals.groupBy(merged_key(F.col("location")).alias("location")).agg(
        F.sum("mentions").alias("mentions"), F.max("updated_ms").alias("updated_ms")
    )


def merge_air_quality(table: DataFrame) -> DataFrame:
    """The air-quality table under merged keys: the row written last stays; of equals, that of the first old key."""
    row = F.struct("aqi", "severity", "updated_ms")
    newest_first = F.struct(F.col("updated_ms").isNull(), -F.col("updated_ms"), F.col("location"))
    merged = table.groupBy(merged_key(F.col("location")).alias("_key")).agg(F.min_by(row, newest_first).alias("_row"))
    return merged.select(F.col("_key").alias("location"), "_row.*")
