"""Symptom reports set against the air quality at the same place and time.

Every post takes the stored air quality of its location as it stood when the post arrived. Posts are first summed per
location and arrival instant, beside the last reading of that instant, so that one running maximum over these rows finds
the air quality of all posts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiwatch.functions.scans import running_aggregate
from epiwatch.functions.timebuckets import bucket_start_ms
from epiwatch.operators.air_quality import ALERT_THRESHOLDS, MISSING_AQI, alert_level


def instants(posts: DataFrame, readings: DataFrame) -> DataFrame:
    """Per ``location`` and ``arrival_ts`` the number of ``posts``, those with a ``symptom``, and the last ``reading``."""
    key = ["location", "arrival_ts"]
    reading = F.struct("arrival_ts", "part", "seq", "aqi").alias("reading")
    rows = posts.select(*key, F.lit(1).alias("posts"), F.col("symptom").cast("int").alias("symptom_posts")).unionByName(
        readings.select(*key, reading), allowMissingColumns=True
    )
    return rows.groupBy(*key).agg(
        F.coalesce(F.sum("posts"), F.lit(0)).alias("posts"),
        F.coalesce(F.sum("symptom_posts"), F.lit(0)).alias("symptom_posts"),
        F.max("reading").alias("reading"),
    )


def posts_by_level(
    instants: DataFrame, seed: DataFrame, thresholds: Sequence[int] = ALERT_THRESHOLDS, chunk_seconds: int = 3600
) -> DataFrame:
    """Posts and symptom posts per ``location`` and alert ``level`` of the air that they were written in.

    The air is that of the last reading before the post, else of the location's ``seed`` row. The level is -1 where
    neither gives a value."""
    chunked = instants.withColumn("_chunk", bucket_start_ms(F.col("arrival_ts"), chunk_seconds))
    aired = running_aggregate(
        chunked, ["location"], ["arrival_ts"], "_chunk", "reading", "_last", how="max", inclusive=False
    ).where("posts > 0")
    known = aired.join(seed.select("location", F.col("aqi").alias("_seed_aqi")), "location", "left")
    aqi = F.when(F.col("_last").isNotNull(), F.col("_last.aqi")).otherwise(F.col("_seed_aqi"))
    level = F.when(aqi.isNull() | (aqi == MISSING_AQI), -1).otherwise(alert_level(aqi, thresholds))
    return known.groupBy("location", level.alias("level")).agg(
        F.sum("posts").alias("posts"), F.sum("symptom_posts").alias("symptom_posts")
    )


def risk_by_level(counts: DataFrame) -> DataFrame:
    """Per level the share of symptom posts, and their risk relative to clean air (level 0).

    The risk ratio is that of Mantel and Haenszel with a stratum for each location, so places where people write more
    about symptoms at any time don't distort it. It is null where no location has symptom posts to compare with."""
    here = Window.partitionBy("location")
    n, s = F.col("posts"), F.col("symptom_posts")
    clean = F.col("level") == 0
    compared = counts.withColumns(
        {
            "_n0": F.coalesce(F.sum(F.when(clean, n)).over(here), F.lit(0)),
            "_s0": F.coalesce(F.sum(F.when(clean, s)).over(here), F.lit(0)),
        }
    )
    both = n + F.col("_n0")
    return compared.groupBy("level").agg(
        F.sum(n).alias("posts"),
        F.sum(s).alias("symptom_posts"),
        (F.sum(s) / F.sum(n)).alias("share"),
        F.try_divide(F.sum(s * F.col("_n0") / both), F.sum(F.col("_s0") * n / both)).alias("risk_ratio"),
    )
