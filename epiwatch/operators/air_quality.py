"""Latest air quality per location, its change log and summaries.

The reading that arrived last wins, in arrival order ``(arrival_ts, part,
seq)``; ``createdAt`` plays no part. The whole row is replaced, so a later
reading without ``aqi`` stores -99 over an earlier real value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiwatch.functions.scans import previous_values
from epiwatch.functions.timebuckets import bucket_start_ms
from epiwatch.operators.windows import arrival_order

MISSING_AQI = -99
ALERT_THRESHOLDS = (50, 100, 150, 200, 300)


def latest_per_location(stored: DataFrame) -> DataFrame:
    """Per location the last reading in arrival order: ``location, aqi, severity, updated_ms``.

    ``stored`` is in stored form (see ``filters.air_quality_defaults``).
    """
    payload = F.struct(
        F.col("aqi"), F.col("severity"), F.unix_millis("arrival_ts").alias("updated_ms")
    )
    latest = stored.groupBy("location").agg(F.max_by(payload, arrival_order()).alias("_r"))
    return latest.select("location", "_r.aqi", "_r.severity", "_r.updated_ms")


def merge_over_seed(latest: DataFrame, seed: DataFrame) -> DataFrame:
    """Readings replace the seed row of their location; other seed rows stay unchanged."""
    row = F.struct("aqi", "severity", "updated_ms")
    stored = seed.select("location", row.alias("_seed"))
    merged = latest.select("location", row.alias("_latest")).join(stored, "location", "full_outer")
    return merged.select("location", F.coalesce("_latest", "_seed").alias("_r")).select("location", "_r.*")


def change_log(stored: DataFrame, seed: DataFrame, chunk_seconds: int = 1) -> DataFrame:
    """One row per reading whose ``(aqi, severity)`` differs from the location's state before it.

    The state before a reading is the previous reading's values (or the seed
    row for the first one). The per-location ordered scan is split by
    ``chunk_seconds`` so a busy location is scanned by many tasks.
    """
    chunked = stored.withColumn("_chunk", bucket_start_ms(F.col("arrival_ts"), chunk_seconds))
    prev = previous_values(
        chunked, ["location"], ["arrival_ts", "part", "seq"], "_chunk", ["aqi", "severity"], "_prev"
    )
    s = seed.select(
        "location",
        F.col("aqi").alias("_seed_aqi"),
        F.col("severity").alias("_seed_sev"),
        F.lit(True).alias("_in_seed"),
    )
    joined = prev.join(s, "location", "left")
    has_reading = F.col("_prev").isNotNull()
    has_state = has_reading | F.col("_in_seed").isNotNull()
    prev_aqi = F.when(has_reading, F.col("_prev.aqi")).otherwise(F.col("_seed_aqi"))
    prev_sev = F.when(has_reading, F.col("_prev.severity")).otherwise(F.col("_seed_sev"))
    changed = ~has_state | ~prev_aqi.eqNullSafe(F.col("aqi")) | ~prev_sev.eqNullSafe(F.col("severity"))
    return joined.where(changed).select(
        "location",
        "arrival_ts",
        "part",
        "seq",
        "aqi",
        "severity",
        F.when(has_state, prev_aqi).alias("prev_aqi"),
        F.when(has_state, prev_sev).alias("prev_severity"),
    )


def alert_level(aqi: Column, thresholds: Sequence[int] = ALERT_THRESHOLDS) -> Column:
    """How many of the thresholds ``aqi`` exceeds."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda threshold: threshold < aqi))


def alerts(
    stored: DataFrame, seed: DataFrame, thresholds: Sequence[int] = ALERT_THRESHOLDS, chunk_seconds: int = 1
) -> DataFrame:
    """One row per reading whose alert level differs from that of the location's previous one.

    Only readings with a real ``aqi`` count. The seed row precedes a location's first reading; without one the level
    before it is 0."""
    real = F.col("aqi") != MISSING_AQI
    chunked = stored.where(real).withColumns(
        {"_chunk": bucket_start_ms(F.col("arrival_ts"), chunk_seconds), "_ms": F.unix_millis("arrival_ts")}
    )
    order = ["arrival_ts", "part", "seq"]
    followed = previous_values(chunked, ["location"], order, "_chunk", ["aqi", "severity", "_ms"], "_prev")
    opening = F.struct("aqi", F.coalesce("severity", F.lit("")).alias("severity"), F.col("updated_ms").alias("_ms"))
    seeds = seed.where(real).select("location", opening.alias("_seed"))
    levels = {
        "_prev": F.coalesce("_prev", "_seed"),
        "level": alert_level(F.col("aqi"), thresholds),
    }
    compared = followed.join(seeds, "location", "left").withColumns(levels)
    known = F.col("_prev").isNotNull()
    prev_level = F.when(known, alert_level(F.col("_prev.aqi"), thresholds)).otherwise(0)
    return (
        compared.withColumn("prev_level", prev_level)
        .where("level != prev_level")
        .select(
            "location",
            *order,
            "aqi",
            "severity",
            "level",
            F.col("_prev.aqi").alias("prev_aqi"),
            F.col("_prev.severity").alias("prev_severity"),
            F.col("_prev._ms").alias("prev_ms"),
            "prev_level",
        )
    )


def severity_summary(table: DataFrame) -> DataFrame:
    """Per stored severity label: rows, rows with a real aqi, and their mean and maximum aqi."""
    real = F.col("aqi") != F.lit(MISSING_AQI)
    return table.groupBy("severity").agg(
        F.count(F.lit(1)).alias("locations"),
        F.count_if(real).alias("with_aqi"),
        F.avg(F.when(real, F.col("aqi"))).alias("avg_aqi"),
        F.max(F.when(real, F.col("aqi"))).alias("max_aqi"),
    )
