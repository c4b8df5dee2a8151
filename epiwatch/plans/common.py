"""Shared inputs of the named queries: decoded, filtered, one-row-per-message frames.

Filters and projections run before :func:`one_per_message`, so the
de-duplicating shuffle carries only the columns a query needs. Filtering
first is exact: copies of a message are identical rows and every filter is a
function of the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.functions.locations import normalize_location
from epiwatch.operators import filters
from epiwatch.operators.decode import decode_posts, decode_readings, one_per_message
from epiwatch.session import new_run_folder
from epiwatch.sources import tables

KEPT_COLUMNS = ("part", "seq", "arrival_ts", "location", "counter")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder and read back, so that steps which read them again don't decode messages anew."""
    folder = new_run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.LEXICON)


def valid_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid posts, copies kept (de-duplicate after narrowing)."""
    return decode_posts(tables.posts(spark, folder))


def valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    return decode_readings(tables.readings(spark, folder))


def kept_posts(spark: SparkSession, folder: str, columns=KEPT_COLUMNS, normalized: bool = True) -> DataFrame:
    """Symptom posts, one row per message, narrowed to ``columns``; location normalised if asked."""
    kept = filters.symptom_posts(valid_posts(spark, folder), lexicon(spark, folder)).select(*columns)
    kept = one_per_message(kept)
    if normalized and "location" in columns:
        kept = kept.withColumn("location", normalize_location(F.col("location")))
    return kept


def located_posts(spark: SparkSession, folder: str, columns=KEPT_COLUMNS) -> DataFrame:
    """Valid posts whose location is not ``Empty``, one row per message, raw location."""
    return one_per_message(filters.located(valid_posts(spark, folder)).select(*columns))


def seed_totals(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.SEED_TOTALS)


def seed_air_quality(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.SEED_AIR_QUALITY)


def day_history(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.DAY_HISTORY)


def search_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.PATTERNS)
