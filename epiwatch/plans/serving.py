"""Read-side queries over the stored tables: location search and daily rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiwatch.operators import ranking, search
from epiwatch.plans import air_quality, common
from epiwatch.plans.totals import mention_history, symptom_totals


def search_mention_totals(spark: SparkSession, folder: str) -> DataFrame:
    hits = search.search(symptom_totals(spark, folder).select("location", "mentions"), common.search_patterns(spark, folder))
    return hits.select("pattern_id", "pattern", "location", "mentions")


def search_air_quality(spark: SparkSession, folder: str) -> DataFrame:
    table = air_quality.air_quality_table(spark, folder).select("location", "aqi", "severity")
    return search.search(table, common.search_patterns(spark, folder)).select(
        "pattern_id", "pattern", "location", "aqi", "severity"
    )


def search_day_history(spark: SparkSession, folder: str) -> DataFrame:
    table = common.day_history(spark, folder).select("epoch_day", "mentions", "location")
    return search.search(table, common.search_patterns(spark, folder)).select(
        "pattern_id", "pattern", "epoch_day", "mentions", "location"
    )


def pattern_mention_sums(spark: SparkSession, folder: str) -> DataFrame:
    return search.pattern_sums(symptom_totals(spark, folder), common.search_patterns(spark, folder))


def top_locations_by_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ranking.top_per_day(common.day_history(spark, folder), k)


def top_locations_by_day_rows(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ranking.top_per_day(common.day_history(spark, folder), k, distinct_locations=False)


def top_locations_by_day_live(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ranking.top_per_day(mention_history(spark, folder), k)


# Expected-result SQL (DuckDB dialect, tables as views under their names) stating what
# the ranking and day-history search queries return, for testing them.

TOP_LOCATIONS_BY_DAY_SQL = """
SELECT epoch_day, CAST(rank AS INTEGER) AS rank, location, mentions FROM (
  SELECT epoch_day, location, mentions,
         row_number() OVER (PARTITION BY epoch_day ORDER BY mentions DESC, location ASC) AS rank
  FROM (SELECT epoch_day, location, max(mentions) AS mentions FROM day_history GROUP BY epoch_day, location)
) WHERE rank <= 10
"""

TOP_HISTORY_ROWS_BY_DAY_SQL = """
SELECT epoch_day, CAST(rank AS INTEGER) AS rank, location, mentions FROM (
  SELECT epoch_day, location, mentions,
         row_number() OVER (PARTITION BY epoch_day ORDER BY mentions DESC, location ASC) AS rank
  FROM day_history
) WHERE rank <= 10
"""

DAY_HISTORY_SEARCH_SQL = """
WITH p AS (
  SELECT pattern_id, pattern, starts_with(pattern, '%') AS lead,
         CASE WHEN starts_with(pattern, '%') THEN substr(pattern, 2) ELSE pattern END AS rest
  FROM search_patterns
), q AS (
  SELECT pattern_id, pattern, lead, ends_with(rest, '%') AS trail,
         lower(CASE WHEN ends_with(rest, '%') THEN substr(rest, 1, length(rest) - 1) ELSE rest END) AS needle
  FROM p
)
SELECT q.pattern_id, q.pattern, h.epoch_day, h.mentions, h.location
FROM q JOIN day_history h ON CASE
  WHEN q.lead AND q.trail THEN contains(lower(h.location), q.needle)
  WHEN q.lead THEN ends_with(lower(h.location), q.needle)
  WHEN q.trail THEN starts_with(lower(h.location), q.needle)
  ELSE lower(h.location) = q.needle END
"""
