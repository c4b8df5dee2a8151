"""Delivery-quality queries over both topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiwatch.operators import delivery
from epiwatch.operators.decode import classify_posts, classify_readings
from epiwatch.sources import tables


def _both(spark: SparkSession, folder: str, fn) -> DataFrame:
    posts = fn(tables.posts(spark, folder), "posts")
    readings = fn(tables.readings(spark, folder), "readings")
    return posts.unionByName(readings)


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, delivery.repeated)


def producer_retries(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.producer_retries(tables.posts(spark, folder))


def late_messages(spark: SparkSession, folder: str, lag_ms: int = 60_000) -> DataFrame:
    return _both(spark, folder, lambda raw, topic: delivery.late(raw, topic, lag_ms))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, delivery.offset_gaps)


def partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    posts = delivery.partition_profile(classify_posts(tables.posts(spark, folder)), "posts")
    readings = delivery.partition_profile(classify_readings(tables.readings(spark, folder)), "readings")
    return posts.unionByName(readings)


def land_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, delivery.landed)


# Expected-result SQL (DuckDB dialect, tables as views under their names) stating what
# the delivery checks return, for testing them.

REPEATED_DELIVERIES_SQL = """
SELECT 'posts' AS topic, part, seq, count(*) AS copies FROM post_messages GROUP BY part, seq HAVING count(*) > 1
UNION ALL
SELECT 'readings' AS topic, part, seq, count(*) AS copies FROM reading_messages GROUP BY part, seq HAVING count(*) > 1
"""

OFFSET_GAPS_SQL = """
WITH s AS (
  SELECT 'posts' AS topic, part, seq FROM (SELECT DISTINCT part, seq FROM post_messages)
  UNION ALL
  SELECT 'readings' AS topic, part, seq FROM (SELECT DISTINCT part, seq FROM reading_messages)
), g AS (
  SELECT topic, part, seq, lag(seq) OVER (PARTITION BY topic, part ORDER BY seq) AS prev FROM s
)
SELECT topic, part, prev + 1 AS first_missing, seq - 1 AS last_missing, seq - prev - 1 AS missing
FROM g WHERE seq - prev > 1
"""

LATE_MESSAGES_SQL = """
WITH s AS (
  SELECT 'posts' AS topic, part, seq, arrival_ts FROM (SELECT DISTINCT part, seq, arrival_ts FROM post_messages)
  UNION ALL
  SELECT 'readings' AS topic, part, seq, arrival_ts FROM (SELECT DISTINCT part, seq, arrival_ts FROM reading_messages)
), m AS (
  SELECT topic, part, seq, arrival_ts,
         max(epoch_ms(arrival_ts)) OVER (PARTITION BY topic, part ORDER BY seq
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM s
)
SELECT topic, part, seq, arrival_ts, latest_before - epoch_ms(arrival_ts) AS lateness_ms
FROM m WHERE epoch_ms(arrival_ts) < latest_before - 60000
"""
