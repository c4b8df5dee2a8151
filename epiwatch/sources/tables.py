"""Batch readers for the landed tables of one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from epiwatch.schemas import ENVELOPE

POSTS = "post_messages"
READINGS = "reading_messages"
SEED_TOTALS = "seed_totals"
SEED_AIR_QUALITY = "seed_air_quality"
DAY_HISTORY = "day_history"
LEXICON = "term_lists"
PATTERNS = "search_patterns"

#: Session setting: partitions over which a topic's messages are dealt before they are decoded.
TOPIC_PARTITIONS = "epiwatch.topicPartitions"

TOPIC_TABLES = {"posts": POSTS, "readings": READINGS}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed topic with the fixed envelope schema (no inference)."""
    return spread(spark.read.schema(ENVELOPE).parquet(table_path(folder, name)))


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over as many partitions as the session's ``epiwatch.topicPartitions`` says, or as it is if unset.

    Decoding is the most expensive step of every job and runs where the messages are read. Set this where topics land
    in few, large row groups, which few tasks would decode."""
    partitions = df.sparkSession.conf.get(TOPIC_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, folder, POSTS)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, folder, READINGS)
