"""Row filters and tags on decoded posts and readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwatch.functions import lexicon as L
from epiwatch.functions.columns import compute_once
from epiwatch.functions.locations import is_located, normalize_location


def located(posts: DataFrame) -> DataFrame:
    """Drop posts whose location is exactly ``Empty`` (case-sensitive, untrimmed)."""
    return posts.where(is_located(F.col("location")))


def symptom_mentions(posts: DataFrame, lexicon: DataFrame, topic: str = L.SYMPTOMS) -> DataFrame:
    """Keep posts whose lower-cased text contains any lower-cased term of ``topic``."""
    terms = L.terms_by_topic(lexicon, [topic])[topic]
    return with_lowered_text(posts).where(L.mentions_any(F.col("_ltext"), terms)).drop("_ltext")


def with_lowered_text(posts: DataFrame) -> DataFrame:
    """Add ``_ltext``, the lower-cased text, computed once however many terms test it."""
    return compute_once(posts, posts.columns, {"_ltext": L.lowered(F.col("text"))})


def symptom_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Located posts mentioning a symptom; the cheap location test runs first."""
    return symptom_mentions(located(posts), lexicon)


def tag_topics(
    posts: DataFrame, lexicon: DataFrame, topics: Sequence[str] = L.DEFAULT_TAG_TOPICS
) -> DataFrame:
    """One row per post and selected topic it mentions, with the topic in column ``topic``."""
    by_topic = L.terms_by_topic(lexicon, list(topics))
    tags = L.hits(F.col("_ltext"), by_topic)
    return with_lowered_text(posts).withColumn("topic", F.explode(tags)).drop("_ltext")


def with_norm_location(df: DataFrame, col: str = "location") -> DataFrame:
    return df.withColumn(col, normalize_location(F.col(col)))


def air_quality_defaults(readings: DataFrame) -> DataFrame:
    """Stored form of readings: missing ``aqi`` becomes -99, missing ``severity`` the empty string,
    and the location is normalised. No location filter applies to readings."""
    return readings.select(
        "part",
        "seq",
        "arrival_ts",
        normalize_location(F.col("location")).alias("location"),
        F.coalesce(F.col("aqi"), F.lit(-99).cast("bigint")).alias("aqi"),
        F.coalesce(F.col("severity"), F.lit("")).alias("severity"),
    )
