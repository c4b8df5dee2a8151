"""Queries for people who maintain the lexicon and the location key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.functions import lexicon as L
from epiwatch.operators import filters, lexicon_review, location_keys
from epiwatch.operators.decode import one_per_message
from epiwatch.plans import air_quality, common, totals
from epiwatch.session import new_run_folder


def lexicon_term_review(spark: SparkSession, folder: str) -> DataFrame:
    """Per symptom term: its posts, those where it only stands inside longer words, and those no other term finds."""
    lexicon = common.lexicon(spark, folder)
    terms = L.terms_by_topic(lexicon, [L.SYMPTOMS])[L.SYMPTOMS]
    review = lexicon_review.term_review(filters.located(common.valid_posts(spark, folder)), terms)
    known = L.lowered_terms(lexicon, [L.SYMPTOMS]).select("term").distinct()
    return known.join(review, "term", "left").na.fill(0)


def lexicon_term_candidates(spark: SparkSession, folder: str, min_posts: int = 20) -> DataFrame:
    """Words used together with symptom terms more often than elsewhere, which may be missing from the lexicon."""
    terms = L.terms_by_topic(common.lexicon(spark, folder), [L.SYMPTOMS])[L.SYMPTOMS]
    return lexicon_review.term_candidates(filters.located(common.valid_posts(spark, folder)), terms, min_posts)


def location_merge_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of one place that today's location key keeps apart."""
    posts, readings = (
        one_per_message(messages.select("part", "seq", F.col("location")))
        for messages in (common.valid_posts(spark, folder), common.valid_readings(spark, folder))
    )
    return location_keys.merge_candidates(posts, readings)


def merge_location_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Both state tables rewritten under merged location keys, side by side with the number of keys each one replaces."""
    state = {
        "mention-totals": (totals.symptom_totals(spark, folder), location_keys.merge_totals),
        "air-quality": (air_quality.air_quality_table(spark, folder), location_keys.merge_air_quality),
    }
    old, new = [], []
    for name, (rows, merge) in state.items():
        tables = [new_run_folder(spark, f"{name}-{version}") for version in ("before", "merged")]
        rows.write.parquet(tables[0])
        merge(spark.read.parquet(tables[0])).write.parquet(tables[1])
        old.append(spark.read.parquet(tables[0]).select("location"))
        new.append(spark.read.parquet(tables[1]))
    key = location_keys.merged_key(F.col("location")).alias("location")
    replaced = old[0].union(old[1]).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("old_keys"))
    mentions, air = (table.withColumnRenamed("updated_ms", ms) for table, ms in zip(new, ("mentions_ms", "aqi_ms")))
    return (
        replaced.join(mentions, "location", "left")
        .join(air, "location", "left")
        .select("location", "old_keys", "mentions", "mentions_ms", "aqi", "severity", "aqi_ms")
    )
