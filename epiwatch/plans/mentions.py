"""Symptom-mention queries: kept posts, windowed weights, per-language and per-term counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.functions import lexicon as L
from epiwatch.functions.locations import is_located, normalize_location
from epiwatch.functions.timebuckets import bucket_start, epoch_day
from epiwatch.operators import filters, windows
from epiwatch.operators.decode import POST_COLUMNS, one_per_message
from epiwatch.operators.similar_places import similar_places
from epiwatch.plans import common
from epiwatch.session import new_run_folder


def symptom_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, located posts whose text mentions a symptom term, one row per message."""
    return common.kept_posts(spark, folder, POST_COLUMNS, normalized=False)


def mentions_by_location_5s(spark: SparkSession, folder: str) -> DataFrame:
    """Symptom-mention weight per raw location in 5-second tumbling arrival windows."""
    kept = common.kept_posts(spark, folder, normalized=False)
    return windows.weight_by_window(kept, 5).select("window_start", "window_end", "location", "mentions")


def hourly_mentions_by_location(spark: SparkSession, folder: str) -> DataFrame:
    kept = common.kept_posts(spark, folder)
    return windows.weight_by_window(kept, 3600, with_count=True).select(
        "window_start", "location", "posts", "mentions"
    )


def daily_mentions_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """That day's symptom posts and weight per normalised location (not the all-time total)."""
    kept = common.kept_posts(spark, folder)
    return kept.groupBy(epoch_day(F.col("arrival_ts")).alias("epoch_day"), "location").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("counter").alias("mentions")
    )


def sliding_mentions_1m(spark: SparkSession, folder: str) -> DataFrame:
    kept = common.kept_posts(spark, folder)
    return windows.sliding_weight(kept, 60, 5)


def mentions_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Symptom posts and weight per lexicon language whose terms they hit; a post may count
    under several languages. Languages without a hit report zeros."""
    lex = common.lexicon(spark, folder)
    langs_hit = L.hits(F.col("_ltext"), L.terms_by_lang(lex, L.SYMPTOMS))
    posts = filters.with_lowered_text(filters.located(common.valid_posts(spark, folder)))
    tagged = one_per_message(posts.select("part", "seq", "counter", F.explode(langs_hit).alias("lang")))
    counts = tagged.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"), F.sum("counter").alias("mentions"))
    langs = lex.where(F.col("topic") == L.SYMPTOMS).select("lang").distinct()
    return langs.join(counts, "lang", "left").select(
        "lang",
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
    )


def term_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Symptom posts containing each distinct lower-cased symptom term; zero for terms without a hit."""
    lex = common.lexicon(spark, folder)
    terms = L.terms_by_topic(lex, [L.SYMPTOMS])[L.SYMPTOMS]
    posts = filters.with_lowered_text(filters.located(common.valid_posts(spark, folder)))
    found = one_per_message(posts.select("part", "seq", F.explode(L.term_hits(F.col("_ltext"), terms)).alias("term")))
    counts = found.groupBy("term").agg(F.count(F.lit(1)).alias("posts"))
    all_terms = L.lowered_terms(lex, [L.SYMPTOMS]).select("term").distinct()
    return all_terms.join(counts, "term", "left").select(
        "term", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts")
    )


def topic_mentions(
    spark: SparkSession, folder: str, topics: Sequence[str] = L.DEFAULT_TAG_TOPICS
) -> DataFrame:
    """Located valid posts tagged with each selected topic they mention, one row per post and topic."""
    posts = filters.located(common.valid_posts(spark, folder))
    tagged = filters.tag_topics(posts, common.lexicon(spark, folder), topics)
    return one_per_message(tagged.select("part", "seq", "arrival_ts", "location", "counter", "topic"))


def topic_mentions_by_day(spark: SparkSession, folder: str) -> DataFrame:
    tagged = topic_mentions(spark, folder)
    return tagged.groupBy(
        epoch_day(F.col("arrival_ts")).alias("epoch_day"),
        "topic",
        normalize_location(F.col("location")).alias("location"),
    ).agg(F.count(F.lit(1)).alias("posts"), F.sum("counter").alias("mentions"))


def topic_mentions_by_location_5s(spark: SparkSession, folder: str) -> DataFrame:
    tagged = topic_mentions(spark, folder).withColumn("location", normalize_location(F.col("location")))
    return windows.weight_by_window(tagged, 5, keys=("topic", "location"), with_count=True).select(
        "window_start", "topic", "location", "posts", "mentions"
    )


def topic_share_by_hour(spark: SparkSession, folder: str, topics: Sequence[str] | None = None) -> DataFrame:
    """Share of located posts that mention each topic, per hour and normalised location.

    Without ``topics``, all topics of the lexicon count. Topics that nobody mentions have a row with a share of 0."""
    lex = common.lexicon(spark, folder)
    chosen = topics or sorted(row["topic"] for row in lex.select("topic").distinct().collect())
    posts = filters.with_lowered_text(filters.located(common.valid_posts(spark, folder))).select(
        "part",
        "seq",
        bucket_start(F.col("arrival_ts"), 3600).alias("hour_start"),
        normalize_location(F.col("location")).alias("location"),
        L.hits(F.col("_ltext"), L.terms_by_topic(lex, chosen)).alias("_topics"),
    )
    counts = [F.count_if(F.array_contains("_topics", topic)).alias(f"_{i}") for i, topic in enumerate(chosen)]
    per_hour = one_per_message(posts).groupBy("hour_start", "location").agg(F.count(F.lit(1)).alias("posts"), *counts)
    rows = [F.struct(F.lit(topic).alias("topic"), F.col(f"_{i}").alias("topic_posts")) for i, topic in enumerate(chosen)]
    return per_hour.select("hour_start", "location", "posts", F.inline(F.array(*rows))).select(
        "hour_start", "location", "topic", "posts", "topic_posts", (F.col("topic_posts") / F.col("posts")).alias("share")
    )


def symptom_share_by_location_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of located valid posts that mention a symptom, per normalised location and day."""
    lex = common.lexicon(spark, folder)
    terms = L.terms_by_topic(lex, [L.SYMPTOMS])[L.SYMPTOMS]
    posts = filters.with_lowered_text(filters.located(common.valid_posts(spark, folder))).select(
        "part",
        "seq",
        "arrival_ts",
        "location",
        L.mentions_any(F.col("_ltext"), terms).alias("_symptom"),
    )
    msgs = one_per_message(posts)
    out = msgs.groupBy(
        epoch_day(F.col("arrival_ts")).alias("epoch_day"),
        normalize_location(F.col("location")).alias("location"),
    ).agg(F.count(F.lit(1)).alias("posts"), F.count_if("_symptom").alias("symptom"))
    return out.withColumn("share", F.col("symptom") / F.col("posts"))


def post_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival minute: valid posts, located posts, symptom posts and symptom share of located."""
    lex = common.lexicon(spark, folder)
    terms = L.terms_by_topic(lex, [L.SYMPTOMS])[L.SYMPTOMS]
    loc = is_located(F.col("location"))
    posts = filters.with_lowered_text(common.valid_posts(spark, folder)).select(
        "part",
        "seq",
        "arrival_ts",
        loc.alias("_located"),
        (loc & L.mentions_any(F.col("_ltext"), terms)).alias("_symptom"),
    )
    out = one_per_message(posts).groupBy(bucket_start(F.col("arrival_ts"), 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if("_located").alias("located"),
        F.count_if("_symptom").alias("symptom"),
    )
    return out.withColumn(
        "share", F.when(F.col("located") > 0, F.col("symptom") / F.col("located"))
    )


def new_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised locations with symptom posts that the prior totals table does not know."""
    kept = common.kept_posts(spark, folder)
    per_loc = kept.groupBy("location").agg(
        F.min("arrival_ts").alias("first_arrival"),
        F.count(F.lit(1)).alias("posts"),
        F.sum("counter").alias("mentions"),
    )
    return per_loc.join(common.seed_totals(spark, folder).select("location"), "location", "left_anti")


def match_unknown_places(spark: SparkSession, folder: str) -> DataFrame:
    """New locations, each with the known place that it may be a misspelling of; null for really new ones.

    The new locations are stored first, as they are read twice."""
    new_folder = new_run_folder(spark, "new-locations")
    new_locations(spark, folder).select("location", "posts", "mentions").write.parquet(new_folder)
    unknown = spark.read.parquet(new_folder)
    return unknown.join(similar_places(unknown, common.seed_totals(spark, folder)), "location", "left")


def stale_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Prior totals rows whose location receives no symptom post."""
    kept = common.kept_posts(spark, folder, ("part", "seq", "location")).select("location").distinct()
    seed = common.seed_totals(spark, folder).select("location", "mentions", "updated_ms")
    return seed.join(kept, "location", "left_anti")
