"""A hand-sized stream crossing a UTC midnight, checked operator by operator."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import (
    envelope,
    history_table,
    lexicon_table,
    patterns_table,
    post,
    rows_of,
    seed_air_table,
    seed_totals_table,
    write_folder,
)
from pyspark.sql import functions as F

from epiwatch.plans import mentions, serving, totals

BASE = 1704153590  # 2024-01-01 23:59:50 UTC; midnight falls at +10 s
DAY0, DAY1 = 19723, 19724

POSTS = [
    (post("I have the FLU", 900, "Paris"), 0.1),
    (post("nice photos", 100, "Paris", 3), 0.9),
    (post("sunny day", 300, "Paris"), 1.0),
    (post("fever", 400, "Empty"), 2.0),
    (post("la toux", 500, "PARIS"), 3.0),
    (post("febre", 600, "L'Aquila"), 4.999),
    (post("Husten", 700, "L'Aquila"), 5.0),
    (post("flu", None, "Paris"), 6.0),
    (post("咳嗽", 800, "Paris"), 11.0),
]

READINGS = [
    ('{"location":"Paris","createdAt":200,"aqi":40,"severity":"low"}', 1.0),
    ('{"location":"PARIS","createdAt":100}', 2.0),
    ('{"location":"Paris","aqi":"high"}', 3.0),
    ('{"location":"Empty","aqi":7}', 4.0),
    ('{"aqi":9}', 5.0),
]


def _ms(offset: float) -> int:
    return int(round((BASE + offset) * 1000))


@pytest.fixture(scope="module")
def folder():
    return write_folder(
        {
            "post_messages": envelope([(v, _ms(t), 0, i) for i, (v, t) in enumerate(POSTS)]),
            "reading_messages": envelope([(v, _ms(t), 0, i) for i, (v, t) in enumerate(READINGS)]),
            "term_lists": lexicon_table(),
            "seed_totals": seed_totals_table([("paris", 10, 1), ("paris, france", 4, 2)]),
            "seed_air_quality": seed_air_table([("lyon", 12, "low", 3)]),
            "day_history": history_table([(DAY0 - 1, 10, "paris"), (DAY0 - 1, 4, "paris, france")]),
            "search_patterns": patterns_table(
                [(1, "PARIS"), (2, "paris%"), (3, "%france"), (4, "%ari%"), (5, "par_s"), (6, "Lyon"), (7, "%"), (8, "")]
            ),
        }
    )


def ts(offset: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(BASE + offset, tz=dt.timezone.utc)


def rel(col) -> F.Column:
    return (F.unix_millis(col) / 1000 - BASE).cast("int")


def test_mentions_by_location_5s(spark, folder):
    df = mentions.mentions_by_location_5s(spark, folder).select(rel(F.col("window_start")).alias("s"), "location", "mentions")
    assert rows_of(df, "s", "location", "mentions") == sorted(
        [(0, "Paris", 4), (0, "PARIS", 1), (0, "L'Aquila", 1), (5, "L'Aquila", 1), (10, "Paris", 1)]
    )


def test_post_rate(spark, folder):
    df = totals.post_rate(spark, folder).select((F.col("epoch_second") - BASE).alias("s"), "posts")
    assert rows_of(df, "s", "posts") == [(0, 2), (1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (11, 1)]


def test_posts_by_location_30s(spark, folder):
    df = totals.posts_by_location_30s(spark, folder).select(
        rel(F.col("window_start")).alias("s"), "location", "counter", "created_at"
    )
    assert rows_of(df, "s", "location", "counter", "created_at") == sorted(
        [(-20, "Paris", 5, 900), (-20, "PARIS", 1, 500), (-20, "L'Aquila", 2, 600), (10, "Paris", 1, 800)]
    )


def test_location_counts(spark, folder):
    assert rows_of(totals.location_counts(spark, folder), "location", "created_at", "counter") == sorted(
        [("Paris", 800, 1), ("PARIS", 500, 1), ("L'Aquila", 700, 1)]
    )


def test_running_mentions_and_totals(spark, folder):
    run = totals.running_mentions(spark, folder).select(rel(F.col("window_start")).alias("s"), "location", "total")
    assert rows_of(run, "s", "location", "total") == sorted(
        [(0, "paris", 15), (10, "paris", 16), (0, "laquila", 1), (5, "laquila", 2)]
    )
    tot = totals.symptom_totals(spark, folder)
    assert rows_of(tot, "location", "mentions") == sorted([("paris", 16), ("laquila", 2), ("paris, france", 4)])
    assert {r["location"]: r["updated_ms"] for r in tot.collect()}["paris"] == _ms(15)


def test_history_and_ranking(spark, folder):
    hist = totals.mention_history(spark, folder)
    assert rows_of(hist, "epoch_day", "mentions", "location") == sorted(
        [
            (DAY0 - 1, 10, "paris"),
            (DAY0 - 1, 4, "paris, france"),
            (DAY0, 15, "paris"),
            (DAY0, 1, "laquila"),
            (DAY1, 16, "paris"),
            (DAY1, 2, "laquila"),
        ]
    )
    top = serving.top_locations_by_day_live(spark, folder, k=1)
    assert rows_of(top, "epoch_day", "rank", "location", "mentions") == [
        (DAY0 - 1, 1, "paris", 10),
        (DAY0, 1, "paris", 15),
        (DAY1, 1, "paris", 16),
    ]


def test_pattern_sums_over_seed(spark, folder):
    from epiwatch.operators import search
    from epiwatch.plans import common

    sums = search.pattern_sums(common.seed_totals(spark, folder), common.search_patterns(spark, folder))
    assert rows_of(sums, "pattern_id", "mentions") == [(1, 10), (2, 14), (3, 4), (4, 14), (5, 0), (6, 0), (7, 14), (8, 0)]


def test_lookup_prior(spark, folder):
    df = totals.lookup_prior_mentions(spark, folder)
    assert sorted({(r["location"], r["prior"]) for r in df.collect()}) == [("L'Aquila", 0), ("PARIS", 10), ("Paris", 10)]


def test_topic_tags(spark, folder):
    tags = mentions.topic_mentions(spark, folder)
    assert sorted((r["seq"], r["topic"]) for r in tags.collect()) == [(0, "diseases")]
