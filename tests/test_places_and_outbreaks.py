"""Similar places and unusual stretches, compared with plain-Python searches over all pairs and all stretches."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from conftest import data_folder

from epiwatch.operators.outbreak_scan import unusual_stretches
from epiwatch.operators.similar_places import similar_places
from epiwatch.plans import analytics, common, mentions


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def nearest(name: str, places: dict[str, int | None]) -> tuple[str, int] | None:
    if len(name) < 5:
        return None
    found = [(d, -(n or 0), p) for p, n in places.items() if (d := edits(name, p)) * 5 <= len(name)]
    return (min(found)[2], min(found)[0]) if found else None


def test_similar_places(spark):
    """Names are invented; each has up to four random edits."""
    rng = random.Random(4)
    letters = "abcé шあ'"
    places = {"".join(rng.choices(letters, k=rng.randint(0, 24))): rng.choice([None, 0, 3, 9]) for _ in range(150)}
    names = {"", "abc", "b" * 5}
    for place in places:
        name = list(place)
        for _ in range(rng.randint(1, 4)):
            at = rng.randint(0, len(name))
            name[at : at + rng.randint(0, 1)] = rng.choice(["", *letters])
        names.add("".join(name))
    got = similar_places(
        spark.createDataFrame([(n,) for n in names], "location string"),
        spark.createDataFrame(list(places.items()), "location string, mentions long"),
    ).collect()
    expected = {n: near for n in names if (near := nearest(n, places))}
    assert len(expected) > 50 and {r.location: (r.place, r.distance) for r in got} == expected


def test_unknown_places(spark):
    folder = data_folder("odd")
    known = {r.location: r.mentions for r in common.seed_totals(spark, folder).collect()}
    got = mentions.match_unknown_places(spark, folder).collect()
    new = mentions.new_locations(spark, folder).collect()
    assert sorted((r.location, r.posts, r.mentions) for r in got) == sorted((r.location, r.posts, r.mentions) for r in new)
    assert all(((r.place, r.distance) if r.place is not None else None) == nearest(r.location, known) for r in got)


def best_stretches(counts: dict[tuple[str, int], int], longest: int, least: int) -> dict[str, tuple]:
    total, minutes = sum(counts.values()), Counter()
    for (_, minute), n in counts.items():
        minutes[minute] += n
    best = {}
    for location in {place for place, _ in counts}:
        whole = sum(n for (place, _), n in counts.items() if place == location)
        for start in range(min(minutes), max(minutes) + 1):
            posts = everyone = 0
            for end in range(start + 1, start + longest + 1):
                posts += counts.get((location, end - 1), 0)
                everyone += minutes[end - 1]
                if posts >= least and posts * total > whole * everyone:
                    expected, rest = whole * everyone / total, whole - posts
                    score = posts * math.log(posts / expected) + (rest * math.log(rest / (whole - expected)) if rest else 0)
                    found = (round(score, 9), start - end, -start, posts, round(expected, 9))
                    best[location] = max(found, best.get(location, found))
    return {k: (-v[2], -v[2] - v[1], v[3], v[4], v[0]) for k, v in best.items()}


def as_found(rows) -> dict[str, tuple]:
    return {
        r.location: (int(r.start_ts.timestamp()) // 60, int(r.end_ts.timestamp()) // 60, r.posts, round(r.expected, 9), round(r.score, 9))
        for r in rows
    }


def test_unusual_stretches(spark):
    """Invented counts around midnight. In the second table every location always has its usual share."""
    rng = random.Random(8)
    counts = {(p, m): rng.randint(1, 6) for p in "abcd" for m in range(1400, 1500) if rng.random() < 0.3}
    counts |= {("a", m): 15 for m in range(1437, 1443)}
    schema = "location string, minute long, posts long"
    table = spark.createDataFrame([(*key, n) for key, n in counts.items()], schema)
    assert as_found(unusual_stretches(table, 20, 5).collect()) == best_stretches(counts, 20, 5)
    even = spark.createDataFrame([(p, m, n * (m % 3 + 1)) for p, n in (("a", 10), ("b", 30)) for m in range(30)], schema)
    assert unusual_stretches(even).count() == 0 == unusual_stretches(even.where("false")).count()


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_outbreak_scan(spark, name):
    folder = data_folder(name)
    kept = common.kept_posts(spark, folder).collect()
    counts = Counter((p.location, int(p.arrival_ts.timestamp()) // 60) for p in kept)
    assert as_found(analytics.outbreak_scan_by_location(spark, folder).collect()) == best_stretches(counts, 60, 10)
