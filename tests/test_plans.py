"""Plan shape and whole-table results against a plain-Python model."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from conftest import data_folder

import brute
from epiwatch.plans import mentions, serving, totals

FOLDER = data_folder("odd")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [mentions.mentions_by_location_5s, mentions.term_hit_counts, totals.running_mentions, totals.symptom_totals],
    ids=lambda q: q.__name__,
)
def test_no_python_in_plans(spark, query):
    plan = _plan(query(spark, FOLDER))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_limits_before_shuffle(spark):
    df = serving.top_locations_by_day(spark, FOLDER)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def _model_kept(folder):
    terms = [r["term"] for r in pq.read_table(f"{folder}/term_lists.parquet").to_pylist() if r["topic"] == "symptoms"]
    seen = {}
    for r in pq.read_table(f"{folder}/post_messages.parquet").to_pylist():
        fields, _ = brute.decode_post(r["value"])
        if fields and fields["location"] != "Empty" and brute.mentions(fields["text"], terms):
            seen[(r["part"], r["seq"])] = (r["arrival_ts"], fields)
    return seen


def test_symptom_totals_match_model(spark):
    kept = _model_kept(FOLDER)
    seed = {r["location"]: r for r in pq.read_table(f"{FOLDER}/seed_totals.parquet").to_pylist()}
    sums, last = {}, {}
    for ts, f in kept.values():
        key = brute.norm(f["location"])
        sums[key] = sums.get(key, 0) + f["counter"]
        ms = int(ts.timestamp() * 1000)
        last[key] = max(last.get(key, ms), ms)
    want = {}
    for loc in set(seed) | set(sums):
        s = seed.get(loc)
        mentions = ((s["mentions"] or 0) if s else 0) + sums.get(loc, 0)
        updated = (last[loc] - last[loc] % 5000 + 5000) if loc in last else s["updated_ms"]
        want[loc] = (mentions, updated)
    got = {r["location"]: (r["mentions"], r["updated_ms"]) for r in totals.symptom_totals(spark, FOLDER).collect()}
    assert got == want


def test_term_hits_match_model(spark):
    kept = _model_kept(FOLDER)
    terms = {r["term"].lower() for r in pq.read_table(f"{FOLDER}/term_lists.parquet").to_pylist() if r["topic"] == "symptoms"}
    want = {t: sum(1 for _, f in kept.values() if t in f["text"].lower()) for t in terms}
    got = {r["term"]: r["posts"] for r in mentions.term_hit_counts(spark, FOLDER).collect()}
    assert got == want
