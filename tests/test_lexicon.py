"""Term matching: case rules, labels and large lexicons."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from epiwatch.functions import lexicon as L
from epiwatch.operators.filters import symptom_mentions


def test_a_large_lexicon_matches(spark):
    terms = spark.range(20_000).select(
        F.lit("symptoms").alias("topic"), F.lit("en").alias("lang"), F.concat(F.lit("Term"), F.col("id"), F.lit(".")).alias("term")
    )
    posts = spark.createDataFrame([("has TERM19999. in it",), ("term",), (None,), ("xterm7.x",)], "text string")
    assert {r.text for r in symptom_mentions(posts, terms).collect()} == {"has TERM19999. in it", "xterm7.x"}


def test_large_lexicons_find_what_small_ones_do(spark, monkeypatch):
    """Random terms of 1 to 9 letters in texts of up to several chunks, with every character that has more than one byte."""
    rng = random.Random(3)
    letters = "abcdé漢😀 "
    terms = ["".join(rng.choices(letters, k=rng.choice([3, 4, 5, 7, 9]))) for _ in range(60)]
    texts = ["".join(rng.choices(letters, k=rng.choice([0, 2, 9, 40, 256, 700]))) for _ in range(300)]
    texts += ["x" * n + terms[0] + "x" * 20 for n in range(245, 265)] + [None]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    monkeypatch.setattr(L, "FEW_TERMS", 0)
    got = [r[0] for r in table.select(L.mentions_any(F.col("text"), terms)).collect()]
    assert got == [t is not None and any(term in t for term in terms) for t in texts]


def test_capital_sigma_is_lowered_alike_everywhere(spark):
    terms = spark.createDataFrame([("symptoms", "el", "\u03a0\u039f\u039d\u039f\u03a3")], "topic string, lang string, term string")
    posts = spark.createDataFrame([("\u03c0\u03bf\u03bd\u03bf\u03c3\u03c4",), ("\u03a0\u039f\u039d\u039f\u03a3",)], "text string")
    assert symptom_mentions(posts, terms).count() == 2


def test_labels_and_terms(spark):
    text = spark.createDataFrame([("a dry cough",), ("",)], "t string")
    labels = L.hits(F.col("t"), {"x": ["cough", "dry cough"], "y": ["flu"], "z": []})
    found = L.term_hits(F.col("t"), ["dry cough", "cough", "flu", "cough"])
    assert [tuple(r) for r in text.select(labels, found).collect()] == [(["x"], ["cough", "dry cough"]), ([], [])]
    assert L.minimal_terms(["dry cough", "cough", "flu", "influenza"]) == ["flu", "cough"]
    assert L.minimal_terms(["", "a"]) == [""]
