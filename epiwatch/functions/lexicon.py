"""Keyword lexicons as Spark expressions.

A lexicon is a table ``(topic, lang, term)``. Matching is a case-insensitive
substring test: both the post text and the term are lower-cased (Unicode,
character by character) and a term anywhere in the text is a hit, so ``flu``
hits "influx". Substring matching is what Chinese and Japanese text needs,
since those scripts do not separate words.

A lexicon is configuration: its distinct lower-cased terms are read once and
become one literal array, or sets if there are many, that every task tests JVM-side.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Topic names used by the jobs: the symptom list drives the mention counts;
# the two others are selectable topics for tagging.
SYMPTOMS = "symptoms"
DISEASES = "diseases"
DEPRESSION = "depression"
DEFAULT_TAG_TOPICS = (DISEASES, DEPRESSION)

#: Up to so many terms, a text is searched for each of them. Of a larger lexicon, terms are looked up by their first letters.
FEW_TERMS, BEGINNING = 150, 4
#: Characters of a text that are read together.
CHUNK = 256


def lowered(text: Column) -> Column:
    """Lower case character by character: a final capital sigma becomes the same letter as any other."""
    return F.lower(F.replace(text, F.lit("\u03a3"), F.lit("\u03c3")))


def lowered_terms(lexicon: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Distinct ``(topic, lang, term)`` rows of the chosen topics, terms lower-cased."""
    return (
        lexicon.where(F.col("topic").isin(list(topics)))
        .select("topic", "lang", lowered(F.col("term")).alias("term"))
        .distinct()
    )


def terms_by_topic(lexicon: DataFrame, topics: Sequence[str]) -> dict[str, list[str]]:
    """Lower-cased distinct terms per topic, in sorted order."""
    rows = lowered_terms(lexicon, topics).select("topic", "term").distinct().collect()
    out: dict[str, list[str]] = {t: [] for t in topics}
    for r in rows:
        out[r["topic"]].append(r["term"])
    return {t: sorted(set(v)) for t, v in out.items()}


def terms_by_lang(lexicon: DataFrame, topic: str) -> dict[str, list[str]]:
    rows = lowered_terms(lexicon, [topic]).select("lang", "term").collect()
    out: dict[str, set[str]] = {}
    for r in rows:
        out.setdefault(r["lang"], set()).add(r["term"])
    return {k: sorted(v) for k, v in out.items()}


def minimal_terms(terms: Iterable[str]) -> list[str]:
    """Drop every term that contains another term: a hit on it implies a hit on the shorter one."""
    kept: dict[str, None] = {}
    for t in sorted(set(terms), key=lambda t: (len(t), t)):
        parts = (t[i:j] for i in range(len(t)) for j in range(i + 1, len(t) + 1))
        if "" not in kept and not any(part in kept for part in parts):
            kept[t] = None
    return list(kept)


def _literal(terms: Sequence[str]) -> Column:
    """One constant array, however many terms there are."""
    return F.from_json(F.lit(json.dumps(list(terms))), "array<string>")


def mentions_any(lowered_text: Column, terms: Sequence[str]) -> Column:
    """True when the lower-cased text contains at least one of the (lower-cased) terms."""
    fewest = minimal_terms(terms)
    if len(fewest) > FEW_TERMS:
        return F.coalesce(_looked_up(lowered_text, fewest), F.lit(False))
    return F.coalesce(F.exists(_literal(fewest), lowered_text.contains), F.lit(False))


def _looked_up(text: Column, terms: Sequence[str]) -> Column:
    """Whether a term starts at any place of the text.

    The letters at a place are looked up among the beginnings of all terms, and only where they are one, among the whole
    terms of each length. Both are hash lookups, so the number of terms hardly matters. Long texts are read in chunks
    that overlap, since finding a place in a text takes time in proportion to what comes before it."""
    by_length: dict[int, list[str]] = {}
    for term in terms:
        by_length.setdefault(len(term), []).append(term)

    def starts_at(chunk: Column, at: Column) -> Column:
        whole = {n: F.substring(chunk, at, F.lit(n)).isin(of_length) for n, of_length in by_length.items()}
        longer = [test for n, test in whole.items() if n > BEGINNING]
        tests = [test for n, test in whole.items() if n <= BEGINNING]
        if longer:
            beginnings = sorted({term[:BEGINNING] for term in terms if len(term) > BEGINNING})
            tests.append(F.substring(chunk, at, F.lit(BEGINNING)).isin(beginnings) & reduce(Column.__or__, longer))
        return reduce(Column.__or__, tests)

    def up_to(last: Column, step: int) -> Column:
        return F.sequence(F.lit(1), F.greatest(last, F.lit(1)), F.lit(step))

    width = F.lit(CHUNK + max(by_length) - 1)
    chunks = F.transform(up_to(F.length(text), CHUNK), lambda start: F.substring(text, start, width))
    return F.exists(chunks, lambda chunk: F.exists(up_to(F.least(F.length(chunk), F.lit(CHUNK)), 1), lambda at: starts_at(chunk, at)))


def hits(lowered_text: Column, labels: dict[str, Sequence[str]]) -> Column:
    """Array of the labels whose term list has a hit in the text (no duplicates)."""
    parts = [F.when(mentions_any(lowered_text, ts), F.lit(label)) for label, ts in sorted(labels.items())]
    if not parts:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*parts))


def term_hits(lowered_text: Column, terms: Sequence[str]) -> Column:
    """Array of every term that occurs in the text, each once."""
    return F.coalesce(F.filter(_literal(sorted(set(terms))), lowered_text.contains), F.array().cast("array<string>"))
