"""How well the terms of a lexicon work on the posts: which only match inside longer words, and which are missing."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiwatch.functions.columns import compute_once
from epiwatch.operators.decode import one_per_message
from epiwatch.operators.filters import with_lowered_text

#: Letters, marks and digits, as members of a character class.
WORD = r"\p{L}\p{M}\p{N}"
#: The last code point, which no text uses. In a look-behind, it makes Java step back over surrogate pairs as one character.
PAIRED = "\U0010ffff"
#: Stands for a letter that belongs to a term; a private-use character, and so no part of a word.
COVERED = "\ue000"


def alone(term: str) -> str:
    """Regular expression for ``term`` with no letter, mark or digit next to it."""
    return f"(?<![{WORD}{PAIRED}]){re.escape(term)}(?![{WORD}])"


def inner_letters(term: str) -> str:
    """Regular expression for each single letter, mark or digit within any occurrence of ``term``, overlapping ones too."""
    return "|".join(
        f"(?<={re.escape(term[:i])}){re.escape(letter)}(?={re.escape(term[i + 1:])})"
        for i, letter in enumerate(term)
        if unicodedata.category(letter)[0] in "LMN"
    ) or "(?!)"


def found_terms(text: Column, terms: Sequence[str], pattern: Callable[[str], str]) -> Column:
    """The terms that ``text`` contains, each with its regular expression."""
    known = json.dumps([{"term": term, "pattern": pattern(term)} for term in sorted(set(terms))])
    array = F.from_json(F.lit(known), "array<struct<term string, pattern string>>")
    return F.filter(array, lambda known: text.contains(known["term"]))


def term_review(posts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Per term with a hit: ``posts``, those where it only stands inside longer words, and those that it alone finds."""
    text = F.col("_ltext")
    found = compute_once(with_lowered_text(posts), ["part", "seq", "_ltext"], {"_found": found_terms(text, terms, alone)})
    hits = F.transform(
        "_found",
        lambda hit: F.struct(
            hit["term"].alias("term"),
            (~F.rlike(text, hit["pattern"])).alias("embedded"),
            (F.size("_found") == 1).alias("sole"),
        ),
    )
    return (
        one_per_message(found.select("part", "seq", F.inline(hits)))
        .groupBy("term")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if("embedded").alias("embedded_posts"),
            F.count_if("sole").alias("sole_posts"),
        )
    )


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[{WORD}{COVERED}]+"), F.lit(0))


def term_candidates(posts: DataFrame, terms: Sequence[str], min_posts: int = 20) -> DataFrame:
    """Words that posts with a term use more often than posts do in general.

    A word counts once per post, and only where it shares no letter with a term. Hiding the letters of a term leaves the
    words of a text in their places, so the words hidden for each term can be compared by position."""
    text = F.replace("_ltext", F.lit(COVERED), F.lit(" "))
    hidden = F.transform(
        found_terms(F.col("_ltext"), terms, inner_letters),
        lambda hit: words(F.regexp_replace(text, hit["pattern"], F.lit(COVERED))),
    )
    split = compute_once(with_lowered_text(posts), ["part", "seq"], {"_words": words(text), "_hidden": hidden})
    free = F.filter(
        "_words", lambda word, i: F.forall("_hidden", lambda others: ~F.get(others, i).contains(COVERED))
    )
    # The empty word, which every post has, counts all posts in the same pass.
    used = split.select(
        "part", "seq", (F.size("_hidden") > 0).alias("_symptom"), F.array_append(F.array_distinct(free), "").alias("_words")
    )
    counts = (
        one_per_message(used)
        .select(F.explode("_words").alias("word"), "_symptom")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("posts"), F.count_if("_symptom").alias("symptom"))
        .withColumn("_k", F.lit(1))
    )
    everything = F.when(F.col("word") == "", F.struct("posts", "symptom"))
    totals = counts.groupBy("_k").agg(F.max(everything).alias("_all"))
    exact = "decimal(38,0)"
    more_often = F.col("symptom").cast(exact) * F.col("_all.posts") > F.col("posts").cast(exact) * F.col("_all.symptom")
    return (
        counts.join(F.broadcast(totals), "_k")
        .where((F.col("word") != "") & (F.col("posts") >= min_posts) & more_often)
        .select(
            "word",
            "posts",
            "symptom",
            ((F.col("symptom") / F.col("posts")) / (F.col("_all.symptom") / F.col("_all.posts"))).alias("lift"),
        )
    )
