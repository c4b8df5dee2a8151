"""Grouping of spelling variants: words of a corpus that differ by one character, each with its usual form.

The words are thought of as paths in two tries, one read forwards and one backwards. A word is a pair of a prefix node and
a suffix node at every place between two characters, and also with one character skipped. Two words differ by one replaced
character if they share a pair with a skip, and by one inserted character if a skip of the longer one is a plain pair of
the shorter. So neighbours meet under equal pairs of integers, and no two words are ever compared."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiwatch.llm.common import map_batches, stored, texts_of

LETTER_RUNS = re.compile("[A-Za-zÀ-ÿ]+")


def corpus_words(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word, n``: runs of Latin letters in all texts, with A-Z lower-cased, and how often they occur.

    Words of fewer than ``shortest`` characters or ``least`` occurrences are left out. Null texts have no words; repeated
    rows count again."""

    def count(texts):
        words: Counter[str] = Counter()
        for text in texts:
            words.update(LETTER_RUNS.findall((text or "").encode().lower().decode()))
        long_enough = [w for w in words if len(w) >= shortest]
        return long_enough, [words[w] for w in long_enough]

    counted = map_batches(texts_of(docs).select("text"), count, {"word": "string", "n": "long"})
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def node_pairs(ranked: DataFrame) -> DataFrame:
    """``before, after, skips, leads, rank``: the pairs of trie nodes of each word, plain and with one character skipped.

    A node's number is the 64-bit hash of its path; different pairs get equal numbers with a chance below one in a billion,
    even among billions of words. Skipping any of several equal characters in a row gives the same shorter word, so only
    the first of them ``leads`` to it."""
    word, at = F.col("word"), F.col("at")
    places = ranked.select("rank", "word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    before, rest = F.xxhash64(F.substring(word, F.lit(1), at)), F.length("word") - at
    own, last = F.substring(word, at + 1, F.lit(1)), F.when(at > 0, F.substring(word, at, F.lit(1)))
    plain = F.struct(F.xxhash64(F.substring(word, at + 1, rest)).alias("after"), F.lit(0).alias("skips"), F.lit(0).alias("leads"))
    leads = (last.isNull() | (last != own)).cast("int")
    skipped = F.struct(F.xxhash64(F.substring(word, at + 2, rest)).alias("after"), F.lit(1).alias("skips"), leads.alias("leads"))
    both = F.when(rest > 0, F.array(plain, skipped)).otherwise(F.array(plain))
    return places.select("rank", before.alias("before"), F.explode(both).alias("pair")).select("rank", "before", "pair.*")


def neighbours(ranked: DataFrame) -> DataFrame:
    """``rank, n_near, best``: how many words differ from each by one character, and the smallest rank among them.

    A pair is shared by at most as many words as there are letters, so no group is large. ``best`` leaves out words that
    come after the word itself where they share a skip with it; these can't be its form."""
    pair = Window.partitionBy("before", "after")
    skips, leads, rank = F.col("skips") == 1, F.col("leads") == 1, F.col("rank")
    met = node_pairs(ranked).select(
        "rank",
        "skips",
        "leads",
        F.sum("skips").over(pair).alias("n_skips"),
        F.sum("leads").over(pair).alias("n_leads"),
        F.sum(1 - F.col("skips")).over(pair).alias("n_plain"),
        F.min(F.when(skips, rank)).over(pair).alias("first_skip"),
        F.min(F.when(leads, rank)).over(pair).alias("first_lead"),
        F.min(F.when(~skips, rank)).over(pair).alias("first_plain"),
    )
    near = F.when(skips, F.col("n_skips") - 1 + F.col("leads") * F.col("n_plain")).otherwise(F.col("n_leads"))
    replaced = F.when(F.col("first_skip") < rank, F.col("first_skip"))
    best = F.when(skips, F.least(replaced, F.when(leads, F.col("first_plain")))).otherwise(F.col("first_lead"))
    found = met.select("rank", near.alias("near"), best.alias("best")).where("near > 0")
    return found.groupBy("rank").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """``rank, root``: where the forms of each word lead in the end. ``forms`` has ``rank, form``.

    Every pointer jumps to its target's target until none moves. A form is at least twice as frequent as its word, so
    there are no circles and few passes."""
    links = forms.select("rank", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        links = stored(links, "forms")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        onward = links.select(F.col("rank").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select(
            "rank", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for distinct ``word, n``.

    Words are near if they differ by exactly one inserted, deleted or replaced character; ``n_near`` counts them. A word's
    ``form`` is its most frequent near word, of several the smallest, if it is at least ``times`` as frequent, else null.
    ``root`` is where the forms lead, or the word itself. An empty table gives an empty result."""
    by_use = words.select("word", "n").orderBy(F.desc("n"), "word")
    ranked = stored(by_use.withColumn("rank", F.monotonically_increasing_id()), "ranked-words")
    targets = ranked.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = neighbours(ranked).join(ranked.select("rank", "n"), "rank").join(targets, "best", "left")
    often = F.col("form_n") >= times * F.col("n")
    kept = [F.when(often, F.col(c)).alias(c) for c in ("best", "form", "form_n")]
    near = stored(near.select("rank", "n_near", *kept), "near-words")
    ends = roots(near.where("best is not null").select("rank", F.col("best").alias("form")))
    named = ends.join(ranked.select(F.col("rank").alias("root"), F.col("word").alias("root_word")), "root").select("rank", "root_word")
    return (
        ranked.join(near.drop("best"), "rank", "left")
        .join(named, "rank", "left")
        .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
