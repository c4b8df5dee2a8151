"""Removal of passages that an earlier document already holds, word for word.

Six-word phrases chosen by their content mark every passage. Those that recur across documents are compiled into an
Aho-Corasick automaton for each batch of documents (a shard needs only the phrases of its own documents), which finds
every place where they occur. The word windows around these places are then compared in full."""

from __future__ import annotations

from itertools import compress

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiwatch.llm.common import (
    MARKS,
    WordHashes,
    among,
    distinct,
    map_batches,
    read_table,
    rolling_hashes,
    stored,
    text_version,
    versioned,
    with_marks,
)

#: Words of a phrase, and bits that stand for a word in it; together they fit into 64 bits.
PHRASE, BITS = 6, 10
CODE = np.uint64(2**BITS - 1)
#: In place of the places of windows: all of them.
WHOLE = -1
#: An odd factor orders phrases at random; its inverse modulo 2**64 gives the phrase back.
ORDER = 0x9E3779B97F4A7C15
PHRASE_OF = np.uint64(pow(ORDER, -1, 2**64))


def phrase_orders(words: np.ndarray) -> np.ndarray:
    """For each run of six words, their short codes side by side in one integer, in random order."""
    codes = words & CODE
    n = max(0, len(codes) - PHRASE + 1)
    packed = np.zeros(n, np.uint64)
    for i in range(PHRASE):
        packed |= codes[i : i + n] << np.uint64(BITS * i)
    return packed * np.uint64(ORDER)


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each run of ``width`` consecutive ones."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def as_letters(codes: np.ndarray) -> str:
    """Two characters for each word code: the automaton is fast while few letters can follow each other."""
    return codes.astype("<u2").tobytes().decode("latin-1")


def phrase_automaton(orders: np.ndarray) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    letters = as_letters((orders * PHRASE_OF)[:, None] >> np.arange(0, BITS * PHRASE, BITS, dtype=np.uint64) & CODE)
    for at in range(0, len(letters), 2 * PHRASE):
        automaton.add_word(letters[at : at + 2 * PHRASE], 1)
    automaton.make_automaton()
    return automaton


def phrase_places(automaton: ahocorasick.Automaton, codes: np.ndarray) -> np.ndarray:
    """Where the automaton's phrases start among the words; matches that begin within a word's code are none."""
    ends = np.fromiter((end for end, _ in automaton.iter(as_letters(codes))), np.int64)
    return ends[ends % 2 == 1] // 2 - PHRASE + 1


def first_of_each(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of the smallest id of each key, and the rows of the others."""
    order = np.lexsort((ids, keys))
    starts = np.r_[True, keys[order][1:] != keys[order][:-1]] if len(order) else np.empty(0, bool)
    least = ids[order][starts][np.cumsum(starts) - 1] if len(order) else ids
    own = ids[order] == least
    return order[own], order[~own]


def whole_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, version`` and the mark ``WHOLE`` for documents whose exact text an earlier one has."""
    known = docs.where("doc_id is not null and text is not null")
    digests = versioned(known).select("doc_id", "version", F.sha2("text", 256).alias("digest"))
    digests = stored(digests, "digests")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    later = digests.join(first.where("first < last"), "digest").where("doc_id > first")
    return later.select("doc_id", "version", F.array(F.lit(WHOLE)).alias(MARKS)).distinct()


def marks(docs: DataFrame, copies: DataFrame, window: int) -> DataFrame:
    """``doc_id, version, mark`` for phrases that recur across documents, not counting whole copies.

    A batch tells the others of a phrase once, however many of its documents hold it; the rest is settled within the
    batch. So a phrase that a third of all documents share is not gathered in one task."""

    def work(ids, versions, texts, copied, hashes=WordHashes()):
        hashes.trim()
        found, owner = [], []
        for at, text in enumerate(texts):
            if copied[at] or ids[at] is None:
                text = None
            least = distinct(window_least(phrase_orders(hashes.of((text or "").encode().split())), window - PHRASE + 1))
            found.append(least)
            owner.append(np.full(len(least), at))
        keys, owner = np.concatenate(found), np.concatenate(owner)
        ids, versions = np.array([i or 0 for i in ids], np.int64), np.array(versions, np.int64)
        first, others = first_of_each(keys, ids[owner])
        shared = first[among(keys[first], distinct(keys[others]))]
        rows = np.concatenate((first, shared, others))
        settled = np.arange(len(rows)) >= len(first)
        return ids[owner[rows]], versions[owner[rows]], keys[rows].view(np.int64), settled

    given = with_marks(docs, copies).withColumn("_version", text_version())
    columns = {"doc_id": "long", "version": "long", "mark": "long", "settled": "boolean"}
    holders = Window.partitionBy("mark", F.when(F.col("settled"), F.col("doc_id")))
    return (
        map_batches(given, work, columns, ["doc_id", "_version", "text", MARKS])
        .withColumns({"first": F.min("doc_id").over(holders), "last": F.max("doc_id").over(holders)})
        .where("settled or first < last")
    )


def repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, version`` and marks: where windows start that also start in a document with a smaller id.
    Copies of a whole text have the mark ``WHOLE`` instead.

    All columns of ``docs`` go along, so that Spark can use its shuffled rows again to apply the marks."""

    def work(ids, versions, texts, marks, hashes=WordHashes()):
        hashes.trim()
        keys, places, owner = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        wanted = [np.array(m, np.int64) for m in marks if m]
        if wanted:
            automaton = phrase_automaton(distinct(np.concatenate(wanted).view(np.uint64)))
            for at, (text, held) in enumerate(zip(texts, marks)):
                if held:
                    words = hashes.of(text.encode().split())
                    orders = phrase_orders(words)
                    recurring = distinct(orders[phrase_places(automaton, words & CODE)])
                    starts = np.flatnonzero(among(window_least(orders, window - PHRASE + 1), recurring))
                    keys.append(rolling_hashes(words, window)[starts])
                    places.append(starts)
                    owner.append(np.full(len(starts), at))
        keys, places, owner = np.concatenate(keys), np.concatenate(places), np.concatenate(owner)
        ids, versions = np.array([i or 0 for i in ids], np.int64), np.array(versions, np.int64)
        first, others = first_of_each(keys, ids[owner])
        rows = np.concatenate((first, others))
        settled = np.arange(len(rows)) >= len(first)
        return ids[owner[rows]], versions[owner[rows]], keys[rows].view(np.int64), places[rows], settled

    copies = whole_copies(docs)
    held = marks(docs, copies, window).groupBy("doc_id", "version").agg(F.collect_set("mark").alias(MARKS))
    given = with_marks(docs, held).withColumn("_version", text_version())
    columns = {"doc_id": "long", "version": "long", "key": "long", "start": "int", "settled": "boolean"}
    holders = Window.partitionBy("key", F.when(F.col("settled"), F.col("doc_id")))
    found = (
        map_batches(given, work, columns, ["doc_id", "_version", "text", MARKS])
        .withColumn("first", F.min("doc_id").over(holders))
        .where("settled or first < doc_id")
        .groupBy("doc_id", "version")
        .agg(F.collect_set("start").alias(MARKS))
    )
    return found.union(copies)


def without_words(texts: pd.Series, starts: pd.Series, window: int) -> tuple[list[str | None], list[int]]:
    """Each text without the words that windows starting at the given places cover, and how many these are."""
    kept, removed = [], []
    for text, at in zip(texts, starts):
        gone = 0
        if at is not None:
            words = text.encode().split()
            at = np.asarray(at) if at[0] != WHOLE else np.arange(max(0, len(words) - window + 1))
            edges = np.zeros(len(words) + 1, np.int64)
            edges[at] += 1
            edges[at + window] -= 1
            keep = np.cumsum(edges[:-1]) == 0
            gone = len(words) - int(keep.sum())
            text = b" ".join(compress(words, keep.tolist())).decode() if gone else text
        kept.append(text)
        removed.append(gone)
    return kept, removed


def without_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` with its text less the repeated words, and the column ``n_removed``.

    A word goes if a window of ``window`` words covers it that also starts in a document with a smaller ``doc_id``.
    Words are split at ASCII white space. A text that loses words is joined again with single spaces; others stay as
    they are, null and empty ones too. Rows without id lose nothing. Rows that repeat an id are one document; their
    texts are hashed, so that places in one are never applied to another."""

    @F.pandas_udf("text string, n_removed long")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        kept, removed = without_words(texts, starts, window)
        return pd.DataFrame({"text": pd.Series(kept, dtype=object), "n_removed": pd.Series(removed, dtype="int64")})

    cut_texts = with_marks(docs, repeated_windows(docs, window)).withColumn(MARKS, cut("text", MARKS))
    made = cut_texts.withColumns({"text": F.col(MARKS)["text"], "n_removed": F.col(MARKS)["n_removed"]})
    return made.drop(MARKS)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``: its words, how many are removed as repeats, and a digest of the rest."""

    def work(ids, removed, kept):
        words = [(t or "").encode().split() for t in kept]
        return ids, [len(w) + n for w, n in zip(words, removed)], removed, [b" ".join(w) for w in words]

    columns = {"doc_id": "long", "n_words": "long", "n_removed": "long", "words": "binary"}
    cut = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return map_batches(cut.select("doc_id", "n_removed", "text"), work, columns).select(
        "doc_id", "n_words", "n_removed", F.sha2("words", 256).alias("kept_sha256")
    )
