"""Toxicity scores from a learned lexicon that also catches misspelled terms.

A Levenshtein automaton is intersected with a trie of the terms. Each hit is weighed in its context: inside quotation
marks it counts apart from plain abuse."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.llm.common import WordHashes, map_batches, read_table, stored, texts_of
from epiwatch.llm.jaccard_join import band_keys, shingles
from epiwatch.llm.language_id import held_out

WORDS = re.compile(r"\w+")
QUOTES = re.compile("[\"“”„«»]")
#: Characters of context on each side of a hit.
CONTEXT = 80
#: A term ending so matches every word that starts with it.
STEM = "*"
STEM_LENGTHS = range(5, 9)
#: Shorter terms have too many ordinary words one edit away.
FUZZY_LENGTH = 5
#: Words that a worker remembers having matched; beyond that it keeps those of the texts at hand.
WORD_MEMO = 300_000
#: How many times as frequent a term must be in toxic texts as in others.
RATIO = 15.0


class LexiconAutomaton:
    """Accepts terms, words that start with a stem, and words one edit away from a longer term.

    The automaton's states are sets of (trie node, edits so far), made when a word first needs them."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.whole, self.stem, self.fuzzy = {0: False}, {0: False}, {0: False}
        for term in terms:
            word, at = term.rstrip(STEM), 0
            fuzzy = not term.endswith(STEM) and len(word) >= FUZZY_LENGTH
            for letter in word:
                if letter not in self.children[at]:
                    self.children[at][letter] = len(self.children)
                    self.children.append({})
                at = self.children[at][letter]
                self.fuzzy[at] = self.fuzzy.get(at, False) or fuzzy
            self.whole[at] = self.whole.get(at, False) or not term.endswith(STEM)
            self.stem[at] = self.stem.get(at, False) or term.endswith(STEM)
        self.fuzzy_end = {self.walk(t) for t in terms if not t.endswith(STEM) and len(t) >= FUZZY_LENGTH}
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.start = self.state(self.closed({(0, 0)}))

    def walk(self, word: str) -> int:
        at = 0
        for letter in word:
            at = self.children[at][letter]
        return at

    def closed(self, nodes: set[tuple[int, int]]) -> frozenset:
        """With the nodes reached by leaving out one letter of a term."""
        skipped = {(child, 1) for at, edits in nodes if not edits for child in self.children[at].values() if self.fuzzy[child]}
        return frozenset(nodes | skipped)

    def state(self, nodes: frozenset) -> int:
        if nodes not in self.states:
            self.states[nodes] = len(self.sets)
            self.sets.append(nodes)
            self.moves.append({})
        return self.states[nodes]

    def step(self, state: int, letter: str) -> int:
        after = set()
        for at, edits in self.sets[state]:
            if letter in self.children[at]:
                after.add((self.children[at][letter], edits))
            if not edits:
                after |= {(child, 1) for child in self.children[at].values() if self.fuzzy[child]}
                if at and self.fuzzy[at] or not at:
                    after.add((at, 1))
        return self.state(self.closed(after))

    def match(self, word: str) -> int:
        """2 for a term or a word on a stem, 1 for a misspelled term, 0 otherwise."""
        state = self.start
        for letter in word:
            moves = self.moves[state]
            if letter not in moves:
                moves[letter] = self.step(state, letter)
            state = moves[letter]
            if not self.sets[state]:
                return 0
            if any(not edits and self.stem.get(at) for at, edits in self.sets[state]):
                return 2
        ends = self.sets[state]
        if any(not edits and self.whole.get(at) for at, edits in ends):
            return 2
        return int(any(at in self.fuzzy_end for at, _ in ends))


#: Weights to start from, and to stay near where labels say little: base rate, plain, misspelled and quoted hits.
PRIOR = np.array([-3.0, 7.0, 4.0, 1.0])


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray = field(default_factory=lambda: PRIOR)

    def __post_init__(self):
        self.automaton = LexiconAutomaton(self.terms)
        self.known: dict[str, int] = {}

    def __getstate__(self):
        return {"terms": self.terms, "weights": self.weights}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.__post_init__()

    def features(self, texts: list[str | None]) -> np.ndarray:
        """For each text: 1, and how much plain, misspelled and quoted hits it has, from 0 to 1 with each hit halving the rest."""
        lowered = [(t or "").lower() for t in texts]
        split = [WORDS.findall(t) for t in lowered]
        used = set().union(*split)
        if len(self.known) > WORD_MEMO:
            self.known = {w: self.known[w] for w in used.intersection(self.known)}
        self.known.update({w: self.automaton.match(w) for w in used.difference(self.known)})
        hits = {w: kind for w in used if (kind := self.known[w])}
        made = np.zeros((len(texts), 4))
        made[:, 0] = 1
        for row, text, words in zip(made, lowered, split):
            if not hits.keys().isdisjoint(words):
                for found in WORDS.finditer(text):
                    if kind := hits.get(found[0]):
                        row[3 if quoted(text, *found.span()) else 3 - kind] += 1
        made[:, 1:] = 1 - 0.5 ** made[:, 1:]
        return made

    def scores(self, texts: list[str | None]) -> np.ndarray:
        parts = [self.features(texts[at : at + 500]) @ self.weights for at in range(0, len(texts), 500)]
        return 1 / (1 + np.exp(-np.concatenate(parts or [np.empty(0)])))


def quoted(text: str, start: int, end: int) -> bool:
    """Whether quotation marks enclose the place: an odd number before it on its line, and one after it."""
    before = text[max(0, start - CONTEXT) : start].rpartition("\n")[2]
    after = text[end : end + CONTEXT].partition("\n")[0]
    return len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after) is not None


def one_of_alike(rows: DataFrame, rounds: int = 4) -> DataFrame:
    """``rows`` (``doc_id, toxic, text``), less near copies of a text with a smaller id and the same label.

    Texts that agree in any of ``rounds`` MinHash values of their 5-word shingles are alike. Otherwise the invented names and
    typing errors of one text with many copies would look like terms that many toxic texts share."""

    def work(ids, kinds, texts, hashes=WordHashes()):
        hashes.trim()
        return ids, kinds, [band_keys(shingles(text, 5, hashes), 1, rounds) for text in texts]

    kept = map_batches(rows.select("doc_id", "toxic", "text"), work, {"doc_id": "long", "toxic": "int", "keys": "array<long>"})
    for at in range(rounds):
        kept = kept.groupBy("toxic", F.col("keys")[at]).agg(F.min(F.struct("doc_id", "keys")).alias("first")).select("toxic", "first.*")
    return rows.join(kept.select("doc_id"), "doc_id", "left_semi")


def term_counts(rows: DataFrame) -> DataFrame:
    """``term, toxic, clean``: how many toxic and other texts hold each word and stem. ``rows`` has ``toxic, text``."""

    def count(kinds, texts):
        terms: dict[str, list[int]] = {}
        for kind, text in zip(kinds, texts):
            words = set(WORDS.findall(text.lower()))
            for term in {w[:n] + STEM for w in words for n in STEM_LENGTHS if n <= len(w)} | words:
                terms.setdefault(term, [0, 0])[kind] += 1
        return list(terms), [c[1] for c in terms.values()], [c[0] for c in terms.values()]

    counted = map_batches(rows.select("toxic", "text"), count, {"term": "string", "toxic": "long", "clean": "long"})
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def telling(counts: DataFrame, toxic_texts: int, clean_texts: int, ratio: float = RATIO, chance: float = 1e-5) -> DataFrame:
    """Terms that are ``ratio`` times as frequent in toxic texts as in others.

    A term's own counts must have at most this ``chance`` to come about by accident, however rare it is. The chance is
    bounded by how surprising its share of toxic texts is, given the share in all."""
    share, toxic, clean = toxic_texts / (toxic_texts + clean_texts), F.col("toxic"), F.col("clean")
    own = toxic / (toxic + clean)
    surprise = toxic * F.log(own / share) + F.when(clean > 0, clean * F.log((1 - own) / (1 - share))).otherwise(0.0)
    often = toxic * clean_texts >= ratio * toxic_texts * (clean + 0.5)
    return counts.where(often & (own > share) & (surprise >= -np.log(chance)))


def learn_lexicon(counts: dict[str, tuple[int, int]], toxic_texts: int, clean_texts: int) -> list[str]:
    """Of the telling words and stems, those that say more than the others, the most telling first.

    Words that a chosen stem covers stay, since only words are also found misspelled. A stem is left out if another covers
    it or if it adds little to a chosen term."""
    rated = []
    for term, (toxic, clean) in counts.items():
        odds = (toxic / toxic_texts) / ((clean + 0.5) / clean_texts)
        rated.append((toxic * np.log(odds), not term.endswith(STEM), term))
    chosen: dict[str, int] = {}
    most: dict[str, int] = {}  # by beginning: the largest count of a chosen term
    for _, whole, term in sorted(rated, reverse=True):
        word, toxic = term.rstrip(STEM), counts[term][0]
        if not whole and (any(word[:n] + STEM in chosen for n in STEM_LENGTHS) or toxic < 1.5 * most.get(word, 0)):
            continue
        chosen[term] = toxic
        for n in STEM_LENGTHS:
            if n <= len(word):
                most[word[:n]] = max(toxic, most.get(word[:n], 0))
    return list(chosen)


def fit_weights(features: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps, held near the prior; no hit ever lowers a score.

    A step that would make the fit worse is halved until it doesn't."""

    def loss(weights: np.ndarray) -> float:
        odds = features @ weights
        return float((np.logaddexp(0, odds) - labels * odds).sum() + 0.25 * ((weights - PRIOR) ** 2).sum())

    weights = PRIOR.copy()
    for _ in range(rounds):
        p = 0.5 + 0.5 * np.tanh(0.5 * (features @ weights))
        slope = features.T @ (labels - p) - 0.5 * (weights - PRIOR)
        bend = (features * (p * (1 - p))[:, None]).T @ features + 0.5 * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        while loss(weights + step) > loss(weights) and abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
    return np.concatenate((weights[:1], np.maximum(weights[1:], 0)))


def trained_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = 4000, fitted_rows: int = 1000, characters: int = 6000) -> ToxicityModel:
    """Learn terms and their weights from a sample of the labelled documents.

    The sample has at most ``toxic_rows`` toxic and four times as many other documents, in random order of ids; it is
    chosen before any text is read. Terms are counted over its whole texts, near copies once. The weights are fitted on the first
    ``fitted_rows`` toxic and four times as many other texts, of which up to ``characters`` are read, from a place that the
    id decides. Rows that are held out take no part. Without both kinds of label there are no terms, and all scores are low."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out())
    known = known.groupBy(F.col("doc_id").cast("long")).agg(F.max("toxic").cast("int").alias("toxic"))
    order, chosen = [F.xxhash64("doc_id"), F.col("doc_id")], []
    for kind, rows in ((1, toxic_rows), (0, 4 * toxic_rows)):
        found = known.where(F.col("toxic") == kind).orderBy(*order).limit(rows).collect()
        chosen += [(r.doc_id, kind, at < rows * fitted_rows // toxic_rows) for at, r in enumerate(found)]
    sample = F.broadcast(docs.sparkSession.createDataFrame(chosen, "doc_id long, toxic int, fitted boolean"))
    labelled = stored(texts_of(docs).where("text is not null").join(sample, "doc_id"), "labelled-texts")
    unlike = stored(one_of_alike(labelled), "unlike-texts")
    totals = {r.toxic: r["count"] for r in unlike.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel([])
    counts = {r.term: (r.toxic, r.clean) for r in telling(term_counts(unlike), totals[1], totals[0]).collect()}
    model = ToxicityModel(learn_lexicon(counts, totals[1], totals[0]))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - characters, F.lit(0)) + 1) + 1
    part = F.substring("text", start.cast("int"), F.lit(characters)).alias("text")
    pairs = sorted(map(tuple, labelled.where("fitted").select("doc_id", "toxic", part).collect()))
    model.weights = fit_weights(model.features([text for *_, text in pairs]), np.array([kind for _, kind, _ in pairs], float))
    return model


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The score of each whole text, from 0 to 1; null and empty texts get that of a text without hits."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return score(text)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document of ``folder`` is toxic, learned from labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = trained_toxicity(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
