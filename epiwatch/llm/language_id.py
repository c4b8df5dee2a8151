"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word's bytes in both directions and labels every position. A document's languages are pooled over
all its positions. It is trained in numpy by backpropagation through time."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiwatch.llm.common import map_batches, read_table, texts_of

LETTER_RUNS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Longer words are read in parts of this many bytes.
SPAN = 16
HIDDEN = 16


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept from learning: a fifth of the ids, chosen by their checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def letter_words(text: str | None) -> list[str]:
    """Runs of letters in lower case. Fractions, superscripts and Roman numerals are no letters."""
    words = LETTER_RUNS.findall((text or "").lower())
    if all(map(str.isalpha, words)):
        return words
    return [part for w in words for part in "".join(c if c.isalpha() else " " for c in w).split()]


def word_parts(word: str) -> list[bytes]:
    """The word's bytes in parts of at most ``SPAN``, cut between characters."""
    data = word.encode()
    if len(data) <= SPAN:
        return [data]
    parts = []
    while data:
        end = SPAN
        while len(data) > end and data[end] & 0xC0 == 0x80:
            end -= 1
        parts.append(data[:end])
        data = data[end:]
    return parts


def byte_rows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of bytes, ended by 0s, and for each row the word it belongs to."""
    parts = [(part, i) for i, w in enumerate(words) for part in word_parts(w)]
    joined = b"".join(p.ljust(SPAN, b"\0") for p, _ in parts)
    return np.frombuffer(joined, np.uint8).reshape(-1, SPAN), np.array([i for _, i in parts], np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ByteTagger:
    """Two gated recurrent layers, one per direction, and a softmax over languages at every byte."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
        self.languages = languages
        self.weights = {}
        for way in ("ahead", "back"):
            self.weights |= {
                f"{way}_input": draw(256, 3 * HIDDEN),
                f"{way}_gates": draw(HIDDEN, 2 * HIDDEN),
                f"{way}_state": draw(HIDDEN, HIDDEN),
            }
        self.weights |= {"out": draw(2 * HIDDEN, len(languages)), "bias": np.zeros(len(languages), np.float32)}

    def read(self, rows: np.ndarray, way: str) -> list[tuple]:
        """States and gates after each byte, in the order of reading. Padding leaves the state as it is."""
        w, steps = self.weights, []
        state = np.zeros((len(rows), HIDDEN), np.float32)
        for at in range(rows.shape[1]) if way == "ahead" else range(rows.shape[1] - 1, -1, -1):
            given = w[f"{way}_input"][rows[:, at]]
            gates = sigmoid(given[:, : 2 * HIDDEN] + state @ w[f"{way}_gates"])
            update, reset = gates[:, :HIDDEN] * (rows[:, at, None] > 0), gates[:, HIDDEN:]
            proposed = np.tanh(given[:, 2 * HIDDEN :] + (reset * state) @ w[f"{way}_state"])
            after = state + update * (proposed - state)
            steps.append((at, state, update, reset, proposed, after))
            state = after
        return steps

    def label(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[str, list[tuple]]]:
        """Log-probabilities ``(row, position, language)``, the states they come from, and the steps of each reading."""
        steps = {way: self.read(rows, way) for way in ("ahead", "back")}
        states = np.concatenate([np.stack([s[5] for s in sorted(x, key=lambda s: s[0])], 1) for x in steps.values()], 2)
        scores = states @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(axis=2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True)), states, steps

    def gradients(self, rows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over all bytes, by backpropagation through time."""
        logs, states, steps = self.label(rows)
        there = (rows > 0)[:, :, None]
        wrong = np.exp(logs)
        wrong[np.arange(len(rows)), :, target] -= 1
        wrong = (wrong * there / there.sum()).astype(np.float32)
        made = {"out": np.einsum("rph,rpl->hl", states, wrong), "bias": wrong.sum(axis=(0, 1))}
        to_states = wrong @ self.weights["out"].T
        for half, (way, path) in enumerate(steps.items()):
            w_gates, w_state = self.weights[f"{way}_gates"], self.weights[f"{way}_state"]
            by_input = np.zeros((256, 3 * HIDDEN), np.float32)
            by_gates, by_state = np.zeros_like(w_gates), np.zeros_like(w_state)
            carried = np.zeros((len(rows), HIDDEN), np.float32)
            for at, before, update, reset, proposed, _ in reversed(path):
                carried = carried + to_states[:, at, half * HIDDEN : (half + 1) * HIDDEN]
                to_proposed = carried * update * (1 - proposed**2)
                to_reset_state = to_proposed @ w_state.T
                shown = rows[:, at, None] > 0
                to_update = carried * (proposed - before) * update * (1 - update) * shown
                to_gates = np.concatenate((to_update, to_reset_state * before * reset * (1 - reset)), axis=1)
                by_state += (reset * before).T @ to_proposed
                by_gates += before.T @ to_gates
                np.add.at(by_input, rows[:, at], np.concatenate((to_gates, to_proposed), axis=1))
                carried = carried * (1 - update) + to_reset_state * reset + to_gates @ w_gates.T
            made |= {f"{way}_input": by_input, f"{way}_gates": by_gates, f"{way}_state": by_state}
        return made

    def fit(self, words: list[str], targets: list[int], rounds: int = 400, batch: int = 256, seed: int = 11) -> None:
        """Adam over random batches of words."""
        rows, owner = byte_rows(words)
        target = np.array(targets)[owner]
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for n in range(1, rounds + 1):
            pick = rng.integers(0, len(rows), batch)
            for k, g in self.gradients(rows[pick], target[pick]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                step = 0.02 * (1 - n / (rounds + 1))
                self.weights[k] -= step * (mean[k] / (1 - 0.9**n)) / (np.sqrt(square[k] / (1 - 0.99**n)) + 1e-7)

    def word_logs(self, words: list[str]) -> np.ndarray:
        """For each word, the sum of its bytes' log-probabilities, and last the number of bytes."""
        made = np.zeros((len(words), len(self.languages) + 1), np.float32)
        rows, owner = byte_rows(words)
        order = np.argsort((rows > 0).sum(axis=1), kind="stable")
        rows, owner = rows[order], owner[order]
        for at in range(0, len(rows), 2048):
            part = rows[at : at + 2048, : (rows[min(at + 2047, len(rows) - 1)] > 0).sum()]
            logs = np.where((part > 0)[:, :, None], self.label(part)[0], 0).sum(axis=1)
            np.add.at(made, owner[at : at + 2048], np.column_stack((logs, (part > 0).sum(axis=1))))
        return made


def training_words(
    docs: DataFrame, per_language: int, characters: int, id_col: str = "doc_id", lang_col: str = "lang"
) -> tuple[list[str], list[str]]:
    """Words and their languages from at most ``per_language`` documents of each, ``characters`` of each document."""
    labelled = docs.select(
        F.col(id_col).alias("doc_id"), F.col("text"), F.col(lang_col).cast("string").alias("lang")
    ).where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    wanted = [r.doc_id for r in chosen.select("doc_id").collect()]
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - characters, F.lit(0)) + 1) + 1
    sample = labelled.where(F.col("doc_id").isin(wanted)).select(
        "doc_id", "lang", F.substring("text", start.cast("int"), F.lit(characters)).alias("text")
    )
    found = [(w, r.lang) for r in sorted(sample.collect()) for w in letter_words(r.text)]
    return [w for w, _ in found], [lang for _, lang in found]


def trained_tagger(docs: DataFrame, per_language: int = 200, characters: int = 1000) -> ByteTagger | None:
    """Fit on a sample of bounded size, drawn from rows that are not held out; None without labelled text."""
    words, langs = training_words(docs, per_language, characters)
    if not words:
        return None
    tagger = ByteTagger(sorted(set(langs)))
    counts = {lang: langs.count(lang) for lang in tagger.languages}
    most = min(max(c, 500) for c in counts.values())
    rng = np.random.default_rng(5)
    even = [i for lang in tagger.languages for i in rng.choice([i for i, x in enumerate(langs) if x == lang], most)]
    tagger.fit([words[i] for i in even], [tagger.languages.index(langs[i]) for i in even])
    return tagger


def predicted_languages(docs: DataFrame, tagger: ByteTagger | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row from its whole text.

    ``score`` is the pooled share of the language over all positions. Texts that are null or hold no letter are ``und``
    with score 0, as is everything if nothing could be learned."""

    def work(ids, texts):
        langs, scores = [UNKNOWN] * len(ids), [0.0] * len(ids)
        split = [letter_words(t) for t in texts] if tagger else []
        place = {w: i for i, w in enumerate(set().union(*split))}
        logs = tagger.word_logs(list(place)) if place else None
        for i, words in enumerate(split):
            if words:
                total = logs[np.fromiter(map(place.__getitem__, words), np.int64, len(words))].sum(axis=0, dtype=np.float64)
                share = np.exp((total[:-1] - total[:-1].max()) / np.sqrt(total[-1]))
                best = int(share.argmax())
                langs[i], scores[i] = tagger.languages[best], float(share[best] / share.sum())
        return ids, langs, scores

    return map_batches(texts_of(docs), work, {"doc_id": "long", "lang_pred": "string", "score": "double"})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of ``folder``, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    return predicted_languages(docs, trained_tagger(docs)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
