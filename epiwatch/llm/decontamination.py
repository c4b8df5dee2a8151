"""Removal of benchmark passages from training texts.

All test items are joined in one suffix automaton. It reads each text word by word and knows, at every place, the longest
run of words up to there that some item also has. Runs of at least a window's length are hits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.llm.common import map_batches, read_table, stored
from epiwatch.llm.license_scan import LETTERS, license_words

#: Words of items that one automaton holds, about 60 MB in a worker; larger benchmarks are read part by part.
PART_WORDS = 100_000
#: Words of one row of items; longer items are cut into pieces that overlap.
PIECE_WORDS = 5_000
#: The column that tells what a text shares with the items.
OVERLAP = "overlap"
OVERLAP_FIELDS = "n_words long, n_hit long, spans array<int>, items array<string>"


class ItemAutomaton:
    """A suffix automaton of several items: each state stands for runs of words that end at the same places in them."""

    def __init__(self, items: Iterable[tuple[str | None, Sequence[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        owners: dict[int, set[str | None]] = {}
        brief: dict[int, set[str | None]] = {}
        for item, words in items:
            last = 0
            for word in words:
                last = self.following(last, word)
                owners.setdefault(last, set()).add(item)
            if 0 < len(words) < window:
                brief.setdefault(last, set()).add(item)
        #: Whole items that are shorter than a window, by state, and for each state the nearest such state that ends it.
        self.brief, self.brief_at = brief, [0] * len(self.size)
        #: The items that have a state's runs; filled in for states of a window's length.
        self.holders: dict[int, set[str | None]] = {}
        by_size = sorted(range(1, len(self.size)), key=self.size.__getitem__)
        for state in by_size:
            self.brief_at[state] = state if state in brief else self.brief_at[self.link[state]]
        for state in reversed(by_size):
            if self.size[state] >= window:
                held = self.holders.setdefault(state, set())
                held |= owners.get(state, set())
                if self.size[self.link[state]] >= window:
                    self.holders.setdefault(self.link[state], set()).update(held)

    def state(self, size: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.size.append(size)
        self.link.append(link)
        return len(self.size) - 1

    def following(self, last: int, word: bytes) -> int:
        """The state of an item's words up to ``word``, when ``last`` is that of the words before it."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.size[known] == self.size[last] + 1 else self.split(last, word, known)
        made, at = self.state(self.size[last] + 1, {}, 0), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = made
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[made] = known if self.size[known] == self.size[at] + 1 else self.split(at, word, known)
        return made

    def split(self, at: int, word: bytes, known: int) -> int:
        """Give the shorter runs of a state, which now end at one more place, a state of their own."""
        shorter = self.state(self.size[at] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = shorter
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = shorter
            at = self.link[at]
        return shorter

    def overlaps(self, words: Sequence[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The first and last word of each run that items share, in order of their ends, and these items."""
        following, link, size, window, brief_at = self.next, self.link, self.size, self.window, self.brief_at
        state = length = 0
        spans: list[tuple[int, int]] = []
        found: set[str | None] = set()
        met = set()
        for at, word in enumerate(words):
            onward = following[state].get(word)
            while onward is None and state:
                state = link[state]
                length = size[state]
                onward = following[state].get(word)
            if onward is None:
                continue
            state = onward
            length += 1
            if length >= window:
                spans.append((at - length + 1, at))
                met.add(state)
            if brief_at[state]:
                ended = brief_at[state if length == size[state] else link[state]]
                while ended:
                    spans.append((at - size[ended] + 1, at))
                    found |= self.brief[ended]
                    ended = brief_at[link[ended]]
        for state in met:
            while size[link[state]] >= window:
                state = link[state]
            found |= self.holders[state]
        return spans, found - {None}


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, with those that overlap or touch made one."""
    made: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if made and first <= made[-1][1] + 1:
            made[-1] = made[-1][0], max(last, made[-1][1])
        else:
            made.append((first, last))
    return made


@lru_cache(maxsize=1)
def automaton_of(items: tuple[tuple[str | None, str], ...], window: int) -> ItemAutomaton:
    return ItemAutomaton([(item, text.encode().split(b" ")) for item, text in items], window)


def item_parts(items: DataFrame, window: int) -> Iterable[tuple[tuple[str | None, str], ...]]:
    """The items' words in parts of about ``PART_WORDS``, each small enough to send to every task; at least one part."""

    def cut(ids, texts):
        rows = []
        for item, text in zip(ids, texts):
            words = license_words(text)
            for at in range(0, max(1, len(words) - window + 1), PIECE_WORDS - window + 1):
                piece = words[at : at + PIECE_WORDS]
                if piece:
                    rows.append((item, b" ".join(piece).decode(), len(piece)))
        return tuple(zip(*rows)) or ([], [], [])

    given = items.select(F.col("item_id").cast("string").alias("item"), "text")
    pieces = stored(map_batches(given, cut, {"item": "string", "words": "string", "n": "long"}), "benchmark-items")
    parts = max(1, -(-(pieces.agg(F.sum("n")).first()[0] or 0) // PART_WORDS))
    for part in range(parts):
        rows = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).select("item", "words").distinct().collect()
        yield tuple(sorted(((r.item, r.words) for r in rows), key=lambda r: (r[0] or "", r[1])))


def with_overlaps(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with the column ``overlap``: what each whole text shares with ``items``, which has ``item_id, text``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A window is ``window`` consecutive
    words of an item; an item of fewer is one window. ``n_hit`` of the ``n_words`` lie in a window that occurs in the text;
    ``spans`` lists the first and last word of each run of them, and ``items`` the sorted ids of the items. Null and empty
    texts have no words. An item without id hits but isn't listed. Documents are read in place, row by row, whatever
    their ids. If the benchmark is larger than one part, they are stored after each."""
    marked = docs.withColumn(OVERLAP, F.from_json(F.lit('{"spans": [], "items": []}'), OVERLAP_FIELDS))
    for at, part in enumerate(item_parts(items, window)):
        if at:
            marked = stored(marked, "overlaps")
        marked = marked.withColumn(OVERLAP, overlap(part, window)(F.col("text"), F.col(f"{OVERLAP}.spans"), F.col(f"{OVERLAP}.items")))
    return marked


def overlap(part: tuple[tuple[str | None, str], ...], window: int):
    """The column function that adds what texts share with one part of the items."""

    @F.pandas_udf(OVERLAP_FIELDS)
    def find(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        automaton, rows = automaton_of(part, window), []
        for text, earlier, others in zip(texts, spans, items):
            words = license_words(text)
            new, held = automaton.overlaps(words)
            both = joined([*new, *zip(earlier[::2], earlier[1::2])]) if new or len(earlier) else []
            hit = sum(last - first + 1 for first, last in both)
            rows.append((len(words), hit, [int(x) for span in both for x in span], sorted(held.union(others))))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])

    return find


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = 10, most: float = 0.5) -> DataFrame:
    """``docs`` without the passages that they share with ``items``.

    A document of which more than the share ``most`` is shared goes altogether. Others lose the text from the first to the
    last word of each shared run; what stands between runs stays as it is."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_spans(t, s) for t, s in zip(texts, spans)], dtype=object)

    marked = with_overlaps(docs, items, window)
    kept = marked.where(F.col(f"{OVERLAP}.n_hit") <= most * F.col(f"{OVERLAP}.n_words"))
    return kept.withColumn("text", cut("text", f"{OVERLAP}.spans")).select(docs.columns)


def without_spans(text: str | None, spans: Sequence[int]) -> str | None:
    """``text`` without the runs of words whose first and last numbers ``spans`` lists."""
    if text is None or not len(spans):
        return text
    data, edges = text.encode(), [0]
    plain = b" " + data.translate(LETTERS) + b" "
    borders = [at for at, (a, b) in enumerate(pairwise(plain)) if (a == 32) != (b == 32)]  # starts and ends of words
    for first, last in zip(spans[::2], spans[1::2]):
        edges += [borders[2 * first], borders[2 * last + 1]]
    edges.append(len(data))
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of ``folder`` also stands in the benchmark, and in which of its items."""
    marked = with_overlaps(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    found = marked.select("doc_id", f"{OVERLAP}.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
