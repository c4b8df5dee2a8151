"""Near-duplicate groups: documents linked by the Jaccard similarity of their word n-grams.

Documents with equal sets are folded first. MinHash bands then gather documents that may be linked into families, and
a signature tree over each family finds the links themselves from whole sets."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.llm.common import WordHashes, distinct, map_batches, mixed, read_table, rolling_hashes, stored, texts_of
from epiwatch.llm.components import components

#: Chance that the bands miss a pair exactly at the threshold; pairs above it are missed still more rarely.
MISS = 1e-9
#: Shingles in one block of a family: what one task holds at most, but for a single longer document.
BLOCK_SHINGLES = 2_000_000
LEAF = 16
BITMAP_WORDS = 16


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word shingles; of all its words together if there are fewer."""
    words = (text or "").encode().lower().split()
    return distinct(rolling_hashes(hashes.of(words), min(size, len(words)))) if words else np.empty(0, np.uint64)


def band_shape(threshold: float) -> tuple[int, int]:
    """Rows of a band and number of bands."""
    rows = max(1, int(math.log(0.32) / math.log(threshold))) if threshold < 1 else 1
    return rows, math.ceil(math.log(MISS) / math.log(1 - min(threshold**rows, 1 - 1e-9)))


def band_keys(values: np.ndarray, rows: int, bands: int) -> np.ndarray:
    """MinHash of the set under ``rows * bands`` multiplicative permutations, combined band by band."""
    n = rows * bands
    factors = (mixed(np.arange(1, n + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    low = (values >> np.uint64(32)).astype(np.uint32)
    least = np.full(n, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 512):
        np.minimum(least, (factors[:, None] * low[None, at : at + 512]).min(axis=1), out=least)
    keys = mixed(np.arange(bands, dtype=np.uint64))
    for column in least.reshape(bands, rows).T:
        keys = mixed(keys ^ column)
    return keys.view(np.int64)


def sketches(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands``. In a batch only the smallest id of equal sets carries bands."""
    rows, bands = band_shape(threshold)

    def work(ids, texts, hashes=WordHashes()):
        hashes.trim()
        sets = [shingles(t, size, hashes) for t in texts]
        names = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
        first: dict[bytes, int] = {}
        for doc_id, name in zip(ids, names):
            if doc_id is not None and name:
                first[name] = min(doc_id, first.get(name, doc_id))
        keys = [band_keys(s, rows, bands) if n and first.get(n) == i else None for i, n, s in zip(ids, names, sets)]
        return ids, [len(s) for s in sets], names, keys

    columns = {"doc_id": "long", "n_shingles": "long", "set_id": "binary", "bands": "array<long>"}
    return map_batches(texts_of(docs), work, columns)


class SignatureTree:
    """A binary tree over sets, sorted so that alike ones are neighbours. Each node has the range of its sets' sizes,
    the OR of their bitmaps, and the most shingles by which a set exceeds the bits that it sets."""

    def __init__(self, sets: list[np.ndarray], threshold: float):
        self.threshold = threshold
        sizes = np.array([len(s) for s in sets])
        self.order = np.lexsort(([int(s[0]) if len(s) else 0 for s in sets], sizes))
        self.sets, self.sizes = [sets[i] for i in self.order], sizes[self.order]
        self.bitmaps = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
        for row, values in zip(self.bitmaps, self.sets):
            bits = values & np.uint64(64 * BITMAP_WORDS - 1)
            np.bitwise_or.at(row, (bits >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bits & np.uint64(63)))
        self.excess = self.sizes - np.bitwise_count(self.bitmaps).sum(axis=1, dtype=np.int64)
        self.nodes: dict[tuple[int, int], tuple] = {}

    def node(self, span: tuple[int, int]) -> tuple:
        if span not in self.nodes:
            a, b = span
            self.nodes[span] = (
                self.sizes[a],
                self.sizes[b - 1],
                np.bitwise_or.reduce(self.bitmaps[a:b], axis=0),
                self.excess[a:b].max(),
            )
        return self.nodes[span]

    def may_link(self, own: tuple, other: tuple):
        """Whether the largest overlap that two nodes (or arrays of sets) allow reaches what their sizes ask for."""
        common = np.bitwise_count(own[2] & other[2]).sum(axis=-1, dtype=np.int64)
        most = np.minimum(np.minimum(own[1], other[1]), common + np.minimum(own[3], other[3]))
        return most * (1 + self.threshold) >= self.threshold * (own[0] + other[0]) - 1e-6


def halves(span: tuple[int, int]) -> list[tuple[int, int]]:
    middle = (span[0] + span[1]) // 2
    return [(span[0], middle), (middle, span[1])]


def tree_links(left: list[np.ndarray], right: list[np.ndarray] | None, threshold: float) -> list[tuple[int, int]]:
    """Links that join all sets that true links join, found by traversing two trees at once (or one with itself).

    Positions in ``right`` follow those in ``left``. Pairs that earlier links already join are skipped."""
    one = SignatureTree(left, threshold)
    two = SignatureTree(right, threshold) if right is not None else one
    shift = len(left) if right is not None else 0
    group = np.arange(len(left) + (len(right) if right is not None else 0))
    own, other = one.order, two.order + shift
    found = []
    todo = [((0, len(own)), (0, len(other)))] if len(own) and len(other) else []
    while todo:
        a, b = todo.pop()
        same = two is one and a == b
        groups, others = group[own[a[0] : a[1]]], group[other[b[0] : b[1]]]
        if (groups == groups[0]).all() and (others == groups[0]).all():
            continue
        if not same and not one.may_link(one.node(a), two.node(b)):
            continue
        if max(a[1] - a[0], b[1] - b[0]) > LEAF:
            if same:
                first, second = halves(a)
                todo += [(first, second), (second, second), (first, first)]
            elif a[1] - a[0] >= b[1] - b[0]:
                todo += [(x, b) for x in halves(a)]
            else:
                todo += [(a, x) for x in halves(b)]
            continue
        x, y = slice(*a), slice(*b)
        rows = (one.sizes[x, None], one.sizes[x, None], one.bitmaps[x, None], one.excess[x, None])
        columns = (two.sizes[None, y], two.sizes[None, y], two.bitmaps[None, y], two.excess[None, y])
        for i, j in zip(*np.nonzero(one.may_link(rows, columns))):
            i, j = i + a[0], j + b[0]
            if (not same or i < j) and group[own[i]] != group[other[j]]:
                if linked(one.sets[i], two.sets[j], threshold):
                    found.append((int(own[i]), int(other[j])))
                    group[group == group[other[j]]] = group[own[i]]
    return found


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    both = np.sort(np.concatenate((a, b)), kind="stable")
    overlap = int(np.count_nonzero(both[1:] == both[:-1]))
    return overlap >= threshold * (len(a) + len(b) - overlap) - 1e-9


def family_links(docs: DataFrame, families: DataFrame, size: int, threshold: float) -> DataFrame:
    """``node, other``: enough verified links to join what true links join, found family by family.

    ``families`` has ``doc_id, family, blocks``. A family of several blocks is worked on in pairs of blocks."""

    def sets_of(ids, texts, families, blocks, hashes=WordHashes()):
        hashes.trim()
        return ids, families, blocks, [i % n for i, n in zip(ids, blocks)], [
            shingles(t, size, hashes).tobytes() for t in texts
        ]

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id").sort_values(["block", "doc_id"], ignore_index=True)
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        split = int((group["block"] == group["low"]).sum()) if group["low"][0] != group["high"][0] else len(sets)
        found = tree_links(sets[:split], sets[split:] if group["low"][0] != group["high"][0] else None, threshold)
        ids = group["doc_id"].to_numpy()
        return pd.DataFrame({"node": [ids[a] for a, _ in found], "other": [ids[b] for _, b in found]}, dtype="int64")

    members = texts_of(docs).join(families, "doc_id").select("doc_id", "text", "family", "blocks")
    columns = {"doc_id": "long", "family": "long", "blocks": "long", "block": "long", "shingles": "binary"}
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner")
    return (
        map_batches(members, sets_of, columns)
        .select("doc_id", "family", "block", "shingles", partner)
        .withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")})
        .groupBy("family", "low", "high")
        .applyInPandas(link, "node long, other long")
    )


def similar_documents(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``docs``; a component is what links of ``threshold`` join.

    Words are split at ASCII white space and A-Z lower-cased. Null, empty and blank texts have no shingles and no
    links, so they are their own component. Rows that repeat an id must repeat its text. Rows without id are kept, with
    a null component. Memory is bounded by blocks of a family, whatever the size of a group of copies."""
    drawn = stored(sketches(docs, size, threshold), "sketches")
    sets = stored(
        drawn.where("set_id is not null and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min_by(F.struct("doc_id", "n_shingles", "bands"), "doc_id").alias("first"))
        .select("set_id", "first.*"),
        "sets",
    )
    keys = sets.select("doc_id", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    met = keys.join(hubs, "key").where("doc_id > hub").select(F.col("doc_id").alias("node"), F.col("hub").alias("other"))
    families = components(met.distinct()).select(F.col("node").alias("doc_id"), F.col("root").alias("family"))
    sized = families.join(sets.select("doc_id", "n_shingles"), "doc_id")
    blocks = sized.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    links = family_links(docs, stored(families.join(blocks, "family"), "families"), size, threshold)
    roots = components(links).select(F.col("node").alias("first_id"), "root")
    named = sets.select("set_id", F.col("doc_id").alias("first_id")).join(roots, "first_id", "left")
    return drawn.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "first_id", "doc_id").alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of ``folder`` whose sets of three-word shingles are at least 90% alike."""
    return similar_documents(read_table(spark, folder, "documents"), size=3, threshold=0.9)
