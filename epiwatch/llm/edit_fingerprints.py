"""Fingerprints of whole texts whose agreement follows edit distance.

Each text is read by one random walk that all texts share: at every step the walk writes the character where it stands, and
the character and the step decide whether it moves on. After an insertion or deletion two walks fall into step again and
stay so, which means that an edit is paid for once. A fingerprint keeps evenly spaced symbols as hexadecimal digits, every
one of a short text and every 32nd of a long one. Its first digit tells the spacing, as a power of two."""

from __future__ import annotations

import hashlib
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiwatch.llm.common import map_batches, mixed, read_table, stored, texts_of

#: Characters are of so many kinds, which move on at different steps; the steps at which they do so repeat after ``CYCLE``.
KINDS, CYCLE = 64, 2**16
#: The widest spacing of symbols, as a power of two. Shorter texts are read over and over, with a mark at each end.
WIDEST, SHORT = 5, 16
DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
DIGIT_VALUES = np.array([int(chr(c), 16) if chr(c) in "0123456789abcdef" else 0 for c in range(128)], np.uint64)
#: Bands of each reach, and the symbols sampled for each. Two texts that are 0.8 alike meet with a chance of 0.93, closer ones
#: nearly always.
BANDS, SAMPLED = 20, 10
#: Documents that are compared with others at once.
BLOCK = 256
#: Share of equal symbols in unrelated texts.
CHANCE = 1 / 16
#: Characters walked over at once.
GROUP = 12_000_000


@lru_cache(maxsize=1)
def waits() -> np.ndarray:
    """How many steps a walk stays on a character, by the character's kind and the step of its arrival."""
    turns = mixed(mixed(np.arange(1, KINDS * CYCLE + 1, dtype=np.uint64))).reshape(KINDS, CYCLE) >> np.uint64(63)
    turns[:, -1] = 1
    steps = np.arange(CYCLE)
    leaving = np.minimum.accumulate(np.where(turns > 0, steps, CYCLE)[:, ::-1], axis=1)[:, ::-1]
    return (leaving - steps + 1).astype(np.uint8).ravel()


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text. Empty texts have empty fingerprints."""
    texts = [t if len(t) >= SHORT or not t else (t + "\0") * (SHORT // len(t) + 1) for t in texts]
    made: list[str] = []
    at = 0
    while at < len(texts):
        size, first = 0, at
        while at < len(texts) and (size < GROUP or at == first):
            size += len(texts[at])
            at += 1
        made += walked(texts[first:at])
    return made


def walked(texts: list[str]) -> list[str]:
    sizes = np.array([len(t) for t in texts], np.int64)
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = ((codes * np.uint32(0x9E3779B1)) >> np.uint32(26)).astype(np.uint8)
    starts, order, stay = np.cumsum(sizes) - sizes, np.argsort(-sizes, kind="stable"), waits()
    arrivals, steps, places = np.empty(len(codes), np.int64), np.zeros(len(texts), np.int64), starts[order]
    lengths, active = sizes[order].tolist(), len(texts)
    for at in range(lengths[0]):
        while lengths[active - 1] <= at:
            active -= 1
        here, now = places[:active], steps[:active]
        arrivals[here] = now
        now += stay[kinds[here] * np.int64(CYCLE) + (now & (CYCLE - 1))]
        here += 1
    ends = np.empty(len(texts), np.int64)
    ends[order] = steps
    powers = [min(WIDEST, max(0, n.bit_length() - 7)) for n in sizes.tolist()]
    kept = [np.arange(0, end, 2**power) for end, power in zip(ends.tolist(), powers)]
    seen = [
        start + np.searchsorted(arrivals[start : start + size], k, side="right") - 1
        for start, size, k in zip(starts.tolist(), sizes.tolist(), kept)
    ]
    marks = codes[np.concatenate(seen)].astype(np.uint64) << np.uint64(40)
    digits = DIGITS[mixed(mixed(marks + np.concatenate(kept).astype(np.uint64) + np.uint64(1))) >> np.uint64(60)].tobytes().decode()
    cuts = np.cumsum([0, *map(len, kept)]).tolist()
    return [f"{power}{digits[a:b]}" if b > a else "" for power, a, b in zip(powers, cuts, cuts[1:])]


def symbols(fingerprint: str, power: int) -> np.ndarray:
    """The symbols that are ``2**power`` steps apart, or all if these are further apart."""
    return np.frombuffer(fingerprint.encode(), np.uint8)[1 :: 2 ** max(0, power - int(fingerprint[0]))]


def likeness(a: str, b: str) -> float:
    """Share of equal symbols beyond chance, from 0 to 1; symbols that only the longer one has are unequal."""
    return float(likenesses(a, [b])[0])


def likenesses(own: str, others: list[str]) -> np.ndarray:
    """The likeness of one fingerprint to each of several."""
    made = np.array([float(own == other) for other in others])
    for power in {other[0] for other in others if own and other}:
        at = [i for i, other in enumerate(others) if other[:1] == power]
        common = int(max(own[0], power))
        x, shown = symbols(own, common), [symbols(others[i], common) for i in at]
        sizes = np.array([len(y) for y in shown])
        table = np.zeros((len(at), max(len(x), sizes.max())), np.uint8)
        table[np.arange(table.shape[1]) < sizes[:, None]] = np.concatenate(shown)
        equal = (table[:, : len(x)] == x).sum(axis=1)
        made[at] = np.maximum(0, (equal / np.maximum(sizes, len(x)) - CHANCE) / (1 - CHANCE))
    return made


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, fingerprint`` for each row; a null text counts as empty."""

    def work(ids, texts):
        texts = [t or "" for t in texts]
        return ids, [len(t) for t in texts], fingerprints(texts)

    return map_batches(texts_of(docs), work, {"doc_id": "long", "n_chars": "long", "fingerprint": "string"})


def band_keys(fingerprint: str) -> list[int]:
    """Hashes of symbols sampled at random places, ``BANDS`` over nearly the whole text and as many over a shorter reach.

    Reaches grow by a quarter. Of two texts that can be alike, the longer one's shorter reach is at least the shorter
    one's whole. So texts meet if they agree in a band that is whole for one of them, and texts that have only a part in
    common rarely do."""
    if not fingerprint:
        return []
    keys, steps = [], (len(fingerprint) - 1) << int(fingerprint[0])
    largest = int(3 * np.log2(steps))
    for reach in (largest, largest - 1):
        power = min(WIDEST, max(0, reach // 3 - 5))
        shown = symbols(fingerprint, power)
        width = min(len(shown), max(1, int(2 ** (reach / 3 - power))))
        places = mixed(mixed(np.arange(BANDS * SAMPLED, dtype=np.uint64) + np.uint64(1000 * reach + 1))) % np.uint64(width)
        samples = DIGIT_VALUES[shown[places.astype(np.int64)]].reshape(BANDS, SAMPLED)
        packed = (samples << (np.uint64(4) * np.arange(SAMPLED, dtype=np.uint64))).sum(axis=1, dtype=np.uint64)
        keys += mixed(packed ^ mixed(np.arange(BANDS, dtype=np.uint64) + np.uint64(100 * reach + 1))).view(np.int64).tolist()
    return keys


def near_copies(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, copy_of, likeness``: documents whose fingerprint is like that of an earlier one.

    Bands of sampled symbols propose pairs, and whole fingerprints decide. Of equal fingerprints only the first is
    compared with others. Every document meets the hub of each of its bands, the first that has the band over its whole
    text. Those not yet found to be copies look for others around their hubs: the first of them lead, are compared with
    the rest in blocks, and settle what is like them; then come the next. So work follows the members of a group times its
    leaders, and no earlier copy in a band is missed."""
    prints = prints.where("doc_id is not null").select("doc_id", "fingerprint")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "fingerprint")
    firsts = stored(firsts, "fingerprints", "zstd")
    digest = F.unhex(F.md5("fingerprint")).alias("digest")  # equal fingerprints meet by a fraction of their length
    same = prints.select("doc_id", digest).join(firsts.select(F.col("doc_id").alias("copy_of"), digest), "digest").where("doc_id > copy_of")
    hubs = firsts.select(F.col("doc_id").alias("hub"), F.col("fingerprint").alias("its"))
    met = meetings(firsts).distinct().join(firsts, "doc_id").join(hubs, "hub")

    def compare(ids, others, own, their):
        return ids, others, [likeness(a, b) for a, b in zip(own, their)]

    met = map_batches(met.select("doc_id", "hub", "fingerprint", "its"), compare, {"doc_id": "long", "hub": "long", "likeness": "double"})
    met = stored(met, "met")
    later, earlier = F.greatest("doc_id", "hub"), F.least("doc_id", "hub")
    near = met.where(F.col("likeness") >= least).select(later.alias("doc_id"), earlier.alias("copy_of"), "likeness")

    sizes = met.groupBy("hub").agg(F.count("*").alias("members")).where("members > 1")
    around = met.join(sizes, "hub").select("hub", "doc_id", "members").union(sizes.select("hub", F.col("hub").alias("doc_id"), "members"))
    waiting = stored(around.select("hub", "doc_id").join(near, "doc_id", "left_anti"), "waiting")
    open_hubs = waiting.select("hub").distinct()
    block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") / BLOCK)).alias("block")
    grouped = around.join(open_hubs, "hub", "left_semi").join(firsts, "doc_id").groupBy("hub", block)
    blocks = stored(grouped.agg(*in_lists("ids", "prints")), "blocks", "zstd")
    found, leading = [near], 4
    while not waiting.isEmpty():
        place = F.row_number().over(Window.partitionBy("hub").orderBy("doc_id"))
        leaders = waiting.withColumn("place", place).where(F.col("place") <= leading).select("hub", "doc_id")
        lists = leaders.join(firsts, "doc_id").groupBy("hub").agg(*in_lists("leaders", "their_prints"))
        near = stored(settled(blocks.join(lists, "hub"), least), "near")
        found.append(near)
        waiting = stored(waiting.join(leaders, ["hub", "doc_id"], "left_anti").join(near, "doc_id", "left_anti"), "waiting")
        leading = min(4 * leading, BLOCK)
    found.append(same.select("doc_id", "copy_of", F.lit(1.0).alias("likeness")))
    copies = reduce(DataFrame.union, found).groupBy("doc_id").agg(F.min(F.struct("copy_of", "likeness")).alias("m"))
    return copies.select("doc_id", "m.*")


def in_lists(ids: str, prints: str) -> list[Column]:
    """The documents of a group and their fingerprints as two lists, in the same order."""
    rows = F.sort_array(F.collect_list(F.struct("doc_id", "fingerprint")))
    return [rows["doc_id"].alias(ids), rows["fingerprint"].alias(prints)]


def settled(blocks: DataFrame, least: float) -> DataFrame:
    """``doc_id, copy_of, likeness``: in each block, the documents that are like an earlier leader, and the first
    document that each leader is like."""

    def compare(leaders, their_prints, ids, prints):
        found = {}
        for group in zip(leaders, their_prints, ids, prints):
            members = np.array(group[2])
            for leader, own in zip(*group[:2]):
                alike = likenesses(own, group[3])
                for at in np.flatnonzero((alike >= least) & (members != leader)).tolist():
                    pair = max(leader, group[2][at]), min(leader, group[2][at])
                    found[pair[0]] = min(found.get(pair[0], pair[1:] + (2.0,)), (pair[1], float(alike[at])))
        return list(found), [copy for copy, _ in found.values()], [alike for _, alike in found.values()]

    given = blocks.select("leaders", "their_prints", "ids", "prints")
    return map_batches(given, compare, {"doc_id": "long", "copy_of": "long", "likeness": "double"})


def meetings(prints: DataFrame) -> DataFrame:
    """``doc_id, hub``: each document with the hubs of its bands."""

    def keys(ids, found):
        return ids, [band_keys(f) for f in found]

    banded = map_batches(prints, keys, {"doc_id": "long", "bands": "array<long>"}).select("doc_id", F.posexplode("bands").alias("at", "band"))
    hub = F.min(F.when(F.col("at") < BANDS, F.col("doc_id")))
    hubs = banded.groupBy("band").agg(hub.alias("hub"), F.count("*").alias("members")).where("members > 1 and hub is not null")
    return banded.join(hubs, "band").where("doc_id <> hub").select("doc_id", "hub")


def in_id_order(docs: DataFrame) -> DataFrame:
    """``part, ahead, doc_id, text`` in ranges of ids, each sorted and followed by the first row of the next range.

    That row has ``ahead`` set; after the last range it is the very first row. No range is gathered in one place."""
    given = texts_of(docs).where("doc_id is not null")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    cuts = sorted(set(given.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges))))

    @F.pandas_udf("long")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids, side="right"))

    parted = given.select(range_of("doc_id").alias("part"), F.lit(False).alias("ahead"), "doc_id", "text")
    firsts = sorted(given.select("doc_id", range_of("doc_id").alias("part")).groupBy("part").agg(F.min("doc_id")).collect())
    if not firsts:
        return parted
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    lookup = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    ahead = given.where(F.col("doc_id").isin(list(before))).select(
        lookup[F.col("doc_id")].cast("long").alias("part"), F.lit(True).alias("ahead"), "doc_id", "text"
    )
    return parted.union(ahead).repartition("part").sortWithinPartitions("part", "ahead", "doc_id")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Each text's fingerprint beside that of an edited version and of the next document in order of ids.

    The edited version has its last half replaced by the beginning of the next document; after the last document comes
    the first. ``near_edited`` and ``near_next`` tell how alike the fingerprints are. Rows without id are left out."""
    import pyarrow as pa

    names = "doc_id n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next".split()
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = pa.schema(list(zip(names, kinds)))

    def run(batches):
        waiting = []  # the last row so far, which needs the next one
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            texts = [r[3] or "" for r in rows]
            rows = waiting + [(r[0], r[1], r[2], t, f) for r, t, f in zip(rows, texts, fingerprints(texts))]
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[1] and a[0] == b[0]]
            edited = [a[3][: len(a[3]) - len(a[3]) // 2] + b[3][: len(a[3]) // 2] for a, b in pairs]
            columns = zip(
                *(
                    (a[2], len(a[3]), hashlib.sha256(e.encode()).hexdigest(), a[4], f, likeness(a[4], f), likeness(a[4], b[4]))
                    for (a, b), e, f in zip(pairs, edited, fingerprints(edited))
                )
            )
            waiting = rows[-1:]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema=schema)

    return in_id_order(docs).mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents of ``folder`` and of an edited version of each, and the earlier document that each copies."""
    made = stored(edited_fingerprints(read_table(spark, folder, "documents")), "edited-fingerprints", "zstd")
    return made.join(near_copies(made), "doc_id", "left")
