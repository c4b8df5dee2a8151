"""Spelling variants, benchmark overlaps and centroid clusters against plain-Python versions, on invented rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epiwatch.llm import decontamination
from epiwatch.llm.centroid_clusters import VantageTree, clustered, clustered_embeddings, squared_distances
from epiwatch.llm.decontamination import ItemAutomaton, contaminated_documents, with_overlaps, without_benchmark, without_spans
from epiwatch.llm.spelling_variants import corpus_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + 1 :] == b[at + 1 :] or a[at:] == b[at + 1 :] or a[at + 1 :] == b[at:]


def expected_variants(counts: dict[str, int]) -> set[tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [v for v in counts if one_edit(word, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        rows[word] = n, len(near), counts[best] if forms[word] else None
    made = set()
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        made.add((word, forms[word], root, *rows[word]))
    return made


def test_variants(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 7))): rng.choice([3, 4, 6, 8, 16, 40, 100]) for _ in range(700)}
    words |= {"aaaaa": 5, "aaaaaa": 10, "aaaaaaa": 20, "aaaaaaaa": 40, "zzzzz": 3}
    got = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long").repartition(4)).collect()
    assert {tuple(r) for r in got} == expected_variants(words) and len(got) == len(words)
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_corpus_words(spark):
    texts = ["Hello hello HELLO1hello", None, "", "Straße ÉTÉÉÉ étééé", "ÉTÉÉÉ x ÉTÉÉÉ", "abcd abcd abcd", "twice, twice"]
    rows = [(i, t, "n") for i, t in enumerate(texts)] + [(None, "twice", "n")]
    got = corpus_words(spark.createDataFrame(rows, "doc_id long, text string, n string"))
    assert {tuple(r) for r in got.collect()} == {("hello", 4), ("ÉtÉÉÉ", 3), ("twice", 3)}


def expected_overlap(text, items, window):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower().decode())
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        n = min(window, len(own))
        for w in {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else ():
            for at in range(len(words) - n + 1):
                if tuple(words[at : at + n]) == w:
                    hit |= set(range(at, at + n))
                    found.add(item)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None), hit


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=9), max_size=6), st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40))
def test_automaton_finds_all_windows(items, words):
    named = [(str(i), item) for i, item in enumerate(items)]
    spans, found = ItemAutomaton(named, 4).overlaps(words)
    texts = [(i, b" ".join(w).decode()) for i, w in named]
    _, _, ids, hit = expected_overlap(b" ".join(words).decode(), texts, 4)
    assert {at for first, last in spans for at in range(first, last + 1)} == hit and sorted(found) == ids


@pytest.fixture
def benchmark_rows():
    rng = random.Random(6)
    words = [f"w{i}é" for i in range(40)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, line(rng.randint(3, 40))) for i in range(30)] + [(30, None), (31, ""), (32, "Two words"), (None, line(20)), (1, line(12))]
    docs = [(i, f"{line(15)}, {(rng.choice(items)[1] or '').upper()}! {line(rng.randint(0, 20))}", "x") for i in range(80)]
    return items, docs + [(90, None, "x"), (91, "", "x"), (92, "two-words", "x"), docs[3], (None, docs[4][1], "x")]


@pytest.mark.parametrize("part_words", [10**6, 120])
def test_overlaps(spark, benchmark_rows, monkeypatch, part_words):
    """With the benchmark in one part, and in several with items cut into pieces."""
    monkeypatch.setattr(decontamination, "PART_WORDS", part_words)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", part_words // 6)
    items, docs = benchmark_rows
    table = spark.createDataFrame(docs, "doc_id long, text string, overlap string")
    known = spark.createDataFrame(items, "item_id long, text string")
    got = with_overlaps(table, known).select("doc_id", "text", "overlap.*").collect()
    expected = Counter((i, t, *map(str, expected_overlap(t, items, 10)[:3])) for i, t, _ in docs)
    assert Counter((r.doc_id, r.text, str(r.n_words), str(r.n_hit), str(r["items"])) for r in got) == expected


def test_overlaps_of_empty_tables(spark, benchmark_rows):
    items, docs = benchmark_rows
    table = spark.createDataFrame(docs, "doc_id long, text string, overlap string")
    known = spark.createDataFrame(items, "item_id long, text string")
    assert {r.n_hit for r in with_overlaps(table, known.where("false")).select("overlap.n_hit").collect()} == {0}
    assert with_overlaps(table.where("false"), known).count() == 0


def test_passages_are_removed(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [f"Before it: {item.upper()}; after it, more words of its own, é, and so on and on.", item, "nothing shared", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = without_benchmark(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert got.columns == docs.columns
    kept = "Before it: ; after it, more words of its own, é, and so on and on."
    assert {r.doc_id: r.text for r in got.collect()} == {0: kept, 2: texts[2], 3: None, 4: ""}
    assert without_spans("a b c d", [0, 0, 2, 3]) == " b "


def test_contaminated_documents(spark, benchmark_rows, tmp_path):
    import hashlib

    items, docs = benchmark_rows
    spark.createDataFrame(docs, "doc_id long, text string, overlap string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = Counter()
    for i, text, _ in docs:
        n, hit, ids, _ = expected_overlap(text, items, 10)
        expected[(i, n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0)] += 1
    assert Counter(map(tuple, contaminated_documents(spark, str(tmp_path)).collect())) == expected


@settings(max_examples=100, deadline=None)
@given(st.integers(0, 2**32 - 1), st.integers(1, 60), st.sampled_from([3, 200, 2**24]))
def test_tree_finds_the_nearest(seed, k, span):
    rng = np.random.default_rng(seed)
    points, rows = rng.integers(-span, span, (k, 3)), rng.integers(-span, span, (50, 3))
    exact = ((rows[:, None] - points[None]) ** 2).sum(2)
    chosen, distance = VantageTree(points).nearest(rows)
    assert (chosen == exact.argmin(1)).all() and (distance == exact.min(1)).all()
    assert (squared_distances(rows, points) == exact).all()


def expected_clusters(vectors, k, rounds):
    import hashlib

    kept = [(i, [int(np.floor(256 * float(x))) for x in v]) for i, v in vectors]
    ordered = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in ordered[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    return Counter((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


@pytest.fixture
def embeddings(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(0, 0.1, 4).astype(np.float32).tolist()) for i in range(150)]
    vectors += [(i, vectors[3][1]) for i in range(150, 200)] + [vectors[5], (None, vectors[6][1])]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4), (904, []), (905, [0.0] * 5)]
    return vectors, spark.createDataFrame([(i, v, 0) for i, v in [*vectors, *odd]], "vec_id long, embedding array<float>, cluster int")


def test_clusters(embeddings):
    vectors, table = embeddings
    for k in (12, 500):
        got, centroids = clustered(table.repartition(3), k, 3, 4)
        expected, means = expected_clusters(vectors, k, 3)
        assert Counter(map(tuple, got.collect())) == expected and centroids.tolist() == means
    assert clustered(table.where("false"), 12, 3, 4)[0].count() == 0


def test_clustered_embeddings(spark, tmp_path):
    import hashlib

    rng = np.random.default_rng(9)
    vectors = [(i, rng.normal(0, 0.1, 64).tolist()) for i in range(120)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, centroids = expected_clusters(vectors, 40, 5)
    spread = Counter()
    for _, cluster, distance in expected:
        spread[cluster] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    rows = clustered_embeddings(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in rows} == {(i, c, d, spread[c], sum(spread.values()), digests[c]) for i, c, d in expected}
