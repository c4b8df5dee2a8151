"""Fingerprints, licence scans, vector search, language and toxicity models, on invented rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from epiwatch.llm import metric_search
from epiwatch.llm.edit_fingerprints import document_fingerprints, edited_fingerprints, fingerprints, likeness, near_copies
from epiwatch.llm.language_id import SPAN, ByteTagger, held_out, letter_words, predicted_languages, trained_tagger, word_parts
from epiwatch.llm.license_scan import PHRASES, TEMPLATES, license_spans, scan_text
from epiwatch.llm.metric_search import top_matches, whole_vectors
from epiwatch.llm.toxicity import LexiconAutomaton, fit_weights, learn_lexicon, quoted, toxicity, trained_toxicity


def invented(rng: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def test_fingerprints_follow_edits():
    rng = random.Random(2)
    text = invented(rng, "abcdefgh é", 1500)
    changed = text[:700] + "!!" + text[705:4000] + text[4001:]
    a, b, c, d = fingerprints([text, changed, invented(rng, "abcdefgh é", 1500), text])
    assert a == d and likeness(a, b) > 0.85 and likeness(a, c) < 0.3
    assert fingerprints(["", "x", ""])[::2] == ["", ""] and likeness("", "") == 1 and likeness("", a) == 0


def test_an_insertion_is_paid_for_once():
    text = invented(random.Random(12), "abcdefgh é", 30_000)
    a, b = fingerprints([text, "One more sentence. " + text])
    assert likeness(a, b) > 0.8


def test_short_texts_differ():
    made = fingerprints(["x", "xx", "xy", "a cat", "a dog", "all is well", "a long way"])
    assert all(likeness(a, b) < 0.8 for i, a in enumerate(made) for b in made[:i])


def test_gradually_changing_copies(spark):
    """Every version is like the one before, and the later ones are unlike the first."""
    rng = random.Random(4)
    versions = [invented(rng, "abcdefgh", 600)]
    for i in range(12):
        at = len(versions[-1]) - 250 * (i + 1)
        versions.append(versions[-1][:at] + invented(rng, "abcdefgh", 60)[:250] + versions[-1][at + 250 :])
    docs = spark.createDataFrame(list(enumerate(versions)), "doc_id long, text string")
    prints = fingerprints(versions)
    expected = {i for i in range(13) if any(likeness(prints[i], prints[j]) >= 0.8 for j in range(i))}
    assert any(likeness(prints[0], prints[i]) < 0.8 for i in expected)
    assert {r.doc_id for r in near_copies(document_fingerprints(docs)).collect()} == expected


def test_every_document_with_an_earlier_near_copy_is_found(spark):
    """Families of copies with edits, texts that share a beginning, rows that repeat; against all pairs."""
    rng = random.Random(14)
    sources = [invented(rng, "abcdefgh é", n) for n in (60, 150, 400)]
    texts = [sources[i % 3][:200] + invented(rng, "abcdefgh é", rng.randint(20, 200)) for i in range(60)]
    for i in range(120):
        text = sources[i % 3]
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(text))
            text = text[:at] + invented(rng, "abc", rng.randint(0, 4)) + text[at + rng.randint(0, 30) :]
        texts.append(text)
    rng.shuffle(texts)
    prints = fingerprints(texts)
    expected = {i for i in range(180) if any(likeness(prints[i], prints[j]) >= 0.8 for j in range(i))}
    docs = spark.createDataFrame([*enumerate(texts), (7, texts[7]), (None, texts[7])], "doc_id long, text string")
    rows = near_copies(document_fingerprints(docs)).collect()
    assert {r.doc_id for r in rows} == expected and len(rows) == len(expected) > 50
    assert all(r.copy_of < r.doc_id and likeness(prints[r.doc_id], prints[r.copy_of]) == r.likeness for r in rows)


def test_equal_fingerprints_meet_by_a_digest(spark):
    """Whole fingerprints are long, so they are not shuffled again to find equal ones."""
    docs = spark.createDataFrame([(1, "abc " * 99), (2, "abc " * 99), (3, "xyz")], "doc_id long, text string")
    copies = near_copies(document_fingerprints(docs))
    assert [tuple(r) for r in copies.collect()] == [(2, 1, 1.0)]
    plan = copies._jdf.queryExecution().executedPlan().toString()
    assert any("Join" in line and "[digest#" in line for line in plan.splitlines())


def test_edited_fingerprints_and_copies(spark):
    rng = random.Random(8)
    texts = {3 * i: invented(rng, "abcdef漢😀", rng.randint(0, 300)) for i in range(80)} | {5: None, 7: "", 400: "z"}
    texts[500] = texts[30] = invented(rng, "abcdef", 400)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(None, "x", 1)], "doc_id long, text string, part int")
    rows = edited_fingerprints(docs.repartition(6)).collect()
    ids = sorted(texts)
    following = dict(zip(ids, ids[1:] + ids[:1]))
    assert sorted(r.doc_id for r in rows) == ids
    for r in rows:
        text, after = texts[r.doc_id] or "", texts[following[r.doc_id]] or ""
        half = len(text) // 2
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert [r.fingerprint] == fingerprints([text]) and r.n_chars == len(text)
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    found = {(r.doc_id, r.copy_of) for r in near_copies(document_fingerprints(docs)).collect()}
    assert (500, 30) in found
    assert edited_fingerprints(docs.where("false")).count() == 0
    assert edited_fingerprints(docs.where("doc_id = 400")).first().near_next == 1


def test_licence_phrases_and_templates(spark):
    rng = random.Random(5)
    vocabulary = " ".join([*PHRASES, *TEMPLATES.values()]).split() + ["MIT,", "é", "x-y"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60)) + rng.choices([*PHRASES], k=rng.randint(0, 3))) for _ in range(300)]
    texts += [None, "", "Under the MIT License; under-the mit license", "cc by nc cc by nc"]
    for text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(i, label) for phrase, label in PHRASES.items() for n in [len(phrase.split())] for i in range(len(words)) if words[i : i + n] == phrase.split()]
        got = scan_text(text)
        assert got[:2] == (len(words), len(places))
        assert got[2:4] == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert got[4] == ",".join(sorted({label for _, label in places}))
        assert set(got[4].split(",")) - {""} <= set(got[5].split(","))
    notice = TEMPLATES["bsd"].replace("forms", "form") + " more words"
    rows = license_spans(spark.createDataFrame([(1, notice, "a"), (2, None, "b")], "doc_id long, text string, labels string")).collect()
    assert [(r.labels, r.spans) for r in rows] == [("bsd", "bsd:0-20"), ("", "")] and 0.6 < rows[0].score < 1


@pytest.mark.parametrize("label", TEMPLATES)
def test_each_notice_has_its_own_label(label):
    words = TEMPLATES[label].split()
    assert scan_text(f"Some code. {' '.join(words)} More code.")[5].split(",")[-1] == label
    if len(words) > 20:
        assert scan_text(" ".join(words[:3] + ["really"] + words[3:]))[5] == label


def test_exact_search(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "PAGE", 8)
    rng = np.random.default_rng(1)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(0, 0.2, (300, 6)))}
    vectors |= {i: vectors[3] for i in range(300, 400)}
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, vectors[1]), (904, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    whole = whole_vectors(table, 256)
    got = top_matches(whole.where("vec_id % 10 = 0"), whole, 5, shard_rows=150, query_rows=20).collect()
    exact = {i: np.floor(256 * np.array(v)) for i, v in vectors.items()} | {904: np.zeros(6)}
    expected = {
        (q, rank + 1, i, int(-s))
        for q in exact
        if q % 10 == 0
        for rank, (s, i) in enumerate(sorted((-(exact[q] @ v), i) for i, v in exact.items() if i != q)[:5])
    }
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == expected
    assert top_matches(whole.where("false"), whole.where("false"), 5).count() == 0


def test_a_tree_search_takes_each_page_with_many_queries_and_leaves_far_ones_out(monkeypatch):
    """Two far clusters, copies with tied scores, repeated ids, fewer vectors than asked for."""
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.normal(size=(4000, 8)) * 40)
    vectors[:2000, 0] += 5000
    vectors[2000:, 1] += 5000
    vectors[100:500] = vectors[7]
    ids = np.r_[np.arange(3990), np.arange(10)]
    asked = np.arange(0, 4000, 10)
    added, add = [], metric_search.BestMatches.add
    monkeypatch.setattr(metric_search.BestMatches, "add", lambda self, *given: added.append(given[1].size) or add(self, *given))
    best = metric_search.MetricTree(vectors, ids).search(vectors[asked], ids[asked], 5)
    for row, query in enumerate(asked):
        others = np.flatnonzero(ids != ids[query])
        expected = sorted(zip(-(vectors[others] @ vectors[query]), ids[others]))[:5]
        assert list(zip(-best.scores[row], best.ids[row])) == expected
    assert len(added) < len(asked) and sum(added) < 0.6 * len(asked) * len(vectors)
    few = metric_search.MetricTree(vectors[:3], ids[:3]).search(vectors[:1], ids[:1], 5)
    assert np.isfinite(few.scores).sum() == 2


def test_vectors_are_made_once_for_a_search(spark):
    made = spark.sparkContext.accumulator(0)

    def work(rows):
        for batch in rows:
            made.add(batch.num_rows)
            yield batch

    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(30)], "vec_id long, vector array<double>")
    vectors = table.mapInArrow(work, table.schema)
    found = top_matches(vectors.where("vec_id < 3"), vectors, 1).collect()
    assert {(r.query_id, r.vec_id, r.score) for r in found} == {(0, 1, 1), (1, 29, 30), (2, 29, 59)}
    assert made.value == 60


def test_gradients_match_differences():
    tagger, rows, target = ByteTagger(["a", "b"]), np.array([[97, 98, 99, 0], [120, 0, 0, 0]], np.uint8), np.array([0, 1])
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}

    def loss() -> float:
        logs = tagger.label(rows)[0]
        return -sum(logs[i, p, target[i]] for i in range(2) for p in range(4) if rows[i, p]) / 4

    made = tagger.gradients(rows, target)
    for name, place in (("ahead_gates", (1, 3)), ("back_state", (2, 2)), ("ahead_input", (97, 5)), ("back_input", (98, 40)), ("out", (3, 1))):
        weights = tagger.weights[name]
        weights[place] += 1e-4
        up = loss()
        weights[place] -= 2e-4
        assert made[name][place] == pytest.approx((up - loss()) / 2e-4, abs=2e-4)
        weights[place] += 1e-4


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    kinds = {"aa": "aeioudfgh", "bb": "aeiouklmn", "cc": "èéêàprst"}
    rows = [(i, invented(rng, kinds[lang], 30), lang) for i in range(240) for lang in [list(kinds)[i % 3]]]
    rows += [(900, None, "aa"), (901, "12 !", "bb"), (902, "", None), (None, "klmn", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = predicted_languages(docs, trained_tagger(docs)).collect()
    kept = {r.doc_id for r in docs.where(held_out()).collect()}
    true = {i: lang for i, _, lang in rows}
    right = [r.lang_pred == true[r.doc_id] for r in got if r.doc_id in kept and r.doc_id < 900]
    assert len(right) > 20 and np.mean(right) > 0.95
    assert {r.lang_pred for r in got if r.doc_id and r.doc_id >= 900} == {"und"} and all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in predicted_languages(docs, None).collect()} == {"und"}


def test_letters_and_parts_of_words():
    assert letter_words("½ ² ① Ⅷ 12 _") == [] and letter_words("x²y Été") == ["x", "y", "été"]
    for word in ("漢字仮名交じり文の長い言葉", "a" * 40, "éa" * 20, "short"):
        parts = word_parts(word)
        assert "".join(p.decode() for p in parts) == word and max(map(len, parts)) <= SPAN


def test_scripts_without_spaces(spark):
    """Texts in which words run together are told apart by their characters."""
    rng = random.Random(13)
    kinds = {"zh": "的一是不了人我在有他這為之大來", "th": "กขคงจชซญดตถทธน"}
    rows = [(i, "".join(rng.choices(kinds[lang], k=60)), lang) for i in range(200) for lang in [list(kinds)[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = predicted_languages(docs, trained_tagger(docs)).where(held_out()).collect()
    assert len(got) > 20 and all(r.lang_pred == rows[r.doc_id][2] for r in got)


def within_one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + 1 :] == b[at + 1 :] or a[at:] == b[at + 1 :] or a[at + 1 :] == b[at:]


def test_lexicon_automaton():
    rng = random.Random(6)
    terms = ["abcab", "bcabca", "cab", "aabb*"]
    automaton = LexiconAutomaton(terms)
    for _ in range(5000):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 8)))
        exact = word in terms or word.startswith("aabb")
        near = any(within_one_edit(word, t) for t in terms[:2])
        assert automaton.match(word) == (2 if exact else int(near)), word


def test_rare_terms_are_learned(spark):
    """The insults are made up for the test; one is common, and one is in few of the toxic texts."""
    rng = random.Random(10)
    rows = [(i, invented(rng, "abcdefghij", 20) + (" zoggle" if i % 4 == 0 else "")) for i in range(4000)]
    rows += [(i, invented(rng, "klmnopqrst", 20) + " vrumpf") for i in range(4000, 4012)]
    labels = [(i, int(i % 4 == 0 or i >= 4000)) for i, _ in rows]
    docs, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    assert {"zoggle", "vrumpf"} <= set(trained_toxicity(docs, known).terms)


def test_words_of_a_copied_text_are_no_terms(spark):
    """The insult is made up for the test. One toxic text has 40 near copies, whose own words tell nothing of toxicity."""
    rng = random.Random(12)
    rows = [(i, invented(rng, "abcdefghij", 20) + (" zoggle" if i % 4 == 0 else "")) for i in range(400)]
    copied = invented(rng, "klmnopqrst", 60)
    rows += [(i, f"{copied} zoggle {i}") for i in range(400, 440)]
    labels = [(i, int(i % 4 == 0 or i >= 400)) for i, _ in rows]
    docs, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    terms = trained_toxicity(docs, known).terms
    assert "zoggle" in terms and not set(copied.split()) & set(terms)


def test_misspelled_words_on_a_stem():
    """The insult is made up for the test; half of the texts have it with an ending only."""
    counts = {"zoggle": (40, 0), "zoggles": (40, 0), "zoggl*": (80, 0), "zoggle*": (80, 0), "zoggles*": (40, 0)}
    automaton = LexiconAutomaton(learn_lexicon(counts, 80, 400))
    assert [automaton.match(w) for w in ("zoggle", "zogglers", "zogle", "z0ggle", "other")] == [2, 2, 1, 1, 0]


def test_toxicity_of_held_out_texts(spark):
    """The insults are made up for the test."""
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(400):
        words = invented(rng, "abcdefghij", 40).split()
        if i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(["zoggle", "Vrumpf!"])
        rows.append((i, " ".join(words), 1))
        labels.append((i, int(i % 4 == 0)))
    rows += [(900, None, 0), (901, "", 0), (902, "you zogle", 0), (903, 'they said "zoggle" there', 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    known = spark.createDataFrame([*labels, (903, None), (None, 1)], "doc_id long, toxic int")
    model = trained_toxicity(docs, known)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity(model, docs["text"]).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400))
    assert scores[900] == scores[901] < 0.5 and scores[901] < scores[902] and scores[903] < 0.5
    assert trained_toxicity(docs, known.where("false")).terms == []


def test_weights_settle_when_misspellings_say_little():
    """Half of all texts have a misspelled hit by chance, and plain hits tell the toxic ones."""
    rng = np.random.default_rng(3)
    labels = (np.arange(5000) % 5 == 0).astype(float)
    plain = 1 - 0.5 ** (labels * rng.integers(1, 6, 5000))
    features = np.column_stack((np.ones(5000), plain, 1 - 0.5 ** rng.integers(0, 8, 5000), np.zeros(5000)))
    weights = fit_weights(features, labels)
    assert abs(weights).max() < 50 and ((features @ weights >= 0) == (labels == 1)).all()


def test_quotation():
    text = 'she wrote "what a clown" and left'
    assert quoted(text, text.index("clown"), text.index("clown") + 5)
    assert not quoted(text, text.index("left"), len(text))
