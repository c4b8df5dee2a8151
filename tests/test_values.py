"""Query results on the small table of odd rows, compared with plain-Python counts over the same messages."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from statistics import correlation, fmean, linear_regression

import brute
import pyarrow.parquet as pq
import pytest
import regex
from conftest import data_folder, envelope, lexicon_table, post, write_folder

from epiwatch.operators.air_quality import alerts, change_log
from epiwatch.plans import air_quality, analytics, common, decoding, delivery, mentions, review, serving, totals

FOLDER = data_folder("odd")
MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
AS_OF = int(totals.DEFAULT_AS_OF.timestamp() * 1000)


def table(name):
    return pq.read_table(f"{FOLDER}/{name}.parquet").to_pylist()


def ms(instant):
    return round(instant.timestamp() * 1000)


def messages(name, decode):
    """Valid messages by arrival, one per offset, with ``ms`` and the normalised place as ``key``."""
    found = {}
    for row in table(name):
        fields, _ = decode(row["value"])
        if fields:
            fields |= {"ms": ms(row["arrival_ts"]), "part": row["part"], "seq": row["seq"]}
            found[row["part"], row["seq"]] = fields | {"key": brute.norm(fields["location"])}
    return sorted(found.values(), key=lambda m: (m["ms"], m["part"], m["seq"]))


LEXICON = [{**row, "term": row["term"].lower()} for row in table("term_lists")]
TERMS = {row["term"] for row in LEXICON if row["topic"] == "symptoms"}
POSTS = messages("post_messages", brute.decode_post)
READINGS = messages("reading_messages", brute.decode_reading)
for _post in POSTS:
    _post["low"] = _post["text"].lower()
    _post["terms"] = {term for term in TERMS if term in _post["low"]}
LOCATED = [p for p in POSTS if p["location"] != "Empty"]
KEPT = [p for p in LOCATED if p["terms"]]
SEED = {row["location"]: row for row in table("seed_totals")}
SEED_AIR = {row["location"]: row for row in table("seed_air_quality")}


def grouped(rows, *keys):
    """Number of rows and sum of ``counter`` for each combination of the keys."""
    out = defaultdict(lambda: [0, 0])
    for row in rows:
        entry = out[tuple(key(row) for key in keys)]
        entry[0] += 1
        entry[1] += row["counter"]
    return sorted((*key, *values) for key, values in out.items())


def place(row):
    return row["key"]


def start(width):
    return lambda row: row["ms"] - row["ms"] % width


def got(df, *columns):
    """Sorted rows, with timestamps as epoch milliseconds."""
    return sorted(
        tuple(ms(row[c]) if hasattr(row[c], "timestamp") else row[c] for c in columns) for row in df.collect()
    )


def test_windows_and_days(spark):
    hourly = mentions.hourly_mentions_by_location(spark, FOLDER)
    assert got(hourly, "window_start", "location", "posts", "mentions") == grouped(KEPT, start(HOUR), place)
    daily = mentions.daily_mentions_by_location(spark, FOLDER)
    assert got(daily, "epoch_day", "location", "posts", "mentions") == grouped(KEPT, lambda p: p["ms"] // DAY, place)
    slid = [p | {"window": start(5000)(p) - back * 5000} for p in KEPT for back in range(12)]
    sliding = mentions.sliding_mentions_1m(spark, FOLDER)
    assert got(sliding, "window_start", "location", "posts", "mentions") == grouped(slid, lambda p: p["window"], place)


def test_languages_and_topics(spark):
    def hits(column, topics):
        words = defaultdict(set)
        for row in LEXICON:
            if row["topic"] in topics:
                words[row[column]].add(row["term"])
        return words, [p | {"tag": tag} for p in LOCATED for tag, ts in words.items() if any(t in p["low"] for t in ts)]

    languages, tagged = hits("lang", {"symptoms"})
    want = {lang: (n, weight) for lang, n, weight in grouped(tagged, lambda p: p["tag"])}
    by_language = mentions.mentions_by_language(spark, FOLDER)
    assert got(by_language, "lang", "posts", "mentions") == sorted((lang, *want.get(lang, (0, 0))) for lang in languages)

    _, tagged = hits("topic", {"diseases", "depression"})
    by_day = mentions.topic_mentions_by_day(spark, FOLDER)
    assert got(by_day, "epoch_day", "topic", "location", "posts", "mentions") == grouped(
        tagged, lambda p: p["ms"] // DAY, lambda p: p["tag"], place
    )
    by_window = mentions.topic_mentions_by_location_5s(spark, FOLDER)
    assert got(by_window, "window_start", "topic", "location", "posts", "mentions") == grouped(
        tagged, start(5000), lambda p: p["tag"], place
    )

    topics, tagged = hits("topic", {row["topic"] for row in LEXICON})
    with_topic = {key: n for *key, n, _ in grouped(tagged, start(HOUR), place, lambda p: p["tag"]) for key in [tuple(key)]}
    shares = mentions.topic_share_by_hour(spark, FOLDER)
    assert got(shares, "hour_start", "location", "topic", "posts", "topic_posts", "share") == sorted(
        (hour, key, topic, n, with_topic.get((hour, key, topic), 0), with_topic.get((hour, key, topic), 0) / n)
        for hour, key, n, _ in grouped(LOCATED, start(HOUR), place)
        for topic in topics
    )


def test_shares_and_rates(spark):
    def is_symptom(p):
        return p["location"] != "Empty" and bool(p["terms"])

    days = defaultdict(list)
    for p in LOCATED:
        days[p["ms"] // DAY, p["key"]].append(is_symptom(p))
    by_day = mentions.symptom_share_by_location_day(spark, FOLDER)
    assert got(by_day, "epoch_day", "location", "posts", "symptom", "share") == sorted(
        (*key, len(v), sum(v), sum(v) / len(v)) for key, v in days.items()
    )
    minutes = defaultdict(list)
    for p in POSTS:
        minutes[start(MINUTE)(p)].append((p["location"] != "Empty", is_symptom(p)))
    rate = mentions.post_rate_per_minute(spark, FOLDER)
    assert got(rate, "minute_start", "posts", "located", "symptom") == sorted(
        (minute, len(v), sum(a for a, _ in v), sum(b for _, b in v)) for minute, v in minutes.items()
    )


def test_seconds_and_silence(spark):
    seconds = Counter(p["ms"] // 1000 for p in POSTS)
    busiest = sorted(seconds.items(), key=lambda item: (-item[1], item[0]))[:10]
    peaks = totals.peak_post_seconds(spark, FOLDER)
    assert got(peaks, "rank", "epoch_second", "posts") == [(i, *item) for i, item in enumerate(busiest, 1)]
    active = sorted(seconds)
    silent = totals.silent_periods(spark, FOLDER)
    assert got(silent, "first_silent", "last_silent", "seconds") == [
        (a + 1, b - 1, b - a - 1) for a, b in zip(active, active[1:]) if b - a - 1 >= 10
    ]


def test_new_and_stale_locations_and_past_totals(spark):
    seen = {p["key"] for p in KEPT}
    assert {r["location"] for r in mentions.new_locations(spark, FOLDER).collect()} == seen - set(SEED)
    assert {r["location"] for r in mentions.stale_locations(spark, FOLDER).collect()} == set(SEED) - seen
    sums = Counter({location: row["mentions"] or 0 for location, row in SEED.items()})
    for p in KEPT:
        if start(5000)(p) + 5000 <= AS_OF:
            sums[p["key"]] += p["counter"]
    assert got(totals.mention_totals_as_of(spark, FOLDER), "location", "mentions") == sorted(sums.items())


def test_sessions_spikes_and_episodes(spark):
    by_place = defaultdict(list)
    for p in KEPT:
        by_place[p["key"]].append(p)
    sessions, spikes, episodes = [], [], []
    for key, posts in by_place.items():
        burst = []
        for p in [*posts, None]:
            if burst and (p is None or p["ms"] - burst[-1]["ms"] >= 30_000):
                sessions.append((key, burst[0]["ms"], burst[-1]["ms"] + 30_000, len(burst), sum(b["counter"] for b in burst)))
                burst = []
            burst.append(p)
        counts = Counter(start(MINUTE)(p) for p in posts)
        minutes = [
            m for m in sorted(counts) if counts[m] >= max(10, 3 * sum(counts[m - i * MINUTE] for i in range(1, 16)) / 15)
        ]
        spikes += [(m, key, counts[m]) for m in minutes]
        runs = []
        for m in minutes:
            if runs and m - runs[-1][-1] <= 5 * MINUTE:
                runs[-1].append(m)
            else:
                runs.append([m])
        for run in runs:
            end = run[-1] + MINUTE
            inside = [p for p in posts if run[0] <= p["ms"] < end]
            found = Counter(term for p in inside for term in p["terms"])
            air = next((r for r in reversed(READINGS) if r["key"] == key and r["ms"] < end), SEED_AIR.get(key))
            state = (stored_aqi(air), air["severity"] or "") if air else (None, None)
            top = min(found, key=lambda term: (-found[term], term))
            weight = sum(p["counter"] for p in inside)
            episodes.append((key, run[0], end, len(inside), weight, max(counts[m] for m in run), top, *state))
    bursts = analytics.activity_sessions_by_location(spark, FOLDER)
    assert got(bursts, "location", "session_start", "session_end", "posts", "mentions") == sorted(sessions)
    assert got(analytics.mention_spikes(spark, FOLDER), "minute_start", "location", "posts") == sorted(spikes)
    found = analytics.outbreak_episodes(spark, FOLDER)
    assert episodes and got(found, *found.columns) == sorted(episodes)


def stored_aqi(reading):
    return -99 if reading["aqi"] is None else reading["aqi"]


@pytest.mark.parametrize("chunk_seconds", [1, 60, 3600])
def test_change_log_and_alerts(spark, chunk_seconds):
    states = {key: (row["aqi"], row["severity"]) for key, row in SEED_AIR.items()}
    real = {key: (r["aqi"], r["severity"] or "", r["updated_ms"]) for key, r in SEED_AIR.items() if r["aqi"] not in (None, -99)}
    changes, crossed = [], []

    def level(aqi):
        return sum(aqi > threshold for threshold in (50, 100, 150, 200, 300))

    for r in READINGS:
        now = stored_aqi(r), r["severity"] or ""
        if states.get(r["key"]) != now:
            changes.append((r["part"], r["seq"], *now, *states.get(r["key"], (None, None))))
        states[r["key"]] = now
        if now[0] != -99:
            before = real.get(r["key"])
            levels = level(now[0]), level(before[0]) if before else 0
            if levels[0] != levels[1]:
                crossed.append((r["part"], r["seq"], *now, levels[0], *(before or (None, None, None)), levels[1]))
            real[r["key"]] = (*now, r["ms"])
    stored, seed = air_quality.stored_readings(spark, FOLDER), common.seed_air_quality(spark, FOLDER)
    log = change_log(stored, seed, chunk_seconds)
    assert by_offset(log, "aqi", "severity", "prev_aqi", "prev_severity") == sorted(changes)
    found = alerts(stored, seed, chunk_seconds=chunk_seconds)
    columns = ("aqi", "severity", "level", "prev_aqi", "prev_severity", "prev_ms", "prev_level")
    assert by_offset(found, *columns) == sorted(crossed)


def by_offset(df, *columns):
    """Rows sorted by offset, which is unique, so that nulls are never compared."""
    return sorted(tuple(row[c] for c in ("part", "seq", *columns)) for row in df.collect())


def test_air_quality_tables(spark):
    latest = {key: (row["aqi"], row["severity"], row["updated_ms"]) for key, row in SEED_AIR.items()}
    windows = defaultdict(list)
    for r in READINGS:
        if r["ms"] < AS_OF:
            latest[r["key"]] = stored_aqi(r), r["severity"] or "", r["ms"]
        windows[start(5 * MINUTE)(r), r["key"]].append(r["aqi"])
    past = air_quality.air_quality_as_of(spark, FOLDER).collect()
    assert {r["location"]: (r["aqi"], r["severity"], r["updated_ms"]) for r in past} == latest
    series = air_quality.air_quality_series_5m(spark, FOLDER).collect()
    assert len(series) == len(windows)
    for row in series:
        values = windows[ms(row["window_start"]), row["location"]]
        real = [v for v in values if v is not None]
        assert (row["readings"], row["with_aqi"]) == (len(values), len(real))
        assert (row["min_aqi"], row["max_aqi"]) == (min(real, default=None), max(real, default=None))
        assert row["avg_aqi"] == (pytest.approx(fmean(real)) if real else None)


def test_producer_retries(spark):
    bodies = defaultdict(set)
    for row in table("post_messages"):
        if row["value"] is not None:
            bodies[row["value"]].add((ms(row["arrival_ts"]), row["part"], row["seq"]))
    want = [(*min(v)[1:], len(v), max(v)[0] - min(v)[0]) for v in bodies.values() if len(v) > 1]
    assert got(delivery.producer_retries(spark, FOLDER), "first_part", "first_seq", "copies", "span_ms") == sorted(want)


def test_location_spellings_and_merge_candidates(spark):
    counts = Counter(p["location"] for p in POSTS)
    spellings = got(decoding.location_spellings(spark, FOLDER), "location", "normalized", "posts")
    assert spellings == sorted((location, brute.norm(location), n) for location, n in counts.items())
    read = Counter(r["location"] for r in READINGS)

    def merged(location):
        return unicodedata.normalize("NFC", regex.sub(r"^\s+|\s+\Z", "", brute.norm(location).replace("’", "")))

    places = defaultdict(set)
    for location in counts | read:
        places[merged(location)].add(brute.norm(location))
    want = [
        (location, brute.norm(location), merged(location), counts[location], read[location])
        for location in counts | read
        if len(places[merged(location)]) > 1
    ]
    candidates = review.location_merge_candidates(spark, FOLDER)
    assert want and got(candidates, *candidates.columns) == sorted(want)


def occurrences(text, term):
    return [i for i in range(len(text)) if text.startswith(term, i)]


def model_review(posts, terms):
    def free(text, term):
        around = [(text[i - 1 : i], text[i + len(term) : i + len(term) + 1]) for i in occurrences(text, term)]
        return any(all(not c or unicodedata.category(c)[0] not in "LMN" for c in pair) for pair in around)

    out = []
    for term in terms:
        hits = [p for p in posts if term in p["terms"]]
        out.append((term, len(hits), sum(not free(p["low"], term) for p in hits), sum(len(p["terms"]) == 1 for p in hits)))
    return sorted(out)


def model_candidates(posts, least):
    used, symptom = Counter(), Counter()
    for p in posts:
        covered = {i + k for term in p["terms"] for i in occurrences(p["low"], term) for k in range(len(term))}
        runs = regex.finditer(r"[\p{L}\p{M}\p{N}]+", p["low"])
        words = {run[0] for run in runs if covered.isdisjoint(range(*run.span()))}
        used.update(words)
        symptom.update(words if p["terms"] else ())
    n, s = len(posts), sum(bool(p["terms"]) for p in posts)
    return sorted((w, c, symptom[w]) for w, c in used.items() if c >= least and symptom[w] * n > c * s)


def test_lexicon_review(spark):
    found = review.lexicon_term_review(spark, FOLDER)
    assert got(found, "term", "posts", "embedded_posts", "sole_posts") == model_review(LOCATED, TERMS)
    candidates = review.lexicon_term_candidates(spark, FOLDER, min_posts=5)
    want = model_candidates(LOCATED, 5)
    assert want and got(candidates, "word", "posts", "symptom") == want


def test_lexicon_review_of_awkward_texts(spark):
    """Terms that overlap themselves or each other, stand next to rare characters, or need escaping."""
    terms = ["flu", "la la", "dry cough", "cough fit", "38°", "a.b"]
    texts = [
        "influence", "\U0001d4b3flu", "🤒flu🤒", "la la la land", "dry cough fit again", "at 38°c now", "a.b axb", "axb", "",
        "flu again and again", "again", "plain \ue000 words",
    ]
    posts = [{"low": text, "terms": {term for term in terms if term in text}} for text in texts]
    folder = write_folder(
        {
            "post_messages": envelope([(post(text, 1, "Paris"), 1_700_000_000_000 + i, 0, i) for i, text in enumerate(texts)]),
            "term_lists": lexicon_table([("symptoms", "en", term) for term in terms]),
        }
    )
    found = review.lexicon_term_review(spark, folder)
    assert got(found, "term", "posts", "embedded_posts", "sole_posts") == model_review(posts, terms)
    candidates = review.lexicon_term_candidates(spark, folder, min_posts=1)
    assert got(candidates, "word", "posts", "symptom") == model_candidates(posts, 1)


def test_episodes_written_twice_stay_the_same(spark, tmp_path):
    first = analytics.outbreak_episodes(spark, FOLDER, table=str(tmp_path / "episodes")).collect()
    again = analytics.outbreak_episodes(spark, FOLDER, table=str(tmp_path / "episodes")).collect()
    assert sorted(first) == sorted(again)


def test_merged_location_keys(spark):
    def merged(key):
        return unicodedata.normalize("NFC", regex.sub(r"^\s+|\s+\Z", "", key.replace("’", "")))

    old_totals = totals.symptom_totals(spark, FOLDER).collect()
    old_air = air_quality.air_quality_table(spark, FOLDER).collect()
    keys, want = defaultdict(set), defaultdict(lambda: [None] * 5)
    for row in old_totals:
        keys[merged(row["location"])].add(row["location"])
        entry = want[merged(row["location"])]
        entry[:2] = (entry[0] or 0) + row["mentions"], max(filter(None, (entry[1], row["updated_ms"])), default=None)
    for row in sorted(old_air, key=lambda r: (-(r["updated_ms"] or 0), r["location"])):
        keys[merged(row["location"])].add(row["location"])
        entry = want[merged(row["location"])]
        if entry[4] is None:
            entry[2:] = row["aqi"], row["severity"], row["updated_ms"]
    found = {row[0]: tuple(row)[1:] for row in review.merge_location_keys(spark, FOLDER).collect()}
    assert found == {key: (len(keys[key]), *entry) for key, entry in want.items()}


def test_trends_are_least_squares_lines(spark):
    minutes = [start(MINUTE)(p) for p in KEPT]
    span = range(min(minutes), max(minutes) + 1, MINUTE)
    counts = defaultdict(Counter)
    for p in KEPT:
        counts[p["key"]][start(MINUTE)(p)] += 1
    found = {row[0]: tuple(row)[1:] for row in analytics.mention_trend_by_location(spark, FOLDER, min_active=5).collect()}
    assert found.keys() == {key for key, active in counts.items() if len(active) >= 5}
    for key, (active, slope, intercept) in found.items():
        line = linear_regression(range(len(span)), [counts[key][m] for m in span])
        assert active == len(counts[key]) and (slope, intercept) == pytest.approx(tuple(line), abs=1e-9)


def test_hourly_mentions_beside_air_quality(spark):
    posts, air = defaultdict(list), defaultdict(list)
    for p in KEPT:
        posts[start(HOUR)(p), p["key"]].append(p["counter"])
    for r in READINGS:
        air[start(HOUR)(r), r["key"]].append(r["aqi"])
    rows = air_quality.mentions_and_aqi_hourly(spark, FOLDER).collect()
    assert len(rows) == len(posts.keys() | air.keys())
    for row in rows:
        key = ms(row["hour_start"]), row["location"]
        real = [aqi for aqi in air[key] if aqi is not None]
        assert (row["posts"], row["mentions"], row["readings"]) == (len(posts[key]), sum(posts[key]), len(air[key]))
        assert row["avg_aqi"] == (pytest.approx(fmean(real)) if real else None)


def test_any_pattern_finds_what_it_says(spark):
    """Random patterns and places of few letters, so that many match; with repeated, empty and missing places."""
    import random

    from epiwatch.operators.search import search

    rng = random.Random(8)
    word = lambda most: "".join(rng.choices("abAé_%", k=rng.randint(0, most)))
    places = [(word(8), i) for i in range(150)] + [("", 1), ("ab", 2), ("ab", 2), (None, 3)]
    patterns = [(i, rng.choice(["", "%"]) + word(5) + rng.choice(["", "%"])) for i in range(200)]
    expected = []
    for pattern_id, pattern in patterns:
        lead = pattern.startswith("%")
        rest = pattern[lead:]
        trail = rest.endswith("%")
        needle = rest[: len(rest) - trail].lower()
        for place, n in places:
            low = (place or "").lower()
            ends = (lead or low.startswith(needle)) and (trail or low.endswith(needle)) and (lead or trail or low == needle)
            if place is not None and needle in low and ends:
                expected.append((pattern_id, pattern, place, n))
    table = spark.createDataFrame(places, "location string, pattern long")
    got = search(table.withColumnRenamed("pattern", "n"), spark.createDataFrame(patterns, "pattern_id long, pattern string"))
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) > 1000


def test_searches_match_patterns(spark):
    def matches(pattern, location):
        needle, location = pattern.lower(), location.lower()
        lead = needle.startswith("%")
        needle = needle[lead:]
        trail = needle.endswith("%")
        needle = needle[: len(needle) - trail]
        if lead and trail:
            return needle in location
        return location.endswith(needle) if lead else location.startswith(needle) if trail else location == needle

    stored = [row["location"] for row in totals.symptom_totals(spark, FOLDER).collect()]
    patterns = {row["pattern_id"]: row["pattern"] for row in table("search_patterns")}
    found = serving.search_mention_totals(spark, FOLDER)
    want = [(i, location) for i, pattern in patterns.items() for location in stored if matches(pattern, location)]
    assert got(found, "pattern_id", "location") == sorted(want)


def test_rejections_and_partitions(spark):
    refused, parts = defaultdict(set), {}
    for topic, name, decode in (
        ("posts", "post_messages", brute.decode_post),
        ("readings", "reading_messages", brute.decode_reading),
    ):
        rows, valid = defaultdict(list), defaultdict(set)
        for row in table(name):
            _, reason = decode(row["value"])
            rows[row["part"]].append((row["seq"], ms(row["arrival_ts"])))
            if reason:
                hour = ms(row["arrival_ts"]) // HOUR * HOUR
                refused[topic, reason, hour].add((row["part"], row["seq"]))
            else:
                valid[row["part"]].add(row["seq"])
        for part, found in rows.items():
            seqs, times = zip(*found)
            parts[topic, part] = (
                len(found), len(set(seqs)), min(seqs), max(seqs), min(times), max(times), len(valid[part])
            )
    summary = decoding.rejection_summary(spark, FOLDER)
    assert got(summary, "topic", "reason", "hour_start", "messages") == sorted((*k, len(v)) for k, v in refused.items())
    columns = ("row_count", "messages", "min_seq", "max_seq", "first_arrival", "last_arrival", "valid")
    profile = delivery.partition_profile(spark, FOLDER)
    assert got(profile, "topic", "part", *columns) == sorted((*key, *values) for key, values in parts.items())


def test_air_quality_summaries(spark):
    latest = {key: (row["aqi"], row["severity"]) for key, row in SEED_AIR.items()}
    latest |= {r["key"]: (stored_aqi(r), r["severity"] or "") for r in READINGS}
    labels = defaultdict(list)
    for aqi, severity in latest.values():
        labels[severity].append(aqi)
    for row in air_quality.air_quality_by_severity(spark, FOLDER).collect():
        values = labels.pop(row["severity"])
        real = [v for v in values if v not in (None, -99)]
        assert (row["locations"], row["with_aqi"], row["max_aqi"]) == (len(values), len(real), max(real, default=None))
        assert row["avg_aqi"] == (pytest.approx(fmean(real)) if real else None)
    assert not labels

    sums = Counter({key: row["mentions"] or 0 for key, row in SEED.items()})
    for p in KEPT:
        sums[p["key"]] += p["counter"]
    joined = air_quality.mentions_with_air_quality(spark, FOLDER).collect()
    assert {row["location"]: tuple(row)[1:] for row in joined} == {
        key: (sums.get(key), *latest.get(key, (None, None))) for key in sums.keys() | latest.keys()
    }


def test_correlation_of_hours(spark):
    hours = defaultdict(list)
    for row in air_quality.mentions_and_aqi_hourly(spark, FOLDER).collect():
        if row["avg_aqi"] is not None:
            hours[row["location"]].append((row["posts"], row["avg_aqi"]))
    found = {row["location"]: row for row in air_quality.aqi_mention_correlation(spark, FOLDER).collect()}
    assert found.keys() == {key for key, pairs in hours.items() if len(pairs) >= 3}
    for key, row in found.items():
        posts, air = zip(*hours[key])
        varied = len(set(posts)) > 1 and len(set(air)) > 1
        assert row["hours"] == len(posts)
        assert row["correlation"] == (pytest.approx(correlation(posts, air), abs=1e-9) if varied else None)


def test_daily_highest_totals(spark):
    versions = defaultdict(list)
    for row in totals.mention_history(spark, FOLDER).collect():
        versions[row["epoch_day"], row["location"]].append(row["mentions"])
    found = totals.daily_max_totals(spark, FOLDER)
    assert got(found, "epoch_day", "location", "mentions", "versions") == sorted(
        (*key, max(values), len(values)) for key, values in versions.items()
    )
