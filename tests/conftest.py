"""Shared fixtures: one local Spark session, the test-data folder and small hand-built tables."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epiwatch.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="epiwatch-tests-")
    session = build_session("local[4]", "epiwatch-tests", 8, checkpoint_dir=os.path.join(scratch, "state"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(name: str) -> str:
    """``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd`` under the test-data root."""
    return os.path.join(DATA_ROOT, name)


ENVELOPE = pa.schema(
    [("value", pa.string()), ("arrival_ts", pa.timestamp("ms", tz="UTC")), ("part", pa.int32()), ("seq", pa.int64())]
)


def write_folder(tables: dict[str, pa.Table]) -> str:
    """Write the given tables as ``<name>.parquet`` into a fresh folder and return it."""
    folder = tempfile.mkdtemp(prefix="epiwatch-case-")
    for name, table in tables.items():
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


def envelope(rows: list[tuple]) -> pa.Table:
    """Rows of (value, arrival epoch ms, part, seq)."""
    import datetime as dt

    return pa.Table.from_pylist(
        [
            {
                "value": v,
                "arrival_ts": dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc),
                "part": p,
                "seq": s,
            }
            for v, ms, p, s in rows
        ],
        schema=ENVELOPE,
    )


def post(tweet, created=None, location=None, counter=None, **extra) -> str:
    body = {"tweet": tweet}
    if created is not None:
        body["createdAt"] = created
    if location is not None:
        body["location"] = location
    if counter is not None:
        body["counter"] = counter
    body.update(extra)
    return json.dumps(body, ensure_ascii=False)


LEXICON_ROWS = [
    ("symptoms", "en", "flu"),
    ("symptoms", "en", "fever"),
    ("symptoms", "es", "tos"),
    ("symptoms", "fr", "la toux"),
    ("symptoms", "pt", "febre"),
    ("symptoms", "de", "Husten"),
    ("symptoms", "ru", "грипп"),
    ("symptoms", "zh", "咳嗽"),
    ("symptoms", "en", "fever"),
    ("diseases", "en", "flu"),
    ("depression", "en", "depressed"),
]


def lexicon_table(rows=LEXICON_ROWS) -> pa.Table:
    return pa.Table.from_pylist(
        [{"topic": t, "lang": l, "term": w} for t, l, w in rows],
        schema=pa.schema([("topic", pa.string()), ("lang", pa.string()), ("term", pa.string())]),
    )


def seed_totals_table(rows) -> pa.Table:
    return pa.Table.from_pylist(
        [{"location": l, "mentions": m, "updated_ms": u} for l, m, u in rows],
        schema=pa.schema([("location", pa.string()), ("mentions", pa.int64()), ("updated_ms", pa.int64())]),
    )


def seed_air_table(rows) -> pa.Table:
    return pa.Table.from_pylist(
        [{"location": l, "aqi": a, "severity": s, "updated_ms": u} for l, a, s, u in rows],
        schema=pa.schema(
            [("location", pa.string()), ("aqi", pa.int64()), ("severity", pa.string()), ("updated_ms", pa.int64())]
        ),
    )


def history_table(rows) -> pa.Table:
    return pa.Table.from_pylist(
        [{"epoch_day": d, "mentions": m, "location": l} for d, m, l in rows],
        schema=pa.schema([("epoch_day", pa.int64()), ("mentions", pa.int64()), ("location", pa.string())]),
    )


def patterns_table(rows) -> pa.Table:
    return pa.Table.from_pylist(
        [{"pattern_id": i, "pattern": p} for i, p in rows],
        schema=pa.schema([("pattern_id", pa.int64()), ("pattern", pa.string())]),
    )


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
