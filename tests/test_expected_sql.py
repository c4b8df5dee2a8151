"""Queries against their expected-result SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from conftest import data_folder

from epiwatch.plans import delivery, serving

TABLES = ["post_messages", "reading_messages", "day_history", "search_patterns"]

CASES = [
    (serving.top_locations_by_day, serving.TOP_LOCATIONS_BY_DAY_SQL),
    (serving.top_locations_by_day_rows, serving.TOP_HISTORY_ROWS_BY_DAY_SQL),
    (serving.search_day_history, serving.DAY_HISTORY_SEARCH_SQL),
    (delivery.repeated_deliveries, delivery.REPEATED_DELIVERIES_SQL),
    (delivery.offset_gaps, delivery.OFFSET_GAPS_SQL),
    (delivery.late_messages, delivery.LATE_MESSAGES_SQL),
]


def _plain(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()
        return int(v.timestamp() * 1000)
    return v


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql(spark, name, query, sql):
    folder = data_folder(name)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = sorted(tuple(_plain(v) for v in r) for r in con.execute(sql).fetchall())
    df = query(spark, folder)
    got = sorted(tuple(_plain(r[c]) for c in df.columns) for r in df.collect())
    assert got == want
