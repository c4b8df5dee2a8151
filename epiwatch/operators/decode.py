"""Decoding of topic messages into typed posts and readings, and their rejects.

A post needs ``tweet`` (string), ``createdAt`` (long) and ``location``
(string, ``""`` allowed); ``counter`` defaults to 1 and ``updatedAt`` to 0 when
absent or null, and must be a long otherwise. A reading needs ``location``;
``createdAt`` and ``aqi`` are optional longs and ``severity`` an optional string.
Unknown members are ignored. See :mod:`epiwatch.functions.json_fields` for the
strictness rules.

The parsed document is bound once per row (see
:mod:`epiwatch.functions.columns`); without that, filters on decoded fields
would re-parse the message once per field reference.

Rows that share ``(part, seq)`` are copies of one delivery. The per-row
functions here keep copies; :func:`one_per_message` removes them, and callers
apply it after filtering and projecting so the shuffle carries as little as
possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiwatch.functions import json_fields as J
from epiwatch.functions.columns import compute_once

MALFORMED = "malformed_json"
SCHEMA_MISMATCH = "schema_mismatch"

ENVELOPE_COLUMNS = ["value", "arrival_ts", "part", "seq"]
POST_COLUMNS = ["part", "seq", "arrival_ts", "text", "created_at", "location", "counter", "updated_at"]
READING_COLUMNS = ["part", "seq", "arrival_ts", "location", "created_at", "aqi", "severity"]


def _reason(strict: Column, fits: Column) -> Column:
    return F.when(~strict, F.lit(MALFORMED)).when(~fits, F.lit(SCHEMA_MISMATCH))


def classify_posts(raw: DataFrame) -> DataFrame:
    """Envelope columns plus the decoded post fields and ``reason`` (null when the post is valid)."""
    doc = J.wrapped_document(F.col("value"))
    staged = raw.withColumn("_doc", doc)
    d = F.col("_doc")
    tweet, created, loc = J.member(d, "tweet"), J.member(d, "createdAt"), J.member(d, "location")
    counter, updated = J.member(d, "counter"), J.member(d, "updatedAt")
    fits = (
        J.is_string(tweet)
        & J.is_integral_long(created)
        & J.is_string(loc)
        & J.optional_long_ok(counter)
        & J.optional_long_ok(updated)
    )
    fields = {
        "text": J.string_value(tweet),
        "created_at": J.long_value(created),
        "location": J.string_value(loc),
        "counter": J.optional_long(counter, F.lit(1).cast("bigint")),
        "updated_at": J.optional_long(updated, F.lit(0).cast("bigint")),
        "reason": _reason(J.is_strict_json(F.col("value"), d), fits),
    }
    return compute_once(staged, ENVELOPE_COLUMNS, fields)


def classify_readings(raw: DataFrame) -> DataFrame:
    """Envelope columns plus the decoded reading fields and ``reason`` (null when valid)."""
    staged = raw.withColumn("_doc", J.wrapped_document(F.col("value")))
    d = F.col("_doc")
    loc, created = J.member(d, "location"), J.member(d, "createdAt")
    aqi, severity = J.member(d, "aqi"), J.member(d, "severity")
    fits = (
        J.is_string(loc)
        & J.optional_long_ok(created)
        & J.optional_long_ok(aqi)
        & J.optional_string_ok(severity)
    )
    fields = {
        "location": J.string_value(loc),
        "created_at": J.optional_long(created),
        "aqi": J.optional_long(aqi),
        "severity": J.optional_string(severity),
        "reason": _reason(J.is_strict_json(F.col("value"), d), fits),
    }
    return compute_once(staged, ENVELOPE_COLUMNS, fields)


def decode_posts(raw: DataFrame) -> DataFrame:
    """Valid posts, one row per delivered row (copies kept)."""
    return classify_posts(raw).where(F.col("reason").isNull()).select(*POST_COLUMNS)


def decode_readings(raw: DataFrame) -> DataFrame:
    """Valid readings, one row per delivered row (copies kept)."""
    return classify_readings(raw).where(F.col("reason").isNull()).select(*READING_COLUMNS)


def one_per_message(df: DataFrame) -> DataFrame:
    """Keep one row per ``(part, seq)``.

    Rows sharing ``(part, seq)`` are identical copies, and every column here is
    derived from the row alone, so a plain ``distinct`` is exact. It plans as a
    hash aggregate with a map-side partial step; copies are usually adjacent in
    delivery, so most are dropped before the shuffle.
    """
    return df.distinct()


def rejected(classified: DataFrame, topic: str) -> DataFrame:
    """Rejected messages of one topic with their reason, one row per ``(part, seq)``."""
    return one_per_message(
        classified.where(F.col("reason").isNotNull()).select(
            F.lit(topic).alias("topic"), "part", "seq", "arrival_ts", "value", "reason"
        )
    )
