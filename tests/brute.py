"""Plain-Python models of the decoding and filtering rules, for checking the Spark jobs.

Everything here runs row by row on small inputs; it is deliberately written
without Spark so that the two implementations share no code.
"""

from __future__ import annotations

import json
import math

I64_MIN, I64_MAX = -(2**63), 2**63 - 1


class _Reject(Exception):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("duplicate")
    return dict(pairs)


def _no_constant(name):
    raise _Reject(name)


def strict_load(text):
    """The parsed value, or raise _Reject for anything but one strict JSON value."""
    if text is None:
        raise _Reject("null")
    try:
        return json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_no_constant)
    except (ValueError, _Reject) as e:
        raise _Reject(str(e)) from None


def as_long(v):
    """A JSON number with an integral value in range, else None."""
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if I64_MIN <= v <= I64_MAX else None
    if isinstance(v, float):
        if math.isfinite(v) and v == math.floor(v) and I64_MIN <= v < 2.0**63:
            return int(v)
    return None


def decode_post(value):
    """(fields, None) for a valid post or (None, reason)."""
    try:
        doc = strict_load(value)
    except _Reject:
        return None, "malformed_json"
    if not isinstance(doc, dict):
        return None, "schema_mismatch"
    tweet, loc = doc.get("tweet"), doc.get("location")
    created = as_long(doc.get("createdAt"))
    if not isinstance(tweet, str) or not isinstance(loc, str) or created is None:
        return None, "schema_mismatch"
    out = {"text": tweet, "created_at": created, "location": loc}
    for name, col, default in (("counter", "counter", 1), ("updatedAt", "updated_at", 0)):
        raw = doc.get(name)
        if raw is None:
            out[col] = default
        else:
            v = as_long(raw)
            if v is None:
                return None, "schema_mismatch"
            out[col] = v
    return out, None


def decode_reading(value):
    try:
        doc = strict_load(value)
    except _Reject:
        return None, "malformed_json"
    if not isinstance(doc, dict) or not isinstance(doc.get("location"), str):
        return None, "schema_mismatch"
    out = {"location": doc["location"]}
    for name, col in (("createdAt", "created_at"), ("aqi", "aqi")):
        raw = doc.get(name)
        if raw is None:
            out[col] = None
        else:
            v = as_long(raw)
            if v is None:
                return None, "schema_mismatch"
            out[col] = v
    sev = doc.get("severity")
    if sev is not None and not isinstance(sev, str):
        return None, "schema_mismatch"
    out["severity"] = sev
    return out, None


def norm(location):
    return location.replace("'", "").lower()


def mentions(text, terms):
    low = text.lower()
    return any(t.lower() in low for t in terms)
