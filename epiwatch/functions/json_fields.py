"""Strict JSON decoding with Spark's variant functions.

Messages must be exactly one strict JSON value: no NaN, single quotes,
trailing commas, unescaped control characters, duplicate member names at any
depth, or content after the value. Members are bound by exact, case-sensitive
name, with no coercion between strings and numbers; a long must be a number
with an integral value in the signed 64-bit range (``1.0`` and ``1e3`` pass,
``1.5``, ``"1"`` and ``2**63`` do not).

``try_parse_json`` already rejects bad syntax and duplicate names, but it stops
after the first complete value and ignores whatever follows. Two wrapped
parses close that gap exactly. With ``v = A + rest``, where ``A`` is the first
complete value:

* ``[v]`` has exactly one element only if ``rest`` is blank or starts with
  ``]`` (a ``,`` adds elements, anything else is a syntax error);
* ``{"k":v}`` parses only if ``rest`` is blank or starts with ``,`` or ``}``.

Both hold only when ``rest`` is blank. The second parse also yields the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WRAP_KEY = "k"


def wrapped_document(value: Column) -> Column:
    """The message parsed as a variant under key ``k``; null when not strict JSON."""
    return F.try_parse_json(F.concat(F.lit('{"%s":' % WRAP_KEY), value, F.lit("}")))


def single_value(value: Column) -> Column:
    """True when nothing but whitespace follows the message's first JSON value."""
    return F.coalesce(
        F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1, F.lit(False)
    )


def is_strict_json(value: Column, wrapped: Column) -> Column:
    """True when ``value`` is exactly one strict JSON value (``wrapped`` from wrapped_document)."""
    return value.isNotNull() & wrapped.isNotNull() & single_value(value)


def member(wrapped: Column, name: str) -> Column:
    """The variant of a top-level member; SQL null when absent or the document is not an object."""
    return F.variant_get(wrapped, f"$.{WRAP_KEY}.{name}", "variant")


def kind(v: Column) -> Column:
    """Variant type name: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID (JSON null), OBJECT<...>."""
    return F.schema_of_variant(v)


def is_absent_or_null(v: Column) -> Column:
    return v.isNull() | (kind(v) == "VOID")


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def string_value(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def long_value(v: Column) -> Column:
    """The member as a long, truncated; null when out of range or not numeric."""
    return F.try_variant_get(v, "$", "bigint")


def is_integral_long(v: Column) -> Column:
    """True for a JSON number with an integral value inside the signed 64-bit range.

    Parsed decimals drop trailing zeros (``1.0`` becomes ``DECIMAL(1,0)``), so a
    decimal is integral exactly when its scale is 0. A double is integral when
    it is below 2^63 and survives the round trip through its truncated long. The bigint read is
    null when the value is out of range.
    """
    k = kind(v)
    as_long = long_value(v)
    as_double = F.try_variant_get(v, "$", "double")
    integral = (
        k.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
        | (k.startswith("DECIMAL(") & k.endswith(",0)"))
        | ((k == "DOUBLE") & (as_double < F.lit(2.0**63)) & (as_double == as_long.cast("double")))
    )
    return F.coalesce(integral & as_long.isNotNull(), F.lit(False))


def optional_long_ok(v: Column) -> Column:
    """An optional long member: absent, JSON null, or a valid long."""
    return is_absent_or_null(v) | is_integral_long(v)


def optional_string_ok(v: Column) -> Column:
    return is_absent_or_null(v) | is_string(v)


def optional_long(v: Column, default: Column | None = None) -> Column:
    """The long value of an optional member, or ``default`` when absent or null."""
    value = F.when(is_absent_or_null(v), F.lit(None).cast("bigint")).otherwise(long_value(v))
    return value if default is None else F.coalesce(value, default)


def optional_string(v: Column) -> Column:
    return F.when(is_absent_or_null(v), F.lit(None).cast("string")).otherwise(string_value(v))
