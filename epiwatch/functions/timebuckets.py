"""Epoch-aligned, half-open time buckets on arrival timestamps (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def bucket_start_ms(ts: Column, seconds: int) -> Column:
    """Start, in epoch ms, of the ``seconds``-long bucket holding ``ts``."""
    ms = F.unix_millis(ts)
    return ms - F.pmod(ms, F.lit(seconds * 1000).cast("bigint"))


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long tumbling window holding ``ts``, as a timestamp."""
    return F.timestamp_millis(bucket_start_ms(ts, seconds))


def epoch_second(ts: Column) -> Column:
    return (bucket_start_ms(ts, 1) / F.lit(1000)).cast("bigint")


def epoch_day(ts: Column) -> Column:
    """UTC epoch day of a timestamp: floor(epoch seconds / 86400)."""
    return (bucket_start_ms(ts, 86_400) / F.lit(86_400_000)).cast("bigint")
