"""Case-insensitive location search over the stored tables.

A pattern loses one leading ``%`` and then one trailing ``%``; those mark
suffix, prefix or contains search, and everything else, including an inner
``%`` and ``_``, is literal. Spark's ``like`` treats ``_`` as a wildcard, so it
is not used.

Exact patterns (no wildcard) are an equi-join on the lower-cased location.
Wildcard patterns are looked up by their first three letters in an index of all
three-letter pieces of the locations, which is an equi-join too, and then
tested in full. Only patterns with fewer letters are tested on every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwatch.functions.locations import pattern_matches, split_pattern

PIECE = 3


def with_pieces(keyed: DataFrame) -> DataFrame:
    """A row for each different three-letter piece of ``_lower``, in column ``_piece``."""
    places = F.sequence(F.lit(1), F.length("_lower") - PIECE + 1)
    pieces = F.array_distinct(F.transform(places, lambda at: F.substring("_lower", at, F.lit(PIECE))))
    return keyed.where(F.length("_lower") >= PIECE).withColumn("_piece", F.explode(pieces))


def search(table: DataFrame, patterns: DataFrame, location_col: str = "location") -> DataFrame:
    """One row per pattern and matching table row: the pattern columns, then the table's columns."""
    sought = split_pattern(patterns).select("pattern_id", "pattern", "needle", "lead", "trail")
    wild, long_enough = F.col("lead") | F.col("trail"), F.length("needle") >= PIECE
    keyed = table.select(*[F.col(c).alias(f"_table_{c}") for c in table.columns], F.lower(F.col(location_col)).alias("_lower"))
    matches = pattern_matches(F.col("_lower"), F.col("needle"), F.col("lead"), F.col("trail"))
    found = [
        keyed.join(sought.where(~wild).withColumnRenamed("needle", "_lower"), "_lower"),
        with_pieces(keyed).join(sought.where(wild & long_enough).withColumn("_piece", F.substring("needle", 1, PIECE)), "_piece").where(matches),
        keyed.join(sought.where(wild & ~long_enough), matches),
    ]
    columns = ["pattern_id", "pattern", *[F.col(f"_table_{c}").alias(c) for c in table.columns]]
    exact, indexed, short = (rows.select(columns) for rows in found)
    return exact.unionByName(indexed).unionByName(short)


def pattern_sums(table: DataFrame, patterns: DataFrame, value_col: str = "mentions") -> DataFrame:
    """Per pattern: number of matching rows and the sum of ``value_col`` (0 when none match)."""
    hits = search(table.select("location", value_col), patterns).groupBy("pattern_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum(value_col).alias("_sum")
    )
    return patterns.select("pattern_id", "pattern").join(hits, "pattern_id", "left").select(
        "pattern_id",
        "pattern",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce("_sum", F.lit(0)).cast("bigint").alias(value_col),
    )
