"""Location keys and case-insensitive location search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The placeholder a post carries when the user gave no place; dropped by the
# located-post filter, compared exactly (case-sensitive, untrimmed).
NO_LOCATION = "Empty"


def normalize_location(location: Column) -> Column:
    """Table key of a location: every ASCII apostrophe removed, then lower-cased.

    Nothing else changes: no trimming, accent folding or Unicode normalisation,
    so the curly apostrophe and decomposed accents stay as they are.
    """
    return F.lower(F.replace(location, F.lit("'"), F.lit("")))


def is_located(location: Column) -> Column:
    return location != F.lit(NO_LOCATION)


def split_pattern(df, pattern_col: str = "pattern"):
    """Add ``needle`` (lower-cased literal), ``lead`` and ``trail`` wildcard flags to a pattern table."""
    p = F.col(pattern_col)
    lead = p.startswith("%")
    rest = F.when(lead, F.expr(f"substring({pattern_col}, 2)")).otherwise(p)
    with_rest = df.withColumn("lead", lead).withColumn("_rest", rest)
    trail = F.col("_rest").endswith("%")
    needle = F.when(trail, F.expr("substring(_rest, 1, length(_rest) - 1)")).otherwise(F.col("_rest"))
    return with_rest.withColumn("trail", trail).withColumn("needle", F.lower(needle)).drop("_rest")


def pattern_matches(location: Column, needle: Column, lead: Column, trail: Column) -> Column:
    """Case-insensitive match of a location against a split pattern."""
    loc = F.lower(location)
    return (
        F.when(lead & trail, loc.contains(needle))
        .when(lead, loc.endswith(needle))
        .when(trail, loc.startswith(needle))
        .otherwise(loc == needle)
    )
