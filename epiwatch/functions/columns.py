"""Evaluate expensive column expressions once per row.

When a filter sits above a projection, Catalyst pushes the filter below it
and substitutes every alias the filter references by its defining
expression. For cheap expressions that is a win; for a JSON parse or the
lower-casing of a 20,000-character post referenced by dozens of keyword tests
it multiplies the work. A one-element ``inline`` is a generator, and
predicates on generator output are not pushed below it, so the expressions
placed inside are computed exactly once per row and the rest of the plan
reads them as plain columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """``keep`` columns of ``df`` plus ``columns``, each expression evaluated once per row."""
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(row)))
