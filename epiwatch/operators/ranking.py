"""Daily top-k over the day history.

``row_number() <= k`` per day plans as a partial ``WindowGroupLimit`` before the
shuffle and a final one after it, so each task forwards at most ``k`` rows per
day however many locations a day holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_per_day(history: DataFrame, k: int = 10, distinct_locations: bool = True) -> DataFrame:
    """Per ``epoch_day``: ranks 1..k by mentions descending, then location ascending (code points).

    With ``distinct_locations`` each location counts once with its highest total
    of the day; otherwise stored rows are ranked as they are.
    """
    rows = history.select("epoch_day", "location", "mentions")
    if distinct_locations:
        rows = rows.groupBy("epoch_day", "location").agg(F.max("mentions").alias("mentions"))
    w = Window.partitionBy("epoch_day").orderBy(F.desc("mentions"), F.asc("location"))
    ranked = rows.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("epoch_day", "rank", "location", "mentions")
