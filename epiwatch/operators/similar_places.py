"""Known places that a misspelt location resembles.

A name with ``d`` edits is cut into ``d + 1`` pieces, of which at least one stays whole. So names are looked up by equal
pieces, and only names that share one near the same place are compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One edit is allowed for so many characters, which makes all pieces 2 to 4 characters long.
CHARACTERS_PER_EDIT = 5
PIECE_LENGTHS = (2, 3, 4)


def _edits(name: Column) -> Column:
    return F.floor(F.length(name) / CHARACTERS_PER_EDIT).cast("int")


def _pieces(name: Column, starts: Column, length: Column) -> Column:
    return F.transform(starts, lambda at: F.struct(at.alias("at"), F.substring(name, at, length).alias("piece")))


def similar_places(names: DataFrame, places: DataFrame) -> DataFrame:
    """``location, place, distance``: for each location of ``names``, the nearest of ``places`` (``location, mentions``).

    Edits are inserted, deleted and replaced characters. Places with more edits than a fifth of the name's length aren't
    similar. Locations without a similar place have no row, and nor do those under five characters. Ties go to the place
    with most mentions, then to the first by name."""
    location, place, edits = F.col("location"), F.col("place"), F.col("edits")
    length = F.floor(F.length(location) / (_edits(location) + 1)).cast("int")
    starts = F.transform(F.sequence(F.lit(0), edits), lambda i: i * F.col("n") + 1)
    sized = names.select("location", _edits(location).alias("edits"), length.alias("n")).where(edits > 0).distinct()
    cut = sized.select("location", "edits", F.inline(_pieces(location, starts, F.col("n"))))
    known = places.groupBy(location.alias("place")).agg(F.coalesce(F.max("mentions"), F.lit(0)).alias("weight"))
    parts = [_pieces(place, F.sequence(F.lit(1), F.length(place) - n + 1), F.lit(n)) for n in PIECE_LENGTHS]
    looked_up = known.where(F.length(place) >= max(PIECE_LENGTHS)).select(
        "place", "weight", F.inline(F.concat(*parts)).alias("known_at", "piece")
    )
    near = (F.abs(F.col("at") - F.col("known_at")) <= edits) & (F.abs(F.length(location) - F.length(place)) <= edits)
    pairs = cut.join(looked_up, "piece").where(near).select("location", "edits", "place", "weight").distinct()
    compared = pairs.withColumn("distance", F.levenshtein(location, place)).where(F.col("distance") <= edits)
    best = F.min(F.struct("distance", (-F.col("weight")).alias("order"), "place")).alias("best")
    return compared.groupBy("location").agg(best).select("location", "best.place", "best.distance")
