"""Connected components of links between documents, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwatch.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(node, other)``: the smallest node that it can reach.

    Every node points at its smallest known neighbour; other neighbours are linked to that one, and pointers jump to
    their target's target, until nothing moves. The number of passes grows with the logarithm of the longest chain.
    Roots themselves are included. Links of a node with itself add nothing but the node."""
    links = links.select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"), F.lit(True).alias("moved")
    )
    while True:
        links = stored(links.groupBy("node", "other").agg(F.max("moved").alias("moved")), "links")
        if links.where("moved").isEmpty():
            break
        pointers = links.groupBy("node").agg(F.min("other").alias("target"))
        onward = pointers.select(F.col("node").alias("target"), F.col("target").alias("next"))
        jumped = pointers.join(onward, "target", "left").select(
            "node",
            F.coalesce("next", "target").alias("other"),
            (F.coalesce("next", "target") < F.col("target")).alias("moved"),
        )
        rest = links.join(pointers, "node").where("other > target")
        links = jumped.union(rest.select(F.col("other").alias("node"), F.col("target").alias("other"), F.lit(True)))
    rooted = links.groupBy("node").agg(F.min("other").alias("root"))
    roots = rooted.select(F.col("root").alias("node"), "root").distinct()
    return rooted.join(roots, "node", "left_anti").union(roots)
