"""Exact top-k search by inner product with metric trees.

One more coordinate brings all vectors to the same length; then the largest inner product is the smallest distance, and
the triangle inequality can rule out pages of vectors unseen."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiwatch.llm.common import map_batches, read_table, stored

PAGE, FAN = 256, 16
#: Queries that go through a tree together; their scores with one page take 2 MB.
TOGETHER = 1024


class BestMatches:
    """The k best ``scores`` and their ``ids`` for each query, ties to the smaller id, without the query's own row.

    Places that are still free have the score -inf."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.ids = np.zeros((len(query_ids), k), np.int64)

    def worst(self, asked: np.ndarray) -> np.ndarray:
        return self.scores[asked, -1]

    def add(self, asked: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the ``scores`` of the queries ``asked`` (rows) with the vectors ``ids`` (columns)."""
        scores = np.where(ids == self.query_ids[asked, None], -np.inf, scores)
        least = self.worst(asked)
        free = least == -np.inf
        if len(ids) > self.k and free.any():  # of a first page, only the k best and their ties need to be sorted
            least[free] = np.partition(scores[free], -self.k, axis=1)[:, -self.k]
        query, match = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        every_query = np.concatenate((np.repeat(np.arange(len(asked)), self.k), query))
        every_score = np.concatenate((self.scores[asked].ravel(), scores[query, match]))
        every_id = np.concatenate((self.ids[asked].ravel(), ids[match]))
        order = np.lexsort((every_id, -every_score, every_query))
        starts = np.searchsorted(every_query[order], np.arange(len(asked)))
        kept = order[starts[:, None] + np.arange(self.k)]
        self.scores[asked], self.ids[asked] = every_score[kept], every_id[kept]


class MetricTree:
    """Nodes hold routing vectors with covering radii; every entry stores its distance to its node's routing vector."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        self.reach = lengths.max(initial=0.0)
        #: The coordinate that brings each vector to the same length.
        self.rest = np.sqrt(self.reach - lengths)
        #: Rounding errors of distances stay far below this.
        self.slack = 1e-5 * (1 + np.sqrt(self.reach))
        self.root = self.build(np.arange(len(ids)), None) if len(ids) else None

    def distances(self, rows: np.ndarray, router: int | None) -> np.ndarray:
        """From vectors of the tree to one of them, or to the origin."""
        if router is None:
            return np.full(len(rows), np.sqrt(self.reach))
        products = self.vectors[rows] @ self.vectors[router] + self.rest[rows] * self.rest[router]
        return np.sqrt(np.maximum(0.0, 2 * (self.reach - products)))

    def build(self, rows: np.ndarray, router: int | None) -> tuple:
        """A leaf ``(rows, distances to the router)``, or a node that also has radii and children of its routers."""
        if len(rows) <= PAGE:
            return rows, self.distances(rows, router), np.zeros(len(rows)), None
        routers = rows[np.linspace(0, len(rows) - 1, FAN).astype(int)]
        apart = np.stack([self.distances(rows, r) for r in routers])
        nearest = apart.argmin(axis=0)
        if np.bincount(nearest).max() > 0.9 * len(rows):  # copies: any even split is as good
            nearest = np.arange(len(rows)) * FAN // len(rows)
        used = np.unique(nearest)
        radii = np.array([apart[i][nearest == i].max() for i in used])
        children = [self.build(rows[nearest == i], routers[i]) for i in used]
        return routers[used], self.distances(routers[used], router), radii, children

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> BestMatches:
        """The k best of each query. Many queries go through the tree together, each only to where it may still find a better
        vector, so a page is multiplied with all queries that reach it at once."""
        best = BestMatches(query_ids, k)
        lengths = np.einsum("ij,ij->i", queries, queries)

        def apart(asked: np.ndarray, scores: np.ndarray) -> np.ndarray:
            """The distances that belong to inner products."""
            return np.sqrt(np.maximum(0.0, (lengths[asked] + self.reach - 2 * scores.T).T))

        def visit(node: tuple, asked: np.ndarray, to_router: np.ndarray) -> None:
            rows, to_parent, radii, children = node
            within = apart(asked, best.worst(asked)) + self.slack
            near = np.flatnonzero((np.abs(to_router[:, None] - to_parent) - radii <= within[:, None]).any(axis=0))
            if not len(near):
                return
            scores = queries[asked] @ self.vectors[rows[near]].T
            if children is None:
                best.add(asked, scores, self.ids[rows[near]])
                return
            distances = apart(asked, scores)
            closest = distances.argmin(axis=1)
            # First each query sees the page around its closest router; what it finds there can rule others out.
            for first in (True, False):
                for i, place in enumerate(near):
                    least = distances[:, i] - radii[place] - self.slack
                    going = ((closest == i) == first) & (least <= apart(asked, best.worst(asked)) + self.slack)
                    if going.any():
                        visit(children[place], asked[going], distances[going, i])

        for start in range(0, len(queries) if self.root else 0, TOGETHER):
            asked = np.arange(start, min(start + TOGETHER, len(queries)))
            visit(self.root, asked, np.sqrt(lengths[asked]))
        return best


def whole_vectors(table: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector`` with each component x as floor(scale * x). Null ids and vectors, and vectors that hold a null
    or non-finite component, are left out."""

    def work(ids, vectors):
        made = [np.floor(scale * np.array(v, np.float64)) for v in vectors]
        good = [i for i, v in enumerate(made) if np.isfinite(v).all()]
        return [ids[i] for i in good], [made[i] for i in good]

    given = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    return map_batches(given.where("vec_id is not null and vector is not null"), work, {"vec_id": "long", "vector": "array<double>"})


def top_matches(
    queries: DataFrame, candidates: DataFrame, k: int, shard_rows: int = 32_768, query_rows: int = 8_192
) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the k largest inner products of each query with other rows.

    Both sides have ``vec_id, vector`` of integral components; shorter vectors count as padded with zeros. Candidates
    are dealt into shards and queries into blocks of bounded size, each pair of which is one task's tree search. Both sides
    are stored first, as counting them would otherwise make them twice."""
    queries, candidates = stored(queries, "search-queries"), stored(candidates, "search-candidates")
    shards = max(1, -(-candidates.count() // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))

    def dealt(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)
        return table.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), every)

    def matrix(table: pd.DataFrame, width: int) -> np.ndarray:
        made = np.zeros((len(table), width))
        for row, vector in zip(made, table["vector"]):
            row[: len(vector)] = vector
        return made

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        width = max((len(v) for t in (asked, there) for v in t["vector"]), default=0)
        tree = MetricTree(matrix(there, width), there["vec_id"].to_numpy(np.int64))
        query_ids = asked["vec_id"].to_numpy(np.int64)
        best = tree.search(matrix(asked, width), query_ids, k)
        taken = best.scores > -np.inf
        found = {"query_id": np.repeat(query_ids, taken.sum(axis=1)), "vec_id": best.ids[taken], "score": best.scores[taken]}
        return pd.DataFrame(found).astype("int64")

    found = (
        dealt(queries, "block", blocks, "shard", shards)
        .groupBy("shard", "block")
        .cogroup(dealt(candidates, "shard", shards, "block", blocks).groupBy("shard", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding of ``folder``, the five others with the largest inner product in steps of 1/256."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"), 256)
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors, 5)
