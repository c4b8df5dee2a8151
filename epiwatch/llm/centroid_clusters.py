"""Clustering around centroids, with exact integer arithmetic.

The centroids of each round are put into a vantage-point tree and sent to all tasks. Each vector searches the tree best
first: it visits the node with the smallest possible distance next, until none can hold a centroid as near as the best."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.llm.common import read_table, stored

#: Components are kept within this many bits. Products of up to ``FAST_BITS`` are exact in floating point.
BITS, FAST_BITS = 27, 21
#: Nodes of the tree with at most this many centroids have no children.
LEAF = 4


def squared_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows to all points, as integers."""
    if not rows.size or not points.size:
        return np.zeros((len(rows), len(points)), np.int64)
    fast = max(abs(rows).max(), abs(points).max()) < 2**FAST_BITS and rows.shape[1] <= 512
    a, b = (rows.astype(np.float64), points.astype(np.float64)) if fast else (rows, points)
    apart = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
    return apart.astype(np.int64)


class VantageTree:
    """Each inner node has a vantage point; its children hold the nearer and the farther half of the other points."""

    def __init__(self, points: np.ndarray):
        self.points = points
        #: Per node: the points that a visit compares, and each child with its least and largest distance to the first.
        self.nodes: list[tuple[np.ndarray, list[tuple[int, float, float]]]] = []
        self.build(np.arange(len(points)))

    def build(self, members: np.ndarray) -> int:
        node = len(self.nodes)
        self.nodes.append((np.sort(members), []))
        if len(members) > LEAF:
            vantage, rest = members[:1], members[1:]
            away = np.sqrt(squared_distances(self.points[vantage], self.points[rest])[0])
            order = np.argsort(away, kind="stable")
            halves = order[: len(order) // 2], order[len(order) // 2 :]
            self.nodes[node] = vantage, [(self.build(rest[half]), away[half].min(), away[half].max()) for half in halves]
        return node

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest point of each row, of several the one with the smallest number, and its squared distance.

        All rows search at once, each in its own order. A node is visited if its bound is equal to the best distance, too,
        since it may hold a point that is as near and has a smaller number."""
        best = np.full(len(rows), np.iinfo(np.int64).max)
        chosen = np.full(len(rows), len(self.points))
        bounds = np.full((len(rows), len(self.nodes)), np.inf)
        bounds[:, 0] = 0
        searching = np.arange(len(rows))
        while len(searching):
            node = bounds[searching].argmin(axis=1)
            bound = bounds[searching, node]
            within = bound <= np.sqrt(best[searching]) * (1 + 1e-9) + 1e-6
            searching, node, bound = searching[within], node[within], bound[within]
            bounds[searching, node] = np.inf
            for visited in np.unique(node):
                here = node == visited
                own, (members, children) = searching[here], self.nodes[visited]
                apart = squared_distances(rows[own], self.points[members])
                place = apart.argmin(axis=1)
                least, number = apart[np.arange(len(own)), place], members[place]
                better = (least < best[own]) | (least == best[own]) & (number < chosen[own])
                best[own[better]], chosen[own[better]] = least[better], number[better]
                away = np.sqrt(apart[:, 0])
                for child, low, high in children:
                    bounds[own, child] = np.maximum(bound[here], np.maximum(low - away, away - high))
        return chosen, best


def whole_components(table: DataFrame, scale: int, size: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector``: the vectors with exactly ``size`` components, none null or non-finite, as whole numbers.

    A component x becomes ``floor(scale * x)``, held within 27 bits so that distances fit into 64."""
    x, most = F.col(vector_col), 2**BITS
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.greatest(F.lit(-most), F.least(F.lit(most), F.floor(scale * c.cast("double")))).cast("int"))
    return table.where((F.size(x) == size) & sound).select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("vector"))


def vectors_of(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(-1, size).astype(np.int64)


def cluster_sums(vectors: DataFrame, tree: VantageTree) -> tuple[np.ndarray, list[list[int]]]:
    """How many vectors are nearest to each centroid, and their componentwise sums. Each task adds up its own first."""
    k, size = tree.points.shape
    schema = pa.schema([("cluster", pa.int64()), ("place", pa.int64()), ("total", pa.int64())])

    def add(batches):
        sums = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            rows = vectors_of(batch, size)
            cluster, _ = tree.nearest(rows)
            order = np.argsort(cluster, kind="stable")
            used, starts = np.unique(cluster[order], return_index=True)
            if len(used):
                sums[used] += np.add.reduceat(np.column_stack((rows, np.ones(len(rows), np.int64)))[order], starts, axis=0)
        columns = np.repeat(np.arange(k), size + 1), np.tile(np.arange(size + 1), k), sums.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    parts = vectors.select("vector").mapInArrow(add, "cluster long, place long, total long")
    sums = [[0] * (size + 1) for _ in range(k)]
    for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum("total")).collect():
        sums[cluster][place] = total
    return np.array([s[size] for s in sums]), [s[:size] for s in sums]


def seeds(vectors: DataFrame, k: int, salt: str) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest digests. Rows without id are never among them."""
    digest = F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(digest, "vector").limit(k).select("vector").collect()
    return np.array([r.vector for r in first], np.int64)


def clustered(table: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, salt: str = "2:") -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` for every usable vector, and the centroids.

    Each round assigns all vectors to their nearest centroid by squared Euclidean distance, of several the one with the
    smaller number, and moves every centroid to the mean of its vectors, rounded down; one without vectors stays. Then
    vectors are assigned once more. Repeated rows weigh as often as they occur. An empty table has no centroids."""
    vectors = stored(whole_components(table, scale, size), "vectors")
    centroids = seeds(vectors, k, salt)
    for _ in range(rounds if len(centroids) else 0):
        counts, sums = cluster_sums(vectors, VantageTree(centroids))
        centroids = np.array([[t // int(n) for t in total] if n else old.tolist() for n, total, old in zip(counts, sums, centroids)], np.int64)
    tree = VantageTree(centroids)
    schema = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])

    def assign(batches):
        for batch in batches:
            cluster, distance = tree.nearest(vectors_of(batch, size))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)], schema=schema)

    usable = vectors if len(centroids) else vectors.where(F.lit(False))
    return stored(usable.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters"), centroids


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding of ``folder``, its distance to the centroid, and how compact the clusters are."""
    assigned, centroids = clustered(read_table(spark, folder, "embeddings"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    spread = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    everything = assigned.agg(F.sum("distance").alias("inertia"))
    few = F.broadcast(spread.join(named, "cluster").join(F.broadcast(everything)))  # a row for each centroid
    return assigned.join(few, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
