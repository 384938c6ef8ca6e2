"""Exact search for the vectors with the largest inner products.

Vectors are dealt into shards.  Each shard is searched through a ball tree: a node's
centre and radius bound every inner product below it from above, nodes are taken in
the order of that bound, and a query stops when the bound falls under its k-th best
score.  Scores found among a few vectors sent to all shards give every query a k-th
score to start from, so that no shard searches blindly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blendkit.sources.tables import read_table

LEAF = 128


class BallTree:
    """A balanced tree over the rows of ``vectors``; all leaves lie at one depth."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        depth = max(0, math.ceil(math.log2(max(1, len(ids)) / LEAF)))
        order, bounds = np.arange(len(ids)), np.array([0, len(ids)])
        self.levels = []
        for level in range(depth + 1):
            spans = list(zip(bounds[:-1], bounds[1:]))
            centres = np.stack([vectors[order[a:b]].mean(0) for a, b in spans])
            radii = np.array([np.sqrt(((vectors[order[a:b]] - c) ** 2).sum(1).max()) for (a, b), c in zip(spans, centres)])
            self.levels.append((centres, radii))
            if level < depth:
                for (a, b), c in zip(spans, centres):
                    own = vectors[order[a:b]]
                    far = own[((own - c) ** 2).sum(1).argmax()]
                    order[a:b] = order[a:b][np.argsort(own @ (far - c), kind="stable")]
                bounds = np.sort(np.concatenate([bounds, (bounds[:-1] + bounds[1:]) // 2]))
        self.leaves = list(zip(bounds[:-1], bounds[1:]))
        self.ids, self.vectors = ids[order], vectors[order]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the k best for each query; missing ones score -inf.

        ``floor`` is a score that k vectors are known to reach.
        """
        top = np.full((len(queries), k), -np.inf)
        top_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        length = np.sqrt((queries**2).sum(1))
        alive = np.ones((len(queries), 1), bool)
        for level, (centres, radii) in enumerate(self.levels):
            if level:
                alive = np.repeat(alive, 2, axis=1)
            bound = queries @ centres.T + length[:, None] * radii
            bound += 1e-9 * (1 + np.abs(bound) + length[:, None] * radii)  # rounding
            alive &= bound >= floor[:, None]
        bound[~alive] = -np.inf
        order = np.argsort(-bound, axis=1)
        for step in range(order.shape[1]):
            leaf = order[:, step]
            open_ = bound[np.arange(len(queries)), leaf] >= np.maximum(floor, top[:, -1])
            open_ &= bound[np.arange(len(queries)), leaf] > -np.inf
            if not open_.any():
                break
            for n in np.unique(leaf[open_]):
                who = np.flatnonzero(open_ & (leaf == n))
                a, b = self.leaves[n]
                scores = queries[who] @ self.vectors[a:b].T
                scores[self.ids[a:b] == query_ids[who, None]] = -np.inf
                both = np.hstack([top[who], scores])
                ids = np.hstack([top_ids[who], np.broadcast_to(self.ids[a:b], scores.shape)])
                best = np.lexsort((ids, -both), axis=1)[:, :k]
                top[who], top_ids[who] = np.take_along_axis(both, best, 1), np.take_along_axis(ids, best, 1)
        return top, top_ids


def _matrix(column, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, size).astype(np.float64)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 20_000) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query, itself excluded.

    Both tables have vec_id and ``vector``, an array of integers without nulls, whose
    products stay below 2**53.  Only vectors of equal size are compared.  Ties go to the
    smaller vec_id; a query with fewer than k candidates gets them all.  Returns
    query_id, rank (from 1), vec_id and score.  Vectors of a shard, and ``shard_rows``
    queries at a time, are held in memory.
    """
    vectors, queries = (d.select("vec_id", "vector", F.size("vector").alias("size")).where("size > 0") for d in (vectors, queries))
    shards, parts = (max(1, math.ceil(d.count() / shard_rows)) for d in (vectors, queries))
    first = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(1000).toArrow()
    known = {}
    for n in first["size"].unique().to_pylist():
        own = first.filter(pa.array(first["size"].to_numpy() == n))
        known[n] = own["vec_id"].to_numpy(), _matrix(own["vector"], n)

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(d: DataFrame, n: int, own: str, m: int, other: str) -> DataFrame:
        return d.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(other, every(m))

    def search(base: pa.Table, asking: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(base) and len(asking):
            size = base["size"][0].as_py()
            ids, q = asking["vec_id"].to_numpy(), _matrix(asking["vector"], size)
            sure = q @ known[size][1].T if size in known else np.zeros((len(q), 0))
            if sure.shape[1]:
                sure[ids[:, None] == known[size][0]] = -np.inf
            floor = np.partition(sure, -k, axis=1)[:, -k] if sure.shape[1] >= k else np.full(len(q), -np.inf)
            scores, found = BallTree(base["vec_id"].to_numpy(), _matrix(base["vector"], size)).search(ids, q, k, floor)
            row, col = np.nonzero(scores > -np.inf)
            out = {"query_id": ids[row], "vec_id": found[row, col], "score": scores[row, col].astype(np.int64)}
        return pa.table({c: pa.array(v, pa.int64()) for c, v in out.items()})

    keys = ["size", "shard", "part"]
    found = dealt(vectors, shards, "shard", parts, "part").groupBy(*keys).cogroup(
        dealt(queries, parts, "part", shards, "shard").groupBy(*keys)).applyInArrow(search, "query_id BIGINT, vec_id BIGINT, score BIGINT")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(embeddings: DataFrame, factor: int = 256) -> DataFrame:
    """vec_id and ``vector``: components times ``factor``, rounded down; vectors with a null or non-finite component are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.where(good).select("vec_id", F.transform(x, lambda v: F.floor(v * factor)).alias("vector"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = scaled(read_table(spark, sf_dir, "embeddings"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), 5)
