"""Connected components of a table of links.

Each task first joins up its own share of the links, which leaves one link for each node.  Joins and
grouped minima then connect the shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendkit.sources.tables import run_dir


SHARE = 500_000  # links that a task joins up at once


def linked_rows(n: int, pairs: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the smallest one that the ``pairs`` link it with over any path."""
    least = np.arange(n)
    while True:
        before = least.copy()
        low = np.minimum(least[pairs[:, 0]], least[pairs[:, 1]])
        for side in (0, 1):
            np.minimum.at(least, pairs[:, side], low)
        least = least[least]
        if (least == before).all():
            return least


def joined_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A link from each node to the smallest one that it leads to within the task's links."""
    parts = [np.stack([b["a"].to_numpy(), b["b"].to_numpy()]) for b in batches if len(b)]
    if parts:
        nodes, place = np.unique(np.concatenate(parts, axis=1), return_inverse=True)
        least = nodes[linked_rows(len(nodes), place.reshape(2, -1).T)]
        far = nodes != least
        yield pa.RecordBatch.from_arrays([pa.array(nodes[far]), pa.array(least[far])], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it is linked with, over any path.

    Rounds link each node's larger neighbours, then its smaller ones, to its smallest
    neighbour, until every node hangs on its component's smallest directly; the number of
    rounds grows with the logarithm of a component's size.  Each round is a stored table.
    """
    spark, base = links.sparkSession, run_dir(links.sparkSession, "components")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    shares = -(-edges.count() // SHARE)
    edges = edges.coalesce(max(1, shares)).mapInArrow(joined_shares, "a BIGINT, b BIGINT")
    before = None
    for step in range(100):
        path = f"{base}/{step}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or shares <= 1:
            return edges.toDF("node", "component").unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a > b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e"))
        edges = small.select(F.col("e.b").alias("a"), F.col("e.m").alias("b")).where("a > b").distinct()
    raise RuntimeError("components did not settle")
