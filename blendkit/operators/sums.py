"""Sums of NumPy arrays over a whole table.

For statistics that are matrix products or kernel sums: each task works on whole Arrow batches and
adds up all that it reads, and only its totals are shuffled.  A table that is read many times is
packed first, as wide rows cost far more to read than their numbers cost to add.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASKS_PER_CORE = 4
PACKED_ROWS = 1024  # in a block


def as_matrix(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """The columns as doubles, null as NaN."""
    return np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.float64) for c in columns], axis=1)


def pack(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """The columns as doubles, in blocks of many rows, which are spread evenly over tasks; see :func:`unpacked`.

    Only whole blocks are shuffled: that takes far less time than as many wide rows.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.stack([b[c].to_numpy(zero_copy_only=False).astype(np.float64) for c in names])
            blocks = [x[:, at:at + PACKED_ROWS].tobytes() for at in range(0, len(b), PACKED_ROWS)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], ["block"])

    numbers = df.select(*[(F.col(c) if isinstance(c, str) else c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    names, tasks = numbers.columns, df.sparkSession.sparkContext.defaultParallelism * TASKS_PER_CORE
    return numbers.mapInArrow(join, "block BINARY").repartition(tasks)


def unpacked(batch: pa.RecordBatch, columns: int) -> Iterator[np.ndarray]:
    """The blocks of a table from :func:`pack`, each with a row for every column; null is NaN."""
    for block in batch["block"]:
        yield np.frombuffer(block.as_buffer()).reshape(columns, -1)


def sum_arrays(df: DataFrame, work: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
               finish: Callable[[int, np.ndarray], np.ndarray] = lambda key, total: total,
               add: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add) -> dict[int, np.ndarray]:
    """Sum the arrays that ``work`` yields under each key over all of ``df``, then ``finish`` each sum.

    A task adds up all that it reads, so few and small rows are shuffled.  ``add`` may join
    two arrays in another way.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for b in batches:
            for key, value in work(b):
                totals[key] = add(totals[key], value) if key in totals else value
        for key, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.int32()), pa.array([np.asarray(total, np.float64).tobytes()], pa.binary())], ["key", "total"])

    def whole(table: pa.Table) -> pa.Table:
        key = table["key"][0].as_py()
        total = reduce(add, [np.frombuffer(t.as_buffer()) for t in table["total"]])
        return pa.table({"key": pa.array([key], pa.int32()), "total": pa.array([np.asarray(finish(key, total), np.float64).tobytes()], pa.binary())})

    tasks = df.sparkSession.sparkContext.defaultParallelism * TASKS_PER_CORE
    sums = df.coalesce(tasks).mapInArrow(part, "key INT, total BINARY").groupBy("key").applyInArrow(whole, "key INT, total BINARY")
    return {r["key"]: np.frombuffer(r["total"]) for r in sums.collect()}
