"""Exact overlaps of word shingles within groups of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendkit.llm.words import find_words, grams, text_bytes

COLUMNS = 2048  # of a matrix at once
BROADCAST_ROWS = 1_000_000  # of a few integers each


def stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def light(df: DataFrame) -> DataFrame:
    """A stored table of a few integers per row, broadcast if it is short enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def shingle_sets(column, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words in lower case; a shorter text is one run."""
    words = find_words(*text_bytes(column), lower=True)
    runs = grams(words.hash, size) >> np.uint64(1)
    for a, b in zip(words.first[:-1], words.first[1:]):
        yield np.unique(runs[a:b - size + 1] if b - a >= size else grams(words.hash[a:b], b - a) >> np.uint64(1))


def joined_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all sets with each other; for each id that has links, the smallest id they lead to."""
    n = np.array([len(s) for s in sets], np.float64)
    keys, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[place]  # only what two sets share matters
    row = np.repeat(np.arange(len(sets), dtype=np.int32), n.astype(np.int64))
    row, column = row[column >= 0], column[column >= 0].astype(np.int32)
    del keys, place, count
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[row[a:b], column[a:b] - at] = 1
        overlap += part @ part.T
    linked = (overlap > 0) & (100 * overlap >= percent * (n[:, None] + n - overlap))
    least = np.argsort(np.argsort(ids))
    while True:
        now = np.minimum(least, np.where(linked, least, len(ids)).min(axis=1))
        if (now == least).all():
            break
        least = now
    head = np.sort(ids)[least]
    return ids[ids != head], head[ids != head]


def compared(groups: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join what is similar within each of the stored ``groups`` (node, doc_id)."""

    def compare(group: pa.Table) -> pa.Table:
        a, b = joined_within(group["doc_id"].to_numpy(), list(shingle_sets(group["text"], size)), percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    texts = docs.select("doc_id", "text").join(light(groups.select("doc_id").distinct()), "doc_id", "left_semi")
    return groups.join(texts, "doc_id").groupBy("node").applyInArrow(compare, "a BIGINT, b BIGINT")
