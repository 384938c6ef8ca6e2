"""Exact and approximate column quantiles that scale with the table.

``exact_quantiles`` finds order statistics by distributed selection instead of
gathering a column.  Doubles have the order of their bits, so a first pass counts each
column's values by their leading bits, and the next passes count those that share the
leading bits of a wanted rank by the bits that follow.  Tasks add up the counts of all
columns at once, and only columns whose search is still open are read again.  Once few
values are left they are ranked directly; a value that fills a third of a column is
found bit by bit and never gathered.  Results are linearly
interpolated between the two neighbouring order statistics, like NumPy's default
``percentile`` and DuckDB's ``quantile_cont``.

``approx_quantiles`` uses Spark's ``percentile_approx`` sketch, for a given rank error.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendkit.functions.cleaning import is_finite
from blendkit.operators.sums import sum_arrays

# So many values with the same leading bits are ranked directly.
RANK_DIRECTLY = 32_768
# Counts that a task keeps in one pass, over all searches.
MAX_COUNTS = 1 << 20
SIGN = np.uint64(1 << 63)


@dataclass
class ColumnQuantiles:
    n: int
    values: list  # one per requested probability; None when n == 0


@dataclass(frozen=True)
class Search:
    """Values of a column that begin with the bits of ``start``, all but the last ``left`` ones."""

    column: int
    start: int = 0
    left: int = 64
    ranks: tuple[tuple[int, int], ...] = ()  # wanted: rank among these values, and in the column
    count: int | None = None

    def find(self, keys: np.ndarray) -> np.ndarray:
        if self.left == 64:
            return keys
        return keys[(keys >> np.uint64(self.left)) == np.uint64(self.start >> self.left)]


def ordered_bits(values: np.ndarray) -> np.ndarray:
    """64-bit integers in the order of the values."""
    bits = (values + 0.0).view(np.uint64)  # -0.0 becomes 0.0
    return np.where(bits & SIGN, ~bits, bits | SIGN)


def from_ordered_bits(bits: int) -> float:
    key = np.array([bits], np.uint64)
    return float(np.where(key & SIGN, key ^ SIGN, ~key).view(np.float64)[0])


def _neighbours(n: int, q: float) -> tuple[int, int, float]:
    """Ranks on both sides of a quantile of ``n`` values, and how far it is from the first."""
    at = (n - 1) * q
    low = int(math.floor(at))
    return low, min(low + 1, n - 1), at - low


@dataclass(frozen=True)
class Numbers:
    """A table's columns by their position: c0, c1 and so on, or what ``make`` computes from each batch."""

    table: DataFrame
    make: Callable[[pa.RecordBatch], Iterable[np.ndarray]] | None = None


def _search(numbers: Numbers, searches: list[Search], work, finish, add=np.add) -> dict[int, np.ndarray]:
    """:func:`sum_arrays` of ``work(search, keys)`` for each search, reading only the columns searched."""
    columns = sorted({s.column for s in searches})
    by_column = {c: [(i, s) for i, s in enumerate(searches) if s.column == c] for c in columns}
    make = numbers.make or (lambda batch: [{c: batch[f"c{c}"].to_numpy(zero_copy_only=False).astype(np.float64) for c in columns}])

    def each(batch) -> Iterator[tuple[int, np.ndarray]]:
        for part in make(batch):
            for c, mine in by_column.items():
                keys = ordered_bits(part[c][np.isfinite(part[c])])
                for i, s in mine:
                    found = s.find(keys)
                    if len(found):
                        yield i, work(s, found)

    return sum_arrays(numbers.table if numbers.make else numbers.table.select(*[f"c{c}" for c in columns]), each, finish, add)


def _narrow(numbers: Numbers, searches: list[Search], probs: list[float]) -> tuple[dict[int, int], list[Search]]:
    """Each column's count, if this is the first pass, and the searches by the bits that follow."""
    bits = min(16, int(math.log2(MAX_COUNTS / len(searches)))) if len(searches) < MAX_COUNTS >> 8 else 8

    def count(s: Search, keys: np.ndarray) -> np.ndarray:
        size = min(bits, s.left)
        return np.bincount(((keys >> np.uint64(s.left - size)) & np.uint64((1 << size) - 1)).astype(np.int64), minlength=1 << size).astype(float)

    def pick(i: int, total: np.ndarray) -> np.ndarray:
        upto = np.cumsum(total)
        n = int(upto[-1])
        ranks = searches[i].ranks or [(r, r) for r in sorted({r for q in probs for r in _neighbours(n, q)[:2]})]
        at = np.searchsorted(upto, [r for r, _ in ranks], "right")
        return np.array([(n, whole, b, r - (upto[b] - total[b]), total[b]) for (r, whole), b in zip(ranks, at)], float)

    sizes, found = {}, {}
    for i, picked in _search(numbers, searches, count, pick).items():
        s = searches[i]
        left = s.left - min(bits, s.left)
        for n, whole, b, rank, there in picked.reshape(-1, 5).astype(np.int64).tolist():
            sizes[s.column] = n
            found.setdefault((s.column, s.start | b << left, left, there), []).append((rank, whole))
    return sizes, [Search(c, start, left, tuple(ranks), there) for (c, start, left, there), ranks in found.items()]


def _rank(numbers: Numbers, searches: list[Search]) -> dict[tuple[int, int], float]:
    """The wanted values of searches with few values left."""
    found = _search(numbers, searches, lambda s, keys: keys.view(np.float64), lambda i, keys: np.sort(keys.view(np.uint64))[[r for r, _ in searches[i].ranks]].view(np.float64),
                    lambda a, b: np.concatenate([a, b]))
    return {(searches[i].column, whole): from_ordered_bits(key) for i, keys in found.items() for (_, whole), key in zip(searches[i].ranks, keys.view(np.uint64).tolist())}


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, ColumnQuantiles]:
    """Interpolated quantiles of the finite non-null values of each column."""
    return _exact(Numbers(df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])), columns, probs)


def computed_quantiles(df: DataFrame, make: Callable[[pa.RecordBatch], Iterable[np.ndarray]], names: list[str], probs: list[float]) -> dict[str, ColumnQuantiles]:
    """:func:`exact_quantiles` of columns that are not stored: ``make`` computes them from a batch, as arrays with a row for each name."""
    return _exact(Numbers(df, make), names, probs)


def _exact(numbers: Numbers, columns: list[str], probs: list[float]) -> dict[str, ColumnQuantiles]:
    if not columns:
        return {}
    sizes, searches = _narrow(numbers, [Search(i) for i in range(len(columns))], probs)
    found: dict[tuple[int, int], float] = {}
    few = []
    while searches:
        found |= {(s.column, whole): from_ordered_bits(s.start) for s in searches if not s.left for _, whole in s.ranks}
        few += [s for s in searches if s.left and s.count <= RANK_DIRECTLY]
        searches = [s for s in searches if s.left and s.count > RANK_DIRECTLY]
        if searches:
            searches = _narrow(numbers, searches, probs)[1]
    if few:
        found |= _rank(numbers, few)
    out = {}
    for k, c in enumerate(columns):
        n, values = sizes.get(k, 0), [None] * len(probs)
        if n:
            places = [_neighbours(n, q) for q in probs]
            values = [found[k, low] + (found[k, high] - found[k, low]) * part if part else found[k, low] for low, high, part in places]
        out[c] = ColumnQuantiles(n, values)
    return out


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     rank_error: float = 0.001) -> dict[str, ColumnQuantiles]:
    """Quantiles within ``rank_error`` from Spark's mergeable quantile sketch.

    The sketch is built with ten times the accuracy the rank error needs.  Each
    returned value is one of the column's values.
    """
    accuracy = int(math.ceil(10.0 / rank_error))
    aggs = []
    for i, c in enumerate(columns):
        v = F.when(is_finite(F.col(c)), F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, list(probs), accuracy).alias(f"q{i}")]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for i, c in enumerate(columns):
        n = row[f"n{i}"]
        qs = row[f"q{i}"]
        out[c] = ColumnQuantiles(n, list(qs) if (n and qs is not None) else [None] * len(probs))
    return out


def quantiles(df: DataFrame, columns: list[str], probs: list[float], rank_error: float | None = None) -> dict[str, ColumnQuantiles]:
    """Exact quantiles, or sketch-based ones when ``rank_error`` is given."""
    if rank_error is None:
        return exact_quantiles(df, columns, probs)
    return approx_quantiles(df, columns, probs, rank_error)
