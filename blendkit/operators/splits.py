"""Reproducible hold-out and k-fold assignment by key.

A key's side depends on a seeded hash of it and on cut points of the hash range.  The
cut points that give exact sizes are found by counting: keys per leading hash digits,
then the hashes in the one short stretch that holds the wanted rank.  Assigning a row
is then a comparison, without ranking, and no number of keys changes the method.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 63
DIGIT_BITS = 12
FEW_KEYS = 10_000


def key_hash(key: Column, seed: int, salt: str) -> Column:
    """A pseudo-random integer from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed), F.lit(salt)), 1)


def hash_cut(hashes: DataFrame, rank: int, few_keys: int = FEW_KEYS) -> int:
    """The value that exactly ``rank`` of the distinct hashes in column ``h`` are below."""
    low, width, below = 0, HASH_BITS, 0
    while True:
        inside = hashes.where((F.col("h") >= low) & (F.col("h") <= low + (1 << width) - 1))
        step = max(0, width - DIGIT_BITS)
        digit = F.shiftrightunsigned(F.col("h") - F.lit(low), step)
        counts = sorted((r["d"], r["count"]) for r in inside.groupBy(digit.alias("d")).count().collect())
        for d, count in counts:
            if below + count > rank:
                break
            below += count
        else:
            return low + (1 << width)
        low, width = low + (d << step), step
        if count <= few_keys or not step:
            rows = hashes.where((F.col("h") >= low) & (F.col("h") <= low + (1 << width) - 1)).collect()
            return sorted(r["h"] for r in rows)[rank - below]


def _keys(df: DataFrame, key: str, seed: int, salt: str) -> tuple[DataFrame, DataFrame, int]:
    keys = df.select(key).distinct()
    hashes = keys.select(key_hash(F.col(key), seed, salt).alias("h"))
    return keys, hashes, keys.count()


def holdout_column(df: DataFrame, key: str, share: float = 0.15, seed: int = 42, few_keys: int = FEW_KEYS) -> Column:
    """Whether a row of ``df`` is held out, as an expression over its key."""
    _, hashes, d = _keys(df, key, seed, "holdout")
    cut = hash_cut(hashes, math.ceil(share * d - 1e-9), few_keys)
    return key_hash(F.col(key), seed, "holdout") < F.lit(min(cut, 2**63 - 1))


def fold_column(df: DataFrame, key: str, folds: int = 5, seed: int = 42, few_keys: int = FEW_KEYS) -> Column:
    """The fold of a row of ``df``, as an expression over its key."""
    salt = f"kfold{folds}"
    _, hashes, d = _keys(df, key, seed, salt)
    fold = F.lit(0)
    for i in range(1, folds):
        cut = hash_cut(hashes, d * i // folds, few_keys)
        fold = fold + (key_hash(F.col(key), seed, salt) >= F.lit(min(cut, 2**63 - 1))).cast("int")
    return fold


def holdout_flags(df: DataFrame, key: str, share: float = 0.15, seed: int = 42, few_keys: int = FEW_KEYS) -> DataFrame:
    """``(key, is_holdout)`` per distinct key; exactly ``ceil(share * d)`` keys held out."""
    return df.select(key).distinct().select(key, holdout_column(df, key, share, seed, few_keys).alias("is_holdout"))


def fold_assignment(df: DataFrame, key: str, folds: int = 5, seed: int = 42, few_keys: int = FEW_KEYS) -> DataFrame:
    """``(key, fold)`` per distinct key; fold sizes in keys differ by at most one."""
    return df.select(key).distinct().select(key, fold_column(df, key, folds, seed, few_keys).alias("fold"))
