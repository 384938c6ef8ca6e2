"""Mixing rules as a predictor without training: the best rule of each blend property."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendkit.functions import blend as B
from blendkit.functions.cleaning import ape, clip
from blendkit.operators.features import clean_inputs
from blendkit.schema import DEFAULT as S

RULES = ("linear", "geometric", "harmonic")


def with_shares(df: DataFrame) -> DataFrame:
    """Fractions divided by their sum, where all are there and the sum is positive."""
    total = reduce(Column.__add__, [F.col(f) for f in S.fraction_cols])  # null if one is missing
    part = F.when(total > 0, total).otherwise(1.0)
    return df.withColumns({f: F.col(f) / part for f in S.fraction_cols})


def estimate(rule: str, j: int) -> Column:
    return B.MIX_RULES[rule][1](S, j)


def choose_rules(train: DataFrame) -> dict[str, tuple[str, float | None]]:
    """For each label, the rule with the least mean percentage error on ``train``, and that error."""
    rows = with_shares(clean_inputs(train, S, keep=tuple(S.target_cols)))
    errors = rows.agg(*[F.avg(ape(F.col(S.target(j)), estimate(r, j))).alias(f"{r}_{j}") for j in S.property_ids for r in RULES]).first()
    best = {}
    for j in S.property_ids:
        found = [(errors[f"{r}_{j}"], i) for i, r in enumerate(RULES) if errors[f"{r}_{j}"] is not None]
        error, i = min(found, default=(None, 0))
        best[S.target(j)] = (RULES[i], error)
    return best


def estimates(df: DataFrame, rules: dict[str, tuple[str, float | None]], medians: np.ndarray, limits: np.ndarray, *keep: str) -> DataFrame:
    """``keep`` and each label by its rule within ``limits``; gaps in the inputs take ``medians``."""
    fill = {c: F.coalesce(c, F.lit(None if np.isnan(m) else float(m))) for c, m in zip(S.input_cols, medians)}
    rows = with_shares(clean_inputs(df, S, keep=keep).withColumns(fill))
    return rows.select(*keep, *[clip(estimate(rules[t][0], j), F.lit(float(lo)), F.lit(float(hi))).alias(t)
                                for j, t, lo, hi in zip(S.property_ids, S.target_cols, *limits)])
