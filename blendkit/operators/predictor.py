"""A fitted linear predictor of all blend properties: everything that scoring needs, as one document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blendkit.functions.cleaning import CLAMP_FLOOR
from blendkit.functions.mixing import mixing_features, shares
from blendkit.operators.linear import Design, LinearFit, filled_inputs, selected
from blendkit.operators.quantiles import quantiles
from blendkit.operators.sums import TASKS_PER_CORE, as_matrix
from blendkit.schema import DEFAULT as S
from blendkit.sources.store import latest_version, publish_version, read_version

MARKS = {"missing_inputs": "INT", "one": "BIGINT", "two": "BIGINT"}
NAN_BITS, NULL_BITS = np.uint64(0x7FF8 << 48), np.uint64(0x7FF9 << 48)
HASH_FACTORS = np.array([[0x9E3779B97F4A7C15], [0xD6E8FEB86659FD93]], np.uint64)
LABELS = ", ".join(f"{t} DOUBLE" for t in S.target_cols)


def input_medians(df: DataFrame) -> np.ndarray:
    """The median of each input's finite values; NaN without any."""
    found = quantiles(df, S.input_cols, [0.5])
    return np.array([np.nan if found[c].values[0] is None else found[c].values[0] for c in S.input_cols])


def label_limits(df: DataFrame) -> np.ndarray:
    """First and 99th percentile of each label, as two rows."""
    found = quantiles(df, S.target_cols, [0.01, 0.99])
    return np.array([found[t].values for t in S.target_cols]).T


def recipes(step: int) -> np.ndarray:
    """All recipes whose fractions are multiples of ``1 / step`` and add up to 1."""
    grid = np.indices((step + 1,) * (S.components - 1)).reshape(S.components - 1, -1).T
    grid = grid[grid.sum(axis=1) <= step]
    return np.column_stack([grid, step - grid.sum(axis=1)]) / step


@dataclass(frozen=True)
class Predictor:
    medians: np.ndarray
    fit: LinearFit
    limits: np.ndarray

    @staticmethod
    def train(df: DataFrame, path: str) -> Predictor:
        """Least relative error over all rows of ``df``; ``path`` takes the work table."""
        medians = input_medians(df)
        return Predictor(medians, Design(df, medians, path).relative_by_fold([None])[None], label_limits(df))

    def save(self, spark: SparkSession, path: str) -> int:
        """Publish as the next version under ``path``."""
        fit = {k: getattr(self.fit, k).tolist() for k in ("center", "scale", "coef")}
        return publish_version(spark, path, {"medians": self.medians.tolist(), "limits": self.limits.tolist(), "fit": fit, "inputs": S.input_cols, "labels": S.target_cols})

    @staticmethod
    def load(spark: SparkSession, path: str, version: int | None = None) -> Predictor:
        """A version, the latest one by default."""
        version = version or latest_version(spark, path)
        if version is None:
            raise FileNotFoundError(f"no model was published under {path}")
        saved = read_version(spark, path, version)
        if (saved["inputs"], saved["labels"]) != (S.input_cols, S.target_cols):
            raise ValueError(f"version {version} was fitted on other columns")
        return Predictor(np.array(saved["medians"]), LinearFit(**{k: np.array(v) for k, v in saved["fit"].items()}), np.array(saved["limits"]))

    def values(self, fractions: np.ndarray, properties: np.ndarray) -> np.ndarray:
        """Predictions of all labels within their limits."""
        return np.clip(self.fit.predict(mixing_features(fractions, properties)), *self.limits)

    def predict(self, df: DataFrame, *keep: str) -> DataFrame:
        """``keep`` and a prediction of each label, for each row of ``df``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                found = self.values(*filled_inputs(b, self.medians))
                yield pa.RecordBatch.from_arrays([b[k] for k in keep] + [pa.array(c) for c in found.T], [*keep, *S.target_cols])

        kinds = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keep)
        return selected(df, *keep).mapInArrow(run, f"{kinds}, {LABELS}")

    def nearest_recipes(self, df: DataFrame, wanted: np.ndarray, step: int = 20) -> DataFrame:
        """For each row's component stocks, the recipe whose predictions come closest to ``wanted``.

        All recipes in steps of ``1 / step`` are tried.  The distance is the mean, over labels
        with different limits, of the error as a share of the label's range.
        """
        width = self.limits[1] - self.limits[0]
        varies = width > 0
        tried = recipes(step)
        candidates = shares(tried)

        def distance(predicted: np.ndarray) -> np.ndarray:
            return (np.abs(predicted - wanted)[..., varies] / width[varies]).mean(axis=-1)

        first, second = np.array(S.pairs).T - 1
        weight = self.fit.coef[1:] / self.fit.scale[:, None]
        linear, geometric, harmonic, pairs, apart = np.split(weight, np.cumsum([S.properties] * 3 + [len(S.pairs)]))
        apart = apart.reshape(len(S.pairs), S.properties, -1)
        basis = np.column_stack([np.ones(len(tried)), candidates, candidates[:, first] * candidates[:, second]])
        constant = self.fit.coef[0] - self.fit.center @ weight

        def rough(properties: np.ndarray) -> np.ndarray:
            """Predictions of all candidates.  But for two mixes of each property, they are linear in shares and products of shares."""
            if not (np.abs(properties) < 1e100).all():  # features that are not finite count as 0
                return np.clip(constant + mixing_features(candidates, properties) @ weight, *self.limits)
            positive = np.maximum(properties, CLAMP_FLOOR)
            of_pairs = pairs + np.einsum("pj,pjt->pt", np.abs(properties[first] - properties[second]), apart)
            found = basis @ np.concatenate([constant[None], properties @ linear, of_pairs])
            found += np.exp(candidates @ np.log(positive)) @ geometric
            found += 1 / np.maximum(candidates @ (1 / positive), CLAMP_FLOOR) @ harmonic
            return np.clip(found, *self.limits)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                own, properties = filled_inputs(b, self.medians)
                best = np.array([np.argmin(distance(rough(p))) for p in properties], np.int64)
                found = self.values(candidates[best], properties)
                columns = [*tried[best].T, *found.T, distance(found), distance(self.values(own, properties))]
                yield pa.RecordBatch.from_arrays([b[S.key]] + [pa.array(c) for c in columns], names)

        names = [S.key, *S.fraction_cols, *S.target_cols, "distance", "current_distance"]
        rows = selected(df, S.key).repartition(df.sparkSession.sparkContext.defaultParallelism * TASKS_PER_CORE)  # few bytes, much work
        return rows.mapInArrow(run, f"{S.key} BIGINT, " + ", ".join(f"{c} DOUBLE" for c in names[1:]))


def row_marks(batch: pa.RecordBatch) -> list[pa.Array]:
    """The columns of :data:`MARKS`: how many inputs have no finite value, and two hashes of all inputs and labels.

    Null equals null and NaN equals NaN.
    """
    gaps = (~np.isfinite(as_matrix(batch, S.input_cols))).sum(axis=1)
    hashes = np.zeros((2, len(batch)), np.uint64)
    for c in (*S.input_cols, *S.target_cols):
        values = batch[c].to_numpy(zero_copy_only=False).astype(np.float64) + 0.0  # -0.0 becomes 0.0
        bits = np.where(np.isnan(values), NAN_BITS, values.view(np.uint64))
        bits = np.where(batch[c].is_null().to_numpy(zero_copy_only=False), NULL_BITS, bits)
        hashes = (hashes ^ bits) * HASH_FACTORS
        hashes ^= hashes >> np.uint64(32)
    return [pa.array(gaps, pa.int32()), *(pa.array(h.view(np.int64)) for h in hashes)]


def out_of_fold(df: DataFrame, medians: np.ndarray, fits: dict[str, dict[int, LinearFit]], *keep: str, marked: bool = False) -> DataFrame:
    """``keep`` and, for each name in ``fits``, an array of the labels' predictions by the fit that has not seen the row's ``fold``.

    With ``marked``, each row also has its :func:`row_marks`; ``keep`` must hold the labels then.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, fold = mixing_features(*filled_inputs(b, medians)), b["fold"].to_numpy()
            columns = []
            for by_fold in fits.values():
                found = np.empty((len(x), S.targets))
                for f in np.unique(fold):
                    found[fold == f] = by_fold[f].predict(x[fold == f])
                columns.append(pa.ListArray.from_arrays(np.arange(0, found.size + 1, S.targets, dtype=np.int32), found.ravel()))
            yield pa.RecordBatch.from_arrays([b[k] for k in keep] + columns + (row_marks(b) if marked else []), [*keep, *fits, *(MARKS if marked else [])])

    kinds = [f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keep] + [f"{name} ARRAY<DOUBLE>" for name in fits]
    kinds += [f"{name} {kind}" for name, kind in MARKS.items()] if marked else []
    return selected(df, *dict.fromkeys(("fold", *keep))).mapInArrow(run, ", ".join(kinds))
