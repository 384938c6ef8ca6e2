"""Linear models of all blend properties, fitted from sums over the table.

The feature matrix is stored once, in blocks of one fold each.  A fit then only needs sums over
blocks, which tasks add up before anything is shuffled:

* Least squares needs the products of all columns with each other.  They are summed per fold,
  so the model without a fold comes from the total less that fold, and every penalty from one
  eigendecomposition.
* Least relative error over a short table is a weighted least-squares fit whose weights follow from
  the errors of the fit before.  Each round is one pass over the blocks, for any number of models at once.
* Over a long table it is found by Newton steps.  All rows give each model's slopes, which are cheap; only
  rows that a model nearly meets curve its loss, so few rows need products of all columns.

What reaches Spark's driver is a few numbers for each model and feature, however long the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendkit.functions.cleaning import MAPE_EPS
from blendkit.functions.mixing import mixing_features, shares
from blendkit.operators.sums import as_matrix, pack, sum_arrays, unpacked
from blendkit.schema import DEFAULT as S

BLOCK = "fold INT, x BINARY, y BINARY"
RIDGE_PENALTY = 1.0
RELATIVE_PENALTY = 0.01
ROUNDS = 30  # of reweighting; predictions are then within 2% of a label's range of the exact fit
SHARPEST = 1e-3  # of the first mean error: below this, errors count as squares
JOINED = 10  # packed blocks whose features are stored together
LONG = 32  # rows for each feature, from which on the relative loss is smooth enough for Newton steps
BLUNTEST = 0.1  # of the first mean error: rows within it curve the loss of a long table
SETTLED = 1e-5  # of the loss: less to gain moves predictions by well under 1% of the mean error
CONSTANT = 1e-12  # share of a feature's square sum: less variance than this is rounding


def filled_inputs(batch: pa.RecordBatch, medians: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`filled` inputs of a batch of rows."""
    return filled(as_matrix(batch, S.input_cols), medians)


def filled(inputs: np.ndarray, medians: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fractions as shares and properties by component; gaps and infinities take the medians."""
    inputs = np.where(np.isfinite(inputs), inputs, medians)
    return shares(inputs[:, :S.components]), inputs[:, S.components:].reshape(-1, S.components, S.properties)


def selected(df: DataFrame, *more: str | Column) -> DataFrame:
    """``more`` and the inputs, as doubles."""
    return df.select(*more, *[F.col(c).cast("double").alias(c) for c in S.input_cols])


def add_up(blocks: DataFrame, work: Callable[[int, np.ndarray, np.ndarray], Iterable[tuple[int, np.ndarray]]], *finish) -> dict[int, np.ndarray]:
    """:func:`sum_arrays` over stored blocks, which ``work`` gets as ``(fold, features, labels)``."""

    def each(b: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for fold, x, y in zip(b["fold"].to_pylist(), b["x"], b["y"]):
            y = np.frombuffer(y.as_buffer()).reshape(-1, S.targets)
            yield from work(fold, np.frombuffer(x.as_buffer()).reshape(len(y), -1), y)

    return sum_arrays(blocks, each, *finish)


@dataclass(frozen=True)
class LinearFit:
    """Predictions are ``coef[0] + (features - center) / scale @ coef[1:]``, one column per model."""

    center: np.ndarray
    scale: np.ndarray
    coef: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """A row's value does not depend on the other rows, to the last bit."""
        return self.coef[0] + np.einsum("...k,kt->...t", (features - self.center) / self.scale, self.coef[1:])


@dataclass(frozen=True)
class RelativeModel:
    """One label fitted for least relative error on the rows outside ``left_out``."""

    target: int
    left_out: int | None = None
    penalty: float = RELATIVE_PENALTY


class Design:
    """A training table's features and labels in stored blocks, with their sums per fold."""

    def __init__(self, df: DataFrame, medians: np.ndarray, path: str, fold: Column | None = None):
        """``medians`` fill the gaps of the inputs; ``fold`` tells which fold a row of ``df`` is in."""

        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for at in range(0, len(b), JOINED):
                    rows = np.concatenate(list(unpacked(b.slice(at, JOINED), 1 + S.targets + len(S.input_cols))), axis=1).T
                    folds, y, inputs = rows[:, 0], rows[:, 1:1 + S.targets], rows[:, 1 + S.targets:]
                    x = mixing_features(*filled(inputs, medians))
                    for f in np.unique(folds):
                        yield pa.RecordBatch.from_arrays([pa.array([int(f)], pa.int32()), pa.array([x[folds == f].tobytes()], pa.binary()), pa.array([y[folds == f].tobytes()], pa.binary())], ["fold", "x", "y"])

        pack(df, [F.lit(0) if fold is None else fold, *S.target_cols, *S.input_cols]).mapInArrow(build, BLOCK).write.parquet(path)  # each file is a task of every pass
        self.blocks = blocks = df.sparkSession.read.parquet(path)
        sums = add_up(blocks, lambda f, x, y: [(0, np.append(len(x), x.sum(axis=0)))])
        if not sums:
            raise ValueError("no rows to fit on")
        self.center = center = sums[0][1:] / sums[0][0]
        spread = add_up(blocks, lambda f, x, y: [(0, ((x - center) ** 2).sum(axis=0))])[0] / sums[0][0]
        self.scale = scale = np.where(spread > 0, np.sqrt(spread), 1.0)

        def products(f, x, y):
            z = np.concatenate([np.ones((len(x), 1)), (x - center) / scale, y], axis=1)
            return [(f, z.T @ z)]

        width = 1 + len(center) + S.targets
        self.products = {f: p.reshape(width, width) for f, p in add_up(blocks, products).items()}
        self.features = len(center)

    def moments(self, left_out: int | None = None) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Rows, means, covariances and each feature's deviation (1 if it is constant) without one fold."""
        total = sum(p for f, p in self.products.items() if f != left_out)
        n, mean = total[0, 0], total[0, 1:] / total[0, 0]
        cov = total[1:, 1:] / n - np.outer(mean, mean)
        var = np.diag(cov)[:self.features]
        varies = var > CONSTANT * (var + mean[:self.features] ** 2)
        return n, mean, cov, np.where(varies, np.sqrt(np.where(varies, var, 1.0)), np.inf)

    def ridge(self, left_out: int | None = None, penalties: Iterable[float] = (RIDGE_PENALTY,)) -> list[LinearFit]:
        """Least squares with each penalty on the squared coefficients of scaled features, for all labels."""
        k = self.features
        n, mean, cov, deviation = self.moments(left_out)
        values, vectors = np.linalg.eigh(cov[:k, :k] / np.outer(deviation, deviation))
        own = vectors.T @ (cov[:k, k:] / deviation[:, None])
        out = []
        for penalty in penalties:
            coef = vectors @ (own * (n / (n * np.maximum(values, 0) + penalty))[:, None]) / deviation[:, None]
            out.append(LinearFit(self.center, self.scale, np.concatenate([[mean[k:] - mean[:k] @ coef], coef])))
        return out

    def relative(self, models: list[RelativeModel], rounds: int = ROUNDS) -> list[LinearFit]:
        """Least sum of ``|y - p| / max(1, |y|)`` plus the penalty, for each of the ``models``."""
        if self.moments()[0] >= LONG * self.features:
            return self._relative_by_newton(models, rounds)
        start = {f: self.ridge(f)[0].coef for f in {m.left_out for m in models}}
        coef = np.stack([start[m.left_out][:, m.target] for m in models], axis=1)
        target, left_out = np.array([m.target for m in models]), np.array([-1 if m.left_out is None else m.left_out for m in models])
        ridges = {f: np.append(0, np.where(np.isfinite(d), d, 1.0) ** 2) for f in start for d in [self.moments(f)[3]]}
        penalty = [2 * m.penalty * ridges[m.left_out] for m in models]
        center, scale, width = self.center, self.scale, self.features + 1
        half = np.triu_indices(width)  # of a symmetric matrix

        def errors(f, x, y, coef):
            """For each label: its models, the scaled features, the label's weights and the models' errors."""
            z = np.concatenate([np.ones((len(x), 1)), (x - center) / scale], axis=1)
            for t in np.unique(target):
                mine = np.flatnonzero((target == t) & (left_out != f))
                if len(mine):
                    yield mine, z, y[:, t], 1 / np.maximum(1, np.abs(y[:, t])), y[:, t, None] - z @ coef[:, mine]

        def size(f, x, y, coef=coef):
            for mine, _, _, weight, error in errors(f, x, y, coef):
                yield from zip(mine.tolist(), np.stack([np.full(len(mine), len(x)), (weight[:, None] * np.abs(error)).sum(axis=0)], axis=1))

        first = add_up(self.blocks, size)
        soft = np.array([first[m][1] / first[m][0] for m in range(len(models))])
        exact = soft == 0  # nothing left to fit

        def solve(m: int, total: np.ndarray) -> np.ndarray:
            square = np.zeros((width, width))
            square[half] = total[:-width]
            square += np.triu(square, 1).T
            return np.linalg.solve(square + np.diag(penalty[m] + 1e-12 * np.trace(square) / width), total[-width:])

        for i in range(1, rounds + 1):
            near = np.where(exact, 1.0, soft * max(0.5 ** i, SHARPEST))

            def weighted(f, x, y, coef=coef, near=near):
                for mine, z, label, weight, error in errors(f, x, y, coef):
                    pull = weight[:, None] ** 2 / (near[mine] + np.hypot(near[mine], weight[:, None] * error))
                    for j, m in enumerate(mine.tolist()):
                        part = z * np.sqrt(pull[:, j, None])
                        yield m, np.append((part.T @ part)[half], (pull[:, j] * label) @ z)  # half the work, by symmetry

            solved = add_up(self.blocks, weighted, solve)
            coef = np.stack([coef[:, m] if exact[m] else solved[m] for m in range(len(models))], axis=1)
        return [LinearFit(center, scale, coef[:, [m]]) for m in range(len(models))]

    def _relative_by_newton(self, models: list[RelativeModel], rounds: int) -> list[LinearFit]:
        """:meth:`relative` over a long table.

        Models that differ in their penalty only share their curvature.  A step that does not lower
        the loss is halved.  Each model stops by itself, so none depends on labels of the fold that it leaves out.
        """
        start = {f: (self.ridge(f)[0].coef, self.moments(f)[3]) for f in {m.left_out for m in models}}
        coef = np.stack([start[m.left_out][0][:, m.target] for m in models], axis=1)
        penalty = np.stack([2 * m.penalty * np.append(0, np.where(np.isfinite(d), d, 1.0) ** 2) for m in models for d in [start[m.left_out][1]]], axis=1)
        target, left_out = np.array([m.target for m in models]), np.array([-1 if m.left_out is None else m.left_out for m in models])
        kinds, kind = np.unique(np.stack([target, left_out]), axis=1, return_inverse=True)
        kind, single = kind.ravel(), kinds.shape[1] == len(models)
        center, scale, width = self.center, self.scale, self.features + 1
        half = np.triu_indices(width)

        def errors(x, y, coef, target):
            z = np.ones((len(x), width))
            np.divide(np.subtract(x, center, out=z[:, 1:]), scale, out=z[:, 1:])
            weight = (1 / np.maximum(1, np.abs(y)))[:, target]
            return z, weight, weight * (y[:, target] - z @ coef)

        def size(f, x, y, coef=np.stack([coef[:, kind == k][:, 0] for k in range(kinds.shape[1])], axis=1)):
            error = np.abs(errors(x, y, coef, kinds[0])[2]).sum(axis=0)
            yield 0, np.stack([np.where(kinds[1] == f, 0, error), np.where(kinds[1] == f, 0, len(x))])

        first = add_up(self.blocks, size)[0].reshape(2, -1)
        soft = first[0] / first[1]
        done = (soft == 0)[kind]  # nothing left to fit
        best, slope, loss = coef.copy(), np.zeros_like(coef), np.full(len(models), np.inf)
        length, floor = np.ones(len(models)), {}
        for i in range(rounds):
            near, wide = soft * max(0.3 ** i, BLUNTEST ** 2), soft * max(0.5 ** i, BLUNTEST)
            middle = np.stack([coef[:, kind == k].mean(axis=1) for k in range(kinds.shape[1])], axis=1)

            def slopes(f, x, y, coef=coef, near=near[kind], wide=wide, middle=middle, every=not floor, done=done.copy()):
                seen = np.flatnonzero((left_out != f) & ~done)
                if len(seen):
                    z, weight, error = errors(x, y, coef[:, seen], target[seen])
                    out = np.zeros((width + 1, len(models)))
                    out[-1, seen] = np.abs(error).sum(axis=0)
                    out[:-1, seen] = z.T @ (weight * error / (near[seen] + np.sqrt(near[seen] ** 2 + error ** 2)))
                    yield -1, out.ravel()
                    mine = kind[seen]
                    if not single:  # else the errors are those of the models themselves
                        mine = np.unique(mine)
                        _, weight, error = errors(x, y, middle[:, mine], kinds[0, mine])
                    for j, k in enumerate(mine.tolist()):
                        if every:  # the first time all rows count, so that steps stay small along features that only far rows have
                            part = z * (weight[:, j] / np.sqrt(wide[k] + np.hypot(wide[k], error[:, j])))[:, None]
                        else:
                            close = np.flatnonzero(np.abs(error[:, j]) < wide[k])
                            part = z[close] * (weight[close, j, None] / np.sqrt(wide[k]))
                        yield k, (part.T @ part)[half]

            if done.all():
                break
            found = add_up(self.blocks, slopes)
            now = found.pop(-1).reshape(width + 1, -1)
            value = now[-1] + (penalty * coef ** 2).sum(axis=0) / 2
            better = (value < loss) & ~done
            best[:, better], slope[:, better], loss[better] = coef[:, better], (now[:-1] - penalty * coef)[:, better], value[better]
            length = np.where(better, np.minimum(1, 2 * length), length / 2)
            step = np.zeros_like(coef)
            for k in found:
                square = np.zeros((width, width))
                square[half] = floor.get(k, 0) + found.get(k, 0)
                square += np.triu(square, 1).T
                for m in np.flatnonzero((kind == k) & ~done):
                    step[:, m] = np.linalg.solve(square + np.diag(penalty[:, m] + 1e-9 * np.trace(square) / width), slope[:, m])
            floor = floor or {k: total / 2 for k, total in found.items()}
            gain = (step * slope).sum(axis=0) / 2
            if 0.3 ** i < BLUNTEST ** 2:
                done |= length * gain <= SETTLED * loss
            coef = np.where(done, best, best + length * step)
        return [LinearFit(center, scale, best[:, [m]]) for m in range(len(models))]

    def relative_by_fold(self, folds: Iterable[int | None], penalty: float = RELATIVE_PENALTY) -> dict[int | None, LinearFit]:
        """For each fold that is left out, one model of every label."""
        folds = list(folds)
        fits = iter(self.relative([RelativeModel(t, f, penalty) for f in folds for t in range(S.targets)]))
        return {f: side_by_side([next(fits) for _ in range(S.targets)]) for f in folds}


def side_by_side(fits: list[LinearFit]) -> LinearFit:
    return LinearFit(fits[0].center, fits[0].scale, np.concatenate([f.coef for f in fits], axis=1))


def relative_errors(y: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """Terms of the mean absolute percentage error, as ratios."""
    return np.abs(y - predicted) / np.maximum(np.abs(y), MAPE_EPS)


def stack_weights(design: Design, learners: list[dict[int, LinearFit]], penalty: float = 1.0) -> np.ndarray:
    """Per label: intercept, then a weight for each learner, by ridge on their out-of-fold predictions.

    ``learners`` hold, for each fold, the fit that has not seen it.
    """
    k = len(learners) + 1

    def products(f, x, y):
        predicted = np.stack([fits[f].predict(x) for fits in learners], axis=2)
        for t in range(S.targets):
            p = np.concatenate([np.ones((len(x), 1)), predicted[:, t], y[:, [t]]], axis=1)
            yield t, p.T @ p

    out = []
    for _, p in sorted(add_up(design.blocks, products).items()):
        p = p.reshape(k + 1, k + 1)
        mean = p[0, 1:] / p[0, 0]
        spread = p[1:, 1:] - p[0, 0] * np.outer(mean, mean)
        weights = np.linalg.solve(spread[:-1, :-1] + penalty * np.eye(k - 1), spread[:-1, -1])
        out.append(np.append(mean[-1] - mean[:-1] @ weights, weights))
    return np.array(out)
