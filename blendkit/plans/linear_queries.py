"""Jobs around the trained linear models: predictions, validation, search, and what they tell about the data.

Models and predictions are published as numbered versions.  A run that fails leaves the version before
as it was, and scoring reads the model only, never the training table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendkit.operators.linear import Design, LinearFit, RelativeModel, add_up, relative_errors, side_by_side, stack_weights
from blendkit.operators.predictor import Predictor, input_medians, label_limits, out_of_fold
from blendkit.operators.quantiles import quantiles
from blendkit.operators.rules import choose_rules, estimates
from blendkit.operators.splits import fold_column, holdout_column
from blendkit.schema import DEFAULT as S
from blendkit.sources.store import latest_version, publish_version
from blendkit.sources.tables import BLEND_TEST, BLEND_TRAIN, published_dir, read_table, run_dir

FOLDS = 5
SEARCH_FOLDS = 3
PENALTIES = [10 ** (-3 + 0.25 * k) for k in range(20)]
SUSPECT_SCORE = 20.0
LINEAR_MODEL = "linear-model"


def _train(spark, sf_dir):
    return read_table(spark, sf_dir, BLEND_TRAIN)


def _as_rows(values: dict[str, np.ndarray]) -> list[tuple]:
    return [tuple(None if isinstance(v, float) and np.isnan(v) else v for v in row) for row in zip(*[np.asarray(c).tolist() for c in values.values()])]


def publish_predictions(spark: SparkSession, path: str, predictions: DataFrame, facts: dict) -> DataFrame:
    """Write predictions as CSV and Parquet, then name them as the latest under ``path``."""
    out = run_dir(spark, "predictions")
    predictions.select(S.key, *S.target_cols).write.parquet(f"{out}/parquet")
    stored = spark.read.parquet(f"{out}/parquet")
    stored.write.option("header", True).csv(f"{out}/csv")
    publish_version(spark, path, {"csv": f"{out}/csv", "parquet": f"{out}/parquet", **facts})
    return stored


def split_holdout(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    held = holdout_column(df, S.key)
    return df.where(~held), df.where(held)


def validation_errors(spark: SparkSession, train: DataFrame) -> dict[str, float]:
    """Mean percentage error of each label on a hold-out, by a model of the other rows."""
    held_in, held_out = split_holdout(train)
    path = run_dir(spark, "linear-validation")
    model = Predictor.train(held_in, f"{path}/held-in")
    errors = fit_errors(Design(held_out, model.medians, f"{path}/held-out"), model.fit, model.limits)
    return dict(zip(S.target_cols, errors.tolist()))


def fit_errors(design: Design, fit: LinearFit, limits: np.ndarray | None = None) -> np.ndarray:
    """Mean percentage error of each label over all rows of ``design``."""

    def work(fold, x, y):
        p = fit.predict(x)
        yield 0, np.append(len(x), relative_errors(y, p if limits is None else np.clip(p, *limits)).sum(axis=0))

    total = add_up(design.blocks, work)[0]
    return total[1:] / total[0]


def linear_publish_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the linear models, refit them on all training rows, save them and score the scoring blends."""
    train, models = _train(spark, sf_dir), published_dir(spark, sf_dir, LINEAR_MODEL)
    errors = validation_errors(spark, train)
    version = Predictor.train(train, run_dir(spark, "linear-train")).save(spark, models)
    return score_published(spark, sf_dir, version, {"validation_mape": errors})


def score_published(spark: SparkSession, sf_dir: str, version: int | None = None, facts: dict | None = None) -> DataFrame:
    """Score the scoring blends with a published model, by default the latest, and publish the predictions."""
    models = published_dir(spark, sf_dir, LINEAR_MODEL)
    version = version or latest_version(spark, models)
    predictions = Predictor.load(spark, models, version).predict(read_table(spark, sf_dir, BLEND_TEST), S.key)
    return publish_predictions(spark, published_dir(spark, sf_dir, "linear-predictions"), predictions, {"model": version, **(facts or {})})


def published_predictor(spark: SparkSession, sf_dir: str) -> Predictor:
    """The latest published model; the first call over a folder trains and publishes it."""
    models = published_dir(spark, sf_dir, LINEAR_MODEL)
    if latest_version(spark, models) is None:
        Predictor.train(_train(spark, sf_dir), run_dir(spark, "linear-train")).save(spark, models)
    return Predictor.load(spark, models)


def _fold_fits(design: Design, *left_out: int | None) -> dict[str, dict[int | None, LinearFit]]:
    """Both models without each fold, and of all rows for None; fitted together, they share every pass."""
    return {"pred_ridge": {f: design.ridge(f)[0] for f in left_out}, "pred_relative": design.relative_by_fold(left_out)}


def _unseen(spark: SparkSession, train: DataFrame, *keep: str, marked: bool = False) -> DataFrame:
    """``keep`` columns of every training row with both models' :func:`out_of_fold` predictions."""
    medians, fold = input_medians(train), fold_column(train, S.key, FOLDS)
    fits = _fold_fits(Design(train, medians, run_dir(spark, "linear-folds"), fold), *range(FOLDS))
    return out_of_fold(train.withColumn("fold", fold), medians, fits, *keep, marked=marked)


def linear_oof_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every training row and label, what two linear models predict that have not seen the row's fold."""
    wide = _unseen(spark, _train(spark, sf_dir), S.key, "fold", *S.target_cols)
    return wide.select(S.key, "fold", F.inline(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("label"), F.get("pred_ridge", F.lit(i)).alias("pred_ridge"), F.get("pred_relative", F.lit(i)).alias("pred_relative"))
        for i, t in enumerate(S.target_cols)])))


def suspect_measurements(spark: SparkSession, sf_dir: str, least_score: float = SUSPECT_SCORE) -> DataFrame:
    """Measurements much further from a model that has not seen them than is usual for their label."""
    train = _train(spark, sf_dir)
    wide = _unseen(spark, train, S.key, *S.target_cols, marked=True)
    expected = [F.get("pred_relative", F.lit(i)) for i in range(S.targets)]
    path = run_dir(spark, "suspects")
    wide.select("*", *[(F.abs(F.col(t) - e) / F.greatest(F.lit(1.0), F.abs(F.col(t)))).alias(f"off_{t}") for t, e in zip(S.target_cols, expected)]).write.parquet(path)
    stored = spark.read.parquet(path)
    usual = quantiles(stored, [f"off_{t}" for t in S.target_cols], [0.5])
    entries = [F.struct(F.lit(t).alias("target"), F.col(t).alias("label"), e.alias("expected"), (F.col(f"off_{t}") / F.lit(usual[f"off_{t}"].values[0])).alias("score"))
               for t, e in zip(S.target_cols, expected) if usual[f"off_{t}"].values[0]]
    if not entries:
        return spark.createDataFrame([], f"{S.key} BIGINT, target STRING, label DOUBLE, expected DOUBLE, score DOUBLE, missing_inputs INT")
    found = stored.select(S.key, F.inline(F.array(*entries)), "missing_inputs", "one", "two").where(F.col("score") > least_score)
    return found.dropDuplicates([S.key, "target", "one", "two"]).drop("one", "two")


def tune_linear_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validated error of both losses with 20 penalties each, for every label."""
    train = _train(spark, sf_dir)
    design = Design(train, input_medians(train), run_dir(spark, "linear-search"), fold_column(train, S.key, SEARCH_FOLDS))
    models = [RelativeModel(t, f, p) for f in range(SEARCH_FOLDS) for p in PENALTIES for t in range(S.targets)]
    relative = iter(design.relative(models))
    fits = {f: side_by_side(design.ridge(f, PENALTIES) + [next(relative) for _ in range(len(PENALTIES) * S.targets)]) for f in range(SEARCH_FOLDS)}

    def work(fold, x, y):
        errors = relative_errors(np.tile(y, 2 * len(PENALTIES)), fits[fold].predict(x))
        yield fold, np.append(len(x), errors.sum(axis=0))

    totals = add_up(design.blocks, work)
    errors = np.mean([t[1:] / t[0] for t in totals.values()], axis=0).reshape(-1, S.targets)
    rows = []
    for t, column in zip(S.target_cols, errors.T):
        rank = np.argsort(np.argsort(column, kind="stable")) + 1
        rows += [(t, i + 1, "squared" if i < len(PENALTIES) else "relative", PENALTIES[i % len(PENALTIES)], float(e), int(r)) for i, (e, r) in enumerate(zip(column, rank))]
    publish_version(spark, published_dir(spark, sf_dir, "linear-settings"), {r[0]: {"loss": r[2], "penalty": r[3]} for r in rows if r[5] == 1})
    return spark.createDataFrame(rows, "target STRING, trial INT, loss STRING, penalty DOUBLE, cv_mape DOUBLE, rank INT")


METHODS = ("mean", "rule", "ridge", "relative", "stack")


def model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Errors of trained models, their stack, the mixing rules and the mean label on one hold-out."""
    held_in, held_out = split_holdout(_train(spark, sf_dir))
    path = run_dir(spark, "comparison")
    medians, limits, rules = input_medians(held_in), label_limits(held_in), choose_rules(held_in)
    design = Design(held_in, medians, f"{path}/held-in", fold_column(held_in, S.key, FOLDS))
    by_fold = _fold_fits(design, *range(FOLDS), None)
    final = [fits[None] for fits in by_fold.values()]
    weights = stack_weights(design, list(by_fold.values()))
    means = design.moments()[1][design.features:]

    def stacked(predicted: list[np.ndarray]) -> np.ndarray:
        return weights[:, 0] + sum(w * p for w, p in zip(weights[:, 1:].T, predicted))

    def unseen(fold, x, y):
        predicted = [fits[fold].predict(x) for fits in by_fold.values()]
        yield 0, np.concatenate([[len(x)], *[relative_errors(y, p).sum(axis=0) for p in (*predicted, stacked(predicted))]])

    def held(fold, x, y):
        predicted = [fit.predict(x) for fit in final]
        yield 0, np.concatenate([[len(x)], *[relative_errors(y, np.clip(p, *limits)).sum(axis=0) for p in (means + 0 * y, *predicted, stacked(predicted))]])

    oof, val = add_up(design.blocks, unseen)[0], add_up(Design(held_out, medians, f"{path}/held-out").blocks, held)[0]
    oof = np.concatenate([np.full((2, S.targets), np.nan), (oof[1:] / oof[0]).reshape(3, S.targets)])
    named = held_out.withColumnsRenamed({t: f"real_{t}" for t in S.target_cols})
    guessed = estimates(named, rules, medians, limits, *[f"real_{t}" for t in S.target_cols])
    error = lambda t: F.abs(F.col(f"real_{t}") - F.col(t)) / F.greatest(F.abs(f"real_{t}"), F.lit(2.220446049250313e-16))
    by_rule = guessed.agg(*[F.avg(error(t)).alias(t) for t in S.target_cols]).first()
    val = np.insert((val[1:] / val[0]).reshape(4, S.targets), 1, [np.nan if v is None else v for v in by_rule], axis=0)

    stacks = {"target": S.target_cols, "intercept": weights[:, 0], "w_ridge": weights[:, 1], "w_relative": weights[:, 2], "p01": limits[0], "p99": limits[1]}
    spark.createDataFrame(_as_rows(stacks), "target STRING, " + ", ".join(f"{c} DOUBLE" for c in list(stacks)[1:])).write.parquet(f"{path}/stacks")
    publish_version(spark, published_dir(spark, sf_dir, "comparison"), {"stacks": f"{path}/stacks"})
    oof, val = (np.column_stack([e, e.mean(axis=1)]) for e in (oof, val))
    rank = np.argsort(np.argsort(val, axis=0, kind="stable"), axis=0) + 1
    table = {"target": np.repeat([*S.target_cols, "Mean"], len(METHODS)), "method": METHODS * (S.targets + 1), "oof_mape": oof.T.ravel(), "val_mape": val.T.ravel(),
             "accuracy": (1 - val.T.ravel()) * 100, "rank": rank.T.ravel()}
    return spark.createDataFrame(_as_rows(table), "target STRING, method STRING, oof_mape DOUBLE, val_mape DOUBLE, accuracy DOUBLE, rank INT")


def recipe_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each scoring blend's stocks, the recipe that is predicted to come closest to the median product."""
    train = _train(spark, sf_dir)
    usual = quantiles(train, S.target_cols, [0.5])
    model = published_predictor(spark, sf_dir)
    return model.nearest_recipes(read_table(spark, sf_dir, BLEND_TEST), np.array([usual[t].values[0] for t in S.target_cols]))


def baseline_publish_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the scoring blends by the mixing rule that fits the training blends best, for each label."""
    train = _train(spark, sf_dir)
    rules = choose_rules(train)
    found = estimates(read_table(spark, sf_dir, BLEND_TEST), rules, input_medians(train), label_limits(train), S.key)
    facts = {"rules": {t: {"rule": r, "mape": e} for t, (r, e) in rules.items()}}
    return publish_predictions(spark, published_dir(spark, sf_dir, "baseline-predictions"), found, facts)
