"""Model jobs: single learners, stacked ensembles, tuning, validation, publishing and scoring.

Jobs fit the full-size ensembles: 800 boosting rounds, 300-tree forests, five folds and
all ten labels, which takes hours.  Functions that take a ``config`` also accept a smaller
one, such as :data:`blendkit.operators.stacking.COMPACT_CONFIG`, for a trial run.

Fitted models are saved under the shared folder, keyed by the training table's
path, size and modification time and by the settings.  A job that needs a model
another job already fitted on the same table loads it instead of fitting again,
and a run that stopped resumes from the labels it had saved.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendkit.functions.cleaning import ape, is_finite
from blendkit.operators.features import BlendFeaturizer
from blendkit.operators.learners import LEARNERS, LearnerSettings, make_learner
from blendkit.operators.splits import fold_assignment, holdout_flags
from blendkit.operators.stacking import (
    FULL_CONFIG,
    BlendModel,
    StackConfig,
    assemble,
    fit_ridge,
    label_frame,
    oof_table,
    run_parallel,
    sized,
    train_blend_model,
)
from blendkit.schema import DEFAULT as S
from blendkit.sources.store import exists, fingerprint, read_json, write_json
from blendkit.sources.tables import BLEND_TEST, BLEND_TRAIN, published_dir, read_table, run_dir, shared_dir, table_path

QUERY_CONFIG = FULL_CONFIG
STORE_FORMAT = "blend-model-1"
HOLDOUT_SHARE = 0.15


def model_path(spark: SparkSession, sf_dir: str, scope: str, config: StackConfig) -> str:
    """Folder of the model fitted on ``sf_dir``'s training table for ``scope`` and ``config``."""
    train = table_path(sf_dir, BLEND_TRAIN)
    text = "|".join([train, fingerprint(spark, train), scope, config.key(), STORE_FORMAT])
    return f"{shared_dir(spark)}/blendkit/models/{scope}-{hashlib.sha1(text.encode()).hexdigest()[:16]}"


def split_holdout(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    flags = holdout_flags(train, S.key, HOLDOUT_SHARE, 42)
    tagged = train.join(flags, S.key)
    return tagged.filter(~F.col("is_holdout")).drop("is_holdout"), tagged.filter(F.col("is_holdout")).drop("is_holdout")


# --- single learners on the hold-out split -----------------------------------------


def learner_holdout_predictions(spark: SparkSession, sf_dir: str, learner: str,
                                config: StackConfig = QUERY_CONFIG) -> DataFrame:
    """Fit one learner per label on held-in rows; predict every held-out row."""
    held_in, held_out = split_holdout(read_table(spark, sf_dir, BLEND_TRAIN))
    out = run_dir(spark, f"learner-{learner}")
    feat = BlendFeaturizer().fit(held_in)
    names = feat.features()
    feat.transform_keep(held_in, keep=(S.key, *S.target_cols)).write.parquet(f"{out}/held_in")
    feat.transform_keep(held_out, keep=(S.key, *S.target_cols)).write.parquet(f"{out}/held_out")
    tin = spark.read.parquet(f"{out}/held_in")
    vec_in = sized(assemble(tin, names, [S.key, *S.target_cols]), tin.count()).persist()
    vec_out = assemble(spark.read.parquet(f"{out}/held_out"), names, [S.key, *S.target_cols])
    try:
        tasks = [lambda t=t: make_learner(learner, config.settings, "label").fit(label_frame(vec_in, t, [S.key]))
                 for t in S.target_cols]
        models = run_parallel(tasks, config.workers)
    finally:
        vec_in.unpersist()
    result = None
    for t, m in zip(S.target_cols, models):
        part = m.transform(label_frame(vec_out, t, [S.key])).select(S.key, F.lit(t).alias("target"), "prediction")
        result = part if result is None else result.unionByName(part)
    result.write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def learner_gbt_shallow(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG) -> DataFrame:
    """Leaf-limited boosted trees per label, fitted on held-in rows, predicting the hold-out."""
    return learner_holdout_predictions(spark, sf_dir, "gbt_shallow", config)


def learner_gbt_deep(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG) -> DataFrame:
    """Depth-limited boosted trees per label on held-in rows, predicting the hold-out."""
    return learner_holdout_predictions(spark, sf_dir, "gbt_deep", config)


def learner_gbt_mape(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG) -> DataFrame:
    """Relative-error boosted trees per label on held-in rows, predicting the hold-out."""
    return learner_holdout_predictions(spark, sf_dir, "gbt_mape", config)


def learner_extra_trees(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG) -> DataFrame:
    """Unbootstrapped randomised forest per label on held-in rows, predicting the hold-out."""
    return learner_holdout_predictions(spark, sf_dir, "extra_trees", config)


def learner_random_forest(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG) -> DataFrame:
    """Bootstrapped random forest per label on held-in rows, predicting the hold-out."""
    return learner_holdout_predictions(spark, sf_dir, "random_forest", config)


# --- ridge meta-learner with stand-in predictions -----------------------------------


def ridge_meta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ridge meta-model per label over the five per-component linear contributions."""
    train = read_table(spark, sf_dir, BLEND_TRAIN)
    rows = []
    for j in range(1, S.targets + 1):
        t = S.target(j)
        cols = [t] + [S.fraction(i) for i in S.component_ids] + [S.prop(i, j) for i in S.component_ids]
        ok = None
        for c in cols:
            ok = is_finite(F.col(c)) if ok is None else ok & is_finite(F.col(c))
        df = train.filter(ok).select(F.col(t).alias("y"), *[(F.col(S.fraction(i)) * F.col(S.prop(i, j))).alias(f"x{i}")
                                                          for i in S.component_ids])
        xs = [f"x{i}" for i in S.component_ids]
        b, w, n = fit_ridge(df, xs, "y", 1.0)
        fitted = F.lit(b)
        for x, wi in zip(xs, w):
            fitted = fitted + F.col(x) * F.lit(wi)
        mape = df.agg(F.avg(ape(F.col("y"), fitted))).collect()[0][0] if n else None
        rows.append((t, n, b, *w, mape))
    return spark.createDataFrame(rows, "target STRING, n BIGINT, intercept DOUBLE, coef_1 DOUBLE, coef_2 DOUBLE, "
                                       "coef_3 DOUBLE, coef_4 DOUBLE, coef_5 DOUBLE, mape DOUBLE")


# --- stacked ensembles on the whole training table ----------------------------------


def full_model(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG) -> tuple[BlendModel, str]:
    path = model_path(spark, sf_dir, "full", config)
    return train_blend_model(spark, read_table(spark, sf_dir, BLEND_TRAIN), config, path), path


def stack_fit(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG) -> DataFrame:
    """Per label: meta weights, intercept, clip bounds and OOF error of the fitted stack."""
    model, _ = full_model(spark, sf_dir, config)
    rows = []
    for t in model.targets:
        st = model.stacks[t]
        w = dict(zip(st.learners, st.weights))
        rows.append((t, st.n_rows, *[w[n] for n in LEARNERS], st.intercept, st.p01, st.p99, st.oof_mape))
    return spark.createDataFrame(rows, "target STRING, n_rows BIGINT, " + ", ".join(f"w_{n} DOUBLE" for n in LEARNERS) +
                                 ", intercept DOUBLE, p01 DOUBLE, p99 DOUBLE, oof_mape DOUBLE")


def oof_predictions(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG) -> DataFrame:
    """OOF predictions of the five learners for every training row and label."""
    model, path = full_model(spark, sf_dir, config)
    return oof_table(spark, path, model.targets).select(
        S.key, "fold", "target", "label", *[F.col(f"pred_{n}") for n in LEARNERS])


def oof_mape(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG) -> DataFrame:
    """Unclipped OOF error of each label's meta-model."""
    model, _ = full_model(spark, sf_dir, config)
    rows = [(t, model.stacks[t].n_rows, model.stacks[t].oof_mape) for t in model.targets]
    return spark.createDataFrame(rows, "target STRING, n BIGINT, oof_mape DOUBLE")


def multi_target_fit(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG) -> DataFrame:
    """Independent stacks for all ten labels over one shared feature table."""
    model, _ = full_model(spark, sf_dir, config)
    rows = [(t, model.stacks[t].n_rows, model.stacks[t].oof_mape) for t in model.targets]
    return spark.createDataFrame(rows, "target STRING, n_rows BIGINT, oof_mape DOUBLE")


def multi_target_predict(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG) -> DataFrame:
    """Clipped stacked predictions of all ten labels for every scoring blend."""
    model, _ = full_model(spark, sf_dir, config)
    return model.predict(read_table(spark, sf_dir, BLEND_TEST))


def stack_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clipped stacked predictions as ``(ID, target, prediction)``."""
    wide = multi_target_predict(spark, sf_dir)
    return wide.unpivot([S.key], S.target_cols, "target", "prediction")


# --- validation, reports and publishing ---------------------------------------------


def score_table(spark: SparkSession, oof: dict[str, float], val: dict[str, float]) -> DataFrame:
    """Per-label OOF and validation MAPE with accuracy, then a ``Mean`` row over present values."""
    rows = []
    for t in S.target_cols:
        o, v = oof.get(t), val.get(t)
        rows.append((t, o, v, None if v is None else (1.0 - v) * 100.0))

    def mean(i):
        vals = [r[i] for r in rows if r[i] is not None and not math.isnan(r[i])]
        return sum(vals) / len(vals) if vals else None
    rows.append(("Mean", mean(1), mean(2), mean(3)))
    return spark.createDataFrame(rows, "target STRING, oof_mape DOUBLE, val_mape DOUBLE, accuracy DOUBLE")


def validation_run(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG,
                   tuned: bool = False) -> tuple[dict, dict]:
    """Split first, fit everything on held-in rows, score the held-out rows with clipping."""
    held_in, held_out = split_holdout(read_table(spark, sf_dir, BLEND_TRAIN))
    path = model_path(spark, sf_dir, "validation-tuned" if tuned else "validation", config)
    settings = tune_for(spark, held_in, path, config) if tuned else None
    model = train_blend_model(spark, held_in, config, path, tuned=settings,
                              extra={"tuned": {t: s.__dict__ for t, s in (settings or {}).items()}})
    scored = model.predict(held_out.select(S.key, *S.input_cols, *[F.col(t).alias(f"_y_{t}") for t in S.target_cols]),
                           keep=(S.key, *[f"_y_{t}" for t in S.target_cols]))
    val_row = scored.agg(*[F.avg(ape(F.col(f"_y_{t}"), F.col(t))).alias(t) for t in model.targets]).collect()[0]
    val = {t: val_row[t] for t in model.targets}
    oof = {t: model.stacks[t].oof_mape for t in model.targets}
    return oof, val


def validate_job(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG) -> DataFrame:
    """Hold out 15% of blends, fit all stacks on the rest, report OOF and validation MAPE."""
    oof, val = validation_run(spark, sf_dir, config)
    report = score_table(spark, oof, val)
    report.show(truncate=False)
    return report


def score_report(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG) -> DataFrame:
    """The validation run's report: OOF and validation MAPE, accuracy and a Mean row."""
    return validate_job(spark, sf_dir, config)


def write_predictions(pred: DataFrame, out: str) -> DataFrame:
    """Write predictions as CSV with a header (replacing earlier output) and as Parquet."""
    cols = [S.key, *S.target_cols]
    pred.select(*cols).write.mode("overwrite").parquet(f"{out}/predictions.parquet")
    stored = pred.sparkSession.read.parquet(f"{out}/predictions.parquet")
    stored.write.mode("overwrite").option("header", True).csv(f"{out}/predictions.csv")
    return stored


def publish(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG, tuned: bool = False) -> DataFrame:
    out = published_dir(spark, sf_dir, "tuned" if tuned else "plain")
    oof85, val85 = validation_run(spark, sf_dir, config, tuned)
    train = read_table(spark, sf_dir, BLEND_TRAIN)
    path = model_path(spark, sf_dir, "full-tuned" if tuned else "full", config)
    settings = tune_for(spark, train, path, config) if tuned else None
    model = train_blend_model(spark, train, config, path, tuned=settings,
                              extra={"tuned": {t: s.__dict__ for t, s in (settings or {}).items()}})
    reports = score_table(spark, oof85, val85).withColumn("run", F.lit("validation of the 85% fit"))
    full = score_table(spark, {t: model.stacks[t].oof_mape for t in model.targets}, {})
    reports = reports.unionByName(full.withColumn("run", F.lit("out-of-fold of the full refit")))
    reports.write.mode("overwrite").parquet(f"{out}/report")
    spark.read.parquet(f"{out}/report").show(30, truncate=False)
    stored = write_predictions(model.predict(read_table(spark, sf_dir, BLEND_TEST)), out)
    write_json(spark, f"{out}/current-model", {"model": path})
    return stored


def publish_job(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG) -> DataFrame:
    """Validate, refit on all training blends, write the predictions CSV and keep the model."""
    return publish(spark, sf_dir, config)


def tuned_publish_job(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG) -> DataFrame:
    """As publish_job, with the leaf-limited booster tuned per label before each stack fit."""
    return publish(spark, sf_dir, config, tuned=True)


def published_model_path(spark: SparkSession, sf_dir: str) -> str:
    """The model that publish_job saved last; the training table is not looked at."""
    pointer = f"{published_dir(spark, sf_dir, 'plain')}/current-model"
    if not exists(spark, pointer):
        raise FileNotFoundError(f"no published model for {sf_dir}: run publish_job first")
    return read_json(spark, pointer)["model"]


def score_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the scoring blends with the saved model only, and write the predictions CSV."""
    model = BlendModel.load(spark, published_model_path(spark, sf_dir))
    return write_predictions(model.predict(read_table(spark, sf_dir, BLEND_TEST)), published_dir(spark, sf_dir, "scored"))


def stream_score_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score scoring blends as they arrive, with the saved model, exactly once per row."""
    from blendkit.streaming.jobs import read_scored, score_stream
    model = BlendModel.load(spark, published_model_path(spark, sf_dir))
    d = run_dir(spark, "stream-score")
    score_stream(spark, model, table_path(sf_dir, BLEND_TEST), f"{d}/out", f"{d}/checkpoint")
    return read_scored(spark, f"{d}/out").select(S.key, *S.target_cols)


# --- tuning ---------------------------------------------------------------------------


def draw_trials(target: str, n: int, seed: int = 42) -> list[dict]:
    """Reproducible trial settings for one label."""
    rng = np.random.default_rng([seed, S.target_cols.index(target) if target in S.target_cols else 0])
    trials = []
    for _ in range(n):
        leaves = int(rng.integers(16, 65))
        trials.append({"num_leaves": leaves, "max_depth": max(1, math.ceil(math.log2(leaves))),
                       "learning_rate": float(rng.uniform(0.01, 0.1)),
                       "feature_fraction": float(rng.uniform(0.6, 0.95)),
                       "bagging_fraction": float(rng.uniform(0.6, 0.95)),
                       "reg_alpha": float(rng.uniform(0.0, 1.0)), "reg_lambda": float(rng.uniform(0.0, 1.0))})
    return trials


def tune_boosting_table(spark: SparkSession, raw: DataFrame, path: str, config: StackConfig) -> dict[str, dict]:
    """Best trial per label by mean 3-fold MAPE; saved under ``path`` and reused."""
    if exists(spark, f"{path}/tuning.json"):
        return read_json(spark, f"{path}/tuning.json")
    from blendkit.operators.stacking import prepare_training
    feat, vec, rows = prepare_training(spark, raw, path, config.folds, config.seed)
    folds3 = fold_assignment(raw, S.key, config.tune_folds, config.seed).withColumnRenamed("fold", "tfold")
    vec3 = vec.join(F.broadcast(folds3) if rows < 1_000_000 else folds3, S.key).persist()
    try:
        tasks, slots = [], []
        trials = {t: draw_trials(t, config.tune_trials, config.seed) for t in S.target_cols}
        for t in S.target_cols:
            frame = label_frame(vec3, t, [S.key, "tfold"])
            for ti, tr in enumerate(trials[t]):
                s = LearnerSettings(boost_rounds=config.tune_rounds, shallow_depth=tr["max_depth"],
                                    learning_rate=tr["learning_rate"], feature_share=round(tr["feature_fraction"], 6),
                                    row_share=tr["bagging_fraction"], seed=config.seed)
                for k in range(config.tune_folds):
                    def task(s=s, frame=frame, k=k):
                        m = make_learner("gbt_shallow", s, "label").fit(frame.filter(F.col("tfold") != k))
                        p = m.transform(frame.filter(F.col("tfold") == k))
                        return p.agg(F.avg(ape(F.col("label"), F.col("prediction")))).collect()[0][0]
                    tasks.append(task)
                    slots.append((t, ti))
        scores = run_parallel(tasks, config.workers)
    finally:
        vec.unpersist()
        vec3.unpersist()
    per = {}
    for (t, ti), sc in zip(slots, scores):
        per.setdefault((t, ti), []).append(sc)
    best = {}
    for t in S.target_cols:
        ranked = sorted(range(config.tune_trials), key=lambda ti: (float(np.mean(per[(t, ti)])), ti))
        b = ranked[0]
        best[t] = {**trials[t][b], "cv_mape": float(np.mean(per[(t, b)])), "trials": config.tune_trials}
    write_json(spark, f"{path}/tuning.json", best)
    return best


def tune_for(spark: SparkSession, raw: DataFrame, path: str, config: StackConfig) -> dict[str, LearnerSettings]:
    best = tune_boosting_table(spark, raw, path, config)
    return {t: config.settings.tuned(b) for t, b in best.items()}


def tune_boosting(spark: SparkSession, sf_dir: str, config: StackConfig = QUERY_CONFIG) -> DataFrame:
    """Best leaf-limited booster settings per label from seeded trials and 3-fold CV."""
    path = model_path(spark, sf_dir, "tuning", config)
    best = tune_boosting_table(spark, read_table(spark, sf_dir, BLEND_TRAIN), path, config)
    rows = [(t, b["trials"], b["num_leaves"], b["cv_mape"], b["learning_rate"], b["feature_fraction"],
             b["bagging_fraction"], b["reg_alpha"], b["reg_lambda"]) for t, b in best.items()]
    return spark.createDataFrame(rows, "target STRING, trials INT, num_leaves INT, best_cv_mape DOUBLE, "
                                       "learning_rate DOUBLE, feature_fraction DOUBLE, bagging_fraction DOUBLE, "
                                       "reg_alpha DOUBLE, reg_lambda DOUBLE")
