"""Out-of-fold stacked ensembles per blend property, fitted with Spark ML.

For one label: every base learner is fitted on the rows outside fold k and
predicts fold k, which gives each row one out-of-fold (OOF) prediction per
learner.  A ridge meta-model (intercept unpenalised, inputs unscaled) is fitted on
that OOF matrix from a handful of co-moment aggregates, and the learners are
refitted on all rows.  Predictions are the meta-model's weighted sum of the base
predictions, clipped to the label's 1st-99th percentile.

All fits of all labels are independent Spark jobs; they are submitted together
from a small driver thread pool so the cluster stays busy.  Each finished label
is saved at once, so a stopped run resumes with the labels still missing.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blendkit.functions.cleaning import ape, clip
from blendkit.operators.features import BlendFeaturizer, BlendFeaturizerModel
from blendkit.operators.learners import COMPACT, LEARNERS, FULL, LearnerSettings, make_learner, model_class
from blendkit.operators.quantiles import exact_quantiles
from blendkit.operators.splits import fold_assignment
from blendkit.schema import DEFAULT as S
from blendkit.sources.store import exists, read_json, write_json
from blendkit.sources.tables import run_dir

ROWS_PER_PARTITION = 20_000


@dataclass(frozen=True)
class StackConfig:
    settings: LearnerSettings = FULL
    learners: tuple[str, ...] = LEARNERS
    folds: int = 5
    seed: int = 42
    alpha: float = 1.0
    workers: int = 8
    tune_trials: int = 40
    tune_folds: int = 3
    tune_rounds: int = 300

    def key(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)


FULL_CONFIG = StackConfig()
COMPACT_CONFIG = StackConfig(settings=COMPACT, tune_trials=6, tune_rounds=10)


def run_parallel(tasks: list, workers: int) -> list:
    """Run independent Spark fits concurrently; results keep the task order."""
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        return list(pool.map(lambda fn: fn(), tasks))


def assemble(df: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=names, outputCol="features", handleInvalid="error").transform(df).select(*keep, "features")


def sized(df: DataFrame, rows: int) -> DataFrame:
    """Partition a training table by its size: small tables in few partitions."""
    parts = max(1, math.ceil(rows / ROWS_PER_PARTITION))
    return df.repartition(parts)


def label_frame(vec: DataFrame, target: str, keep: list[str]) -> DataFrame:
    y = F.col(target)
    return vec.select(*keep, "features", y.alias("label"), (F.lit(1.0) / F.greatest(F.lit(1.0), F.abs(y))).alias("_w"))


def fit_ridge(df: DataFrame, xcols: list[str], ycol: str, alpha: float) -> tuple[float, list[float], int]:
    """Ridge regression with an unpenalised intercept from co-moment aggregates.

    Minimises ``sum (y - b - x.w)^2 + alpha |w|^2``; only the small moment
    matrices reach the driver.
    """
    k = len(xcols)
    aggs = [F.count("*").alias("n"), F.avg(ycol).alias("my")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(xcols)]
    aggs += [F.covar_pop(xcols[i], xcols[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.covar_pop(xcols[i], ycol).alias(f"cy{i}") for i in range(k)]
    r = df.agg(*aggs).collect()[0]
    n = r["n"]
    if not n:
        return float("nan"), [float("nan")] * k, 0
    a = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            a[i, j] = a[j, i] = r[f"c{i}_{j}"] * n
    b = np.array([r[f"cy{i}"] * n for i in range(k)])
    w = np.linalg.solve(a + alpha * np.eye(k), b)
    intercept = r["my"] - float(np.dot([r[f"m{i}"] for i in range(k)], w))
    return float(intercept), [float(x) for x in w], int(n)


def meta_prediction(pred_cols: list[str], intercept: float, weights: list[float]) -> Column:
    expr = F.lit(intercept)
    for c, w in zip(pred_cols, weights):
        expr = expr + F.col(c) * F.lit(w)
    return expr


def mape_of(df: DataFrame, y: Column, p: Column) -> float:
    return df.agg(F.avg(ape(y, p)).alias("m")).collect()[0]["m"]


@dataclass
class TargetStack:
    target: str
    learners: tuple[str, ...]
    models: dict = field(default_factory=dict)
    intercept: float = 0.0
    weights: list = field(default_factory=list)
    p01: float = 0.0
    p99: float = 0.0
    oof_mape: float = float("nan")
    n_rows: int = 0

    def summary(self) -> dict:
        return {"target": self.target, "learners": list(self.learners), "intercept": self.intercept,
                "weights": self.weights, "p01": self.p01, "p99": self.p99, "oof_mape": self.oof_mape,
                "n_rows": self.n_rows}

    def pred_col(self, learner: str) -> str:
        return f"_p_{self.target}_{learner}"

    def add_base_predictions(self, df: DataFrame) -> DataFrame:
        for name in self.learners:
            m = self.models[name].copy()
            m.setFeaturesCol("features").setPredictionCol(self.pred_col(name))
            df = m.transform(df)
        return df

    def prediction(self) -> Column:
        raw = meta_prediction([self.pred_col(n) for n in self.learners], self.intercept, self.weights)
        return clip(raw, F.lit(self.p01), F.lit(self.p99))

    def save(self, spark: SparkSession, path: str) -> None:
        for name in self.learners:
            self.models[name].write().overwrite().save(f"{path}/{name}")
        write_json(spark, f"{path}/stack.json", self.summary())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TargetStack":
        d = read_json(spark, f"{path}/stack.json")
        st = cls(target=d["target"], learners=tuple(d["learners"]), intercept=d["intercept"], weights=d["weights"],
                 p01=d["p01"], p99=d["p99"], oof_mape=d["oof_mape"], n_rows=d["n_rows"])
        st.models = {n: model_class(n).load(f"{path}/{n}") for n in st.learners}
        return st


# Saved models are immutable once complete, so one load per process is enough.
_LOADED: dict = {}


class BlendModel:
    """Feature preparation plus one stacked ensemble per label."""

    def __init__(self, featurizer: BlendFeaturizerModel, stacks: dict[str, TargetStack], extra: dict | None = None):
        self.featurizer = featurizer
        self.stacks = stacks
        self.extra = extra or {}

    @property
    def targets(self) -> list[str]:
        return [t for t in S.target_cols if t in self.stacks]

    def features(self, df: DataFrame, keep: tuple[str, ...] = (S.key,)) -> DataFrame:
        feats = self.featurizer.transform_keep(df, keep=keep)
        return assemble(feats, self.featurizer.features(), list(keep))

    def predict(self, df: DataFrame, keep: tuple[str, ...] = (S.key,), work_dir: str | None = None) -> DataFrame:
        """``keep`` columns and one clipped prediction per label, named as the label.

        The feature table is written once under ``work_dir`` (a fresh folder in the
        shared folder by default) and the models score the stored table: this cuts
        the lineage and keeps the 409 feature expressions out of the scoring stage.
        """
        if not self.stacks:
            raise RuntimeError("no fitted model is available")
        spark = df.sparkSession
        work = work_dir or run_dir(spark, "predict")
        self.featurizer.transform_keep(df, keep=keep).write.mode("overwrite").parquet(f"{work}/features")
        stored = spark.read.parquet(f"{work}/features")
        vec = assemble(stored, self.featurizer.features(), list(keep))
        for t in self.targets:
            vec = self.stacks[t].add_base_predictions(vec)
        return vec.select(*keep, *[self.stacks[t].prediction().alias(t) for t in self.targets])

    def save(self, spark: SparkSession, path: str) -> None:
        self.featurizer.write().overwrite().save(f"{path}/featurizer")
        for t, st in self.stacks.items():
            st.save(spark, f"{path}/targets/{t}")
            write_json(spark, f"{path}/targets/{t}/_COMPLETE", {"target": t})
        write_json(spark, f"{path}/model.json", {"targets": self.targets, **self.extra})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BlendModel":
        """Load a saved model; models already loaded by this process are reused."""
        if not exists(spark, f"{path}/model.json"):
            raise RuntimeError(f"no fitted model at {path}")
        if path in _LOADED:
            return _LOADED[path]
        meta = read_json(spark, f"{path}/model.json")
        feat = BlendFeaturizerModel.load(f"{path}/featurizer")
        stacks = {t: TargetStack.load(spark, f"{path}/targets/{t}") for t in meta["targets"]}
        extra = {k: v for k, v in meta.items() if k != "targets"}
        _LOADED[path] = cls(feat, stacks, extra)
        return _LOADED[path]


def prepare_training(spark: SparkSession, raw: DataFrame, path: str, folds: int, seed: int,
                     featurizer: BlendFeaturizerModel | None = None) -> tuple[BlendFeaturizerModel, DataFrame, int]:
    """Fit (or reuse) the featurizer, write the fold-tagged feature table once, and cache its vectors."""
    if featurizer is None:
        if exists(spark, f"{path}/featurizer/metadata"):
            featurizer = BlendFeaturizerModel.load(f"{path}/featurizer")
        else:
            featurizer = BlendFeaturizer().fit(raw)
            featurizer.write().overwrite().save(f"{path}/featurizer")
    table = f"{path}/train_features"
    if not exists(spark, f"{table}/_SUCCESS"):
        feats = featurizer.transform_keep(raw, keep=(S.key, *S.target_cols))
        feats = feats.withColumn("_rid", F.monotonically_increasing_id())
        feats = feats.join(fold_assignment(raw, S.key, folds, seed), S.key)
        feats.write.mode("overwrite").parquet(table)
    stored = spark.read.parquet(table)
    rows = stored.count()
    vec = sized(assemble(stored, featurizer.features(), ["_rid", S.key, "fold", *S.target_cols]), rows)
    return featurizer, vec.persist(), rows


def fit_stacks(spark: SparkSession, vec: DataFrame, rows: int, targets: list[str], config: StackConfig, path: str,
               tuned: dict[str, LearnerSettings] | None = None) -> dict[str, TargetStack]:
    """Fit (or load, if already saved under ``path``) one stack per label."""
    stacks = {}
    todo = []
    for t in targets:
        if exists(spark, f"{path}/targets/{t}/_COMPLETE"):
            stacks[t] = TargetStack.load(spark, f"{path}/targets/{t}")
        else:
            todo.append(t)
    if not todo:
        return stacks
    keep = ["_rid", S.key, "fold"]
    frames = {t: label_frame(vec, t, keep) for t in todo}
    tasks, slots = [], []
    for t in todo:
        shallow = (tuned or {}).get(t)
        for name in config.learners:
            for k in list(range(config.folds)) + [None]:
                est = make_learner(name, config.settings, "label", shallow=shallow)
                data = frames[t] if k is None else frames[t].filter(F.col("fold") != k)
                tasks.append(lambda est=est, data=data: est.fit(data))
                slots.append((t, name, k))
    fitted = dict(zip(slots, run_parallel(tasks, config.workers)))
    bounds = exact_quantiles(vec, todo, [0.01, 0.99])
    for t in todo:
        st = TargetStack(target=t, learners=tuple(config.learners), n_rows=rows,
                         p01=bounds[t].values[0], p99=bounds[t].values[1])
        parts = []
        for k in range(config.folds):
            part = frames[t].filter(F.col("fold") == k)
            for name in config.learners:
                m = fitted[(t, name, k)]
                m.setPredictionCol(f"pred_{name}")
                part = m.transform(part)
            parts.append(part.select(*keep, "label", *[f"pred_{n}" for n in config.learners]))
        oof = parts[0]
        for p in parts[1:]:
            oof = oof.unionByName(p)
        oof.write.mode("overwrite").parquet(f"{path}/targets/{t}/oof")
        oof = spark.read.parquet(f"{path}/targets/{t}/oof")
        preds = [f"pred_{n}" for n in config.learners]
        st.intercept, st.weights, _ = fit_ridge(oof, preds, "label", config.alpha)
        st.oof_mape = mape_of(oof, F.col("label"), meta_prediction(preds, st.intercept, st.weights))
        st.models = {name: fitted[(t, name, None)] for name in config.learners}
        st.save(spark, f"{path}/targets/{t}")
        write_json(spark, f"{path}/targets/{t}/_COMPLETE", {"target": t})
        stacks[t] = st
    return stacks


def train_blend_model(spark: SparkSession, raw: DataFrame, config: StackConfig, path: str,
                      targets: list[str] | None = None, tuned: dict[str, LearnerSettings] | None = None,
                      extra: dict | None = None) -> BlendModel:
    """Fit the featurizer and all stacks on ``raw`` and save them under ``path``.

    Work already saved under ``path`` (featurizer, feature table, finished labels)
    is reused, so an interrupted run picks up where it stopped.
    """
    wanted = targets or S.target_cols
    if exists(spark, f"{path}/model.json") and set(wanted) <= set(read_json(spark, f"{path}/model.json")["targets"]):
        return BlendModel.load(spark, path)
    _LOADED.pop(path, None)
    featurizer, vec, rows = prepare_training(spark, raw, path, config.folds, config.seed)
    try:
        stacks = fit_stacks(spark, vec, rows, wanted, config, path, tuned)
    finally:
        vec.unpersist()
    model = BlendModel(featurizer, stacks, extra)
    write_json(spark, f"{path}/model.json", {"targets": model.targets, **(extra or {})})
    _LOADED[path] = model
    return model


def oof_table(spark: SparkSession, path: str, targets: list[str]) -> DataFrame:
    """The saved OOF predictions of every label, as ``(ID, fold, target, label, pred_*)``."""
    out = None
    for t in targets:
        part = spark.read.parquet(f"{path}/targets/{t}/oof").select(
            S.key, F.col("fold").cast("int").alias("fold"), F.lit(t).alias("target"), "label",
            *[c for c in spark.read.parquet(f"{path}/targets/{t}/oof").columns if c.startswith("pred_")])
        out = part if out is None else out.unionByName(part)
    return out
