"""Linear models against NumPy fits of the same features, and the jobs built on them."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blendkit.functions import blend as B
from blendkit.functions.mixing import mixing_feature_names, mixing_features, shares
from blendkit.operators import linear
from blendkit.operators.linear import Design, RelativeModel
from blendkit.operators.predictor import Predictor, input_medians, recipes, row_marks
from blendkit.operators.splits import fold_column
from blendkit.operators.sums import pack, unpacked
from blendkit.plans import linear_queries as Q
from blendkit.plans import stream_queries as SQ
from blendkit.schema import DEFAULT as S
from blendkit.streaming import jobs


def features_of(table: pd.DataFrame, medians: np.ndarray) -> np.ndarray:
    inputs = table[S.input_cols].to_numpy(float)
    inputs = np.where(np.isfinite(inputs), inputs, medians)
    return mixing_features(shares(inputs[:, :5]), inputs[:, 5:].reshape(-1, 5, 10))


def scaled(x, rows):
    deviation = x[rows].std(axis=0)
    return np.column_stack([np.ones(len(x)), (x - x[rows].mean(axis=0)) / np.where(deviation > 0, deviation, 1)])


def exact_relative(a, y, penalty=0.01):
    """The fit of least relative error, by many more rounds with a much sharper limit; also a bound on its loss from below."""
    weight, ridge = 1 / np.maximum(1, np.abs(y)), np.full(a.shape[1], penalty)
    ridge[0] = 0
    coef = np.linalg.lstsq(a, y, rcond=None)[0] * 0
    coef[0] = np.median(y)
    for i in range(400):
        near = max(0.9 ** i, 1e-7)
        pull = weight ** 2 / (near + np.hypot(near, weight * (y - a @ coef)))
        coef = np.linalg.solve((a.T * pull) @ a + 2 * np.diag(ridge), (a.T * pull) @ y)
    return coef


@pytest.fixture(scope="module")
def train(spark, sf001):
    return spark.read.parquet(f"{sf001}/blend_train.parquet")


@pytest.fixture(scope="module")
def table(train):
    return train.withColumn("fold", fold_column(train, S.key)).toPandas()


@pytest.fixture(scope="module")
def medians(table):
    return table[S.input_cols].replace([np.inf, -np.inf], np.nan).median().to_numpy()


def test_matrix_equals_the_column_expressions(spark, sf0001):
    edge = spark.read.parquet(f"{sf0001}/edge_blends.parquet").toPandas()
    inputs = edge[S.input_cols].to_numpy(float)
    complete = np.isfinite(inputs).all(axis=1)
    got = mixing_features(inputs[complete, :5], inputs[complete, 5:].reshape(-1, 5, 10))
    exprs = dict(B.engineered_sql(S))
    rows = spark.read.parquet(f"{sf0001}/edge_blends.parquet").selectExpr(*[f"coalesce({exprs[n]}, 0D) AS `{n}`" for n in mixing_feature_names()]).toPandas()
    assert complete.sum() > 5
    np.testing.assert_allclose(got, rows[complete].to_numpy(), rtol=1e-9, atol=1e-12)


def test_models_equal_numpy_fits_of_every_fold(spark, train, table, medians, scratch):
    np.testing.assert_allclose(input_medians(train), medians)
    design = Design(train, medians, f"{scratch}/design", fold_column(train, S.key))
    x, fold = features_of(table, medians), table["fold"].to_numpy()
    relative = design.relative([RelativeModel(t, f) for t in (2, 3) for f in (1, None)])
    for f in (0, 3, None):
        rows = fold != (-1 if f is None else f)
        a, y = scaled(x, rows), table[S.target_cols].to_numpy()
        for penalty, fit in zip((1.0, 100.0), design.ridge(f, (1.0, 100.0))):
            coef = np.linalg.solve(a[rows].T @ a[rows] + penalty * np.diag([0] + [1] * 140), a[rows].T @ y[rows])
            np.testing.assert_allclose(fit.predict(x), a @ coef, rtol=1e-6, atol=1e-8)
    for (t, f), fit in zip([(t, f) for t in (2, 3) for f in (1, None)], relative):
        rows, y = fold != (-1 if f is None else f), table[S.target_cols[t]].to_numpy()
        a = scaled(x, rows)
        off = np.abs(fit.predict(x)[:, 0] - a @ exact_relative(a[rows], y[rows])) / np.subtract(*np.percentile(y, [99, 1]))
        assert off.max() < 0.05 and off.mean() < 0.005


def test_fold_predictions_ignore_the_fold_s_labels(spark, train, medians, scratch):
    fold = fold_column(train, S.key)
    changed = train.withColumn("BlendProperty1", F.when(fold == 2, 1000.0).otherwise(F.col("BlendProperty1")))
    one, two = (Design(d, medians, f"{scratch}/{i}", fold).relative([RelativeModel(0, 2)])[0] for i, d in enumerate((train, changed)))
    np.testing.assert_allclose(one.coef, two.coef, rtol=1e-6, atol=1e-9)


def test_long_tables_take_few_passes(spark, scratch, monkeypatch):
    rng, n = np.random.default_rng(5), 6000
    fractions, properties = rng.dirichlet(np.ones(5), n), rng.normal(3, 1, (n, 5, 10))
    labels = (fractions[..., None] * properties).sum(axis=1) + rng.laplace(0, 0.3, (n, 10))
    rows = pd.DataFrame(np.column_stack([fractions, properties.reshape(n, -1), labels]), columns=S.input_cols + S.target_cols).assign(fold=np.arange(n) % 4)
    changed = rows.assign(BlendProperty3=rows.BlendProperty3.where(rows.fold != 1, 1000.0))
    designs = [Design(spark.createDataFrame(d), np.zeros(55), f"{scratch}/{i}", F.col("fold")) for i, d in enumerate((rows, changed))]
    passes = []
    monkeypatch.setattr(linear, "add_up", lambda *a, add_up=linear.add_up: passes.append(1) or add_up(*a))
    unseen, whole = designs[0].relative([RelativeModel(2, 1), RelativeModel(2)])
    assert len(passes) <= 20
    np.testing.assert_allclose(unseen.coef, designs[1].relative([RelativeModel(2, 1), RelativeModel(2)])[0].coef, rtol=1e-5, atol=1e-7)
    x, y = features_of(rows, np.zeros(55)), labels[:, 2]
    for mine, fit in ((rows.fold != 1, unseen), (rows.fold >= 0, whole)):
        a = scaled(x, mine)
        off = np.abs(fit.predict(x)[:, 0] - a @ exact_relative(a[mine], y[mine])) / np.subtract(*np.percentile(y, [99, 1]))
        assert off.max() < 0.05 and off.mean() < 0.005


def test_comparison_and_search(spark, sf0001):
    report = Q.model_comparison(spark, sf0001).toPandas()
    assert len(report) == 55 and all(sorted(r) == [1, 2, 3, 4, 5] for _, r in report.groupby("target")["rank"])
    assert report.loc[report.method.isin(["mean", "rule"]), "oof_mape"].isna().all() and report.val_mape.notna().all()
    mean = report[report.target != "Mean"].groupby("method").val_mape.mean()
    np.testing.assert_allclose(report[report.target == "Mean"].set_index("method").val_mape.sort_index(), mean.sort_index())
    trials = Q.tune_linear_models(spark, sf0001).toPandas()
    assert len(trials) == 400 and np.isfinite(trials.cv_mape).all()
    assert (trials.sort_values(["target", "cv_mape", "trial"]).groupby("target")["rank"].apply(list).map(lambda r: r == list(range(1, 41)))).all()


def test_comparison_fits_all_models_together(spark, scratch, monkeypatch):
    rng, n = np.random.default_rng(6), 400
    fractions, properties = rng.dirichlet(np.ones(5), n), rng.normal(3, 1, (n, 5, 10))
    labels = (fractions[..., None] * properties).sum(axis=1) + rng.laplace(0, 0.3, (n, 10))
    rows = pd.DataFrame(np.column_stack([fractions, properties.reshape(n, -1), labels]), columns=S.input_cols + S.target_cols).assign(ID=np.arange(n))
    spark.createDataFrame(rows).write.parquet(f"{scratch}/blend_train.parquet")
    fitted = []
    monkeypatch.setattr(Design, "relative", lambda design, models, relative=Design.relative: fitted.append(len(models)) or relative(design, models))
    report = Q.model_comparison(spark, scratch)
    assert fitted == [(Q.FOLDS + 1) * S.targets]  # one run of passes over the table
    assert report.where("val_mape is null").count() == 0


def test_long_tables_are_shuffled_in_blocks(spark, train):
    """A block holds many rows, and every value arrives, null as NaN."""
    columns = [*S.target_cols, *S.input_cols]
    blocks = pack(train, columns)
    got = np.concatenate([x for b in blocks.toArrow().to_batches() for x in unpacked(b, len(columns))], axis=1).T
    want = train.select(*columns).toPandas().to_numpy(float)
    assert blocks.count() <= train.rdd.getNumPartitions() + len(want) // 1024 + 1
    order = lambda x: x[np.lexsort(np.nan_to_num(x, nan=-1.0).T)]
    np.testing.assert_array_equal(order(got), order(want))


def test_marks_tell_rows_apart():
    """Null equals null and NaN equals NaN, but not each other."""
    first, rest = S.input_cols[0], [*S.input_cols[1:], *S.target_cols]
    batch = pa.RecordBatch.from_pydict({first: pa.array([None, None, float("nan"), float("nan"), 0.0, -0.0, 1.0]), **{c: pa.array([1.0] * 7) for c in rest}})
    gaps, one, two = (column.to_pylist() for column in row_marks(batch))
    assert gaps == [1, 1, 1, 1, 0, 0, 0]
    for marks in (one, two):
        assert [marks.index(m) for m in marks] == [0, 0, 2, 2, 4, 4, 6]


def test_suspects_are_listed_once(spark, sf0001):
    some, more = (Q.suspect_measurements(spark, sf0001, least).toPandas() for least in (4.0, 2.0))
    assert 0 < len(some) < len(more) and some.score.min() > 4
    assert not more.duplicated([S.key, "target", "label", "expected"]).any()


def test_nearest_recipe_is_the_best_of_all(spark, sf0001):
    model = Q.published_predictor(spark, sf0001)
    test = spark.read.parquet(f"{sf0001}/blend_test.parquet").limit(3)
    wanted = model.limits.mean(axis=0)
    found = model.nearest_recipes(test, wanted, step=6).toPandas().set_index(S.key)
    assert len(recipes(6)) == 210 and len(recipes(20)) == 10626
    for _, row in test.toPandas().iterrows():
        inputs = np.where(np.isfinite(row[S.input_cols].to_numpy(float)), row[S.input_cols].to_numpy(float), model.medians)
        tried = np.array([np.abs((model.values(r, inputs[5:].reshape(5, 10)) - wanted) / (model.limits[1] - model.limits[0])).mean() for r in recipes(6)])
        best = found.loc[int(row[S.key])]
        assert best.distance == pytest.approx(tried.min()) and best.current_distance >= 0
        assert best[S.fraction_cols].to_numpy(float).tolist() in recipes(6).tolist()


def test_streamed_predictions_keep_their_model(spark, sf0001, scratch):
    model, models = Q.published_predictor(spark, sf0001), f"{scratch}/models"
    model.save(spark, models)
    lines = spark.read.parquet(f"{sf0001}/blend_csv_lines.parquet").where("file like 'test%'")
    for i in range(6):
        lines.withColumn("file", F.concat("file", F.lit(f"-{i}"))).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    run = lambda **more: jobs.score_csv_stream(spark, models, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint", max_files=1, **more)
    run(stop_after_batches=1)
    before = jobs.read_scored(spark, f"{scratch}/out").count()
    Predictor(model.medians, model.fit, np.zeros_like(model.limits)).save(spark, models)  # a model whose predictions are all 0
    run()
    found = jobs.read_scored(spark, f"{scratch}/out").toPandas()
    want = SQ.stream_score_csv(spark, sf0001).toPandas()
    assert before < len(found) == 6 * len(want) and not found.duplicated(["file", "line_no"]).any()
    old = found[found.BlendProperty1 != 0]
    assert 0 < len(old) < len(found) and len(old) % len(want) == 0
    assert np.isin(old.BlendProperty1, want.BlendProperty1).all()
