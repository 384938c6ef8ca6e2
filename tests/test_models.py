import numpy as np
import pandas as pd
import pytest

from blendkit.operators.learners import COMPACT, LEARNERS
from blendkit.operators.stacking import COMPACT_CONFIG
from blendkit.operators.stacking import BlendModel, StackConfig, fit_ridge, train_blend_model
from blendkit.plans import model_queries as M
from blendkit.schema import DEFAULT as S
from tests.helpers import duck, to_pandas

EPS = 2.220446049250313e-16


def _mape(y, p):
    return float(np.mean(np.abs(y - p) / np.maximum(np.abs(y), EPS)))


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3)) + 2
    y = x @ [0.5, -1.0, 2.0] + 0.3 + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y}))
    b, w, n = fit_ridge(df, ["a", "b", "c"], "y", 1.0)
    xc, yc = x - x.mean(0), y - y.mean()
    w_ref = np.linalg.solve(xc.T @ xc + np.eye(3), xc.T @ yc)
    np.testing.assert_allclose(w, w_ref, rtol=1e-10)
    assert abs(b - (y.mean() - x.mean(0) @ w_ref)) < 1e-10 and n == 300


def test_ridge_meta_query_matches_numpy(spark, sf0001):
    got = to_pandas(M.ridge_meta(spark, sf0001)).set_index("target")
    raw = duck(sf0001, "SELECT * FROM blend_train")
    j = 3
    cols = [f"BlendProperty{j}"] + [f"Component{i}_fraction" for i in range(1, 6)] + [f"Component{i}_Property{j}" for i in range(1, 6)]
    d = raw[cols].to_numpy(dtype=float)
    d = d[np.isfinite(d).all(axis=1)]
    y = d[:, 0]
    x = d[:, 1:6] * d[:, 6:11]
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(5), xc.T @ yc)
    b = y.mean() - x.mean(0) @ w
    row = got.loc[f"BlendProperty{j}"]
    assert row["n"] == len(y)
    np.testing.assert_allclose([row[f"coef_{i}"] for i in range(1, 6)], w, rtol=1e-8)
    np.testing.assert_allclose(row["intercept"], b, rtol=1e-8)
    np.testing.assert_allclose(row["mape"], _mape(y, b + x @ w), rtol=1e-8)


@pytest.fixture(scope="module")
def fitted(spark, sf0001):
    model, path = M.full_model(spark, sf0001, COMPACT_CONFIG)
    return model, path


def test_stack_fit_report(spark, sf0001, fitted):
    got = to_pandas(M.stack_fit(spark, sf0001, COMPACT_CONFIG))
    raw = duck(sf0001, "SELECT * FROM blend_train")
    assert list(got.target) == S.target_cols
    assert (got.n_rows == len(raw)).all()
    for t in S.target_cols:
        row = got[got.target == t].iloc[0]
        lo, hi = np.percentile(raw[t], [1, 99])
        assert abs(row.p01 - lo) < 1e-12 and abs(row.p99 - hi) < 1e-12
        assert np.isfinite(row.oof_mape) and row.oof_mape >= 0


def test_oof_predictions_cover_every_row(spark, sf0001, fitted):
    oof = to_pandas(M.oof_predictions(spark, sf0001, COMPACT_CONFIG))
    raw = duck(sf0001, "SELECT ID FROM blend_train")
    assert len(oof) == len(raw) * 10
    preds = oof[[f"pred_{n}" for n in LEARNERS]].to_numpy()
    assert np.isfinite(preds).all()
    model, _ = fitted
    st = model.stacks["BlendProperty1"]
    one = oof[oof.target == "BlendProperty1"]
    meta = st.intercept + one[[f"pred_{n}" for n in st.learners]].to_numpy() @ np.array(st.weights)
    np.testing.assert_allclose(_mape(one.label.to_numpy(), meta), st.oof_mape, rtol=1e-9)
    assert (one.groupby("ID").fold.nunique() == 1).all()


def test_predictions_finite_within_bounds_and_row_independent(spark, sf0001, fitted):
    model, _ = fitted
    wide = to_pandas(M.multi_target_predict(spark, sf0001, COMPACT_CONFIG))
    test = duck(sf0001, "SELECT ID FROM blend_test")
    assert len(wide) == len(test)
    for t in S.target_cols:
        st = model.stacks[t]
        v = wide[t].to_numpy()
        assert np.isfinite(v).all() and (v >= st.p01 - 1e-12).all() and (v <= st.p99 + 1e-12).all()
    part = spark.read.parquet(f"{sf0001}/blend_test.parquet").orderBy("ID").limit(5)
    alone = to_pandas(model.predict(part)).set_index("ID").sort_index()
    together = wide.set_index("ID").loc[alone.index]
    np.testing.assert_allclose(alone.to_numpy(), together.to_numpy(), rtol=1e-12)


def test_saved_model_scores_identically(spark, sf0001, fitted):
    model, path = fitted
    from blendkit.operators import stacking
    stacking._LOADED.pop(path, None)
    again = BlendModel.load(spark, path)
    test = spark.read.parquet(f"{sf0001}/blend_test.parquet")
    a = to_pandas(model.predict(test)).sort_values("ID").reset_index(drop=True)
    b = to_pandas(again.predict(test)).sort_values("ID").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_publish_then_score_job_agree(spark, sf0001):
    pub = to_pandas(M.publish_job(spark, sf0001, COMPACT_CONFIG)).sort_values("ID").reset_index(drop=True)
    sc = to_pandas(M.score_job(spark, sf0001)).sort_values("ID").reset_index(drop=True)
    assert list(pub.columns) == ["ID"] + S.target_cols
    pd.testing.assert_frame_equal(pub, sc)
    st = to_pandas(M.stream_score_job(spark, sf0001)).sort_values("ID").reset_index(drop=True)
    pd.testing.assert_frame_equal(pub, st[pub.columns])


def test_validate_report_shape(spark, sf0001):
    rep = to_pandas(M.validate_job(spark, sf0001, COMPACT_CONFIG))
    assert list(rep.target) == S.target_cols + ["Mean"]
    body = rep.iloc[:-1]
    np.testing.assert_allclose(rep.iloc[-1][["oof_mape", "val_mape", "accuracy"]].to_numpy(dtype=float),
                               body[["oof_mape", "val_mape", "accuracy"]].mean().to_numpy(), rtol=1e-12)
    np.testing.assert_allclose(body.accuracy, (1 - body.val_mape) * 100, rtol=1e-12)


def test_learner_beats_mean_on_holdout(spark, sf001):
    pred = to_pandas(M.learner_random_forest(spark, sf001, COMPACT_CONFIG))
    raw = duck(sf001, "SELECT * FROM blend_train")
    from blendkit.operators.splits import holdout_flags
    flags = to_pandas(holdout_flags(spark.read.parquet(f"{sf001}/blend_train.parquet"), "ID"))
    held_in = raw[raw.ID.isin(flags[~flags.is_holdout].ID)]
    held_out = raw[raw.ID.isin(flags[flags.is_holdout].ID)]
    assert len(pred) == 10 * len(held_out)
    for t in S.target_cols:
        p = pred[pred.target == t].drop_duplicates("ID").set_index("ID").prediction
        y = held_out.drop_duplicates("ID").set_index("ID")[t]
        assert np.isfinite(p).all()
        assert p.min() >= held_in[t].min() - 1e-12 and p.max() <= held_in[t].max() + 1e-12
        assert _mape(y.to_numpy(), p.loc[y.index].to_numpy()) < _mape(y.to_numpy(), np.full(len(y), held_in[t].mean()))


def test_rerun_fits_only_missing_labels(spark, sf0001, scratch):
    config = StackConfig(settings=COMPACT, learners=("gbt_deep", "random_forest"), workers=8)
    raw = spark.read.parquet(f"{sf0001}/blend_train.parquet")
    path = f"{scratch}/resume"
    first = train_blend_model(spark, raw, config, path, targets=["BlendProperty1"])
    saved = dict(first.stacks["BlendProperty1"].summary())
    both = train_blend_model(spark, raw, config, path, targets=["BlendProperty1", "BlendProperty4"])
    assert both.targets == ["BlendProperty1", "BlendProperty4"]
    assert both.stacks["BlendProperty1"].summary() == saved
