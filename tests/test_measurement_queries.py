"""Synergy of component pairs, spread within stocks and drift over export order."""

import os

import numpy as np
import pytest

from blendkit.plans import measurement_queries as Q
from blendkit.schema import DEFAULT as S
from tests.helpers import check_against_sql, duck, to_pandas


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_spread_within_stocks(spark, folder):
    keys = ["slot", *[f"property_{j}" for j in S.property_ids], "target"]
    got = check_against_sql(Q.stock_property_drift(spark, folder), folder, Q.STOCK_PROPERTY_DRIFT_SQL, keys, rtol=1e-8)
    assert len(got) and (got["blends"] <= got["measurements"]).all()


def test_drift_over_export_order(spark, folder):
    got = check_against_sql(Q.rule_residual_drift(spark, folder), folder, Q.RULE_RESIDUAL_DRIFT_SQL, ["target", "block"], rtol=1e-7, atol=1e-10)
    assert set(got["target"]) == set(S.target_cols)


def test_pair_synergy_equals_least_squares(spark, folder):
    got = to_pandas(Q.pair_synergy_fit(spark, folder)).set_index(["target", "component_a", "component_b"])
    assert len(got) == 100
    raw = duck(folder, "SELECT * FROM blend_train").astype(float)
    for j in range(1, 11):
        f, p, y = raw[S.fraction_cols].to_numpy(), raw[[S.prop(i, j) for i in S.component_ids]].to_numpy(), raw[S.target(j)].to_numpy()
        good = np.isfinite(f).all(1) & np.isfinite(p).all(1) & np.isfinite(y) & (f.sum(1) > 0)
        f, p, y = f[good] / f[good].sum(1, keepdims=True), p[good], y[good]
        r = y - (f * p).sum(1)
        x = np.stack([f[:, a - 1] * f[:, b - 1] * abs(p[:, a - 1] - p[:, b - 1]) for a, b in S.pairs], axis=1)
        want, *_ = np.linalg.lstsq(x, r, rcond=None)
        mine = got.loc[S.target(j)]
        np.testing.assert_allclose(mine["coefficient"].to_numpy(float), want, rtol=1e-6, atol=1e-8)
        np.testing.assert_allclose(mine["explained"], 1 - ((r - x @ want) ** 2).sum() / (r ** 2).sum(), rtol=1e-7, atol=1e-9)
        assert (mine["n"] == good.sum()).all()


def test_synergy_without_a_single_solution(spark, scratch):
    train = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "blend_train.parquet"))
    for rows in (0, 9):
        train.limit(rows).write.parquet(f"{scratch}/{rows}/blend_train.parquet")
        got = to_pandas(Q.pair_synergy_fit(spark, f"{scratch}/{rows}"))
        assert len(got) == 100 and got["coefficient"].isna().all() and got["explained"].isna().all()
    assert Q.rule_residual_drift(spark, f"{scratch}/0").count() == 0
    assert Q.stock_property_drift(spark, f"{scratch}/0").count() == 0
