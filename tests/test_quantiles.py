import numpy as np
import pytest

from blendkit.operators import quantiles as Q


def test_exact_quantiles_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(Q, "RANK_DIRECTLY", 50)
    rng = np.random.default_rng(7)
    n = 3000
    data = {
        "smooth": rng.normal(size=n),
        "heavy": np.exp(rng.normal(scale=6, size=n)),
        "hot": np.where(rng.random(n) < 0.4, 1.5, rng.random(n)),
        "ties": rng.integers(0, 4, size=n).astype(float),
    }
    data["smooth"][::97] = np.nan
    data["heavy"][::101] = np.inf
    rows = [tuple(float(data[c][i]) for c in data) for i in range(n)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} DOUBLE" for c in data)).repartition(5)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = Q.exact_quantiles(df, list(data), probs)
    for c, v in data.items():
        finite = v[np.isfinite(v)]
        want = np.percentile(finite, [p * 100 for p in probs])
        assert got[c].n == finite.size
        np.testing.assert_allclose(got[c].values, want, rtol=1e-12, atol=1e-12)


def test_exact_quantiles_empty_and_single(spark):
    df = spark.createDataFrame([(None, 2.0), (float("nan"), None)], "a DOUBLE, b DOUBLE")
    got = Q.exact_quantiles(df, ["a", "b"], [0.5])
    assert got["a"].n == 0 and got["a"].values == [None]
    assert got["b"].values == [2.0]


def test_approx_quantiles_rank_error(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(size=20000)
    df = spark.createDataFrame([(float(x),) for x in v], "x DOUBLE")
    got = Q.approx_quantiles(df, ["x"], [0.25, 0.5, 0.75], rank_error=0.001)
    s = np.sort(v)
    for q, val in zip([0.25, 0.5, 0.75], got["x"].values):
        below = np.searchsorted(s, val, side="left")
        above = s.size - np.searchsorted(s, val, side="right")
        assert below <= (q + 0.001) * s.size and above <= (1 - q + 0.001) * s.size
