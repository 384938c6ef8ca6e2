import math
import os

import numpy as np
import pytest

from blendkit.operators.features import clean_inputs, raw_feature_table, with_features
from blendkit.schema import DEFAULT as S


def _rank_ok(sorted_vals, v, q, e=0.001):
    n = sorted_vals.size
    return np.searchsorted(sorted_vals, v) <= (q + e) * n and n - np.searchsorted(sorted_vals, v, side="right") <= (1 - q + e) * n


def test_feature_matrix_equals_the_column_expressions(spark, sf0001):
    """Blends with gaps, equal components and extreme values; each feature is missing where its expression is."""
    edge = spark.read.parquet(f"{sf0001}/edge_blends.parquet")
    want = with_features(clean_inputs(edge, S, keep=(S.key,)), S, keep=(S.key,), as_double=True).toPandas().sort_values(S.key)
    fit = {"means": [0.0] * 50, "loadings": [[1.0] * 50]}
    got = raw_feature_table(edge, S, fit, (S.key,)).toPandas().sort_values(S.key)
    for name in want.columns:
        np.testing.assert_allclose(got[name].to_numpy(float), want[name].to_numpy(float), rtol=1e-9, atol=1e-12, err_msg=name)
    np.testing.assert_allclose(got["PCA_0"].to_numpy(float), want[S.property_cols].sum(axis=1, skipna=False).to_numpy(float), rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("few_keys", [1, 50])
def test_splits_do_not_depend_on_size_or_order(spark, odd_dir, few_keys):
    from blendkit.operators.splits import fold_assignment, holdout_flags
    table = spark.read.parquet(os.path.join(odd_dir, "blend_train.parquet"))
    shuffled = table.repartition(7, "BlendProperty1")
    for split in (holdout_flags, fold_assignment):
        want = {tuple(r) for r in split(table, "ID").collect()}
        assert {tuple(r) for r in split(shuffled, "ID", few_keys=few_keys).collect()} == want
        assert {tuple(r) for r in split(table, "ID", seed=7).collect()} != want
