"""Hand-computed feature values for boundary blends of the edge table."""

import math

import numpy as np
import pytest

from blendkit.functions import blend as B
from blendkit.operators.features import clean_inputs
from blendkit.schema import DEFAULT as S
from tests.helpers import to_pandas


@pytest.fixture(scope="module")
def edge(spark, sf0001):
    df = clean_inputs(spark.read.parquet(f"{sf0001}/edge_blends.parquet"), S, keep=(S.key,))
    feats = df.select(S.key, *S.fraction_cols, *[S.prop(i, 1) for i in S.component_ids], *B.engineered_columns(S))
    return to_pandas(feats)


def _row(edge, fractions, p1=None):
    f = edge[S.fraction_cols].to_numpy(dtype=float)
    hit = np.all(np.isclose(f, fractions), axis=1)
    if p1 is not None:
        hit &= np.all(np.isclose(edge[[S.prop(i, 1) for i in S.component_ids]].to_numpy(dtype=float), p1), axis=1)
    assert hit.any(), "boundary row not found"
    return edge[hit].iloc[0]


def test_golden_row(edge):
    r = _row(edge, [0.5, 0.25, 0.25, 0, 0], [1, 2, 4, 8, 16])
    want = {"LinMix_P1": 2.0, "GeoMix_P1": 1.681793, "LogMix_P1": 1.681793, "HarmMix_P1": 1.454545,
            "Interaction_1_2": 0.125, "PropDiff_1_3_P1": 3.0, "WeightedPropDiff_1_3_P1": 0.375,
            "Property1_Mean": 6.2, "Property1_Std": 5.455273, "Property1_Range": 15.0,
            "Property1_Skew": 0.889048, "Property1_Kurt": -0.674059, "ShannonH": 1.039721,
            "Effective_Components": 2.828427, "Dominant_Fraction": 0.5, "Dominant_Component": 1}
    for k, v in want.items():
        assert abs(r[k] - v) < 1e-6, (k, r[k], v)


def test_pure_and_equal_fractions(edge):
    pure = _row(edge, [1, 0, 0, 0, 0])
    assert abs(pure.ShannonH - 4 * 1e-10 * -math.log(1e-10)) < 1e-12
    equal = _row(edge, [0.2] * 5)
    assert abs(equal.ShannonH - math.log(5)) < 1e-12 and equal.Dominant_Component == 1


def test_all_zero_fractions(edge):
    z = _row(edge, [0, 0, 0, 0, 0])
    if z.LinMix_P1 is not None and not math.isnan(z.LinMix_P1):
        assert z.LinMix_P1 == 0.0
        assert abs(z.GeoMix_P1 - 1.0) < 1e-12
        assert abs(z.HarmMix_P1 - 1e10) < 1e-2
    assert abs(z.Dominant_Fraction - 1e-10) < 1e-24 and z.Dominant_Component == 1


def test_missing_fraction_gives_null_entropy(edge):
    nulls = edge[edge[S.fraction_cols].isna().any(axis=1)]
    assert len(nulls) >= 1
    assert nulls.ShannonH.isna().all() and nulls.Dominant_Component.isna().all() and nulls.LinMix_P1.isna().all()
