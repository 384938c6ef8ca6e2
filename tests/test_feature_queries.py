import pytest

from blendkit.plans import feature_queries as Q
from tests.helpers import check_against_sql

CASES = [
    ("mix_linear", Q.MIX_LINEAR_SQL),
    ("mix_geometric", Q.MIX_GEOMETRIC_SQL),
    ("mix_harmonic", Q.MIX_HARMONIC_SQL),
    ("mix_log", Q.MIX_LOG_SQL),
    ("pair_interaction", Q.PAIR_INTERACTION_SQL),
    ("pair_difference", Q.PAIR_DIFFERENCE_SQL),
    ("pair_weighted_difference", Q.PAIR_WEIGHTED_DIFFERENCE_SQL),
    ("property_spread", Q.PROPERTY_SPREAD_SQL),
    ("property_shape", Q.PROPERTY_SHAPE_SQL),
    ("component_summary", Q.COMPONENT_SUMMARY_SQL),
    ("blend_entropy", Q.BLEND_ENTROPY_SQL),
    ("effective_components", Q.EFFECTIVE_COMPONENTS_SQL),
    ("dominant_fraction", Q.DOMINANT_FRACTION_SQL),
    ("dominant_component", Q.DOMINANT_COMPONENT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_feature_query_matches_sql(spark, odd_dir, name, sql):
    df = getattr(Q, name)(spark, odd_dir)
    keys = ["ID", "feature"] if "feature" in df.columns else ["ID"]
    check_against_sql(df, odd_dir, sql, keys, rtol=1e-9, atol=1e-12)
