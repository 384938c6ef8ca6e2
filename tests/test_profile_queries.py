import numpy as np
import pytest

from blendkit.plans import profile_queries as Q
from tests.helpers import check_against_sql, duck, to_pandas

CASES = [
    ("table_overview", Q.TABLE_OVERVIEW_SQL, ["position"]),
    ("missing_counts", Q.MISSING_COUNTS_SQL, ["column"]),
    ("duplicate_rows", Q.DUPLICATE_ROWS_SQL, None),
    ("fraction_sum_audit", Q.FRACTION_SUM_AUDIT_SQL, None),
    ("property_target_corr", Q.PROPERTY_TARGET_CORR_SQL, ["property", "target"]),
    ("mixing_residuals", Q.MIXING_RESIDUALS_SQL, None),
    ("linear_mix_mape", Q.LINEAR_MIX_MAPE_SQL, ["target"]),
    ("mixing_rule_mape", Q.MIXING_RULE_MAPE_SQL, ["target", "rule"]),
    ("linear_mix_error_by_dominant", Q.LINEAR_MIX_ERROR_BY_DOMINANT_SQL, ["target", "dominant_component"]),
    ("linear_mix_error_by_component_count", Q.LINEAR_MIX_ERROR_BY_COMPONENT_COUNT_SQL, ["target", "component_count"]),
    ("extrapolation_audit", Q.EXTRAPOLATION_AUDIT_SQL, ["ID", "column"]),
    ("train_test_shift", Q.TRAIN_TEST_SHIFT_SQL, ["column"]),
    ("component_stock_counts", Q.COMPONENT_STOCK_COUNTS_SQL, None),
    ("box_summary", Q.BOX_SUMMARY_SQL, ["target"]),
    ("density_curve", Q.DENSITY_CURVE_SQL, ["target", "point"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_profile_query_matches_sql(spark, odd_dir, name, sql, keys):
    df = getattr(Q, name)(spark, odd_dir)
    check_against_sql(df, odd_dir, sql, keys, rtol=1e-9, atol=1e-12)


def test_histogram_matches_numpy(spark, odd_dir):
    got = to_pandas(Q.histogram(spark, odd_dir))
    raw = duck(odd_dir, "SELECT * FROM blend_train")
    fr = raw[[f"Component{i}_fraction" for i in range(1, 6)]]
    raw["fraction_sum"] = fr.where(fr.notna(), 0.0).sum(axis=1)
    for series, bins in [("BlendProperty3", 30), ("Component2_fraction", 25), ("fraction_sum", 30)]:
        v = raw[series].to_numpy(dtype=float)
        v = v[np.isfinite(v)]
        counts, _ = np.histogram(v, bins=bins, range=(v.min(), v.max()))
        g = got[got.series == series].sort_values("bin")
        assert g["count"].sum() == v.size
        assert list(g["bin"]) == list(range(bins))
        np.testing.assert_array_equal(g["count"].to_numpy(), counts)


def test_box_summary_approx_within_rank_error(spark, odd_dir):
    got = to_pandas(Q.box_summary_approx(spark, odd_dir)).set_index("target")
    raw = duck(odd_dir, "SELECT * FROM blend_train")
    for t in got.index:
        s = np.sort(raw[t].to_numpy(dtype=float))
        for q, col in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            v = got.loc[t, col]
            assert np.searchsorted(s, v) <= (q + 0.001) * s.size
            assert s.size - np.searchsorted(s, v, side="right") <= (1 - q + 0.001) * s.size
        lo = got.loc[t, "q1"] - 1.5 * got.loc[t, "iqr"]
        assert got.loc[t, "lower_whisker"] == s[s >= lo].min()


def test_conflicting_ids(spark, odd_dir):
    got = to_pandas(Q.conflicting_ids(spark, odd_dir)).set_index("ID")
    raw = duck(odd_dir, "SELECT * FROM blend_train")
    filled = raw.astype(object).where(raw.notna(), "<null>")
    want = {}
    for key, g in filled.groupby("ID"):
        versions = len(g.drop_duplicates())
        if versions >= 2:
            diff = sum(g[c].nunique(dropna=False) > 1 for c in raw.columns if c != "ID")
            want[key] = (len(g), versions, diff)
    assert set(got.index) == set(want)
    for key, (rows, versions, diff) in want.items():
        assert tuple(got.loc[key, ["rows", "versions", "differing_columns"]]) == (rows, versions, diff)


def test_profile_report_has_all_sections(spark, odd_dir):
    got = to_pandas(Q.profile_report(spark, odd_dir))
    assert {"overview", "missing", "duplicates", "histogram", "fraction_sum", "correlation", "residuals"} <= set(got.section)
