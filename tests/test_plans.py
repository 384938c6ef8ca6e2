"""Physical-plan checks: feature jobs stay narrow, JVM-side and pruned at the scan."""

import pytest

from blendkit.plans import feature_queries as FQ
from blendkit.plans import profile_queries as PQ


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["mix_linear", "mix_harmonic", "property_shape", "dominant_component", "pair_difference"])
def test_feature_jobs_have_no_shuffle_or_python(spark, sf0001, name):
    plan = _plan(getattr(FQ, name)(spark, sf0001))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(FQ.pair_interaction(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line][0]
    assert "Component1_Property1" not in scan


def test_profile_aggregates_are_partial_first(spark, sf0001):
    plan = _plan(PQ.linear_mix_error_by_dominant(spark, sf0001))
    assert "partial_" in plan
