"""Per-blend feature queries over the scoring table.

Each job reads ``blend_test`` by column name, turns NaN and infinities into NULL and
adds one block of blend features as a single narrow projection (no shuffle, no UDF).
The ``*_SQL`` constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendkit.functions import blend as B
from blendkit.operators.features import clean_inputs
from blendkit.plans import duck as D
from blendkit.schema import DEFAULT as S
from blendkit.sources.tables import BLEND_TEST, read_table


def _clean_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_inputs(read_table(spark, sf_dir, BLEND_TEST), S, keep=(S.key,))


def _mix(spark: SparkSession, sf_dir: str, rule: str) -> DataFrame:
    prefix, fn = B.MIX_RULES[rule]
    return _clean_test(spark, sf_dir).select(
        S.key, *[fn(S, j).alias(f"{prefix}_P{j}") for j in S.property_ids])


def mix_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fraction-weighted sum of each property: ``LinMix_P{j} = sum_i f_i * p_ij``."""
    return _mix(spark, sf_dir, "linear")


def mix_geometric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``GeoMix_P{j} = prod_i max(p_ij, 1e-10) ^ f_i``."""
    return _mix(spark, sf_dir, "geometric")


def mix_harmonic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``HarmMix_P{j} = 1 / max(sum_i f_i / max(p_ij, 1e-10), 1e-10)``."""
    return _mix(spark, sf_dir, "harmonic")


def mix_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``LogMix_P{j} = exp(sum_i f_i * ln max(p_ij, 1e-10))``."""
    return _mix(spark, sf_dir, "log")


def pair_interaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``Interaction_a_b = f_a * f_b`` for the ten component pairs."""
    return _clean_test(spark, sf_dir).select(
        S.key, *[B.interaction(S, a, b).alias(f"Interaction_{a}_{b}") for a, b in S.pairs])


def _long_pairs(spark: SparkSession, sf_dir: str, prefix: str, fn) -> DataFrame:
    wide = _clean_test(spark, sf_dir).select(
        S.key, *[fn(S, a, b, j).alias(f"{prefix}_{a}_{b}_P{j}") for a, b in S.pairs for j in S.property_ids])
    return wide.unpivot([S.key], [c for c in wide.columns if c != S.key], "feature", "value")


def pair_difference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Long table ``(ID, PropDiff_a_b_P{j}, |p_aj - p_bj|)``: 100 rows per blend."""
    return _long_pairs(spark, sf_dir, "PropDiff", B.prop_difference)


def pair_weighted_difference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Long table of ``|p_aj - p_bj| * f_a * f_b``: 100 rows per blend."""
    return _long_pairs(spark, sf_dir, "WeightedPropDiff", B.weighted_prop_difference)


def property_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per property over the five components: mean, population std, min, max, range."""
    return _clean_test(spark, sf_dir).select(S.key, *B.property_stats_columns(S, with_shape=False))


def property_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per property over the five components: biased skewness and excess kurtosis."""
    return _clean_test(spark, sf_dir).select(S.key, *B.property_stats_columns(S, with_spread=False))


def component_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per component over its ten properties: mean, population std, min, max."""
    return _clean_test(spark, sf_dir).select(S.key, *B.component_stats_columns(S))


def blend_entropy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shannon entropy in nats of the clamped fractions."""
    return _clean_test(spark, sf_dir).select(S.key, B.shannon_entropy(S).alias("ShannonH"))


def effective_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``exp(ShannonH)``, the effective number of components."""
    h = B.shannon_entropy(S)
    return _clean_test(spark, sf_dir).select(
        S.key, F.when(h.isNotNull(), F.exp(h)).alias("Effective_Components"))


def dominant_fraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Largest clamped fraction."""
    return _clean_test(spark, sf_dir).select(S.key, B.dominant_fraction(S).alias("Dominant_Fraction"))


def dominant_component(spark: SparkSession, sf_dir: str) -> DataFrame:
    """1-based component with the largest clamped fraction; the lowest wins ties."""
    return _clean_test(spark, sf_dir).select(S.key, B.dominant_component(S).alias("Dominant_Component"))


# --- reference SQL -------------------------------------------------------------

_C = D.clean_cte("blend_test")


def _mix_sql(prefix: str, fn) -> str:
    cols = ", ".join(f"{fn(j)} AS {prefix}_P{j}" for j in S.property_ids)
    return f"WITH {_C} SELECT ID, {cols} FROM c"


MIX_LINEAR_SQL = _mix_sql("LinMix", D.lin)
MIX_GEOMETRIC_SQL = _mix_sql("GeoMix", D.geo)
MIX_HARMONIC_SQL = _mix_sql("HarmMix", D.harm)
MIX_LOG_SQL = _mix_sql("LogMix", D.logmix)

PAIR_INTERACTION_SQL = f"WITH {_C} SELECT ID, " + ", ".join(
    f"{D.fin(f'{D.f(a)} * {D.f(b)}')} AS Interaction_{a}_{b}" for a, b in S.pairs) + " FROM c"


def _pairs_long_sql(prefix: str, weighted: bool) -> str:
    parts = []
    for a, b in S.pairs:
        for j in S.property_ids:
            v = f"abs({D.p(a, j)} - {D.p(b, j)})"
            if weighted:
                v = f"{v} * ({D.f(a)} * {D.f(b)})"
            parts.append(f"SELECT ID, '{prefix}_{a}_{b}_P{j}' AS feature, {D.fin(v)} AS value FROM c")
    return f"WITH {_C} " + " UNION ALL ".join(parts)


PAIR_DIFFERENCE_SQL = _pairs_long_sql("PropDiff", False)
PAIR_WEIGHTED_DIFFERENCE_SQL = _pairs_long_sql("WeightedPropDiff", True)


def _spread_sql(xs: list[str], name: str, stats: tuple[str, ...]) -> list[str]:
    m2 = D.central(xs, 2)
    lo, hi = D.guarded("least", xs), D.guarded("greatest", xs)
    expr = {"Mean": D.fin(D.mean(xs)), "Std": D.fin(f"sqrt({m2})"), "Min": lo, "Max": hi,
            "Range": D.fin(f"{hi} - {lo}")}
    return [f"{expr[k]} AS {name}_{k}" for k in stats]


PROPERTY_SPREAD_SQL = f"WITH {_C} SELECT ID, " + ", ".join(
    c for j in S.property_ids for c in _spread_sql(
        [D.p(i, j) for i in S.component_ids], f"Property{j}", ("Mean", "Std", "Min", "Max", "Range"))) + " FROM c"

COMPONENT_SUMMARY_SQL = f"WITH {_C} SELECT ID, " + ", ".join(
    c for i in S.component_ids for c in _spread_sql(
        [D.p(i, j) for j in S.property_ids], f"Component{i}", ("Mean", "Std", "Min", "Max"))) + " FROM c"


def _shape_sql(j: int) -> str:
    xs = [D.p(i, j) for i in S.component_ids]
    m2, m3, m4, m = D.central(xs, 2), D.central(xs, 3), D.central(xs, 4), D.mean(xs)
    ok = f"{m2} > pow(1e-15 * {m}, 2)"
    return (f"{D.fin(f'CASE WHEN {ok} THEN {m3} / pow({m2}, 1.5) END')} AS Property{j}_Skew, "
            f"{D.fin(f'CASE WHEN {ok} THEN {m4} / pow({m2}, 2) - 3 END')} AS Property{j}_Kurt")


PROPERTY_SHAPE_SQL = f"WITH {_C} SELECT ID, " + ", ".join(_shape_sql(j) for j in S.property_ids) + " FROM c"

BLEND_ENTROPY_SQL = f"WITH {_C} SELECT ID, {D.entropy()} AS ShannonH FROM c"
EFFECTIVE_COMPONENTS_SQL = f"WITH {_C} SELECT ID, exp({D.entropy()}) AS Effective_Components FROM c"
DOMINANT_FRACTION_SQL = f"WITH {_C} SELECT ID, {D.dominant_fraction()} AS Dominant_Fraction FROM c"
DOMINANT_COMPONENT_SQL = f"WITH {_C} SELECT ID, {D.dominant_component()} AS Dominant_Component FROM c"
