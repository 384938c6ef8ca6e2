"""Per-row blend features as built-in Spark expressions.

Every function returns an aliased ``Column`` over columns that already went
through :func:`blendkit.functions.cleaning.finite`, so NaN and infinities are NULL.
A feature is NULL when any input it uses is NULL or when its value is not finite.
All of it is narrow projection work: no UDF and no shuffle.

The expressions are written as Spark SQL text and parsed once by ``F.expr``: a
feature table has hundreds of large expressions, and composing them call by call
from Python would cost far more driver time than running them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blendkit.schema import BlendSchema

# Relative threshold below which the spread of values counts as constant, so that
# skewness and kurtosis are undefined.
CONSTANT_SPREAD = 1e-15
CLAMP_FLOOR = "1e-10"


def q(name: str) -> str:
    return f"`{name}`"


def fin(x: str) -> str:
    """SQL text: ``x`` if finite, else NULL."""
    return f"(CASE WHEN isnan({x}) OR abs({x}) = CAST('Infinity' AS DOUBLE) THEN CAST(NULL AS DOUBLE) ELSE {x} END)"


def clamp(x: str) -> str:
    return f"(CASE WHEN {x} IS NOT NULL THEN greatest({x}, {CLAMP_FLOOR}) END)"


def plus(xs: list[str]) -> str:
    return "(" + " + ".join(xs) + ")"


def times(xs: list[str]) -> str:
    return "(" + " * ".join(xs) + ")"


def all_set(xs: list[str]) -> str:
    return "(" + " AND ".join(f"{x} IS NOT NULL" for x in xs) + ")"


def guarded(fn: str, xs: list[str]) -> str:
    return f"(CASE WHEN {all_set(xs)} THEN {fn}({', '.join(xs)}) END)"


def _f(s: BlendSchema, i: int) -> str:
    return q(s.fraction(i))


def _p(s: BlendSchema, i: int, j: int) -> str:
    return q(s.prop(i, j))


def linear_mix_sql(s: BlendSchema, j: int) -> str:
    return fin(plus([f"{_f(s, i)} * {_p(s, i, j)}" for i in s.component_ids]))


def geometric_mix_sql(s: BlendSchema, j: int) -> str:
    return fin(times([f"power({clamp(_p(s, i, j))}, {_f(s, i)})" for i in s.component_ids]))


def harmonic_mix_sql(s: BlendSchema, j: int) -> str:
    inv = plus([f"{_f(s, i)} / {clamp(_p(s, i, j))}" for i in s.component_ids])
    return fin(f"1.0D / {clamp(inv)}")


def log_mix_sql(s: BlendSchema, j: int) -> str:
    return fin(f"exp({plus([f'{_f(s, i)} * ln({clamp(_p(s, i, j))})' for i in s.component_ids])})")


def linear_mix(s: BlendSchema, j: int) -> Column:
    return F.expr(linear_mix_sql(s, j))


def geometric_mix(s: BlendSchema, j: int) -> Column:
    return F.expr(geometric_mix_sql(s, j))


def harmonic_mix(s: BlendSchema, j: int) -> Column:
    return F.expr(harmonic_mix_sql(s, j))


def log_mix(s: BlendSchema, j: int) -> Column:
    return F.expr(log_mix_sql(s, j))


MIX_RULES = {
    "linear": ("LinMix", linear_mix),
    "geometric": ("GeoMix", geometric_mix),
    "harmonic": ("HarmMix", harmonic_mix),
    "log": ("LogMix", log_mix),
}


_MIX_SQL = {"linear": linear_mix_sql, "geometric": geometric_mix_sql, "harmonic": harmonic_mix_sql, "log": log_mix_sql}


def mixing_sql(s: BlendSchema, rules: tuple[str, ...] = tuple(MIX_RULES)) -> list[tuple[str, str]]:
    """Per property j, one ``(name, sql)`` per rule: ``LinMix_P{j}``, ``GeoMix_P{j}``, ..."""
    return [(f"{MIX_RULES[r][0]}_P{j}", _MIX_SQL[r](s, j)) for j in s.property_ids for r in rules]


def _columns(pairs: list[tuple[str, str]]) -> list[Column]:
    return [F.expr(text).alias(name) for name, text in pairs]


def mixing_columns(s: BlendSchema, rules: tuple[str, ...] = tuple(MIX_RULES)) -> list[Column]:
    return _columns(mixing_sql(s, rules))


def interaction_sql(s: BlendSchema, a: int, b: int) -> str:
    return fin(f"{_f(s, a)} * {_f(s, b)}")


def prop_difference_sql(s: BlendSchema, a: int, b: int, j: int) -> str:
    return fin(f"abs({_p(s, a, j)} - {_p(s, b, j)})")


def weighted_prop_difference_sql(s: BlendSchema, a: int, b: int, j: int) -> str:
    return fin(f"abs({_p(s, a, j)} - {_p(s, b, j)}) * ({_f(s, a)} * {_f(s, b)})")


def interaction(s: BlendSchema, a: int, b: int) -> Column:
    return F.expr(interaction_sql(s, a, b))


def prop_difference(s: BlendSchema, a: int, b: int, j: int) -> Column:
    return F.expr(prop_difference_sql(s, a, b, j))


def weighted_prop_difference(s: BlendSchema, a: int, b: int, j: int) -> Column:
    return F.expr(weighted_prop_difference_sql(s, a, b, j))


def pairs_sql(s: BlendSchema) -> list[tuple[str, str]]:
    """Per pair a<b: ``Interaction_a_b``, then per j the plain and weighted differences."""
    out = []
    for a, b in s.pairs:
        out.append((f"Interaction_{a}_{b}", interaction_sql(s, a, b)))
        for j in s.property_ids:
            out.append((f"PropDiff_{a}_{b}_P{j}", prop_difference_sql(s, a, b, j)))
            out.append((f"WeightedPropDiff_{a}_{b}_P{j}", weighted_prop_difference_sql(s, a, b, j)))
    return out


def interaction_columns(s: BlendSchema) -> list[Column]:
    return _columns(pairs_sql(s))


def _mean(xs: list[str]) -> str:
    return f"({plus(xs)} / {float(len(xs))}D)"


def _central(xs: list[str], k: int) -> str:
    m = _mean(xs)
    if k == 2:
        terms = [f"({x} - {m}) * ({x} - {m})" for x in xs]
    elif k == 3:
        terms = [f"({x} - {m}) * ({x} - {m}) * ({x} - {m})" for x in xs]
    else:
        terms = [f"(({x} - {m}) * ({x} - {m})) * (({x} - {m}) * ({x} - {m}))" for x in xs]
    return f"({plus(terms)} / {float(len(xs))}D)"


def spread_stats_sql(xs: list[str]) -> dict[str, str]:
    """Unweighted mean, population std, min, max and range of a few columns."""
    lo, hi = guarded("least", xs), guarded("greatest", xs)
    return {
        "Mean": fin(_mean(xs)),
        "Std": fin(f"sqrt({_central(xs, 2)})"),
        "Min": lo,
        "Max": hi,
        "Range": fin(f"{hi} - {lo}"),
    }


def shape_stats_sql(xs: list[str]) -> dict[str, str]:
    """Skewness ``m3/m2^1.5`` and excess kurtosis ``m4/m2^2 - 3`` from biased moments.

    Both are NULL when ``m2 <= (1e-15 * mean)^2``, which covers equal values.
    """
    m2, m3, m4, m = _central(xs, 2), _central(xs, 3), _central(xs, 4), _mean(xs)
    defined = f"{m2} > ({CONSTANT_SPREAD} * {m}) * ({CONSTANT_SPREAD} * {m})"
    return {
        "Skew": fin(f"(CASE WHEN {defined} THEN try_divide({m3}, power({m2}, 1.5D)) END)"),
        "Kurt": fin(f"(CASE WHEN {defined} THEN try_divide({m4}, {m2} * {m2}) - 3.0D END)"),
    }


def property_stats_sql(s: BlendSchema, with_shape: bool = True, with_spread: bool = True) -> list[tuple[str, str]]:
    """Per property j over its five component values: Mean, Std, Min, Max, Range, Skew, Kurt."""
    out = []
    for j in s.property_ids:
        xs = [_p(s, i, j) for i in s.component_ids]
        stats = {}
        if with_spread:
            stats.update(spread_stats_sql(xs))
        if with_shape:
            stats.update(shape_stats_sql(xs))
        out += [(f"Property{j}_{name}", text) for name, text in stats.items()]
    return out


def property_stats_columns(s: BlendSchema, with_shape: bool = True, with_spread: bool = True) -> list[Column]:
    return _columns(property_stats_sql(s, with_shape, with_spread))


def component_stats_sql(s: BlendSchema) -> list[tuple[str, str]]:
    """Per component i over its ten properties: Mean, Std, Min, Max."""
    out = []
    for i in s.component_ids:
        stats = spread_stats_sql([_p(s, i, j) for j in s.property_ids])
        out += [(f"Component{i}_{name}", stats[name]) for name in ("Mean", "Std", "Min", "Max")]
    return out


def component_stats_columns(s: BlendSchema) -> list[Column]:
    return _columns(component_stats_sql(s))


def _clamped_fractions(s: BlendSchema) -> list[str]:
    return [clamp(_f(s, i)) for i in s.component_ids]


def shannon_entropy_sql(s: BlendSchema) -> str:
    return fin("-" + plus([f"{c} * ln({c})" for c in _clamped_fractions(s)]))


def dominant_fraction_sql(s: BlendSchema) -> str:
    return guarded("greatest", _clamped_fractions(s))


def dominant_component_sql(s: BlendSchema) -> str:
    """Smallest 1-based i whose clamped fraction equals the largest one."""
    top = dominant_fraction_sql(s)
    whens = " ".join(f"WHEN {c} = {top} THEN {i}" for i, c in zip(s.component_ids, _clamped_fractions(s)))
    return f"CAST(CASE {whens} END AS INT)"


def shannon_entropy(s: BlendSchema) -> Column:
    return F.expr(shannon_entropy_sql(s))


def dominant_fraction(s: BlendSchema) -> Column:
    return F.expr(dominant_fraction_sql(s))


def dominant_component(s: BlendSchema) -> Column:
    return F.expr(dominant_component_sql(s))


def entropy_sql(s: BlendSchema) -> list[tuple[str, str]]:
    h = shannon_entropy_sql(s)
    return [("ShannonH", h), ("Effective_Components", fin(f"exp({h})")),
            ("Dominant_Fraction", dominant_fraction_sql(s)), ("Dominant_Component", dominant_component_sql(s))]


def entropy_columns(s: BlendSchema) -> list[Column]:
    return _columns(entropy_sql(s))


def engineered_sql(s: BlendSchema) -> list[tuple[str, str]]:
    """All non-PCA engineered features as ``(name, sql)``, in feature-table order."""
    return mixing_sql(s) + pairs_sql(s) + property_stats_sql(s) + component_stats_sql(s) + entropy_sql(s)


def engineered_columns(s: BlendSchema) -> list[Column]:
    return _columns(engineered_sql(s))


def engineered_names(s: BlendSchema) -> list[str]:
    """Names of :func:`engineered_columns`, in the same order."""
    names = [f"{MIX_RULES[r][0]}_P{j}" for j in s.property_ids for r in MIX_RULES]
    for a, b in s.pairs:
        names.append(f"Interaction_{a}_{b}")
        for j in s.property_ids:
            names += [f"PropDiff_{a}_{b}_P{j}", f"WeightedPropDiff_{a}_{b}_P{j}"]
    names += [f"Property{j}_{n}" for j in s.property_ids
              for n in ("Mean", "Std", "Min", "Max", "Range", "Skew", "Kurt")]
    names += [f"Component{i}_{n}" for i in s.component_ids for n in ("Mean", "Std", "Min", "Max")]
    return names + ["ShannonH", "Effective_Components", "Dominant_Fraction", "Dominant_Component"]


def fraction_sum(s: BlendSchema) -> Column:
    """Row sum of the fractions, skipping NULL or NaN ones; 0 when all are missing."""
    return F.expr(plus([f"coalesce(CASE WHEN NOT isnan({_f(s, i)}) THEN {_f(s, i)} END, 0.0D)" for i in s.component_ids]))
