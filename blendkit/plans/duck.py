"""Building blocks for the DuckDB reference SQL kept beside each query.

The reference SQL states what a query returns in plain SQL over the same tables,
registered as views under their table names.  The tests run it with DuckDB and
compare it with the Spark job.  These helpers only spell out repeated formulas.
"""

from __future__ import annotations

from blendkit.schema import DEFAULT, BlendSchema

S = DEFAULT


def fin(x: str) -> str:
    return f"(CASE WHEN isnan({x}) OR isinf({x}) THEN NULL ELSE {x} END)"


def clamp(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE greatest({x}, 1e-10) END)"


def q(name: str) -> str:
    return f'"{name}"'


def clean_cte(table: str, s: BlendSchema = S, extra: tuple[str, ...] = ()) -> str:
    """``c AS (SELECT ID, <extra>, finite inputs FROM table)``."""
    cols = [q(s.key)] + [q(e) for e in extra] + [f"{fin(q(c))} AS {q(c)}" for c in s.input_cols]
    return f"c AS (SELECT {', '.join(cols)} FROM {table})"


def f(i: int, s: BlendSchema = S) -> str:
    return q(s.fraction(i))


def p(i: int, j: int, s: BlendSchema = S) -> str:
    return q(s.prop(i, j))


def plus(terms: list[str]) -> str:
    return "(" + " + ".join(terms) + ")"


def times(terms: list[str]) -> str:
    return "(" + " * ".join(terms) + ")"


def lin(j: int, s: BlendSchema = S) -> str:
    return fin(plus([f"{f(i)} * {p(i, j)}" for i in s.component_ids]))


def geo(j: int, s: BlendSchema = S) -> str:
    return fin(times([f"pow({clamp(p(i, j))}, {f(i)})" for i in s.component_ids]))


def harm(j: int, s: BlendSchema = S) -> str:
    return fin(f"1.0 / {clamp(plus([f'{f(i)} / {clamp(p(i, j))}' for i in s.component_ids]))}")


def logmix(j: int, s: BlendSchema = S) -> str:
    return fin(f"exp({plus([f'{f(i)} * ln({clamp(p(i, j))})' for i in s.component_ids])})")


def all_not_null(xs: list[str]) -> str:
    return "(" + " AND ".join(f"{x} IS NOT NULL" for x in xs) + ")"


def guarded(fn: str, xs: list[str]) -> str:
    return f"(CASE WHEN {all_not_null(xs)} THEN {fn}({', '.join(xs)}) END)"


def mean(xs: list[str]) -> str:
    return f"({plus(xs)} / {float(len(xs))})"


def central(xs: list[str], k: int) -> str:
    m = mean(xs)
    return f"({plus([f'pow({x} - {m}, {k})' for x in xs])} / {float(len(xs))})"


def ape(y: str, pred: str) -> str:
    return f"abs({y} - {pred}) / greatest(abs({y}), 2.220446049250313e-16)"


def clamped_fractions(s: BlendSchema = S) -> list[str]:
    return [clamp(f(i)) for i in s.component_ids]


def entropy(s: BlendSchema = S) -> str:
    return fin("-" + plus([f"{c} * ln({c})" for c in clamped_fractions(s)]))


def dominant_fraction(s: BlendSchema = S) -> str:
    return guarded("greatest", clamped_fractions(s))


def dominant_component(s: BlendSchema = S) -> str:
    cs = clamped_fractions(s)
    top = dominant_fraction(s)
    whens = " ".join(f"WHEN {c} = {top} THEN {i}" for i, c in zip(s.component_ids, cs))
    return f"CAST(CASE {whens} END AS INTEGER)"


def target_values(s: BlendSchema = S) -> str:
    """``(VALUES (1, 'BlendProperty1'), ...)`` as a derived table ``t(j, target)``."""
    rows = ", ".join(f"({j}, '{s.target(j)}')" for j in range(1, s.targets + 1))
    return f"(VALUES {rows}) t(j, target)"
