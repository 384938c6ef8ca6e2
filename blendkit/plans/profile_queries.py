"""Exploratory profile jobs over the training (and scoring) table.

The ``*_SQL`` constants are DuckDB statements of the same results, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blendkit.functions import blend as B
from blendkit.functions.cleaning import ape, finite, is_finite
from blendkit.operators import profile as P
from blendkit.operators.features import clean_inputs
from blendkit.plans import duck as D
from blendkit.schema import DEFAULT as S
from blendkit.sources.tables import BLEND_TEST, BLEND_TRAIN, read_table


def _train(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, BLEND_TRAIN)


def _clean_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_inputs(_train(spark, sf_dir), S, keep=(S.key, *S.target_cols))


def table_overview(spark: SparkSession, sf_dir: str, show_rows: int = 5) -> DataFrame:
    """Column list of the training table with its row and column counts.

    Also shows the ``show_rows`` rows with the smallest ID, as a first look at the data.
    """
    train = _train(spark, sf_dir)
    if show_rows:
        P.first_rows(train, S.key, show_rows).show(truncate=False)
    return P.overview(train)


def table_head(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` training rows by ID, to look at."""
    return P.first_rows(_train(spark, sf_dir), S.key, n)


def missing_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULL or NaN cells per training column, only columns with any, most first."""
    return P.missing_counts(_train(spark, sf_dir))


def duplicate_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows repeating an earlier row in all columns, ID included."""
    return P.duplicate_summary(_train(spark, sf_dir), S.key)


def histogram_series(s=S) -> tuple[dict, dict]:
    series = {t: F.col(t) for t in s.target_cols}
    series.update({f: F.col(f) for f in s.fraction_cols})
    series["fraction_sum"] = B.fraction_sum(s)
    bins = {t: 30 for t in s.target_cols} | {f: 25 for f in s.fraction_cols} | {"fraction_sum": 30}
    return series, bins


def histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Equal-width histograms of the labels (30 bins), fractions (25) and fraction sum (30)."""
    series, bins = histogram_series()
    return P.histogram(_train(spark, sf_dir), series, bins)


def density_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gaussian kernel density of each label on 200 points, scaled to 30-bin counts."""
    return P.density_curve(_train(spark, sf_dir), S.target_cols)


def box_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier counts of each label."""
    return P.box_summary(_train(spark, sf_dir), S.target_cols)


def box_summary_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As box_summary with sketch quartiles within rank error 0.001."""
    return P.box_summary(_train(spark, sf_dir), S.target_cols, rank_error=0.001)


def fraction_sum_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean, min and max of the per-row fraction sum (missing fractions skipped)."""
    fs = B.fraction_sum(S)
    return _train(spark, sf_dir).agg(
        F.count("*").alias("rows"), F.avg(fs).alias("mean"), F.min(fs).alias("min"), F.max(fs).alias("max"))


def property_target_corr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson correlation of each component property with each label."""
    return P.pearson_block(_train(spark, sf_dir), S.property_cols, S.target_cols, "property", "target")


def _linear_long(df: DataFrame) -> DataFrame:
    """(ID, target, linear_mix, actual) per row and label."""
    return df.select(S.key, F.inline(F.array(*[
        F.struct(F.lit(S.target(j)).alias("target"), B.linear_mix(S, j).alias("linear_mix"),
                 F.col(S.target(j)).alias("actual")) for j in range(1, S.targets + 1)])))


def mixing_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per row and label: linear mix, measured value and their difference."""
    long = _linear_long(_clean_train(spark, sf_dir))
    return long.select(S.key, "target", "linear_mix", "actual", (F.col("actual") - F.col("linear_mix")).alias("residual"))


def linear_mix_mape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """MAPE of the linear mixing rule per label, rows with a missing mix left out."""
    long = _linear_long(_clean_train(spark, sf_dir)).filter(F.col("linear_mix").isNotNull())
    return (long.groupBy("target").agg(F.count("*").alias("n"), F.avg(ape(F.col("actual"), F.col("linear_mix"))).alias("mape"))
            .orderBy(F.length("target"), "target"))


def mixing_rule_mape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """MAPE of each of the four mixing rules per label, ranked within the label."""
    rules = list(B.MIX_RULES)
    df = _clean_train(spark, sf_dir)
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(S.target(j)).alias("target"), F.lit(r).alias("rule"), F.lit(ri).alias("rule_order"),
                 B.MIX_RULES[r][1](S, j).alias("pred"), F.col(S.target(j)).alias("y"))
        for j in range(1, S.targets + 1) for ri, r in enumerate(rules)])))
    agg = (long.filter(F.col("pred").isNotNull()).groupBy("target", "rule", "rule_order")
           .agg(F.count("*").alias("n"), F.avg(ape(F.col("y"), F.col("pred"))).alias("mape")))
    w = Window.partitionBy("target").orderBy(F.col("mape").asc_nulls_last(), "rule_order")
    return agg.select("target", "rule", "n", "mape", F.row_number().over(w).cast("int").alias("rank"))


def linear_mix_error_by_dominant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Linear-mix MAPE and mean residual per label and dominant component.

    Only five groups exist, so map-side partial aggregation does the work before a
    tiny shuffle; the skew of the grouping key costs nothing.
    """
    df = _clean_train(spark, sf_dir).withColumn("_dom", B.dominant_component(S))
    long = df.select("_dom", F.inline(F.array(*[
        F.struct(F.lit(S.target(j)).alias("target"), B.linear_mix(S, j).alias("p"), F.col(S.target(j)).alias("y"))
        for j in range(1, S.targets + 1)])))
    long = long.filter(F.col("p").isNotNull() & F.col("_dom").isNotNull())
    return long.groupBy("target", F.col("_dom").alias("dominant_component")).agg(
        F.count("*").alias("n"), F.avg(ape(F.col("y"), F.col("p"))).alias("mape"),
        F.avg(F.col("y") - F.col("p")).alias("mean_residual"))


def linear_mix_error_by_component_count(spark: SparkSession, sf_dir: str, least_share: float = 0.01) -> DataFrame:
    """Linear-mix MAPE and mean residual per label and number of components above ``least_share``."""
    used = sum((F.when(F.col(f) > least_share, 1).otherwise(0) for f in S.fraction_cols), F.lit(0))
    long = _clean_train(spark, sf_dir).select(used.cast("int").alias("component_count"), F.inline(F.array(*[
        F.struct(F.lit(S.target(j)).alias("target"), B.linear_mix(S, j).alias("p"), F.col(S.target(j)).alias("y"))
        for j in range(1, S.targets + 1)])))
    return long.filter(F.col("p").isNotNull()).groupBy("target", "component_count").agg(
        F.count("*").alias("n"), F.avg(ape(F.col("y"), F.col("p"))).alias("mape"), F.avg(F.col("y") - F.col("p")).alias("mean_residual"))


def extrapolation_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scoring inputs outside the finite range that the training table has for their column."""
    inputs = [finite(F.col(c).cast("double")) for c in S.input_cols]
    seen = _train(spark, sf_dir).agg(*[f(v).alias(f"{n}{i}") for i, v in enumerate(inputs) for n, f in (("lo", F.min), ("hi", F.max))]).first()
    cells = [F.struct(F.lit(c).alias("column"), v.alias("value"), F.lit(seen[f"lo{i}"]).alias("train_min"), F.lit(seen[f"hi{i}"]).alias("train_max"))
             for i, (c, v) in enumerate(zip(S.input_cols, inputs)) if seen[f"lo{i}"] is not None]
    long = read_table(spark, sf_dir, BLEND_TEST).select(S.key, F.inline(F.array(*cells)))
    return long.where((F.col("value") < F.col("train_min")) | (F.col("value") > F.col("train_max")))


def train_test_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per input column: counts, missing, mean and median in training vs scoring rows."""
    tr = P.column_profile(_train(spark, sf_dir), S.input_cols)
    te = P.column_profile(read_table(spark, sf_dir, BLEND_TEST), S.input_cols)
    rows = []
    for c in S.input_cols:
        a, b = tr[c], te[c]
        shift = None if a["mean"] is None or b["mean"] is None else b["mean"] - a["mean"]
        rows.append((c, a["n"], a["missing"], b["n"], b["missing"], a["mean"], a["median"], b["mean"], b["median"], shift))
    return spark.createDataFrame(rows, "column STRING, train_n BIGINT, train_missing BIGINT, test_n BIGINT, "
                                       "test_missing BIGINT, train_mean DOUBLE, train_median DOUBLE, test_mean DOUBLE, "
                                       "test_median DOUBLE, mean_shift DOUBLE")


def component_stock_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten-property vectors shared by at least two blends in a component slot."""
    df = _train(spark, sf_dir)
    slots = None
    for i in S.component_ids:
        props = [S.prop(i, j) for j in S.property_ids]
        ok = None
        for p in props:
            ok = is_finite(F.col(p)) if ok is None else ok & is_finite(F.col(p))
        part = df.filter(ok).select(F.lit(i).alias("slot"), S.key,
                                    *[(F.col(p) + F.lit(0.0)).alias(f"property_{j}") for j, p in enumerate(props, 1)])
        slots = part if slots is None else slots.unionByName(part)
    return P.repeated_groups(slots, S.key, ["slot"] + [f"property_{j}" for j in S.property_ids])


def conflicting_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training IDs whose rows disagree, with how many columns differ."""
    return P.conflicting_keys(_train(spark, sf_dir), S.key)


def profile_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole exploratory profile of both tables as one long table.

    Columns: table, section, item, metric, value.  Sections: overview, missing,
    duplicates, histogram, fraction_sum, correlation, residuals.
    """
    out = []
    for name in (BLEND_TRAIN, BLEND_TEST):
        df = read_table(spark, sf_dir, name)
        ov = P.overview(df)
        out.append(ov.select(F.lit(name).alias("table"), F.lit("overview").alias("section"), F.col("column").alias("item"),
                             F.concat(F.lit("type="), "type").alias("metric"), F.col("rows").cast("double").alias("value")))
        out.append(P.missing_counts(df).select(F.lit(name).alias("table"), F.lit("missing").alias("section"),
                                               F.col("column").alias("item"), F.lit("missing").alias("metric"),
                                               F.col("missing").cast("double").alias("value")))
        dup = P.duplicate_summary(df, S.key)
        out.append(dup.select(F.lit(name).alias("table"), F.lit("duplicates").alias("section"), F.lit("all columns").alias("item"),
                              F.lit("duplicate_rows").alias("metric"), F.col("duplicate_rows").cast("double").alias("value")))
        fs = B.fraction_sum(S)
        audit = df.agg(F.avg(fs).alias("mean"), F.min(fs).alias("min"), F.max(fs).alias("max"))
        out.append(audit.select(F.lit(name).alias("table"), F.lit("fraction_sum").alias("section"), F.lit("fraction_sum").alias("item"),
                                F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("mean", "min", "max")]))))
    train = _train(spark, sf_dir)
    series, bins = histogram_series()
    h = P.histogram(train, series, bins)
    out.append(h.select(F.lit(BLEND_TRAIN).alias("table"), F.lit("histogram").alias("section"), F.col("series").alias("item"),
                        F.concat(F.lit("bin "), F.col("bin").cast("string")).alias("metric"), F.col("count").cast("double").alias("value")))
    corr = P.pearson_block(train, S.property_cols, S.target_cols)
    out.append(corr.select(F.lit(BLEND_TRAIN).alias("table"), F.lit("correlation").alias("section"), F.col("property").alias("item"),
                           F.col("target").alias("metric"), F.col("corr").alias("value")))
    res = linear_mix_mape(spark, sf_dir)
    out.append(res.select(F.lit(BLEND_TRAIN).alias("table"), F.lit("residuals").alias("section"), F.col("target").alias("item"),
                          F.lit("linear_mix_mape").alias("metric"), F.col("mape").alias("value")))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


# --- reference SQL -------------------------------------------------------------

TABLE_OVERVIEW_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS "column", lower(data_type) AS type,
       (SELECT count(*) FROM blend_train) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'blend_train') AS INTEGER) AS columns
FROM information_schema.columns WHERE table_name = 'blend_train'
"""

_ALL_COLS = [S.key] + S.input_cols + S.target_cols
MISSING_COUNTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count_if({D.q(c)} IS NULL" + ("" if c == S.key else f" OR isnan({D.q(c)})") +
    ") AS missing FROM blend_train" for c in _ALL_COLS) + ") WHERE missing > 0"

DUPLICATE_ROWS_SQL = """
SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM blend_train)) AS duplicate_rows
FROM blend_train
"""

_FS = D.plus([f"coalesce(CASE WHEN NOT isnan({D.f(i)}) THEN {D.f(i)} END, 0.0)" for i in S.component_ids])
FRACTION_SUM_AUDIT_SQL = f"SELECT count(*) AS rows, avg({_FS}) AS mean, min({_FS}) AS min, max({_FS}) AS max FROM blend_train"

PROPERTY_TARGET_CORR_SQL = " UNION ALL ".join(
    f"""SELECT '{p}' AS property, '{t}' AS target, count(*) AS n,
        CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
             THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS corr
        FROM (SELECT {D.fin(D.q(p))} AS x, {D.fin(D.q(t))} AS y FROM blend_train) WHERE x IS NOT NULL AND y IS NOT NULL"""
    for p in S.property_cols for t in S.target_cols)

_CT = D.clean_cte("blend_train", extra=tuple(S.target_cols))
MIXING_RESIDUALS_SQL = f"WITH {_CT} " + " UNION ALL ".join(
    f"SELECT ID, '{S.target(j)}' AS target, {D.lin(j)} AS linear_mix, {D.q(S.target(j))} AS actual, "
    f"{D.q(S.target(j))} - {D.lin(j)} AS residual FROM c" for j in range(1, S.targets + 1))

LINEAR_MIX_MAPE_SQL = f"WITH {_CT}, l AS (" + " UNION ALL ".join(
    f"SELECT '{S.target(j)}' AS target, {D.lin(j)} AS p, {D.q(S.target(j))} AS y FROM c" for j in range(1, S.targets + 1)
) + f") SELECT target, count(*) AS n, avg({D.ape('y', 'p')}) AS mape FROM l WHERE p IS NOT NULL GROUP BY target"

_RULES = [("linear", D.lin), ("geometric", D.geo), ("harmonic", D.harm), ("log", D.logmix)]
MIXING_RULE_MAPE_SQL = f"WITH {_CT}, l AS (" + " UNION ALL ".join(
    f"SELECT '{S.target(j)}' AS target, '{r}' AS rule, {ri} AS ro, {fn(j)} AS p, {D.q(S.target(j))} AS y FROM c"
    for j in range(1, S.targets + 1) for ri, (r, fn) in enumerate(_RULES)
) + f"), a AS (SELECT target, rule, ro, count(*) AS n, avg({D.ape('y', 'p')}) AS mape FROM l WHERE p IS NOT NULL GROUP BY ALL) " \
    "SELECT target, rule, n, mape, CAST(row_number() OVER (PARTITION BY target ORDER BY mape, ro) AS INTEGER) AS rank FROM a"

LINEAR_MIX_ERROR_BY_DOMINANT_SQL = f"WITH {_CT}, l AS (" + " UNION ALL ".join(
    f"SELECT '{S.target(j)}' AS target, {D.dominant_component()} AS d, {D.lin(j)} AS p, {D.q(S.target(j))} AS y FROM c"
    for j in range(1, S.targets + 1)
) + f") SELECT target, d AS dominant_component, count(*) AS n, avg({D.ape('y', 'p')}) AS mape, avg(y - p) AS mean_residual " \
    "FROM l WHERE p IS NOT NULL AND d IS NOT NULL GROUP BY ALL"


_COUNT = " + ".join(f"CASE WHEN {D.q(f)} > 0.01 THEN 1 ELSE 0 END" for f in S.fraction_cols)
LINEAR_MIX_ERROR_BY_COMPONENT_COUNT_SQL = f"WITH {_CT}, l AS (" + " UNION ALL ".join(
    f"SELECT '{S.target(j)}' AS target, {_COUNT} AS d, {D.lin(j)} AS p, {D.q(S.target(j))} AS y FROM c" for j in range(1, S.targets + 1)
) + f") SELECT target, d AS component_count, count(*) AS n, avg({D.ape('y', 'p')}) AS mape, avg(y - p) AS mean_residual FROM l WHERE p IS NOT NULL GROUP BY ALL"

EXTRAPOLATION_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT ID, '{c}' AS \"column\", v AS value, lo AS train_min, hi AS train_max FROM (SELECT ID, {D.fin(D.q(c))} AS v FROM blend_test), "
    f"(SELECT min({D.fin(D.q(c))}) AS lo, max({D.fin(D.q(c))}) AS hi FROM blend_train) WHERE v < lo OR v > hi" for c in S.input_cols)


def _shift_side(table: str, c: str) -> str:
    x = D.fin(D.q(c))
    return (f"(SELECT count({x}) AS n, count(*) - count({x}) AS missing, avg({x}) AS mean, "
            f"quantile_cont({x}, 0.5) AS median FROM {table})")


TRAIN_TEST_SHIFT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", a.n AS train_n, a.missing AS train_missing, b.n AS test_n, b.missing AS test_missing, "
    f"a.mean AS train_mean, a.median AS train_median, b.mean AS test_mean, b.median AS test_median, "
    f"b.mean - a.mean AS mean_shift FROM {_shift_side('blend_train', c)} a, {_shift_side('blend_test', c)} b"
    for c in S.input_cols)

COMPONENT_STOCK_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT {i} AS slot, " + ", ".join(f"{D.q(S.prop(i, j))} + 0.0 AS property_{j}" for j in S.property_ids) +
    ", count(DISTINCT ID) AS blends, count(*) AS rows FROM blend_train WHERE " +
    " AND ".join(f"{D.fin(D.q(S.prop(i, j)))} IS NOT NULL" for j in S.property_ids) +
    " GROUP BY ALL HAVING count(DISTINCT ID) >= 2" for i in S.component_ids)

_BOX = " UNION ALL ".join(
    f"SELECT '{t}' AS target, {D.q(t)} AS v FROM blend_train WHERE {D.fin(D.q(t))} IS NOT NULL" for t in S.target_cols)
BOX_SUMMARY_SQL = f"""
WITH v AS ({_BOX}),
q AS (SELECT target, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM v GROUP BY target),
w AS (SELECT q.target, q1, median, q3, q3 - q1 AS iqr,
             min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS lower_whisker,
             max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS upper_whisker
      FROM q JOIN v USING (target) GROUP BY ALL)
SELECT w.target, q1, median, q3, iqr, lower_whisker, upper_whisker,
       count_if(v < lower_whisker OR v > upper_whisker) AS outliers
FROM w JOIN v USING (target) GROUP BY ALL
"""

DENSITY_CURVE_SQL = f"""
WITH v AS ({_BOX}),
s AS (SELECT target, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v GROUP BY target),
g AS (SELECT target, k AS point, CASE WHEN k = 199 THEN hi ELSE lo + k * ((hi - lo) / 199) END AS x,
             sd * pow(n, -0.2) AS h, n, hi - lo AS width, sd
      FROM s, range(200) r(k)),
d AS (SELECT g.target, point, x, n, width, sd, h,
             avg(exp(-0.5 * pow((x - v) / h, 2))) AS kmean
      FROM g JOIN v USING (target) WHERE sd > 0 GROUP BY ALL)
SELECT target, CAST(point AS INTEGER) AS point, x, kmean / (h * sqrt(2 * pi())) AS density,
       kmean / (h * sqrt(2 * pi())) * n * width / 30 AS scaled FROM d
UNION ALL
SELECT target, CAST(point AS INTEGER), x, NULL, NULL FROM g WHERE NOT (sd > 0) OR sd IS NULL
"""
