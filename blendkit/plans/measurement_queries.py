"""Jobs that look for structure in lab measurements beyond linear mixing, and for noise in them.

The ``*_SQL`` constants are DuckDB statements of the same results, used by the tests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blendkit.functions.cleaning import is_finite
from blendkit.functions.mixing import shares
from blendkit.operators import profile as P
from blendkit.operators.sums import as_matrix, sum_arrays
from blendkit.plans import duck as D
from blendkit.schema import DEFAULT as S
from blendkit.sources.tables import BLEND_TRAIN, read_table, run_dir

BLOCKS = 50
SINGULAR = 1e-13  # least share of the largest eigenvalue at which the pair terms still have one solution


def pair_synergy_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much each pair of components raises or lowers each blend property beyond linear mixing.

    Least squares of the residuals from the linear mix on one term per pair: the product of both
    fractions and the difference of both properties.  One pass adds up the matrix products of all labels.
    """
    a, b = np.array(S.pairs).T - 1
    k = len(S.pairs)
    df = read_table(spark, sf_dir, BLEND_TRAIN).select(*S.input_cols, *S.target_cols)

    def products(batch: pa.RecordBatch):
        fractions, labels = as_matrix(batch, S.fraction_cols), as_matrix(batch, S.target_cols)
        properties = as_matrix(batch, S.property_cols).reshape(-1, S.components, S.properties)
        usable = np.isfinite(fractions).all(1) & (fractions.sum(1) > 0)
        for j in range(S.targets):
            good = usable & np.isfinite(properties[:, :, j]).all(1) & np.isfinite(labels[:, j])
            f, p = shares(fractions[good]), properties[good, :, j]
            terms = f[:, a] * f[:, b] * np.abs(p[:, a] - p[:, b])
            both = np.column_stack([terms, labels[good, j] - (f * p).sum(1)])
            yield j + 1, np.append((both.T @ both).ravel(), good.sum())

    sums, rows = sum_arrays(df, products), []
    for j in range(1, S.targets + 1):
        total = sums.get(j, np.zeros((k + 1) ** 2 + 1))
        both, n = total[:-1].reshape(k + 1, k + 1), int(total[-1])
        size = np.sqrt(np.diag(both)[:k])
        found, explained = [None] * k, None
        if n >= k and (size > 0).all():
            gram, moment, square = both[:k, :k] / np.outer(size, size), both[:k, k] / size, both[k, k]
            values, vectors = np.linalg.eigh(gram)
            if values[0] > SINGULAR * values[-1]:
                scaled = vectors @ (vectors.T @ moment / values)
                found = (scaled / size).tolist()
                explained = float(np.clip(scaled @ moment / square, 0, 1)) if square > 0 else None
        rows += [(S.target(j), x, y, c, n, explained) for (x, y), c in zip(S.pairs, found)]
    return spark.createDataFrame(rows, "target STRING, component_a INT, component_b INT, coefficient DOUBLE, n BIGINT, explained DOUBLE")


def _labels(*names: str):
    """Each of the row's labels as (target, value), beside the columns ``names``."""
    each = F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("value")) for t in S.target_cols])).alias("label")
    return [*names, each]


def stock_property_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How widely each measured property spreads among the blends that share a component stock.

    A stock is a component slot with ten equal property values in at least two blends.  Rows
    sent again count once, and values measured again count each.
    """
    train = read_table(spark, sf_dir, BLEND_TRAIN)
    names = ["slot", *[f"property_{j}" for j in S.property_ids]]
    slot = F.explode(F.array(*[F.struct(F.lit(i).alias("slot"), *[(F.col(S.prop(i, j)) + F.lit(0.0)).alias(f"property_{j}") for j in S.property_ids])
                               for i in S.component_ids])).alias("stock")
    slots = train.select(slot, S.key, *S.target_cols).select("stock.*", S.key, *S.target_cols)
    for name in names[1:]:
        slots = slots.where(is_finite(F.col(name)))
    stocks = P.repeated_groups(slots.select(*names, S.key), S.key, names).drop("rows")
    # Rows of other stocks go before the labels are spread; sums are by measurement first, so a common stock is many small tasks.
    measured = slots.join(stocks, names).select(*_labels(*names, "blends", S.key)).select(*names, "blends", S.key, "label.*").distinct()
    value = F.col("value")
    spread = measured.groupBy(*names, "target", "blends").agg(
        F.count("*").alias("measurements"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("std"), F.min(value).alias("min"), F.max(value).alias("max"))
    usual = train.select(*_labels(S.key)).select(S.key, "label.*").distinct().groupBy("target").agg(F.stddev_pop(value).alias("usual"))
    return spread.join(F.broadcast(usual), "target").select(
        *names, "target", "blends", "measurements", "mean", "std", "min", "max", F.when(F.col("usual") > 0, F.col("std") / F.col("usual")).alias("relative_spread"))


def key_blocks(df: DataFrame, key: str, blocks: int) -> list[tuple[int, int, int]]:
    """(block, first, last) of the distinct keys in ascending order, cut into ``blocks`` of equal size; empty blocks are left out."""
    spark, path = df.sparkSession, run_dir(df.sparkSession, "key-blocks")
    df.select(F.col(key).alias("key")).distinct().repartitionByRange("key").withColumn("part", F.spark_partition_id()).write.parquet(path)
    keys = spark.read.parquet(path)
    sizes = {r["part"]: r["count"] for r in keys.groupBy("part").count().collect()}  # one per partition
    if not sizes:
        return []
    before = dict(zip(sorted(sizes), np.cumsum([0] + [sizes[p] for p in sorted(sizes)]).tolist()))
    starts = spark.createDataFrame(list(before.items()), "part INT, before BIGINT")
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    block = F.expr(f"{blocks} * place div {sum(sizes.values())} + 1").cast("int")
    found = keys.join(F.broadcast(starts), "part").withColumn("place", place).groupBy(block.alias("block")).agg(F.min("key").alias("first"), F.max("key").alias("last"))
    return sorted(map(tuple, found.collect()))


def rule_residual_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean distance of each blend property from the linear mix over export order, to see when measurements shift.

    Blends are in order of their ID, in 50 blocks.  ``step`` is the mean after a block less the mean up
    to it, and ``score`` measures it in standard errors: the highest marks the likeliest shift.
    """
    train = read_table(spark, sf_dir, BLEND_TRAIN)
    blocks = key_blocks(train, S.key, BLOCKS)
    each = F.explode(F.array(*[F.struct(F.lit(S.target(j)).alias("target"), F.col(S.target(j)).alias("value"),
                                        *[F.col(S.prop(i, j)).alias(f"p{i}") for i in S.component_ids]) for j in range(1, S.targets + 1)])).alias("label")
    rows = train.select(S.key, *S.fraction_cols, each).select(S.key, *S.fraction_cols, "label.*")
    for name in rows.columns[1:]:
        if name != "target":
            rows = rows.where(is_finite(F.col(name)))
    total = sum((F.col(f) for f in S.fraction_cols[1:]), F.col(S.fraction_cols[0]))
    mix = sum((F.col(S.fraction(i)) / total * F.col(f"p{i}") for i in S.component_ids[1:]), F.col(S.fraction(1)) / total * F.col("p1"))
    firsts = F.array(*[F.lit(first) for _, first, _ in blocks]).cast("array<bigint>")
    numbers = F.array(*[F.lit(b) for b, _, _ in blocks]).cast("array<int>")
    block = F.get(numbers, F.size(F.filter(firsts, lambda first: first <= F.col(S.key))) - 1)
    measured = rows.where(total > 0).distinct().select("target", block.alias("block"), (F.col("value") - mix).alias("r"))
    sums = measured.groupBy("target", "block").agg(F.count("*").alias("n"), F.avg("r").alias("mean_residual"), F.var_pop("r").alias("var"),
                                                   F.min("r").alias("low"), F.max("r").alias("high"))
    frame = spark.createDataFrame([(t, *b) for t in S.target_cols for b in blocks], "target STRING, block INT, first_id BIGINT, last_id BIGINT")
    full = frame.join(sums, ["target", "block"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))

    # From here on there are at most 50 rows for each label.
    order = Window.partitionBy("target").orderBy("block")
    so_far, later, whole = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(1, Window.unboundedFollowing), Window.partitionBy("target")
    count = lambda w: F.coalesce(F.sum("n").over(w), F.lit(0))
    mean = lambda w: F.when(count(w) > 0, F.sum(F.col("n") * F.col("mean_residual")).over(w) / count(w))
    full = full.select("*", (mean(later) - mean(so_far)).alias("step"), count(so_far).alias("before"), count(later).alias("after"), mean(whole).alias("center"))
    apart = F.col("mean_residual") - F.col("center")
    spread = F.sqrt(F.sum(F.col("n") * (F.col("var") + apart * apart)).over(whole) / count(whole))
    varies = F.min("low").over(whole) < F.max("high").over(whole)
    score = F.when(varies, F.abs("step") / (spread * F.sqrt(1 / F.col("before") + 1 / F.col("after"))))
    # A side without measurements has no mean, so there is no step and nothing to divide.
    score = F.when((F.col("before") > 0) & (F.col("after") > 0), score)
    return full.select("target", "block", "first_id", "last_id", "n", "mean_residual", "step", score.alias("score"))


# --- reference SQL -------------------------------------------------------------

_STOCKS = " UNION ALL ".join(
    f"SELECT {i} AS slot, " + ", ".join(f"{D.q(S.prop(i, j))} + 0.0 AS property_{j}" for j in S.property_ids) +
    f", ID, {', '.join(S.target_cols)} FROM blend_train WHERE " + " AND ".join(f"{D.fin(D.q(S.prop(i, j)))} IS NOT NULL" for j in S.property_ids)
    for i in S.component_ids)
_STOCK = ", ".join(["slot", *[f"property_{j}" for j in S.property_ids]])
STOCK_PROPERTY_DRIFT_SQL = f"""
WITH s AS ({_STOCKS}),
m AS ({" UNION ALL ".join(f"SELECT DISTINCT {_STOCK}, '{t}' AS target, ID, {t} AS v FROM s" for t in S.target_cols)}),
u AS ({" UNION ALL ".join(f"SELECT '{t}' AS target, stddev_pop(v) AS usual FROM (SELECT DISTINCT ID, {t} AS v FROM blend_train)" for t in S.target_cols)})
SELECT {_STOCK}, target, count(DISTINCT ID) AS blends, count(*) AS measurements, avg(v) AS mean, stddev_pop(v) AS std, min(v) AS min, max(v) AS max,
       CASE WHEN any_value(usual) > 0 THEN stddev_pop(v) / any_value(usual) END AS relative_spread
FROM m JOIN u USING (target) GROUP BY {_STOCK}, target HAVING count(DISTINCT ID) >= 2
"""

_SUM = D.plus([D.f(i) for i in S.component_ids])
_MEASURED = " UNION ALL ".join(
    f"SELECT '{S.target(j)}' AS target, ID, {S.target(j)} - {D.plus([f'{D.f(i)} / {_SUM} * {D.p(i, j)}' for i in S.component_ids])} AS r FROM (SELECT DISTINCT ID, "
    + ", ".join([*S.fraction_cols, *[S.prop(i, j) for i in S.component_ids], S.target(j)]) + " FROM blend_train WHERE "
    + " AND ".join(f"isfinite({c})" for c in [*S.fraction_cols, *[S.prop(i, j) for i in S.component_ids], S.target(j)]) + f" AND {_SUM} > 0)"
    for j in range(1, S.targets + 1))
RULE_RESIDUAL_DRIFT_SQL = f"""
WITH k AS (SELECT ID, row_number() OVER (ORDER BY ID) - 1 AS k, count(*) OVER () AS m FROM (SELECT DISTINCT ID FROM blend_train)),
i AS (SELECT ID, CAST({BLOCKS} * k // m + 1 AS INTEGER) AS block FROM k),
b AS (SELECT target, block, min(ID) AS first_id, max(ID) AS last_id FROM i, {D.target_values()} GROUP BY ALL),
r AS (SELECT target, block, r FROM ({_MEASURED}) JOIN i USING (ID)),
s AS (SELECT target, stddev_pop(r) AS s FROM r GROUP BY target),
x AS (SELECT b.target, b.block, first_id, last_id, count(r) FILTER (r.block = b.block) AS n, avg(r) FILTER (r.block = b.block) AS mean_residual,
             avg(r) FILTER (r.block > b.block) - avg(r) FILTER (r.block <= b.block) AS step,
             count(r) FILTER (r.block <= b.block) AS n1, count(r) FILTER (r.block > b.block) AS n2
      FROM b LEFT JOIN r USING (target) GROUP BY b.target, b.block, first_id, last_id)
SELECT target, block, first_id, last_id, n, mean_residual, step,
       CASE WHEN s > 0 AND n1 > 0 AND n2 > 0 THEN abs(step) / (s * sqrt(1.0 / n1 + 1.0 / n2)) END AS score
FROM x LEFT JOIN s USING (target)
"""
