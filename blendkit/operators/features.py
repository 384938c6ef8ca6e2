"""Feature-table operators: clean the inputs and append the engineered blocks."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendkit.functions import blend as B
from blendkit.functions.engineered import engineered_features
from blendkit.operators.pca import principal_components
from blendkit.operators.quantiles import approx_quantiles, computed_quantiles
from blendkit.operators.sums import pack, unpacked
from blendkit.schema import DEFAULT, BlendSchema
from blendkit.sources.tables import run_dir


def require_columns(df: DataFrame, cols: list[str], what: str = "input") -> None:
    have = set(df.columns)
    missing = [c for c in cols if c not in have]
    if missing:
        raise ValueError(f"missing {what} column(s): {', '.join(missing)}")


def finite_sql(name: str) -> str:
    return (f"CASE WHEN isnan(`{name}`) OR abs(`{name}`) = CAST('Infinity' AS DOUBLE) "
            f"THEN CAST(NULL AS DOUBLE) ELSE CAST(`{name}` AS DOUBLE) END AS `{name}`")


def clean_inputs(df: DataFrame, s: BlendSchema = DEFAULT, keep: tuple[str, ...] = (),
                 inputs: list[str] | None = None) -> DataFrame:
    """Select ``keep`` columns and the inputs by name, NaN and infinities made NULL."""
    inputs = inputs or s.input_cols
    require_columns(df, inputs)
    return df.selectExpr(*[f"`{k}`" for k in keep], *[finite_sql(c) for c in inputs])


def engineered_names(s: BlendSchema = DEFAULT, pca_k: int = 10) -> list[str]:
    """Names of the engineered features (all blocks after the inputs), in table order."""
    return B.engineered_names(s) + [f"PCA_{k}" for k in range(pca_k)]


def feature_names(s: BlendSchema = DEFAULT, pca_k: int = 10) -> list[str]:
    """All feature-table columns: the inputs, then the engineered features."""
    return s.input_cols + engineered_names(s, pca_k)


def with_features(clean: DataFrame, s: BlendSchema = DEFAULT, pca_sql: list[tuple[str, str]] | None = None,
                  keep: tuple[str, ...] = (), as_double: bool = False) -> DataFrame:
    """One projection: ``keep``, the cleaned inputs, then the engineered blocks.

    ``pca_sql`` comes from :func:`blendkit.operators.pca.pca_score_sql`; without it
    the table stops after the entropy block.  All blocks go into one ``selectExpr``,
    which keeps the plan small and lets the projection fuse with the scan.
    """
    exprs = [f"`{k}`" for k in keep] + [f"`{c}`" for c in s.input_cols]
    for name, text in B.engineered_sql(s) + (pca_sql or []):
        exprs.append(f"CAST({text} AS DOUBLE) AS `{name}`" if as_double else f"{text} AS `{name}`")
    return clean.selectExpr(*exprs)


# --- the learned feature preparation ---------------------------------------------


def feature_matrix(inputs: np.ndarray, pca_fit: dict, s: BlendSchema = DEFAULT) -> np.ndarray:
    """All features of many blends, a row for each; not finite where undefined.  ``inputs`` has a row for each input."""
    inputs = np.where(np.isfinite(inputs), inputs, np.nan)
    fractions, properties = np.split(inputs, [s.components])
    with np.errstate(all="ignore"):
        scores = np.einsum("kp,pn->kn", np.array(pca_fit["loadings"]), properties - np.array(pca_fit["means"])[:, None])
    return np.concatenate([inputs, engineered_features(fractions, properties.reshape(s.components, s.properties, -1), s), scores])


def raw_feature_table(df: DataFrame, s: BlendSchema, pca_fit: dict, keep: tuple[str, ...] = (), medians: dict | None = None) -> DataFrame:
    """Key columns plus the 409 features, NaN and infinities replaced by the ``medians`` or else NULL.

    Rows are spread evenly first, as a table may come in a few large row groups.
    """
    names = feature_names(s, len(pca_fit["loadings"]))
    fill = np.array([np.nan if (medians or {}).get(n) is None else medians[n] for n in names])[:, None]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            made = feature_matrix(np.stack([b[f"in{i}"].to_numpy(zero_copy_only=False).astype(np.float64) for i in range(len(s.input_cols))]), pca_fit, s)
            made = np.where(np.isfinite(made), made, fill)
            yield pa.RecordBatch.from_arrays([b[f"key{i}"] for i in range(len(keep))] + [pa.array(c, mask=np.isnan(c)) for c in made], [*keep, *names])

    require_columns(df, s.input_cols)
    rows = df.select(*[F.col(k).alias(f"key{i}") for i, k in enumerate(keep)], *[F.col(c).cast("double").alias(f"in{i}") for i, c in enumerate(s.input_cols)])
    kinds = [f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keep] + [f"`{n}` DOUBLE" for n in names]
    return rows.hint("rebalance").mapInArrow(build, ", ".join(kinds))


class _FeaturizerParams(Params):
    pcaK = Param(Params._dummy(), "pcaK", "principal components to add", typeConverter=TypeConverters.toInt)
    relativeError = Param(Params._dummy(), "relativeError", "rank error of sketch medians; negative for exact",
                          typeConverter=TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(pcaK=10, relativeError=-1.0)


class BlendFeaturizer(Estimator, _FeaturizerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the PCA fit and per-feature medians of a training table.

    The model turns any blend table (columns matched by name) into the 409-column
    feature table, filling NULL features with the stored training medians.
    """

    @keyword_only
    def __init__(self, *, pcaK=None, relativeError=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df: DataFrame) -> "BlendFeaturizerModel":
        """The inputs are packed once; each pass for the medians computes the features anew, which costs less than to store and read them."""
        s = DEFAULT
        require_columns(df, s.input_cols)
        width, err = len(s.input_cols), self.getOrDefault(self.relativeError)
        path = run_dir(df.sparkSession, "packed-inputs")
        pack(df, s.input_cols).write.parquet(path)
        blocks = df.sparkSession.read.parquet(path)
        pca_fit = principal_components(blocks, lambda b: (x[s.components:].T for x in unpacked(b, width)), len(s.property_cols), self.getOrDefault(self.pcaK))
        names = feature_names(s, len(pca_fit["loadings"]))
        if err < 0:
            med = computed_quantiles(blocks, lambda b: (feature_matrix(x, pca_fit, s) for x in unpacked(b, width)), names, [0.5])
        else:
            med = approx_quantiles(raw_feature_table(df, s, pca_fit), names, [0.5], err)
        model = BlendFeaturizerModel()
        model._set(pcaFit=json.dumps(pca_fit), medians=json.dumps({n: med[n].values[0] for n in names}),
                   featureNames=names, inputNames=s.input_cols)
        return model

    def fit_and_write(self, df: DataFrame, path: str, keep: tuple[str, ...] = ()) -> tuple["BlendFeaturizerModel", DataFrame]:
        """The model, and the stored table of ``keep`` and the features before their gaps are filled."""
        model = self.fit(df)
        return model, model.write_raw(df, path, keep)


class BlendFeaturizerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    pcaFit = Param(Params._dummy(), "pcaFit", "PCA means and loadings as JSON", typeConverter=TypeConverters.toString)
    medians = Param(Params._dummy(), "medians", "training median per feature as JSON", typeConverter=TypeConverters.toString)
    featureNames = Param(Params._dummy(), "featureNames", "feature columns in order", typeConverter=TypeConverters.toListString)
    inputNames = Param(Params._dummy(), "inputNames", "raw input columns the model needs",
                       typeConverter=TypeConverters.toListString)

    def pca_fit(self) -> dict:
        return json.loads(self.getOrDefault(self.pcaFit))

    def feature_medians(self) -> dict:
        return json.loads(self.getOrDefault(self.medians))

    def features(self) -> list[str]:
        return self.getOrDefault(self.featureNames)

    def raw(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        require_columns(df, self.getOrDefault(self.inputNames))
        return raw_feature_table(df, DEFAULT, self.pca_fit(), keep)

    def write_raw(self, df: DataFrame, path: str, keep: tuple[str, ...] = ()) -> DataFrame:
        """The stored table of ``keep`` and the features before their gaps are filled."""
        self.raw(df, keep).write.parquet(path)
        return df.sparkSession.read.parquet(path)

    def transform_keep(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        require_columns(df, self.getOrDefault(self.inputNames))
        return raw_feature_table(df, DEFAULT, self.pca_fit(), keep, self.feature_medians())

    def fill_gaps(self, raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Raw features with the training medians in place of NULL."""
        med = self.feature_medians()
        exprs = [f"`{n}`" if med.get(n) is None else f"coalesce(`{n}`, {float(med[n])!r}D) AS `{n}`"
                 for n in self.features()]
        return raw.selectExpr(*[f"`{k}`" for k in keep], *exprs)

    def _transform(self, df: DataFrame) -> DataFrame:
        keep = tuple(c for c in df.columns if c not in set(self.getOrDefault(self.inputNames)))
        return self.transform_keep(df, keep)
