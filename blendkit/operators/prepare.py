"""Learned cleaning steps as Spark ML estimators.

``MedianImputer`` and ``RobustScaler`` learn per-column statistics from training
rows and apply them as plain column expressions, so scoring a row never looks at
the other rows of its batch.  The fitted statistics are ordinary params, saved and
loaded with Spark ML's default params writer.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendkit.functions.cleaning import finite
from blendkit.operators.quantiles import quantiles


class _ColumnsParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to learn from and transform",
                      typeConverter=TypeConverters.toListString)
    relativeError = Param(Params._dummy(), "relativeError",
                          "rank error of sketch quantiles; negative for exact quantiles",
                          typeConverter=TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(inputCols=[], relativeError=-1.0)

    def _rank_error(self):
        e = self.getOrDefault(self.relativeError)
        return None if e < 0 else e


class _StatsModelParams(Params):
    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON", typeConverter=TypeConverters.toString)
    inputCols = _ColumnsParams.inputCols

    def statistics(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))


class MedianImputer(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fill NULL, NaN and infinite cells with the training median of their column."""

    @keyword_only
    def __init__(self, *, inputCols=None, relativeError=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "MedianImputerModel":
        cols = self.getOrDefault(self.inputCols)
        qs = quantiles(df, cols, [0.5], self._rank_error())
        model = MedianImputerModel()
        model._set(inputCols=cols, stats=json.dumps({c: qs[c].values[0] for c in cols}))
        return model


class MedianImputerModel(Model, _StatsModelParams, DefaultParamsReadable, DefaultParamsWritable):
    def medians(self) -> dict:
        return self.statistics()

    def columns(self) -> dict:
        m = self.medians()
        out = {}
        for c in self.getOrDefault(self.inputCols):
            v = finite(F.col(c).cast("double"))
            out[c] = v if m.get(c) is None else F.coalesce(v, F.lit(float(m[c])))
        return out

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.columns()
        return df.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in df.columns])


class RobustScaler(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Centre by the median and divide by the interquartile range (1 when it is 0)."""

    @keyword_only
    def __init__(self, *, inputCols=None, relativeError=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "RobustScalerModel":
        cols = self.getOrDefault(self.inputCols)
        qs = quantiles(df, cols, [0.25, 0.5, 0.75], self._rank_error())
        stats = {}
        for c in cols:
            q25, med, q75 = qs[c].values
            scale = None if q25 is None else (q75 - q25 if q75 - q25 != 0 else 1.0)
            stats[c] = {"n": qs[c].n, "q25": q25, "median": med, "q75": q75, "scale": scale}
        model = RobustScalerModel()
        model._set(inputCols=cols, stats=json.dumps(stats))
        return model


class RobustScalerModel(Model, _StatsModelParams, DefaultParamsReadable, DefaultParamsWritable):
    def columns(self) -> dict:
        st = self.statistics()
        out = {}
        for c in self.getOrDefault(self.inputCols):
            s = st[c]
            if s["median"] is None:
                out[c] = F.lit(None).cast("double")
            else:
                out[c] = (finite(F.col(c).cast("double")) - F.lit(float(s["median"]))) / F.lit(float(s["scale"]))
        return out

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.columns()
        return df.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in df.columns])
