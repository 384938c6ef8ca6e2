"""The five base learners of a blend stack, as Spark ML regressors.

Each learner keeps the role and the settings Spark ML can express:

* ``gbt_shallow``  - squared-error boosting with leaf-limited trees (depth 5 holds
  up to 32 leaves), 80% of features per tree and a fresh 80% row sample per tree;
* ``gbt_deep``     - squared-error boosting with depth-6 trees, 80% rows/features;
* ``gbt_mape``     - boosting on the relative error ``|y - p| / max(1, |y|)``: absolute
  loss with row weights ``1 / max(1, |y|)``;
* ``extra_trees``  - an unbootstrapped forest with coarse candidate thresholds;
* ``random_forest``- a bootstrapped forest.

Spark's squared-error boosting fits the gradient ``2 (y - F)``, so its step size is
half the learning rate; leaf penalties and random thresholds have no Spark
counterpart.  ``FULL`` holds the full-size ensembles; ``COMPACT`` keeps every
structural setting but grows far fewer trees, for quick runs and tests.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)

LEARNERS = ("gbt_shallow", "gbt_deep", "gbt_mape", "extra_trees", "random_forest")


@dataclass(frozen=True)
class LearnerSettings:
    boost_rounds: int = 800
    learning_rate: float = 0.05
    shallow_depth: int = 5
    deep_depth: int = 6
    mape_depth: int = 6
    feature_share: float = 0.8
    row_share: float = 0.8
    forest_trees: int = 300
    forest_depth: int = 18
    min_leaf: int = 2
    extra_trees_bins: int = 16
    max_bins: int = 32
    seed: int = 42

    def tuned(self, params: dict) -> "LearnerSettings":
        """Settings with the shallow booster replaced by tuned values."""
        return replace(self, shallow_depth=params["max_depth"], learning_rate=params["learning_rate"],
                       feature_share=params["feature_fraction"], row_share=params["bagging_fraction"])


FULL = LearnerSettings()
# Keeps the shallow booster shallower than the deep one, as in the full sizes.
COMPACT = LearnerSettings(boost_rounds=10, shallow_depth=3, deep_depth=4, mape_depth=4,
                          forest_trees=10, forest_depth=8)


def make_learner(name: str, s: LearnerSettings, label: str, features: str = "features",
                 prediction: str = "prediction", weight: str = "_w", shallow: LearnerSettings | None = None):
    """A configured, unfitted Spark ML estimator for one label."""
    common = dict(labelCol=label, featuresCol=features, predictionCol=prediction, seed=s.seed, maxBins=s.max_bins)
    if name == "gbt_shallow":
        t = shallow or s
        return GBTRegressor(lossType="squared", maxIter=t.boost_rounds, maxDepth=t.shallow_depth,
                            stepSize=t.learning_rate / 2, subsamplingRate=t.row_share,
                            featureSubsetStrategy=str(t.feature_share), **common)
    if name == "gbt_deep":
        return GBTRegressor(lossType="squared", maxIter=s.boost_rounds, maxDepth=s.deep_depth,
                            stepSize=s.learning_rate / 2, subsamplingRate=s.row_share,
                            featureSubsetStrategy=str(s.feature_share), **common)
    if name == "gbt_mape":
        return GBTRegressor(lossType="absolute", maxIter=s.boost_rounds, maxDepth=s.mape_depth,
                            stepSize=s.learning_rate, weightCol=weight, **common)
    if name == "extra_trees":
        common["maxBins"] = s.extra_trees_bins
        return RandomForestRegressor(numTrees=s.forest_trees, maxDepth=s.forest_depth, bootstrap=False,
                                     subsamplingRate=1.0, minInstancesPerNode=s.min_leaf,
                                     featureSubsetStrategy="sqrt", **common)
    if name == "random_forest":
        return RandomForestRegressor(numTrees=s.forest_trees, maxDepth=s.forest_depth, bootstrap=True,
                                     minInstancesPerNode=s.min_leaf, featureSubsetStrategy="sqrt", **common)
    raise ValueError(f"unknown learner {name}")


def model_class(name: str):
    return RandomForestRegressionModel if name in ("extra_trees", "random_forest") else GBTRegressionModel
