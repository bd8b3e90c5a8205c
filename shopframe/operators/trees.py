"""Regression trees for star ratings (Spark ML ``DecisionTreeRegressor``).

Trees are grown level by level from per-partition histograms (at most
``max_bins`` thresholds per feature), so training cost is a few passes over
the cached training rows per level, independent of where the rows live.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 102


def as_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    """Replace an ``array<double>`` feature column by an ML vector."""
    if dict(df.dtypes).get(features, "").startswith("array"):
        return df.withColumn(features, array_to_vector(features))
    return df


def tree_estimator(max_depth: int = 5, label: str = "overall", features: str = "features",
                   max_bins: int = 32, seed: int = SEED) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(
        featuresCol=features, labelCol=label, maxDepth=max_depth, maxBins=max_bins,
        seed=seed, impurity="variance", minInstancesPerNode=1, minInfoGain=0.0,
    )


class NoTrainingRows(ValueError):
    """A tree was asked to fit on an empty table."""


def _fit(estimator: DecisionTreeRegressor, train: DataFrame) -> DecisionTreeRegressionModel:
    from pyspark.errors import IllegalArgumentException

    try:
        return estimator.fit(train)
    except IllegalArgumentException as exc:
        if "size of input RDD > 0" in str(exc):
            raise NoTrainingRows("cannot fit a regression tree: no training rows") from exc
        raise


def fit_tree(train: DataFrame, max_depth: int = 5, label: str = "overall",
             features: str = "features", seed: int = SEED) -> DecisionTreeRegressionModel:
    """A variance-reducing regression tree; ``NoTrainingRows`` if empty."""
    return _fit(tree_estimator(max_depth, label, features, seed=seed), as_vectors(train, features))


def predict(model: DecisionTreeRegressionModel, df: DataFrame, features: str = "features") -> DataFrame:
    """``df`` with the leaf mean appended as ``prediction`` (unrounded)."""
    return model.transform(as_vectors(df, features))


def rmse(predictions: DataFrame, label: str = "overall",
         prediction: str = "prediction") -> float | None:
    """Root mean squared error, one aggregation; None without rows."""
    err = F.col(label) - F.col(prediction)
    value = predictions.agg(F.sqrt(F.avg(err * err))).first()[0]
    return None if value is None else float(value)


def split_column(key: str = "row_id", weights: Sequence[float] = (0.75, 0.25),
                 seed: int = SEED, names: Sequence[str] = ("fit", "validation")):
    """Part name for each row from a seeded hash of its key.

    The assignment depends only on the key and the seed, not on partitioning
    or on the order rows are read, so a recomputed partition (after an
    executor is lost) lands every row in the same part.
    """
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 52)).cast("double")
         / F.lit(float(1 << 52)))
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return expr


def holdout_split(df: DataFrame, key: str = "row_id", weights=(0.75, 0.25),
                  seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive fit and validation parts."""
    part = split_column(key, weights, seed)
    tagged = df.withColumn("_part", part)
    return (tagged.where(F.col("_part") == "fit").drop("_part"),
            tagged.where(F.col("_part") == "validation").drop("_part"))


def _nodes_at(model: DecisionTreeRegressionModel, depth: int) -> np.ndarray:
    """For each leaf the node that it lies under when the tree ends at ``depth``."""
    nodes, node = [], 0
    for line in model.toDebugString.splitlines()[1:]:
        text = line.lstrip()
        if text.startswith("Predict"):
            nodes.append(node)
        elif text and len(line) - len(text) - 2 < depth:  # a branch, indented by its depth
            node += 1
    return np.array(nodes)


def depth_sweep(fit: DataFrame, valid: DataFrame, depths: Sequence[int] = (5, 7, 9, 12),
                label: str = "overall", features: str = "features",
                seed: int = SEED) -> list[tuple[int, float | None]]:
    """Validation RMSE per depth.

    A tree grows level by level, so the shallower trees are the top of the
    deepest one.  Only that is fitted; counts and means per leaf then tell what
    every shallower tree predicts and how far off it is.
    """
    fit_v = as_vectors(fit, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = _fit(tree_estimator(max(depths), label, features, seed=seed), fit_v).setLeafCol("_leaf")

        def per_leaf(rows: DataFrame) -> np.ndarray:
            found = np.zeros((model.numNodes // 2 + 1, 3))
            for leaf, *values in (model.transform(rows).groupBy(F.col("_leaf").cast("int")).agg(
                    F.count(label), F.avg(label), F.var_pop(label)).collect()):
                found[leaf] = values
            return found.T

        learned, learned_mean, _ = per_leaf(fit_v)
        rows, mean, variance = per_leaf(as_vectors(valid, features))
    finally:
        fit_v.unpersist()
    scores = []
    for depth in depths:
        node = _nodes_at(model, depth)
        counts = np.maximum(np.bincount(node, learned), 1)
        prediction = (np.bincount(node, learned * learned_mean) / counts)[node]
        error = (rows * (variance + (mean - prediction) ** 2)).sum()
        scores.append((depth, float(np.sqrt(error / rows.sum())) if rows.sum() else None))
    return scores


def select_best(scores: Sequence[tuple[int, float | None]]) -> tuple[int, float | None]:
    """Lowest RMSE; ties go to the candidate listed first (the shallowest).
    Unscored candidates (no validation rows) rank last."""
    best = min(range(len(scores)),
               key=lambda i: (scores[i][1] is None, scores[i][1] or 0.0, i))
    return scores[best]
