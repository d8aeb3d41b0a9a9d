"""How far each feature pushes the score of boosted trees up or down, as exact Shapley values.

A tree without knowledge of some features takes the mean of both children, weighted by
hessian, where it would ask for one of them.  What a leaf adds is then its value times one
factor per feature on its path: with the feature, whether the row fits all its questions
there; without it, the share of the hessian that does.  The Shapley value of such a product
is the integral over ``t`` from 0 to 1 of the other factors, each mixed in the proportions
``t`` and ``1 - t``.  That is a polynomial, which a few Gaussian nodes integrate exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from .boosting import BoostedTrees, Tree, bin_features
from .models import feature_array


@dataclass
class LeafPaths:
    """All leaves of a model; row ``l`` of each matrix has the features on the path to leaf ``l``.

    The path's questions leave bins above ``low`` up to ``high`` of a feature, and ``share``
    is the part of the hessian that fits them.  Unused places fit every row.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    value: np.ndarray


def _paths(tree: Tree) -> list[tuple[float, dict[int, tuple[int, int, float]]]]:
    """Value and path of each leaf."""
    found, open_nodes = [], [(0, {})]
    while open_nodes:
        node, path = open_nodes.pop()
        feature, child = tree.feature[node], tree.left[node]
        if feature < 0:
            found.append((tree.value[node], path))
            continue
        low, high, share = path.get(feature, (-1, np.iinfo(np.int64).max, 1.0))
        left, right = tree.hessian[child], tree.hessian[child + 1]
        at = tree.bin[node]
        open_nodes.append((child, path | {feature: (low, min(high, at), share * left / (left + right))}))
        open_nodes.append((child + 1, path | {feature: (max(low, at), high, share * right / (left + right))}))
    return found


def leaf_paths(model: BoostedTrees) -> LeafPaths:
    found = [leaf for tree in model.trees for leaf in _paths(tree)]
    shape = len(found), max([1, *(len(path) for _, path in found)])
    paths = LeafPaths(np.zeros(shape, np.int64), np.full(shape, -1), np.full(shape, np.iinfo(np.int64).max), np.ones(shape),
                      np.array([value for value, _ in found], float))
    for leaf, (_, path) in enumerate(found):
        for place, (feature, (low, high, share)) in enumerate(path.items()):
            paths.feature[leaf, place], paths.low[leaf, place], paths.high[leaf, place], paths.share[leaf, place] = feature, low, high, share
    return paths


def base_score(paths: LeafPaths) -> float:
    """The score when no feature is known."""
    return float((paths.value * paths.share.prod(1)).sum())


def shapley_values(paths: LeafPaths, binned: np.ndarray, features: int) -> np.ndarray:
    """What each feature adds to the score of one row, given the bins of its values."""
    at = binned[paths.feature]
    fits = ((paths.low < at) & (at <= paths.high)).astype(float)
    others = np.zeros(fits.shape)
    nodes, weights = np.polynomial.legendre.leggauss(fits.shape[1] // 2 + 1)
    for t, weight in zip((nodes + 1) / 2, weights / 2):
        mixed = paths.share * (1 - t) + fits * t
        others += weight * mixed.prod(1, keepdims=True) / mixed
    return np.bincount(paths.feature.ravel(), (paths.value[:, None] * (fits - paths.share) * others).ravel(), features)


def contributions(model: BoostedTrees, features: Column, paths: LeafPaths) -> Column:
    """For an array of feature values, an array with what each adds to the score.

    The leaves are sent to the tasks; their number depends on the model's depth and rounds,
    not on the rows.
    """
    edges = model.edges

    @F.pandas_udf("array<double>")
    def explain(rows: pd.Series) -> pd.Series:
        if rows.empty:
            return pd.Series([], dtype=object)
        return pd.Series([shapley_values(paths, row, len(edges)) for row in bin_features(np.stack(rows), edges)])

    return explain(features)


def explained_scores(model: BoostedTrees, rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``keys, feature, value, contribution, base``: a row for each of ``rows`` and feature.

    ``base`` and a row's contributions add up to the log-odds of its probability.  A missing
    value counts as 0, as in the model's features, and is given as NULL.  A feature that no
    tree asks for contributes 0.
    """
    paths = leaf_paths(model)
    added = contributions(model, feature_array(columns, 0.0), paths)
    parts = F.arrays_zip(F.array(*map(F.lit, columns)).alias("feature"), feature_array(columns).alias("value"), F.col("_added").alias("contribution"))
    return (rows.withColumn("_added", added).select(*keys, F.explode(parts).alias("_part"))
            .select(*keys, "_part.*", F.lit(base_score(paths)).alias("base")))
