"""Incremental squared-error gradient boosting that produces the same trees as MLlib's ``GBTRegressor``.

Each tree level takes one aggregation over all training rows: the count, sum and sum of squares of the residuals
per leaf, feature and bin. As in MLlib, the first tree has weight 1 and replaces a constant initial prediction.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, pandas_udf

from tillcast.models.binned_rows import BinnedRows, to_bins
from tillcast.models.settings import StoppingRule
from tillcast.operators.features import MODEL_FEATURES

# (leaf, feature, bin): split k moves the leaf's rows whose feature is above that bin into the new leaf k + 1.
Split = tuple[int, int, int]

# Reapplying a few trees on each pass is cheaper than materializing predictions after every tree.
_TREES_PER_UPDATE = 10


class Tree(NamedTuple):
    """A regression tree's splits and each leaf's contribution to the prediction."""

    splits: list[Split]
    values: np.ndarray

    @property
    def numNodes(self) -> int:
        return len(self.splits) + len(self.values)


class BoostedTrees(NamedTuple):
    """A tree ensemble and its bin thresholds. Member names follow the MLlib model API."""

    cuts: list[np.ndarray]
    trees: list[Tree]

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""

        @pandas_udf("double")
        def predict(*features: pd.Series) -> pd.Series:
            return pd.Series(add_trees(self.trees, to_bins(self.cuts, features), 0.0))

        return df.withColumn("prediction", predict(*MODEL_FEATURES))


def find_cut_points(train_df: DataFrame, settings: StoppingRule) -> list[np.ndarray]:
    """Return MLlib's split thresholds per feature for the given seed. These are only exposed on the JVM."""
    jvm = train_df.sparkSession._jvm

    def get_ml_object(name: str):
        return getattr(getattr(jvm, f"org.apache.spark.ml.{name}$"), "MODULE$")

    regressor = DecisionTreeRegressor(labelCol="sales", maxBins=settings.max_bins)
    df = train_df.withColumn("features", array_to_vector(array(*MODEL_FEATURES)))
    jrdd = get_ml_object("util.DatasetUtils").extractInstances(
        regressor._to_java(), df._jdf, jvm.scala.Option.empty()
    )
    strategy = regressor._to_java().getOldStrategy(jvm.PythonUtils.toScalaMap({}))
    metadata = get_ml_object("tree.impl.DecisionTreeMetadata").buildMetadata(
        jrdd, strategy, 1, "all"
    )
    splits = get_ml_object("tree.impl.RandomForest").findSplits(
        jrdd, metadata, settings.seed
    )
    return [
        np.array([split.threshold() for split in feature_splits])
        for feature_splits in splits
    ]


def _assign_leaves(splits: Sequence[Split], bins: np.ndarray) -> np.ndarray:
    leaves = np.zeros(bins.shape[1], np.min_scalar_type(len(splits)))
    for new_leaf, (leaf, feature, split_bin) in enumerate(splits, 1):
        leaves += ((leaves == leaf) & (bins[feature] > split_bin)) * leaves.dtype.type(
            new_leaf - leaf
        )
    return leaves.astype(np.intp)


def add_trees(
    trees: Sequence[Tree], bins: np.ndarray, predictions: np.ndarray | float
) -> np.ndarray:
    """Return ``predictions`` plus the contributions of ``trees``."""
    for splits, values in trees:
        predictions = predictions + values.take(_assign_leaves(splits, bins))
    return predictions


def _residual_histograms(
    rows: BinnedRows, pending_trees: Sequence[Tree], splits: Sequence[Split]
) -> np.ndarray:
    """Compute the count, sum and sum of squares of the residuals after applying ``pending_trees``.

    The result is indexed by leaf, statistic, feature and bin.
    """
    n_bins = rows.n_bins

    def build_histograms(
        bins: np.ndarray, sales: np.ndarray, predictions: np.ndarray
    ) -> np.ndarray:
        residuals = sales - add_trees(pending_trees, bins, predictions)
        powers = (None, residuals, residuals * residuals)
        offsets = _assign_leaves(splits, bins) * n_bins
        indices = (offsets + feature_bins for feature_bins in bins)
        return np.array(
            [
                [
                    np.bincount(idx, power, (len(splits) + 1) * n_bins)
                    for power in powers
                ]
                for idx in indices
            ]
        )

    return (
        rows.total(build_histograms)
        .reshape(-1, 3, len(splits) + 1, n_bins)
        .swapaxes(0, 2)
    )


def _variance(sums: np.ndarray) -> np.ndarray:
    count = np.maximum(sums[0], 1)
    return (sums[2] - sums[1] * sums[1] / count) / count


def _grow_tree(
    rows: BinnedRows,
    pending_trees: Sequence[Tree],
    weight: float,
    settings: StoppingRule,
) -> Tree:
    """Grow a tree level-wise by maximum variance reduction, to the depth that ``settings.max_leaves`` allows."""
    splits, totals = [], []
    for _ in range(max(settings.max_leaves.bit_length() - 1, 1)):
        for leaf, histogram in enumerate(
            _residual_histograms(rows, pending_trees, splits)
        ):
            left = histogram.cumsum(axis=2)
            right = left[:, :, -1:] - left
            totals = totals or [left[:, 0, 0] + right[:, 0, 0]]
            count, var = totals[leaf][0], _variance(totals[leaf])
            gain = (
                var
                - left[0] / count * _variance(left)
                - right[0] / count * _variance(right)
            )
            gain[np.minimum(left[0], right[0]) < settings.min_leaf_rows] = 0
            feature, split_bin = divmod(int(gain.argmax()), rows.n_bins)
            if (
                gain[feature, split_bin] > 0
                and abs(var) >= np.finfo(float).eps
                and len(totals) < settings.max_leaves
            ):
                splits.append((leaf, feature, split_bin))
                totals[leaf] = left[:, feature, split_bin]
                totals.append(right[:, feature, split_bin])
    return Tree(
        splits, np.array([total / count * weight for count, total, _ in totals])
    )


def boost(train_rows: BinnedRows, settings: StoppingRule) -> Iterator[Tree]:
    """Yield trees indefinitely, fitting each to the sales residuals of the previous trees."""
    pending_trees, weight = [], 1.0
    while True:
        pending_trees.append(_grow_tree(train_rows, pending_trees, weight, settings))
        yield pending_trees[-1]
        weight = settings.learning_rate
        if len(pending_trees) == _TREES_PER_UPDATE:
            train_rows.update(partial(add_trees, pending_trees))
            pending_trees = []
