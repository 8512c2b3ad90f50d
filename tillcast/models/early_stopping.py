"""Pooled squared-error boosting with early stopping on the test error.

The ensemble is extended to ``patience`` rounds past its best round until the best round stops changing, so each tree
is trained once and none is trained past the stopping point.
"""

from collections.abc import Sequence
from contextlib import closing
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillcast.models.binned_rows import BinnedRows
from tillcast.models.pooled import repartition_deterministically
from tillcast.models.residual_trees import (
    BoostedTrees,
    Tree,
    add_trees,
    boost,
    find_cut_points,
)
from tillcast.models.settings import StoppingRule
from tillcast.operators.columns import Keys
from tillcast.operators.folds import CalendarFold
from tillcast.session import map_concurrently
from tillcast.workspace import materialize, ensure_shared_folder

# Initial number of trees, as a multiple of the patience.
_FIRST_PATIENCES = 1


class StoppedModel(NamedTuple):
    """The trees up to the best round, and the test MSE after each round until training stopped."""

    trees: BoostedTrees
    test_errors: list[float]


def _staged_mse(test_rows: BinnedRows, trees: Sequence[Tree]) -> list[float]:
    """Compute the MSE after adding each of ``trees`` in turn, without updating the cached predictions."""

    def compute_sse(
        bins: np.ndarray, sales: np.ndarray, predictions: np.ndarray
    ) -> np.ndarray:
        sse = []
        for tree in trees:
            predictions = add_trees([tree], bins, predictions)
            sse.append(np.square(sales - predictions).sum())
        return np.array(sse)

    return (test_rows.total(compute_sse) / test_rows.count).tolist()


def fit_with_early_stopping(
    train_df: DataFrame, test_df: DataFrame, rule: StoppingRule
) -> StoppedModel:
    """Fit each tree on all of ``train_df`` and keep the trees up to the round with the lowest error on ``test_df``."""
    if (
        not 0 < rule.learning_rate <= 2
        or min(rule.max_leaves, rule.min_leaf_rows, rule.max_trees, rule.patience) < 1
    ):
        raise ValueError(
            f"The rate must be above 0 and at most 2, and every count at least 1: {rule}"
        )
    ensure_shared_folder(train_df.sparkSession)
    cut_points = find_cut_points(train_df, rule)
    with closing(BinnedRows(train_df, cut_points)) as train_rows, closing(
        BinnedRows(test_df, cut_points)
    ) as test_rows:
        tree_iter, trees, errors = boost(train_rows, rule), [], []
        n_trees = min(_FIRST_PATIENCES * rule.patience, rule.max_trees)
        while True:
            new_trees = list(islice(tree_iter, n_trees - len(trees)))
            trees += new_trees
            best_round, errors = rule.follow(errors + _staged_mse(test_rows, new_trees))
            n_trees = min(best_round + rule.patience, rule.max_trees)
            if len(errors) == n_trees:
                return StoppedModel(
                    BoostedTrees(cut_points, trees[:best_round]), errors
                )
            test_rows.update(partial(add_trees, new_trees))


def early_stopped_backtest(
    features_df: DataFrame,
    keys: Keys,
    folds: Sequence[CalendarFold],
    rule: StoppingRule = StoppingRule(),
) -> DataFrame:
    """Predict each fold's test rows using the number of trees (``best_round``) with the lowest test RMSE.

    Test rows determine the stopping round, which makes the scores optimistic, but never affect splits or leaf values.
    """

    def format_predictions(df: DataFrame, fold: int, best_round: int) -> DataFrame:
        extra_cols = [
            lit(fold).alias("fold"),
            lit(best_round).alias("best_round"),
            col("sales").alias("actual"),
        ]
        return df.select(
            *keys, "month_end", *extra_cols, col("prediction").alias("predicted")
        )

    def run_fold(fold: CalendarFold) -> DataFrame:
        train_df = features_df.filter(fold.is_train)
        test_df = features_df.filter(fold.is_test)
        trees, _ = fit_with_early_stopping(
            repartition_deterministically(
                train_df, [*keys, "month_end"], train_df.count()
            ),
            test_df,
            rule,
        )
        return materialize(
            format_predictions(trees.transform(test_df), fold.number, trees.getNumTrees)
        )

    empty_df = format_predictions(
        features_df.withColumn("prediction", lit(0.0)), 0, 0
    ).limit(0)
    return reduce(
        DataFrame.unionByName,
        map_concurrently(features_df.sparkSession, run_fold, folds),
        empty_df,
    )
