"""Boosted trees fitted to each series on its own.

A series has a few dozen training months. MLlib would launch several cluster-wide jobs per tree for each such
model, so the models are spread over the cluster instead and each is fitted inside a task.
"""

from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame

from tillcast.models.kernels import trees
from tillcast.models.per_series import Forecaster, predict_folds
from tillcast.models.settings import BoostingSettings, StoppingRule
from tillcast.operators.columns import Keys
from tillcast.operators.features import MODEL_FEATURES

SERIES_SETTINGS = BoostingSettings(n_estimators=60, learning_rate=0.1, max_depth=3)

# Per loss: the best constant, what a tree is grown on given the residuals, and the best value of a leaf.
_LOSSES = {
    "absolute": (np.median, np.sign, trees.leaf_medians),
    "squared": (np.mean, np.asarray, trees.leaf_means),
}


def _boosting_rounds(
    features: np.ndarray,
    labels: np.ndarray,
    loss: str,
    learning_rate: float,
    **tree_size: int
) -> Iterator[np.ndarray]:
    """Gradient tree boosting (Friedman, 2001): the predictions for the unlabelled months after each round.

    It samples nothing, so a seed has no effect on the result.
    """
    best_constant, descent, leaf_values = _LOSSES[loss]
    n_train = len(labels)
    bins = trees.bin_features(features[:, :n_train])

    # Under absolute loss the same signs come up again and again, and with them the same tree.
    @cache
    def leaves_for(target: bytes) -> np.ndarray:
        return trees.assign_leaves(
            trees.grow_tree(bins, np.frombuffer(target), **tree_size), features
        )

    predicted = np.full(features.shape[1], best_constant(labels))
    while True:
        residuals = labels - predicted[:n_train]
        leaves = leaves_for(descent(residuals).tobytes())
        predicted = (
            predicted
            + learning_rate * leaf_values(leaves[:n_train], residuals, n_train)[leaves]
        )
        yield predicted[n_train:]


def _predictions_at_round(rounds: Iterator[np.ndarray], n_trees: int) -> np.ndarray:
    return next(islice(rounds, n_trees - 1, None))


def boosted_forecaster(
    settings: BoostingSettings, loss: str = "absolute"
) -> Forecaster:
    """Boosting with a fixed number of trees."""

    def forecast(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        size = {"max_depth": settings.max_depth, "max_leaves": len(labels)}
        return _predictions_at_round(
            _boosting_rounds(features, labels, loss, settings.learning_rate, **size),
            settings.n_estimators,
        )

    return forecast


def early_stopped_forecaster(rule: StoppingRule) -> Forecaster:
    """Squared-error boosting whose number of trees the last quarter of the training months chooses.

    That many are then fitted to all training months. Test months have no say.
    """
    size = {
        "max_depth": rule.max_leaves,
        "max_leaves": rule.max_leaves,
        "min_leaf": rule.min_leaf_rows,
    }
    rounds = partial(
        _boosting_rounds, loss="squared", learning_rate=rule.learning_rate, **size
    )

    def forecast(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        head, tail = np.split(labels, [max(1, 3 * len(labels) // 4)])
        trials = rounds(features[:, : len(labels)], head)
        best_round, _ = rule.follow(
            np.square(predicted - tail).sum() for predicted in trials
        )
        return _predictions_at_round(rounds(features, labels), best_round)

    return forecast


def boosted_backtest(
    folds: DataFrame,
    keys: Keys,
    settings: BoostingSettings,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Test-month predictions of absolute-error boosted trees, one model per series and fold."""
    return predict_folds(folds, keys, features, boosted_forecaster(settings))
