"""Boosted-tree hyperparameters, with JSON parsing and validation."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

MAX_DEPTH = 30
MAX_TREES = 2**31 - 1


class InvalidSettings(ValueError):
    """Raised when a settings document fails parsing or validation."""


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for a boosted-tree model. Defaults match the full-size company model."""

    n_estimators: int = 3500
    learning_rate: float = 0.03
    max_depth: int = 19
    random_state: int = 42
    result_graphname: str = "actual_vs_predicted.png"


class TreeLimits(NamedTuple):
    """Split constraints for pooled trees: maximum bins per feature and minimum rows per leaf.

    MLlib fits its first tree with squared error, so a much smaller leaf would overfit to a single bulk order.
    """

    max_bins: int = 64
    min_leaf_rows: int = 20


class StoppingRule(NamedTuple):
    """Hyperparameters for squared-error boosting with early stopping on validation error."""

    learning_rate: float = 0.05
    max_leaves: int = 12
    min_leaf_rows: int = 5
    max_trees: int = 2000
    patience: int = 50
    max_bins: int = 128
    seed: int = 42

    def follow(self, errors: Iterable[float]) -> tuple[int, list[float]]:
        """Consume per-round errors until training should stop. Return the best round (1-based) and error history."""
        best_round, history = 1, []
        for error in islice(errors, self.max_trees):
            history.append(error)
            if error < history[best_round - 1]:
                best_round = len(history)
            if len(history) - best_round >= self.patience:
                break
        return best_round, history


def _is_number(value: object) -> bool:
    return type(value) in (int, float)


def _is_whole(value: object) -> bool:
    return _is_number(value) and value % 1 == 0


_VALIDATION_RULES = {
    "n_estimators": (
        f"a whole number from 1 to {MAX_TREES}",
        lambda v: _is_whole(v) and 1 <= v <= MAX_TREES,
    ),
    "learning_rate": (
        "a number above 0 and at most 1",
        lambda v: _is_number(v) and 0 < v <= 1,
    ),
    "max_depth": (
        f"a whole number from 1 to {MAX_DEPTH}",
        lambda v: _is_whole(v) and 1 <= v <= MAX_DEPTH,
    ),
    "random_state": ("a whole number", _is_whole),
    "result_graphname": ("a string", lambda v: isinstance(v, str)),
}


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")


def parse_settings(json_text: str) -> BoostingSettings:
    """Parse and validate JSON settings. Unknown fields are ignored and all validation errors are reported together."""
    try:
        document = json.loads(json_text, parse_constant=_reject_constant)
    except (ValueError, RecursionError) as error:
        raise InvalidSettings(f"not valid JSON: {error}") from error
    if not isinstance(document, dict):
        raise InvalidSettings("not a JSON object")
    validation_errors = [
        f"{field} must be {expected}" if field in document else f"{field} is missing"
        for field, (expected, is_valid) in _VALIDATION_RULES.items()
        if not is_valid(document.get(field))
    ]
    if validation_errors:
        raise InvalidSettings("; ".join(validation_errors))
    return BoostingSettings(
        n_estimators=int(document["n_estimators"]),
        learning_rate=float(document["learning_rate"]),
        max_depth=int(document["max_depth"]),
        random_state=int(document["random_state"]),
        result_graphname=document["result_graphname"],
    )
