"""A generative label model for weak supervision, fitted to the vote pattern counts of labeling functions (LFs).

Each LF's vote depends on the latent class and on at most one other LF. The dependencies form the tree that maximises
mutual information given the class (Friedman, Geiger and Goldszmidt, 1997), so redundant LFs are not double-counted.
Classes, accuracies and the tree are estimated jointly by expectation-maximisation (EM).
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_STEPS = 100

# Cap on the total weight of unlabelled rows when labelled rows exist (Nigam et al., 2000). No tree captures every
# dependency, and a large number of unlabelled rows would bias the latent class towards explaining the rest.
UNLABELLED_WEIGHT = 1000

_TOLERANCE = 1e-6
# Pseudocount for each combination of two votes, split between the classes in proportion to their sizes.
_SMOOTHING = 0.5


class LabelingFunctionStats(NamedTuple):
    """An LF's coverage, its accuracy when it votes, and its correlation with its ``parent`` given the class."""

    coverage: float
    accuracy: float
    parent: str | None
    correlation: float


class LabelModel(NamedTuple):
    """A fitted label model. ``joint[y, i, a, j, b]`` is P(class = y, LF i votes a, LF j votes b).

    A vote is 1 if the LF fires and 0 if it abstains. The root of the tree is its own parent.
    """

    voters: Mapping[str, int]
    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each vote pattern."""
        votes = _unpack_votes(patterns, len(self.voters))
        log_probs = np.log(self.joint[:, 0, votes[:, 0], 0, :].sum(axis=2))
        for lf, parent in list(enumerate(self.parents))[1:]:
            pair_probs = self.joint[:, lf, :, parent, :]
            log_probs += np.log(pair_probs / pair_probs.sum(axis=1, keepdims=True))[
                :, votes[:, lf], votes[:, parent]
            ]
        return np.exp(log_probs[1] - np.logaddexp(*log_probs))

    def estimates(self) -> dict[str, LabelingFunctionStats]:
        """Return the estimated statistics of each LF, keyed by name."""
        names, stats = list(self.voters), {}
        for lf, parent in enumerate(self.parents):
            pair_probs = self.joint[:, lf, :, parent, :]
            lf_prob, parent_prob, prior = (
                pair_probs[:, 1].sum(axis=1),
                pair_probs[:, :, 1].sum(axis=1),
                pair_probs.sum(axis=(1, 2)),
            )
            variances = [
                (prob - prob**2 / prior).sum() for prob in (lf_prob, parent_prob)
            ]
            correlation = (
                pair_probs[:, 1, 1] - lf_prob * parent_prob / prior
            ).sum() / np.sqrt(np.prod(variances))
            stats[names[lf]] = LabelingFunctionStats(
                float(lf_prob.sum()),
                float(lf_prob[self.voters[names[lf]]] / lf_prob.sum()),
                names[parent] if lf else None,
                float(correlation) if lf else 0.0,
            )
        return stats


def _unpack_votes(patterns: np.ndarray, n_lfs: int) -> np.ndarray:
    return (patterns[:, None] >> np.arange(n_lfs) & 1).astype(np.int8)


def _maximum_spanning_tree(joint: np.ndarray) -> np.ndarray:
    """Return the parent of each LF in the maximum spanning tree of conditional mutual information."""
    prior = joint.sum(axis=(2, 4), keepdims=True)
    independent_joint = (
        joint.sum(axis=4, keepdims=True) * joint.sum(axis=2, keepdims=True) / prior
    )
    mutual_info = (joint * np.log(joint / independent_joint)).sum(axis=(0, 2, 4))
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edge_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _estimate_joint(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Estimate the smoothed joint probabilities of all vote pairs from each row's per-class weights."""
    n_lfs = votes.shape[1]
    indicators = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * n_lfs)
    counts = np.stack([(indicators.T * weight) @ indicators for weight in weights])
    class_sizes = weights.sum(axis=1) + _SMOOTHING
    smoothed_counts = (
        counts + (_SMOOTHING * class_sizes / class_sizes.sum())[:, None, None]
    )
    return smoothed_counts.reshape(2, n_lfs, 2, n_lfs, 2) / (
        weights.sum() + 4 * _SMOOTHING
    )


def fit_label_model(
    lf_classes: Mapping[str, int],
    patterns: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
) -> LabelModel:
    """Fit the model to row ``counts`` grouped by vote ``patterns`` and ``labels`` (NaN for unlabelled rows).

    ``lf_classes`` maps each LF to the class it votes for. Labelled rows keep their class, and unlabelled rows are
    initialised by majority vote.
    """
    votes = _unpack_votes(patterns, len(lf_classes))
    posterior = (votes @ np.where(list(lf_classes.values()), 1, -1) > 0).astype(float)
    is_unlabelled = np.isnan(labels)
    discount = (
        1
        if is_unlabelled.all()
        else UNLABELLED_WEIGHT / max(counts[is_unlabelled].sum(), UNLABELLED_WEIGHT)
    )
    weights = counts * np.where(is_unlabelled, discount, 1)
    for _ in range(MAX_STEPS):
        soft_labels = np.where(is_unlabelled, posterior, labels)
        joint = _estimate_joint(
            votes, np.stack([1 - soft_labels, soft_labels]) * weights
        )
        model = LabelModel(lf_classes, joint, _maximum_spanning_tree(joint))
        prev_posterior = posterior
        posterior = model.posterior(patterns)
        if np.allclose(prev_posterior, posterior, rtol=0, atol=_TOLERANCE):
            break
    return model
