"""Histogram-based regression trees. ``features`` always has shape (n_features, n_samples).

A tree is represented as a list of splits. Split k moves the samples in leaf ``parent`` whose ``feature`` exceeds
``threshold`` into a new leaf with index k + 1.
"""

import heapq
from typing import NamedTuple

import numpy as np

Split = tuple[int, int, float]

MAX_BINS = 256

# L2 regularization: added to a leaf's sample count when scoring a split, to discourage very small leaves.
LEAF_PENALTY = 1.0


class Bins(NamedTuple):
    """Upper bin ``edges`` per feature, and indices into the flattened edges (``places``) per sample and feature."""

    edges: np.ndarray
    places: np.ndarray


def bin_features(features: np.ndarray) -> Bins:
    """Bin each feature at the midpoints between its distinct values, using quantiles above ``MAX_BINS`` samples."""
    n_bins = min(features.shape[1], MAX_BINS)
    edges = np.full((len(features), n_bins), np.inf)
    for bin_edges, values in zip(edges, features):
        quantiles = np.unique(
            np.sort(values)[np.linspace(0, len(values) - 1, n_bins).round().astype(int)]
        )
        bin_edges[: len(quantiles) - 1] = (quantiles[:-1] + quantiles[1:]) / 2
    bin_indices = np.column_stack(
        [
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(edges, features)
        ]
    )
    return Bins(edges, bin_indices + n_bins * np.arange(len(features)))


def grow_tree(
    bins: Bins, target: np.ndarray, max_depth: int, max_leaves: int, min_leaf: int = 1
) -> list[Split]:
    """Fit a squared-error tree to ``target`` leaf-wise, applying the split with the highest gain first."""
    splits, candidates = [], []

    def push_best_split(leaf: int, indices: np.ndarray, depth: int) -> None:
        n_samples = len(indices)
        leaf_target = target[indices]
        if (
            depth >= max_depth
            or n_samples < 2 * min_leaf
            or (leaf_target == leaf_target[0]).all()
        ):
            return
        bin_indices = bins.places[indices].ravel()
        total = leaf_target.sum()
        n_left, left_sum = (
            np.bincount(bin_indices, weights, bins.edges.size)
            .reshape(bins.edges.shape)
            .cumsum(axis=1)
            for weights in (None, leaf_target.repeat(len(bins.edges)))
        )
        n_right = n_samples - n_left
        score = left_sum**2 / (n_left + LEAF_PENALTY) + (total - left_sum) ** 2 / (
            n_right + LEAF_PENALTY
        )
        score[np.minimum(n_left, n_right) < min_leaf] = 0
        feature, first_edge = divmod(int(score.argmax()), score.shape[1])
        gain = score[feature, first_edge] - total**2 / (n_samples + LEAF_PENALTY)
        if gain > 0:
            # All edges up to the next non-empty bin give the same split; the middle one generalizes best.
            mid_edge = (
                first_edge
                + n_left[feature].searchsorted(n_left[feature, first_edge], "right")
                - 1
            ) // 2
            heapq.heappush(candidates, (-gain, leaf, feature, mid_edge, depth, indices))

    push_best_split(0, np.arange(len(target)), 0)
    while candidates and len(splits) + 1 < max_leaves:
        _, leaf, feature, edge, depth, indices = heapq.heappop(candidates)
        splits.append((leaf, feature, float(bins.edges[feature, edge])))
        right_mask = (
            bins.places[indices, feature] > feature * bins.edges.shape[1] + edge
        )
        push_best_split(leaf, indices[~right_mask], depth + 1)
        push_best_split(len(splits), indices[right_mask], depth + 1)
    return splits


def assign_leaves(splits: list[Split], features: np.ndarray) -> np.ndarray:
    """Return the leaf index of each sample."""
    leaves = np.zeros(features.shape[1], dtype=np.intp)
    for new_leaf, (parent, feature, threshold) in enumerate(splits, 1):
        leaves[(leaves == parent) & (features[feature] > threshold)] = new_leaf
    return leaves


def leaf_means(leaves: np.ndarray, values: np.ndarray, n_leaves: int) -> np.ndarray:
    """Return the mean of ``values`` per leaf, or 0 for empty leaves."""
    return np.bincount(leaves, values, n_leaves) / np.maximum(
        np.bincount(leaves, minlength=n_leaves), 1
    )


def leaf_medians(leaves: np.ndarray, values: np.ndarray, n_leaves: int) -> np.ndarray:
    """Return the interpolated median of ``values`` per leaf, or 0 for empty leaves."""
    counts = np.bincount(leaves, minlength=n_leaves)
    offsets = counts.cumsum() - counts
    sorted_values = values[np.lexsort((values, leaves))]
    middle = sorted_values.take(
        [offsets + (counts - 1) // 2, offsets + counts // 2], mode="clip"
    )
    return (middle[0] + middle[1]) / 2 * (counts > 0)
