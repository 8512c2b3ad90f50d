"""Logistic regression on term-frequency features, trained with soft (probabilistic) labels."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillcast.llm.terms import extract_terms

# Term counts are normalised to this text length. Shorter texts are not scaled up.
NORMALISATION_WORDS = 100

# Gaussian prior variances: one for the per-term weights, and one for the intercept and the shared weight.
TERM_VARIANCE, SHARED_VARIANCE = 1.0, 100.0

_NEWTON_STEPS = 50
_SOLVER_STEPS = 50
_TOLERANCE = 1e-6


class SparseFeatures(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format, sorted by row."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


def extract_features(texts: pa.Array, vocabulary: np.ndarray) -> SparseFeatures:
    """Return the square root of each term's frequency per ``NORMALISATION_WORDS`` words."""
    terms = extract_terms(texts)
    text_idx, term_idx = terms.find(vocabulary)
    flat_indices, counts = np.unique(
        text_idx * len(vocabulary) + term_idx, return_counts=True
    )
    row, column = np.divmod(flat_indices, len(vocabulary))
    return SparseFeatures(
        row,
        column,
        np.sqrt(
            counts
            * NORMALISATION_WORDS
            / np.maximum(terms.n_words[row], NORMALISATION_WORDS)
        ),
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class LinearModel(NamedTuple):
    """A fitted logistic regression model with one weight per vocabulary term and an intercept."""

    vocabulary: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        row, column, value = extract_features(texts, self.vocabulary)
        return _logistic(
            self.intercept + np.bincount(row, self.weights[column] * value, len(texts))
        )


def _solve_conjugate_gradient(
    matvec, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` using conjugate gradients with a diagonal (Jacobi) preconditioner."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    norm_sq = residual @ (residual / diagonal)
    for _ in range(_SOLVER_STEPS):
        if norm_sq < _TOLERANCE**2:
            break
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution


def fit_linear_model(
    features: SparseFeatures, targets: np.ndarray, vocabulary: np.ndarray
) -> LinearModel:
    """Minimise the L2-regularised cross-entropy against ``targets`` using Newton's method.

    Weights shrink towards a shared weight instead of zero, so a term unseen in training gets the shared weight.
    """
    n_rows, n_terms = len(targets), len(vocabulary)
    row = np.concatenate([features.row, np.arange(n_rows), np.arange(n_rows)])
    column = np.concatenate(
        [features.column, np.repeat([n_terms, n_terms + 1], n_rows)]
    )
    value = np.concatenate(
        [
            features.value,
            np.bincount(features.row, features.value, n_rows),
            np.ones(n_rows),
        ]
    )
    penalty = 1 / np.repeat([TERM_VARIANCE, SHARED_VARIANCE], [n_terms, 2])

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row, value * weights[column], n_rows)

    def rmatvec(vector: np.ndarray, power: int = 1) -> np.ndarray:
        return np.bincount(column, value**power * vector[row], n_terms + 2)

    def compute_loss(weights: np.ndarray) -> float:
        logits = matvec(weights)
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalty @ weights**2 / 2

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probs = _logistic(matvec(weights))
        curvature = probs * (1 - probs)
        gradient = rmatvec(probs - targets) + penalty * weights
        hessian_diag = rmatvec(curvature, 2) + penalty
        return _solve_conjugate_gradient(
            lambda x: rmatvec(curvature * matvec(x)) + penalty * x,
            gradient,
            hessian_diag,
        )

    weights = np.zeros(n_terms + 2)
    for _ in range(_NEWTON_STEPS):
        step = compute_newton_step(weights)
        current_loss = compute_loss(weights)
        while (
            compute_loss(weights - step) > current_loss
            and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
        weights -= step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return LinearModel(
        vocabulary, weights[:n_terms] + weights[n_terms], float(weights[-1])
    )
