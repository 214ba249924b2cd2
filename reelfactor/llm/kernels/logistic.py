"""Logistic regression for small classifiers fitted on a bounded sample."""

from typing import NamedTuple

import numpy as np


class Fit(NamedTuple):
    """Fitted weights and their training log loss."""

    weights: np.ndarray
    loss: float


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_dense(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float = 0.1,
) -> Fit:
    """Fit on a few dense features with damped Newton steps, regularising towards ``prior``."""
    weights = prior.astype(np.float64)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + l2_penalty * (
            weights - prior
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    logits = features @ weights
    return Fit(
        weights, float(sample_weights @ (np.logaddexp(0, logits) - labels * logits))
    )


def fit_sparse(
    features: SparseRows,
    targets: np.ndarray,
    n_columns: int,
    l2_penalty: float = 1e-6,
    n_steps: int = 150,
    learning_rate: float = 4.0,
) -> np.ndarray:
    """Fit on high-dimensional sparse features with AdaGrad. The targets may be probabilities."""
    active_columns, columns = np.unique(features.columns, return_inverse=True)
    weights = np.zeros(len(active_columns))
    grad_sq_sum = np.full(len(active_columns), 1e-6)
    for _ in range(n_steps):
        logits = np.bincount(
            features.rows, features.values * weights[columns], len(targets)
        )
        errors = (sigmoid(logits) - targets) / max(len(targets), 1)
        gradient = np.bincount(
            columns, features.values * errors[features.rows], len(active_columns)
        )
        gradient = gradient + l2_penalty * weights
        grad_sq_sum += gradient**2
        weights -= learning_rate * gradient / np.sqrt(grad_sq_sum)
    full_weights = np.zeros(n_columns)
    full_weights[active_columns] = weights
    return full_weights
