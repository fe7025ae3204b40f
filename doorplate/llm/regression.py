"""Logistic regression on a bounded table that Spark has sampled or aggregated."""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-9
_SWEEP_TOLERANCE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    ridge: float = 1.0,
) -> np.ndarray:
    """Return the weights that minimise the logistic loss, regularised towards ``prior``. Targets may be fractional.

    Uses Newton's method, halving each step until it lowers the loss. The loss is strictly convex, so this converges.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return sample_weights @ (
            np.logaddexp(0, logits) - targets * logits
        ) + ridge / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - targets)) + ridge * (
            weights - prior
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        if not gradient @ step > _TOLERANCE * (1 + current_loss):
            return weights
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step


def fit_sparse_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    ridge: float = 0.01,
    lasso: float = 0.02,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias to a sparse matrix in COO format, with balanced class weights.

    Uses coordinate descent: each weight in turn takes a Newton step that is halved until it lowers the loss.
    """
    sample_weights = 0.5 / np.where(targets == 1, targets.mean(), 1 - targets.mean())
    column_entries = np.split(
        np.argsort(columns, kind="stable"),
        np.cumsum(np.bincount(columns, minlength=len(prior))),
    )
    features = [(rows[entries], values[entries]) for entries in column_entries[:-1]]
    weights, bias = prior.astype(float), 0.0
    logits = np.bincount(rows, values * weights[columns], len(targets)).astype(float)

    def update_weight(
        idx: np.ndarray,
        feature: np.ndarray,
        weight: float,
        prior_weight: float,
        min_weight: float,
        l1: float,
    ):
        def compute_loss(step: float) -> float:
            new_logits = logits[idx] + step * feature
            penalty = ridge / 2 * (weight + step - prior_weight) ** 2 + l1 * step
            return (
                sample_weights[idx]
                @ (np.logaddexp(0, new_logits) - targets[idx] * new_logits)
                + penalty
            )

        probs = sigmoid(logits[idx])
        gradient = (
            (sample_weights[idx] * (probs - targets[idx])) @ feature
            + ridge * (weight - prior_weight)
            + l1
        )
        step = max(
            -gradient
            / ((sample_weights[idx] * probs * (1 - probs)) @ feature**2 + ridge),
            min_weight - weight,
        )
        if not step:
            return weight, 0.0
        current_loss = compute_loss(0.0)
        while (gain := current_loss - compute_loss(step)) < 0:
            step /= 2
        logits[idx] += step * feature
        return weight + step, gain

    sweep_gain = np.inf
    while sweep_gain > _SWEEP_TOLERANCE:
        bias, sweep_gain = update_weight(
            np.arange(len(targets)), np.ones(len(targets)), bias, 0.0, -np.inf, 0.0
        )
        for column, feature in enumerate(features):
            weights[column], gain = update_weight(
                *feature,
                weights[column],
                prior[column],
                0.0,
                lasso * (not prior[column]),
            )
            sweep_gain += gain
    return weights, float(bias)
