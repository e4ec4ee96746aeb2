"""Sparse logistic regression on hashed binary features, fitted to a bounded in-memory sample."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lakepub.llm.arrays import from_list_array, lengths_to_row_indices, row_sums

NUM_FEATURES = 1 << 20

# Critical values of the G-test of independence at p = 0.05 and p = 0.001.
_SIGNIFICANT, _CONVINCING = 3.84, 10.83
_MIN_LOG_RATIO = 0.5
_RIDGE = 1.0
_CALIBRATION_RIDGE = 4.0
_NEWTON_STEPS = 10
_CONJUGATE_GRADIENT_STEPS = 15


class LinearModel(NamedTuple):
    """A model whose log-odds are ``bias`` plus the ``weights`` of a row's active ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, rows: pa.Array) -> np.ndarray:
        """Return the log-odds of each row, given as a list of distinct features."""
        features, offsets = from_list_array(rows)
        dense_weights = np.zeros(NUM_FEATURES, np.float32)
        dense_weights[self.features] = self.weights
        return row_sums(dense_weights.take(features), offsets, float) + self.bias

    def calibration(self, rows: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Fit Platt scaling (slope, intercept) on held-out rows. Fewer rows keep it nearer (1, 0)."""
        logits = self.log_odds(rows)
        design = np.column_stack([logits, np.ones(len(logits))])
        l2_penalty = np.full(2, _CALIBRATION_RIDGE)
        return _fit_logistic_regression(
            design.dot, design.T.dot, labels, l2_penalty, logits
        ) + [1, 0]

    def rescaled(self, slope: float, intercept: float) -> LinearModel:
        """Return a model whose log-odds are ``slope`` times this model's, plus ``intercept``."""
        return LinearModel(
            self.features, slope * self.weights, slope * self.bias + intercept
        )

    def is_informative(self, rows: pa.Array, labels: np.ndarray) -> bool:
        """Return whether the model fits held-out labels significantly better than the base rate."""
        log_likelihood = -np.logaddexp(
            0, np.where(labels, -1, 1) * self.log_odds(rows)
        ).sum()
        return (
            2 * (log_likelihood - _log_likelihood(labels.sum(), len(labels)))
            > _CONVINCING
        )


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the logistic (sigmoid) function."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_linear(
    rows: pa.Array, labels: np.ndarray, prior: float, max_features: int
) -> LinearModel:
    """Fit L2-regularized logistic regression on the features most associated with boolean ``labels``.

    Each feature is scaled by its naive Bayes log ratio (Wang and Manning, 2012) and according to its
    G statistic, so a few strong features can determine a prediction while many weak ones add up.
    The bias is regularized towards the log-odds ``prior``, which the model reduces to on empty input.
    """
    features, offsets = from_list_array(rows)
    totals, positives = np.zeros((2, NUM_FEATURES), np.int64)
    np.add.at(totals, features, 1)
    np.add.at(positives, features[np.repeat(labels, np.diff(offsets))], 1)
    candidates = np.flatnonzero(totals > 1)
    negatives = (totals - positives)[candidates]
    prior_prob = probability(prior)
    g_stats = _g_statistic(
        positives[candidates], totals[candidates], labels.sum(), len(labels)
    )
    log_ratios = np.abs(
        np.log(
            (positives[candidates] + 4 * prior_prob) / (negatives + 4 - 4 * prior_prob)
        )
        - prior
    )
    significant = np.flatnonzero(
        (g_stats > _SIGNIFICANT) & (log_ratios > _MIN_LOG_RATIO)
    )
    selected = significant[
        np.argsort(-g_stats[significant], kind="stable")[:max_features]
    ]

    feature_to_col = np.full(NUM_FEATURES, -1)
    feature_to_col[candidates[selected]] = np.arange(len(selected))
    entry_idx = np.flatnonzero((feature_to_col >= 0)[features])
    row_idx = lengths_to_row_indices(np.diff(np.searchsorted(entry_idx, offsets)))
    col_idx = feature_to_col[features[entry_idx]]
    scales = log_ratios[selected] * np.sqrt(g_stats[selected].clip(10, 100) / 20)

    def matvec(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(row_idx, (scales * weights[:-1])[col_idx], len(labels))
            + weights[-1]
        )

    def rmatvec(errors: np.ndarray) -> np.ndarray:
        return np.append(
            scales * np.bincount(col_idx, errors[row_idx], len(selected)), errors.sum()
        )

    weights = _fit_logistic_regression(
        matvec, rmatvec, labels, np.append(np.full(len(selected), _RIDGE), 0.1), prior
    )
    return LinearModel(
        candidates[selected], scales * weights[:-1], prior + float(weights[-1])
    )


def _log_likelihood(successes, trials):
    terms = [
        count * np.log(np.maximum(count, 1))
        for count in (successes, trials - successes, trials)
    ]
    return terms[0] + terms[1] - terms[2]


def _g_statistic(positives, totals, num_positives: int, num_rows: int) -> np.ndarray:
    loglik_present = _log_likelihood(positives, totals)
    loglik_absent = _log_likelihood(num_positives - positives, num_rows - totals)
    return 2 * (
        loglik_present + loglik_absent - _log_likelihood(num_positives, num_rows)
    )


def _fit_logistic_regression(
    matvec, rmatvec, labels: np.ndarray, l2_penalty: np.ndarray, offset
) -> np.ndarray:
    """Fit logistic regression by Newton-CG, using products with the design matrix and its transpose."""

    def loss(weights: np.ndarray) -> float:
        margins = np.where(labels, 1, -1) * (matvec(weights) + offset)
        return np.logaddexp(0, -margins).sum() + l2_penalty @ weights**2 / 2

    weights = np.zeros(len(l2_penalty))
    for _ in range(_NEWTON_STEPS):
        probs = probability(matvec(weights) + offset)
        step = np.zeros_like(weights)
        direction = residual = rmatvec(probs - labels) + l2_penalty * weights
        for _ in range(_CONJUGATE_GRADIENT_STEPS):
            if (prev_sq_norm := residual @ residual) < 1e-12:
                break
            hessian_product = (
                rmatvec(probs * (1 - probs) * matvec(direction))
                + l2_penalty * direction
            )
            alpha = prev_sq_norm / (direction @ hessian_product)
            step, residual = (
                step + alpha * direction,
                residual - alpha * hessian_product,
            )
            direction = residual + residual @ residual / prev_sq_norm * direction
        weights = min(
            (weights - step_size * step for step_size in (1, 0.5, 0.1, 0)), key=loss
        )
    return weights
