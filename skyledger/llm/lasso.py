"""L1-regularized logistic regression for fitting classifiers on samples of bounded size."""

import numpy as np

MAX_NEWTON_STEPS = 40
MAX_SWEEPS = 50
NEW_FEATURES_PER_STEP = 25
TOLERANCE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_lasso_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    lowest: np.ndarray | float = -np.inf,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize total log loss plus ``penalty`` times the weights' L1 norm.

    ``lowest`` is the lower bound on the weights and must be at most 0. Single-class labels yield an intercept-only
    model, and empty labels yield a probability of 0.5. Uses coordinate descent within Newton steps (Friedman, Hastie
    and Tibshirani, 2010) on an active set, adding features whose gradient exceeds the penalty.
    """
    num_positives = int(labels.sum())
    weights = np.zeros(features.shape[1])
    intercept = float(
        np.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5))
    )
    if num_positives in (0, len(labels)):
        return intercept, weights

    lowest = np.broadcast_to(lowest, weights.shape)
    logits = np.full(len(labels), intercept)
    for _ in range(MAX_NEWTON_STEPS):
        neg_gradient = (labels - sigmoid(logits)).astype(features.dtype) @ features
        kkt_violation = np.where(
            weights == 0,
            np.where(lowest < 0, np.abs(neg_gradient), neg_gradient) - penalty,
            0,
        )
        candidates = np.argsort(-kkt_violation, kind="stable")[:NEW_FEATURES_PER_STEP]
        active = np.concatenate(
            [np.flatnonzero(weights), candidates[kkt_violation[candidates] > 0]]
        )
        design = np.column_stack([np.ones(len(labels)), features[:, active]])
        prev_params = np.concatenate([[intercept], weights[active]])
        penalties = np.r_[0, np.full(len(active), penalty)]
        lower_bounds = np.r_[-np.inf, lowest[active]]
        new_params = _newton_step(design, labels, prev_params, penalties, lower_bounds)
        intercept, weights[active], logits = (
            float(new_params[0]),
            new_params[1:],
            design @ new_params,
        )
        if np.abs(new_params - prev_params).max() < TOLERANCE:
            break
    return intercept, weights


def _newton_step(
    design: np.ndarray,
    labels: np.ndarray,
    init_weights: np.ndarray,
    penalties: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Minimize the penalized quadratic approximation at ``init_weights``, then backtrack until the true loss decreases."""
    probs = sigmoid(design @ init_weights)
    hessian = (design.T * np.maximum(probs * (1 - probs), 1e-6)) @ design
    neg_gradient = (labels - probs) @ design
    weights = init_weights.copy()
    for _ in range(MAX_SWEEPS):
        prev_weights = weights.copy()
        for index, row in enumerate(hessian):
            rho = neg_gradient[index] + row[index] * weights[index]
            new_weight = max(
                np.sign(rho) * max(abs(rho) - penalties[index], 0) / row[index],
                lower_bounds[index],
            )
            neg_gradient -= row * (new_weight - weights[index])
            weights[index] = new_weight
        if np.abs(weights - prev_weights).max() < TOLERANCE:
            break

    def loss(params: np.ndarray) -> float:
        logits = design @ params
        return (
            np.logaddexp(0, logits).sum() - labels @ logits + penalties @ np.abs(params)
        )

    candidates = (
        init_weights + (weights - init_weights) / 2**halvings for halvings in range(20)
    )
    return next(
        (
            candidate
            for candidate in candidates
            if loss(candidate) <= loss(init_weights)
        ),
        init_weights,
    )
