"""A binary linear-chain conditional random field (CRF) over token arrays.

The score of a tag sequence is the sum of the feature weights of its positive (`MARKED`) tokens, plus the transition
weight `bond` for each pair of adjacent positive tokens. With two tags, any transition matrix can be written in this
form, so each forward-backward message is a scalar: the odds of the positive tag.
"""

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

PLAIN, MARKED, UNKNOWN = 0, 1, -1

# Log-odds are clipped to this magnitude, beyond which the probability is effectively 0 or 1.
_MAX_LOG_ODDS = 40.0
_PRIOR_BIAS = -8.0


@dataclass(frozen=True)
class ChainCRF:
    """A fitted CRF. `weights` is aligned with the 64-bit feature `keys`; all other features have zero weight."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    bond: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        has_prev: np.ndarray,
        tags: np.ndarray,
        penalty: float,
        iterations: int,
    ) -> "ChainCRF":
        """Maximise the L2-regularised likelihood of `tags`, marginalising over those that are `UNKNOWN`.

        `features` holds feature keys, with one row per feature template and one column per token. `has_prev` indicates
        whether a token belongs to the same sequence as the previous token.
        """
        codes, keys = pd.factorize(features.ravel())
        codes = codes.astype(np.int32).reshape(features.shape)

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            bias = params[0] + _PRIOR_BIAS
            transition = params[1]
            weights = params[2:]
            scores = sum(
                (weights[row] for row in codes), np.full(len(tags), bias)
            ).clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
            clamped_scores = np.select(
                [tags == MARKED, tags == PLAIN], [_MAX_LOG_ODDS, -_MAX_LOG_ODDS], scores
            )
            free = forward_backward(scores, has_prev, transition)
            clamped = forward_backward(clamped_scores, has_prev, transition)
            clamped_log_partition = (
                clamped.log_partition + (scores - clamped_scores)[tags == MARKED].sum()
            )
            residuals = free.marginals - clamped.marginals
            weight_gradient = sum(
                (np.bincount(row, residuals, len(keys)) for row in codes),
                np.zeros(len(keys)),
            )
            gradient = np.concatenate(
                [[residuals.sum(), free.bonds - clamped.bonds], weight_gradient]
            )
            loss = (
                free.log_partition
                - clamped_log_partition
                + penalty * (params @ params) / 2
            )
            return loss, gradient + penalty * params

        fitted = _minimise_lbfgs(loss_and_gradient, np.zeros(len(keys) + 2), iterations)
        keep_mask = np.abs(fitted[2:]) > 0.01
        return cls(
            keys[keep_mask], fitted[2:][keep_mask], fitted[0] + _PRIOR_BIAS, fitted[1]
        )

    def marginals(self, features: np.ndarray, has_prev: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of the positive tag, given its whole sequence."""
        weights = np.append(self.weights, 0.0)
        scores = sum(
            (weights[self._index.get_indexer(row)] for row in features),
            np.full(len(has_prev), self.bias),
        )
        return forward_backward(
            scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS), has_prev, self.bond
        ).marginals

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)


@dataclass(frozen=True)
class Posterior:
    """Per-token marginals, the expected number of adjacent positive pairs (`bonds`), and the log partition function."""

    marginals: np.ndarray
    bonds: float
    log_partition: float


def forward_backward(
    scores: np.ndarray, has_prev: np.ndarray, transition: float
) -> Posterior:
    """Compute the exact posterior for any number of concatenated sequences."""
    unary = np.exp(scores)
    pairwise_prev = np.where(has_prev, math.exp(min(transition, _MAX_LOG_ODDS)), 1.0)
    pairwise_next = np.append(pairwise_prev, 1.0)[1:]
    forward = _propagate_odds(unary, pairwise_prev)
    backward = _propagate_odds(unary[::-1], pairwise_next[::-1])[::-1]
    odds = forward * backward / unary
    pair_odds = forward[:-1] * backward[1:] * pairwise_next[:-1]
    expected_pairs = (pair_odds / (1 + forward[:-1] + backward[1:] + pair_odds))[
        has_prev[1:]
    ].sum()
    return Posterior(odds / (1 + odds), expected_pairs, np.log1p(forward).sum())


def _propagate_odds(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Solve `odds[t] = unary[t] * (1 + pairwise[t] * odds[t - 1]) / (1 + odds[t - 1])`, starting from zero odds.

    The n tokens are split into about sqrt(n) blocks, which are scanned together in two vectorised passes. The first
    computes each block's mapping from incoming to outgoing odds. The second computes the per-token odds once each
    block's incoming odds are known.
    """
    size = len(unary)
    width = math.isqrt(size) + 1
    unary, pairwise = (
        np.append(row, np.ones(width**2 - size)).reshape(width, width).T.copy()
        for row in (unary, pairwise)
    )
    positive, negative = np.repeat(np.eye(2)[:, :, None], width, axis=2)
    for step in range(width):
        positive, negative = (
            unary[step] * (pairwise[step] * positive + negative),
            positive + negative,
        )
        scale = 1 / (negative[0] + negative[1])
        positive *= scale
        negative *= scale
    incoming_odds = [0.0]
    for (a, b), (c, d) in zip(positive.T[:-1].tolist(), negative.T[:-1].tolist()):
        incoming_odds.append((a * incoming_odds[-1] + b) / (c * incoming_odds[-1] + d))
    prev_odds = np.array(incoming_odds)
    for step in range(width):
        unary[step] *= (1 + pairwise[step] * prev_odds) / (1 + prev_odds)
        prev_odds = unary[step]
    return unary.T.ravel()[:size]


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise `loss_fn` using L-BFGS with a backtracking line search."""
    loss, gradient = loss_fn(params)
    history = deque(maxlen=6)
    for _ in range(iterations):
        direction, alphas = -gradient, []
        # Two-loop recursion in standard notation: s is the parameter step and y is the change in gradient.
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        s, y = history[-1] if history else (None, None)
        direction = direction * (
            s @ y / (y @ y) if history else 1 / (1 + np.linalg.norm(gradient))
        )
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction = direction + (alpha - y @ direction / (s @ y)) * s
        for _ in range(20):
            new_loss, new_gradient = loss_fn(params + direction)
            if new_loss <= loss + 1e-4 * (gradient @ direction):
                break
            direction = direction / 2
        if loss - new_loss <= 1e-5 * abs(loss):
            break
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        params = params + direction
        loss = new_loss
        gradient = new_gradient
    return params
