"""Embedding losses and their gradients, computed over a stack of equally sized batches.

A batch of B rows has 2B candidates: the rated movies followed by the sampled movies. Every loss is a function of half
squared Euclidean distances, so each is defined by a per-batch value and a gradient with respect to those distances.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from reelrank.kernels.arrays import row_dots
from reelrank.settings import LossSettings

# Losses that are the sum of two others.
_COMPOSITE_LOSSES = {
    "alignment_uniformity": ("alignment", "uniformity"),
    "alignment_contrastive": ("alignment", "contrastive"),
}
# Step size for approximating derivatives with central differences.
_EPSILON = 1e-6


class LossTerm(NamedTuple):
    """A per-batch loss value and a function returning its gradients with respect to user and candidate vectors."""

    value: np.ndarray
    gradients: Callable[[], tuple[np.ndarray, np.ndarray]]


def negative_mask(user_ids: np.ndarray, candidate_ids: np.ndarray) -> np.ndarray:
    """Return a (batch, row, candidate) mask excluding each row's own movie and its user's in-batch rated movies."""
    batch_size = user_ids.shape[1]
    mask = candidate_ids[:, :batch_size, None] != candidate_ids[:, None, :]
    mask[:, :, :batch_size] &= user_ids[:, :, None] != user_ids[:, None, :]
    return mask


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (row_dots(left, left) / 2)[:, :, None]
        + (row_dots(right, right) / 2)[:, None, :]
        - left @ right.mT
    )


def _distance_gradient(
    distance_grad: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Backpropagate a gradient from the pairwise distances to the ``left`` vectors."""
    return distance_grad.sum(axis=-1, keepdims=True) * left - distance_grad @ right


def _top_k_mask(values: np.ndarray, mask: np.ndarray, k: int) -> np.ndarray:
    """Restrict a mask to the ``k`` largest values it selects along the last axis."""
    if k >= values.shape[-1]:
        return mask
    selected = np.zeros_like(mask)
    top_indices = np.argpartition(np.where(mask, -values, np.inf), k, axis=-1)[..., :k]
    np.put_along_axis(selected, top_indices, True, axis=-1)
    return selected & mask


def _log_sum_exp(logits: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the masked log-sum-exp (-inf if no entry is selected) and softmax along the last axis."""
    max_logit = np.where(mask, logits, logits.min()).max(axis=-1, keepdims=True)
    weights = np.exp(np.minimum(logits - max_logit, 0)) * mask
    total = weights.sum(axis=-1, keepdims=True)
    with np.errstate(divide="ignore"):
        return (max_logit + np.log(total))[..., 0], weights / np.maximum(total, 1)


def _combine_terms(first: LossTerm, second: LossTerm, factor: float = 1.0) -> LossTerm:
    return LossTerm(
        factor * (first.value + second.value),
        lambda: tuple(
            factor * (a + b) for a, b in zip(first.gradients(), second.gradients())
        ),
    )


class Objective:
    """Computes losses for N batches from user vectors (N, B, dim) and candidate vectors (N, 2B, dim)."""

    def __init__(
        self,
        users: np.ndarray,
        candidates: np.ndarray,
        ratings: np.ndarray,
        user_ids: np.ndarray,
        candidate_ids: np.ndarray,
        settings: LossSettings,
    ):
        self.users = users
        self.candidates = candidates
        self.settings = settings
        self.user_ids = user_ids
        self.candidate_ids = candidate_ids
        self.size = ratings.shape[1]
        ratings = ratings.astype(users.dtype)[..., None]
        self.weight = np.abs(ratings)
        self.sign = np.sign(ratings)
        self.distance = _pairwise_distances(users, candidates)
        self.rated_distance = np.diagonal(self.distance, axis1=1, axis2=2)[..., None]
        self.is_negative = negative_mask(user_ids, candidate_ids)
        self._terms: dict[str, LossTerm] = {}

    def term(self, name: str) -> LossTerm:
        """Return the named loss or loss component, caching it on first use."""
        if name not in self._terms:
            self._terms[name] = (
                _combine_terms(*map(self.term, _COMPOSITE_LOSSES[name]))
                if name in _COMPOSITE_LOSSES
                else getattr(self, name)()
            )
        return self._terms[name]

    def mined_count(self) -> int:
        """Return the maximum number of negatives per row after hard negative mining."""
        ratio = self.settings.mining_ratio
        return 2 * self.size if ratio is None else int(self.size * ratio)

    def violations(self) -> np.ndarray:
        """Return each candidate's margin violation relative to the row's rated movie."""
        return self.settings.margin - self.settings.sigma * self.sign * (
            self.distance - self.rated_distance
        )

    def alignment(self) -> LossTerm:
        """Compute the distance to the rated movie, weighted by the signed rating."""
        return self._over_rows(self.sign * self.rated_distance, lambda: (0, self.sign))

    def user_spread(self) -> LossTerm:
        """Compute the uniformity loss of each batch's user vectors."""
        value, grad_fn = self._spread(self.users, self.user_ids)
        return LossTerm(value, lambda: (grad_fn(), np.zeros_like(self.candidates)))

    def item_spread(self) -> LossTerm:
        """Compute the uniformity loss of each batch's candidate vectors."""
        value, grad_fn = self._spread(self.candidates, self.candidate_ids)
        return LossTerm(value, lambda: (np.zeros_like(self.users), grad_fn()))

    def uniformity(self) -> LossTerm:
        """Average the user and item uniformity losses (Wang and Isola, 2020)."""
        return _combine_terms(self.term("user_spread"), self.term("item_spread"), 0.5)

    def contrastive(self, direction: float = 1.0) -> LossTerm:
        """Average ``max(0, margin + sigma * distance)`` over the negatives. This loss increases with distance."""
        scale = direction * self.settings.sigma
        losses = np.maximum(self.settings.margin + scale * self.distance, 0)
        weights = self._mean_shares(losses)
        return self._over_rows(
            row_dots(losses, weights)[..., None],
            lambda: (scale * weights * (losses > 0), 0),
        )

    def repelling(self) -> LossTerm:
        """Compute the contrastive loss with the conventional sign, which pushes negatives out to the margin."""
        return self.contrastive(-1.0)

    def infonce(self) -> LossTerm:
        """Compute the InfoNCE loss: softmax cross-entropy over the rated movie and the negatives."""
        return self._softmax_loss(with_rated=True)

    def mine(self) -> LossTerm:
        """Compute the MINE loss: a mutual information bound normalized over the negatives only."""
        return self._softmax_loss(with_rated=False)

    def pairwise_hinge(self) -> LossTerm:
        """Compute the mean hinge loss of the margin violations."""
        violations = self.violations()
        return self._pairwise(np.maximum(violations, 0), lambda: violations > 0)

    def pairwise_logistic(self) -> LossTerm:
        """Compute the mean softplus of the margin violations, a smooth version of the hinge loss."""
        violations = self.violations()
        losses = np.maximum(violations, 0) + np.log1p(np.exp(-np.abs(violations)))
        return self._pairwise(losses, lambda: np.exp(violations - losses))

    def pairwise_custom(self) -> LossTerm:
        """Apply a user-defined loss to each negative's score (its negated margin violation)."""
        custom_loss = self.settings.custom
        scores = -self.violations()

        def derivative() -> np.ndarray:
            if custom_loss.slope:
                return -custom_loss.slope(scores)
            loss_minus, loss_plus = (
                custom_loss.term(scores.astype(np.float64) + step)
                for step in (-_EPSILON, _EPSILON)
            )
            return ((loss_minus - loss_plus) / (2 * _EPSILON)).astype(scores.dtype)

        return self._pairwise(custom_loss.term(scores), derivative)

    def _mean_shares(self, losses: np.ndarray) -> np.ndarray:
        mask = _top_k_mask(losses, self.is_negative, self.mined_count()).astype(
            losses.dtype
        )
        return mask / np.maximum(mask.sum(axis=-1, keepdims=True), 1)

    def _pairwise(
        self, losses: np.ndarray, derivative: Callable[[], np.ndarray]
    ) -> LossTerm:
        weights = self._mean_shares(losses)

        def compute_distance_grads() -> tuple[np.ndarray, np.ndarray]:
            pair_grad = self.settings.sigma * self.sign * weights * derivative()
            return -pair_grad, pair_grad.sum(axis=-1, keepdims=True)

        return self._over_rows(
            row_dots(losses, weights)[..., None], compute_distance_grads
        )

    def _softmax_loss(self, with_rated: bool) -> LossTerm:
        scale = self.settings.sigma * self.sign
        logits = -scale * self.distance
        mask = _top_k_mask(logits, self.is_negative, self.mined_count())
        if with_rated:
            mask = mask | np.eye(self.size, 2 * self.size, dtype=bool)
        log_normalizer, softmax = _log_sum_exp(logits, mask)
        return self._over_rows(
            log_normalizer[..., None] + scale * self.rated_distance,
            lambda: (-scale * softmax, scale),
        )

    def _over_rows(
        self, row_losses: np.ndarray, grad_fn: Callable[[], tuple]
    ) -> LossTerm:
        """Sum row losses weighted by absolute rating. ``grad_fn`` returns (candidate, rated) distance gradients."""

        def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
            candidate_grad, rated_grad = grad_fn()
            grad = self.weight * (
                candidate_grad
                + rated_grad * np.eye(self.size, 2 * self.size, dtype=self.weight.dtype)
            )
            return _distance_gradient(
                grad, self.users, self.candidates
            ), _distance_gradient(grad.mT, self.candidates, self.users)

        return LossTerm(
            (self.weight * np.where(self.weight > 0, row_losses, 0)).sum(axis=(1, 2)),
            compute_gradients,
        )

    def _spread(
        self, vectors: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, Callable[[], np.ndarray]]:
        """Compute log-sum-exp over pairs of distinct ids. Mining keeps ``int(ratio)`` pairs per batch, not per row."""
        pair_mask = np.triu(ids[:, :, None] != ids[:, None, :], 1)
        logits = -self.settings.sigma * _pairwise_distances(vectors, vectors).reshape(
            len(ids), -1
        )
        flat_mask = pair_mask.reshape(logits.shape)
        if self.settings.mining_ratio is not None:
            flat_mask = _top_k_mask(logits, flat_mask, int(self.settings.mining_ratio))
        value, softmax = _log_sum_exp(logits, flat_mask)
        softmax = softmax.reshape(pair_mask.shape)
        return value, lambda: _distance_gradient(
            -self.settings.sigma * (softmax + softmax.mT), vectors, vectors
        )
