"""Brute-force reference recommender that handles one user, request or pair at a time. Uses no library code."""

from __future__ import annotations

import json
import math
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

EMBEDDING_DIM = 48
METRICS = ("ndcg", "recall", "precision_k", "avg_precision", "hit_rate", "mrr")


def l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector) if vector.any() else vector


def to_compact_json(**fields) -> str:
    return json.dumps(fields, ensure_ascii=False, separators=(",", ":"))


def pool(vectors: np.ndarray, mask: np.ndarray, mode: str) -> np.ndarray:
    if not mask.any():
        return np.zeros(vectors.shape[1])
    valid_vectors = vectors[mask]
    return {
        "mean": valid_vectors.mean(axis=0),
        "mean_sqrt_len_tokens": valid_vectors.sum(axis=0)
        / math.sqrt(len(valid_vectors)),
        "max": valid_vectors.max(axis=0),
        "weightedmean": np.average(
            valid_vectors, axis=0, weights=np.flatnonzero(mask) + 1
        ),
        "lasttoken": valid_vectors[-1],
        "cls": vectors[0],
    }[mode]


def encode(
    sequence, weights: dict | None, mode: str = "mean", n_heads: int = 12
) -> np.ndarray:
    """Encode one sequence with the single-layer encoder, or just pool it if ``weights`` is None."""
    x = np.array(sequence, float)
    mask = x.any(axis=1)
    if weights is None or not mask.any():
        return l2_normalize(pool(x, mask, mode))

    def layer_norm(index: int, v: np.ndarray) -> np.ndarray:
        normalized = (v - v.mean(axis=1, keepdims=True)) / np.sqrt(
            v.var(axis=1, keepdims=True) + 1e-12
        )
        return normalized * weights[f"gain_{index}"] + weights[f"shift_{index}"]

    def dense(name: str, v: np.ndarray) -> np.ndarray:
        return v @ weights[f"w_{name}"].T + weights[f"b_{name}"]

    x = layer_norm(0, x + weights["pos_emb"][: len(x)] + weights["seg_emb"])
    head_outputs = []
    for q, k, v in zip(*(np.split(dense(name, x), n_heads, axis=1) for name in "qkv")):
        scores = q @ k[mask].T / math.sqrt(q.shape[1])
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        head_outputs.append(
            exp_scores / exp_scores.sum(axis=1, keepdims=True) @ v[mask]
        )
    attention_output = layer_norm(1, x + dense("o", np.hstack(head_outputs)))
    hidden = dense("1", attention_output)
    hidden = hidden * (1 + np.vectorize(math.erf)(hidden / math.sqrt(2))) / 2
    return l2_normalize(
        pool(layer_norm(2, attention_output + dense("2", hidden)), mask, mode)
    )


def get_top_movies(
    query: np.ndarray, movies: dict, excluded=(), top_k: int = 20
) -> list[tuple[int, float]]:
    excluded = set(excluded)
    scored = [
        (movie, float(query @ vector))
        for movie, vector in movies.items()
        if movie not in excluded
    ]
    return sorted(scored, key=lambda pair: (-round(pair[1], 9), pair[0]))[:top_k]


def compute_ranking_metrics(
    ranked_ids: list[int], relevance: dict[int, int], k: int = 20
) -> dict[str, float]:
    gains = [max(relevance.get(movie, 0), 0) for movie in ranked_ids]
    ideal_gains = sorted(
        (gain for gain in relevance.values() if gain > 0), reverse=True
    )
    hits = [rank for rank, gain in enumerate(gains, 1) if gain]
    if not hits:
        return dict.fromkeys(METRICS, 0.0)
    dcg, idcg = (
        sum(gain / math.log2(rank + 1) for rank, gain in enumerate(ranking[:k], 1))
        for ranking in (gains, ideal_gains)
    )
    avg_precision = sum(count / rank for count, rank in enumerate(hits, 1)) / len(hits)
    return dict(
        zip(
            METRICS,
            [
                dcg / idcg,
                len(hits) / len(ideal_gains),
                len(hits) / k,
                avg_precision,
                1.0,
                1 / hits[0],
            ],
        )
    )


def compute_batch_losses(
    rows: list[dict],
    margin: float = 1,
    sigma: float = 1,
    hard_ratio: float | None = None,
) -> dict[str, float]:
    """Compute all nine losses. Rows hold a ``rating``, the ``user``, ``movie`` and ``negative`` vectors, and their ids."""

    def distance(a: np.ndarray, b: np.ndarray) -> float:
        return float((a - b) @ (a - b)) / 2

    def mine_hard_negatives(terms: list[float], size: int) -> list[float]:
        return (
            terms
            if hard_ratio is None
            else sorted(terms, reverse=True)[: int(size * hard_ratio)]
        )

    def mean_loss(terms: list[float]) -> float:
        hard_terms = mine_hard_negatives(terms, len(rows))
        return sum(hard_terms) / len(hard_terms) if hard_terms else 0.0

    def safe_log(value: float) -> float:
        return math.log(value) if value else -math.inf

    def uniformity(entries: list[tuple]) -> float:
        terms = [
            math.exp(-sigma * distance(a[1], b[1]))
            for a, b in combinations(entries, 2)
            if a[0] != b[0]
        ]
        return safe_log(sum(mine_hard_negatives(terms, 1)))

    candidates = [(row["movie_id"], row["movie"], row["user_id"]) for row in rows]
    candidates += [(row["neg_movie_id"], row["negative"], None) for row in rows]
    losses = dict.fromkeys(
        [
            "alignment",
            "contrastive",
            "infonce",
            "mine",
            "pairwise_logistic",
            "pairwise_hinge",
        ],
        0.0,
    )
    for row in (row for row in rows if row["rating"]):
        weight, scale, pos_dist = (
            abs(row["rating"]),
            math.copysign(sigma, row["rating"]),
            distance(row["user"], row["movie"]),
        )
        negatives = [
            vector
            for movie, vector, user in candidates
            if movie != row["movie_id"] and user != row["user_id"]
        ]
        neg_dists = [distance(row["user"], vector) for vector in negatives]
        neg_exp_sum = sum(
            mine_hard_negatives([math.exp(-scale * d) for d in neg_dists], len(rows))
        )
        losses["alignment"] += row["rating"] * pos_dist
        losses["contrastive"] += weight * mean_loss(
            [max(0, margin + sigma * d) for d in neg_dists]
        )
        losses["infonce"] += weight * (
            scale * pos_dist + safe_log(math.exp(-scale * pos_dist) + neg_exp_sum)
        )
        losses["mine"] += weight * (scale * pos_dist + safe_log(neg_exp_sum))
        losses["pairwise_logistic"] += weight * mean_loss(
            [math.log1p(math.exp(margin - scale * (d - pos_dist))) for d in neg_dists]
        )
        losses["pairwise_hinge"] += weight * mean_loss(
            [max(0, margin - scale * (d - pos_dist)) for d in neg_dists]
        )
    losses["uniformity"] = (
        uniformity([(row["user_id"], row["user"]) for row in rows])
        + uniformity(candidates)
    ) / 2
    return losses | {
        f"alignment_{name}": losses["alignment"] + losses[name]
        for name in ("uniformity", "contrastive")
    }
