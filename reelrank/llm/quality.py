"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses content features and the other page metadata. In each round, each is refitted on the labelled
documents plus the other's high-confidence pseudo-labels. Both are ridge classifiers whose sufficient statistics are
sums over rows, so each round is a single pass over the feature table and the text is read only once. Held-out
labels are used to calibrate and blend the two classifiers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, signum, xxhash64

from reelrank.kernels import arrays
from reelrank.llm.corpus import doc_id, repartition_if_small, text_bytes
from reelrank.llm.quality_features import (
    FULL_SCALE,
    VIEW_WIDTHS,
    metadata_tags,
    extract_views,
)
from reelrank.llm.words import iter_text_chunks
from reelrank.operators.joins import join_by_id
from reelrank.settings import require
from reelrank.sources.scratch import scratch_step, stage

Views = dict[str, np.ndarray]

_TEACHER_VIEW = {"content": "page", "page": "content"}
# Calibration prior: a margin of 1 maps to log-odds of 4, and both views are weighted equally.
_PRIOR_SLOPE = 4.0


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters and the minimum score (``threshold``) needed to keep a document.

    ``metadata`` lists the page view's input columns. Predictions with a probability of at least ``confidence`` become
    pseudo-labels, and a true label has ``label_weight`` times their weight. A quarter of the labelled documents,
    capped at ``max_calibration_rows``, is held out for calibration; the rest are used for training.
    """

    metadata: tuple[str, ...] = ("source", "lang")
    rounds: int = 3
    confidence: float = 0.95
    label_weight: int = 4
    ridge: float = 0.1
    max_calibration_rows: int = 20_000
    threshold: float = 0.5

    def __post_init__(self) -> None:
        require(0.5 < self.confidence < 1, "confidence must lie between 0.5 and 1")
        require(
            self.rounds >= 0 and self.ridge > 0,
            "rounds must not be negative, and ridge must be positive",
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    inputs: list[np.ndarray], labels: np.ndarray, prior: list[float]
) -> np.ndarray:
    """Fit a logistic regression, L2-regularised towards ``prior``. Return the weights followed by the intercept."""
    signed_inputs = np.column_stack([*inputs, np.ones(len(labels))]) * labels[:, None]
    prior_mean = np.append(prior, 0.0)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signed_inputs @ weights).sum()
            + np.square(weights - prior_mean).sum() / 2
        )

    weights = prior_mean
    for _ in range(100):
        error_prob = _sigmoid(-signed_inputs @ weights)
        hessian = signed_inputs.T * (
            error_prob * (1 - error_prob)
        ) @ signed_inputs + np.eye(len(prior_mean))
        step = np.linalg.solve(
            hessian, error_prob @ signed_inputs - (weights - prior_mean)
        )
        while np.abs(step).max() > 1e-6 and loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() <= 1e-6:
            return weights
    raise RuntimeError("the calibration did not converge")


def _decode_views(table: pa.RecordBatch | pa.Table) -> Views:
    return {
        view: np.frombuffer(b"".join(table[view].to_pylist()), np.uint8).reshape(
            -1, width
        )
        for view, width in VIEW_WIDTHS.items()
    }


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: per-view calibrated ``weights`` and pseudo-label counts, plus the ``blend`` coefficients."""

    settings: CoTrainingSettings
    weights: Views
    blend: np.ndarray
    n_pseudo_labels: dict[str, int]

    def log_odds(self, views: Views) -> Views:
        """Return each view's calibrated log-odds for the documents."""
        return {view: views[view] @ weights for view, weights in self.weights.items()}

    def scores(self, views: Views) -> dict[str, np.ndarray]:
        """Return the blended probability of good quality, whether it meets the threshold, and per-view scores."""
        log_odds = self.log_odds(views)
        score = _sigmoid(
            np.column_stack(list(log_odds.values())) @ self.blend[:-1] + self.blend[-1]
        )
        view_scores = {
            f"{view}_score": _sigmoid(values) for view, values in log_odds.items()
        }
        return {"score": score, "kept": score >= self.settings.threshold, **view_scores}

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to documents that meet the score threshold, preserving all columns. No shuffle is needed."""

        @arrow_udf("boolean")
        def meets_threshold(texts: pa.Array, tags: pa.Array) -> pa.Array:
            chunks = iter_text_chunks([pa.record_batch({"text": texts, "tags": tags})])
            return pa.array(
                np.concatenate(
                    [
                        self.scores(extract_views(*chunk.columns))["kept"]
                        for chunk in chunks
                    ]
                )
            )

        return docs.filter(
            meets_threshold(text_bytes(), metadata_tags(self.settings.metadata))
        )


def _build_feature_table(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingSettings
) -> DataFrame:
    """Return each row's ``doc_id``, feature views and label ``sign`` (1 = good, -1 = bad, 0 = unlabelled or tied)."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            views = extract_views(chunk["text"], chunk["tags"])
            packed = {
                view: [row.tobytes() for row in rows] for view, rows in views.items()
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"], **packed})

    inputs = repartition_if_small(
        docs.select(doc_id(), text_bytes(), metadata_tags(settings.metadata))
    )
    features = inputs.mapInArrow(
        featurise, "doc_id bigint, content binary, page binary"
    )
    votes = labels.select(
        doc_id(), signum(col("quality").cast("double") - 0.5).alias("vote")
    ).dropna()
    majority_labels = votes.groupBy("doc_id").agg(
        signum(F.sum("vote")).cast("int").alias("sign")
    )
    return stage(
        join_by_id(features, majority_labels, "doc_id", "left").fillna({"sign": 0})
    )


def _moments(
    features: DataFrame, settings: CoTrainingSettings, teacher: QualityModel | None
) -> Views:
    """Compute each view's weighted Gram matrix over its features, the label and a pseudo-label indicator.

    The sums are integers, so the result is independent of partitioning.
    """
    min_log_odds = math.log(settings.confidence / (1 - settings.confidence))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            views = _decode_views(batch)
            labels = arrays.to_numpy(batch["sign"])
            teacher_log_odds = (
                teacher.log_odds(views) if teacher else dict.fromkeys(views, 0)
            )
            for view, values in views.items():
                log_odds = teacher_log_odds[_TEACHER_VIEW[view]]
                targets = np.where(
                    labels != 0,
                    labels,
                    np.sign(log_odds) * (np.abs(log_odds) >= min_log_odds),
                )
                rows = np.column_stack([values, targets, labels == 0])[
                    targets != 0
                ].astype(np.float64)
                sample_weights = np.where(rows[:, -1], 1, settings.label_weight)
                sums[view] = sums.get(view, 0) + (
                    rows.T * sample_weights @ rows
                ).astype(np.int64)
        for view, matrix in sums.items():
            cells = np.flatnonzero(np.tri(len(matrix)))
            yield pa.record_batch(
                {
                    "view": pa.repeat(view, len(cells)),
                    "cell": cells,
                    "sum": matrix.flat[cells],
                }
            )

    partial_sums = features.select(*VIEW_WIDTHS, "sign").mapInArrow(
        aggregate_partition, "view string, cell bigint, sum bigint"
    )
    totals = (
        partial_sums.groupBy("view", "cell")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
        .to_pandas()
    )
    moments = {}
    for view, width in VIEW_WIDTHS.items():
        lower_triangle = np.zeros((width + 2, width + 2))
        view_totals = totals[totals["view"] == view]
        lower_triangle.flat[view_totals["cell"].to_numpy()] = view_totals[
            "sum"
        ].to_numpy()
        moments[view] = lower_triangle + np.tril(lower_triangle, -1).T
    return moments


def _fit_from_moments(
    moments: Views,
    holdout: Views,
    holdout_labels: np.ndarray,
    settings: CoTrainingSettings,
) -> QualityModel:
    """Fit a ridge classifier per view from its moments, then calibrate and blend the views on the holdout set."""
    weights = {}
    for view, matrix in moments.items():
        penalty = settings.ridge * FULL_SCALE**2 * np.eye(VIEW_WIDTHS[view])
        ridge_weights = np.linalg.solve(matrix[:-2, :-2] + penalty, matrix[:-2, -2])
        slope, intercept = _fit_logistic_regression(
            [holdout[view] @ ridge_weights], holdout_labels, [_PRIOR_SLOPE]
        )
        weights[view] = ridge_weights * slope
        weights[view][-1] += intercept / FULL_SCALE
    blend = _fit_logistic_regression(
        [holdout[view] @ weights[view] for view in weights], holdout_labels, [0.5, 0.5]
    )
    return QualityModel(
        settings,
        weights,
        blend,
        {view: int(matrix[-1, -1]) for view, matrix in moments.items()},
    )


def _co_train(features: DataFrame, settings: CoTrainingSettings) -> QualityModel:
    is_labelled = col("sign") != 0
    max_rows = settings.max_calibration_rows
    n_folds = max(4, math.ceil(1.1 * features.filter(is_labelled).count() / max_rows))
    is_holdout = is_labelled & (pmod(xxhash64("doc_id"), lit(n_folds)) == 0)
    holdout = features.filter(is_holdout).limit(max_rows).toArrow().sort_by("doc_id")
    train_df = features.filter(~is_holdout)
    calibration = _decode_views(holdout), arrays.to_numpy(holdout["sign"])
    model = _fit_from_moments(
        _moments(train_df.filter(is_labelled), settings, None), *calibration, settings
    )
    for _ in range(settings.rounds):
        model = _fit_from_moments(
            _moments(train_df, settings, model), *calibration, settings
        )
    return model


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Fit a model on all documents, given ``quality`` labels for a subset. See ``score_quality`` for details."""
    with scratch_step():
        return _co_train(_build_feature_table(docs, labels, settings), settings)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Co-train on the documents and ``labels`` (``doc_id``, ``quality`` 0 or 1), and score every row.

    Returns ``doc_id``, ``score`` (the probability of good quality), ``kept``, ``content_score`` and ``page_score``.
    Null text is treated as empty, and null metadata as a separate category. Multiple labels for an id are resolved by
    majority vote; a tie, a null label or a null id leaves the document unlabelled. With no labels, every score is 0.5
    and every document is kept.
    """
    features = _build_feature_table(docs, labels, settings)
    model = _co_train(features, settings)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **model.scores(_decode_views(batch))}
            )

    schema = "doc_id bigint, score double, kept boolean, content_score double, page_score double"
    return features.drop("sign").mapInArrow(score_partition, schema)
