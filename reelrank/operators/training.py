"""Data-parallel training: replicas take many local AdamW steps, then their states are averaged.

This is local SGD (Zinkevich et al., 2010; Stich, 2019). Each sync round (``stretch``) is one Spark job whose tasks
depend only on their staged batches and the initial weights, so failed tasks can be retried safely. A round takes
less time than planning a query, so batches are partitioned by replica once per segment (``leg``) of many rounds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.kernels import arrays
from reelrank.kernels.attention import Dropout, Transformer
from reelrank.operators.encoder import SequenceEncoder
from reelrank.operators.features import TextVectors
from reelrank.operators.losses import BatchStack, attach_batch_vectors
from reelrank.operators.vector_table import VectorReader
from reelrank.session import run_concurrently
from reelrank.settings import CUSTOM_LOSS, LOSSES, Settings, TrainSettings, require
from reelrank.sources.scratch import stage

# AdamW hyperparameters (Loshchilov and Hutter, 2019).
_BETAS = (0.9, 0.999)
_EPSILON = 1e-8
# Above this many segments, batches are rebalanced by segment before they are written.
_MAX_FILES_PER_TASK = 8
# Task and batch limits per segment. A segment holds as many rounds as fit within both, and at least one.
_LEG_TASKS, _LEG_BATCHES = 256, 1 << 14

LOSS_LOG_SCHEMA = ", ".join(
    [
        "batch_id bigint",
        "step bigint",
        "batch_size int",
        *(f"{name} double" for name in LOSSES),
        "weights array<float>",
    ]
)


@dataclass(frozen=True, eq=False)
class Learner:
    """An encoder's training state: settings, AdamW's two moments per weight, and progress counters."""

    settings: Settings
    encoder: SequenceEncoder
    moments: np.ndarray = field(repr=False)
    steps: int = 0
    n_examples: int = 0

    @classmethod
    def start(
        cls, settings: Settings, encoder: SequenceEncoder | None = None
    ) -> Learner:
        """Initialise training from the given encoder, or from random weights."""
        loss = settings.loss
        require(
            settings.encoder.layers > 0,
            "an encoder without layers has nothing to learn",
        )
        require(
            "uniformity" not in loss.name
            or loss.mining_ratio is None
            or loss.mining_ratio >= 1,
            "a mining ratio below 1 leaves the uniformity loss without any pair",
        )
        encoder = encoder or SequenceEncoder.initial(
            settings.encoder, settings.train.seed
        )
        require(
            encoder.shape == settings.encoder,
            "the encoder doesn't have the shape that the settings give",
        )
        return cls(settings, encoder, np.zeros((2, len(encoder.weights)), np.float32))


class _ReplicaResult(NamedTuple):
    """A replica's output for one sync round. ``state`` holds the final weights and both moments."""

    n_steps: int
    n_examples: int
    state: np.ndarray
    log: list[pa.RecordBatch]


class _Replica:
    """A task-local copy of a learner."""

    def __init__(self, learner: Learner, last_step: int):
        self._learner = learner
        self._settings = learner.settings
        self._last_step = last_step
        self._weights = learner.encoder.weights.copy()
        self._moments = learner.moments.copy()
        self._model = Transformer(learner.encoder.shape, self._weights)
        self._n_steps, self._n_examples = 0, 0

    def train(
        self, stack: BatchStack, vectors: np.ndarray, lengths: np.ndarray
    ) -> dict[str, Sequence]:
        """Run one optimiser step per batch and return the log columns, with all nine pre-update losses."""
        loss = self._settings.loss
        train_settings = self._settings.train
        batch_embeddings = []
        snapshots = []
        lengths = lengths.reshape(len(stack.batch_ids), -1)
        steps = self._learner.steps + self._n_steps + np.arange(len(lengths))
        for i, inputs in enumerate(
            np.split(vectors, np.cumsum(lengths.sum(axis=1))[:-1])
        ):
            dropout = Dropout(
                train_settings.dropout,
                (train_settings.seed, self._learner.steps, stack.batch_ids[i]),
            )
            embeddings, backward = self._model.forward(inputs, lengths[i], dropout)
            snapshot = train_settings.audit and SequenceEncoder(
                self._settings.encoder, self._weights.copy()
            )
            batch_embeddings.append(
                snapshot.transformer().embed(inputs, lengths[i])
                if snapshot
                else embeddings
            )
            is_snapshot_step = steps[i].bit_count() <= 1 or steps[i] == self._last_step
            snapshots.append(
                snapshot.weights if snapshot and is_snapshot_step else None
            )
            objective = stack.objective(embeddings, loss, slice(i, i + 1))
            user_grads, candidate_grads = objective.term(loss.name).gradients()
            self._update(backward(np.concatenate([candidate_grads[0], user_grads[0]])))
        self._n_examples += stack.ratings.size
        logged_objective = stack.objective(np.concatenate(batch_embeddings), loss)
        losses = {name: logged_objective.term(name).value for name in LOSSES}
        batch_columns = {
            "batch_id": stack.batch_ids,
            "step": steps,
            "batch_size": stack.records["batch_size"],
        }
        return batch_columns | losses | {"weights": snapshots}

    def report(self, log: list[pa.RecordBatch]) -> _ReplicaResult:
        """Return the replica's counters and current state with the given log."""
        return _ReplicaResult(
            self._n_steps,
            self._n_examples,
            np.vstack([self._weights, self._moments]),
            log,
        )

    def _update(self, gradient: np.ndarray) -> None:
        self._n_steps += 1
        settings, step, (exp_avg, exp_avg_sq) = (
            self._settings.train,
            self._learner.steps + self._n_steps,
            self._moments,
        )
        exp_avg += (1 - _BETAS[0]) * (gradient - exp_avg)
        exp_avg_sq += (1 - _BETAS[1]) * (gradient * gradient - exp_avg_sq)
        denominator = np.sqrt(exp_avg_sq / (1 - _BETAS[1] ** step)) + _EPSILON
        self._weights *= 1 - settings.learning_rate * settings.weight_decay
        self._weights -= (
            settings.learning_rate / (1 - _BETAS[0] ** step) * exp_avg / denominator
        )


class _CachedSegment(NamedTuple):
    """A segment's batches, ``cached`` as serialised rows with one partition per sync round and replica."""

    number: int
    cached: DataFrame
    packed: RDD
    run: Callable


@dataclass
class Epoch:
    """An epoch's staged batches, split into sync rounds. Replicas are averaged after each round.

    With ``arrow_logs``, each round's log is returned as an Arrow table, so many can be passed to Spark at once.
    """

    batches: DataFrame
    vectors: TextVectors
    replicas: int
    sync_steps: int
    n_steps: int
    leg_stretches: int
    arrow_logs: bool = False
    _leg: _CachedSegment | None = field(default=None, init=False, repr=False)

    @classmethod
    def plan(
        cls,
        batches: DataFrame,
        n_batches: int,
        vectors: TextVectors,
        train: TrainSettings,
        long_lived: bool = False,
    ) -> Epoch:
        """Stage the batch records (ids only) partitioned by segment, so each segment reads only its own partition."""
        batches_per_round = train.replicas * train.sync_steps
        rounds_per_segment = max(
            1, min(_LEG_TASKS // train.replicas, _LEG_BATCHES // batches_per_round)
        )
        df = batches.withColumn(
            "leg", expr(f"batch_id div {batches_per_round * rounds_per_segment}")
        )
        if n_batches > batches_per_round * rounds_per_segment * _MAX_FILES_PER_TASK:
            df = df.hint("rebalance", "leg")
        n_steps = math.ceil(n_batches / train.replicas)
        return cls(
            stage(df, ["leg"], long_lived),
            vectors,
            train.replicas,
            train.sync_steps,
            n_steps,
            rounds_per_segment,
        )

    @property
    def n_stretches(self) -> int:
        """The number of sync rounds in the epoch."""
        return max(1, math.ceil(self.n_steps / self.sync_steps))

    def legs(self, start: int = 0) -> Iterator[range]:
        """Yield the range of round indices in each segment, beginning at round ``start``."""
        while start < self.n_stretches:
            end = min(
                (start // self.leg_stretches + 1) * self.leg_stretches, self.n_stretches
            )
            yield range(start, end)
            start = end

    def train(
        self, round_id: int, learners: Sequence[Learner]
    ) -> list[tuple[Learner, DataFrame | pa.Table]]:
        """Train learners concurrently for one sync round. Return each updated learner with its loss log."""
        for loss in (learner.settings.loss for learner in learners):
            require(
                loss.name != CUSTOM_LOSS or loss.custom is not None,
                f"{CUSTOM_LOSS} needs its function",
            )
        segment_id, offset = divmod(round_id, self.leg_stretches)
        if self._leg is None or self._leg.number != segment_id:
            self.release()
            self._leg = self._dealt(segment_id)
        jobs = [
            partial(
                self._train_one,
                offset,
                self.n_steps - round_id * self.sync_steps,
                learner,
            )
            for learner in learners
        ]
        results = (
            [jobs[0]()]
            if len(jobs) == 1
            else run_concurrently(self.batches.sparkSession, *jobs)
        )
        if round_id + 1 == self.n_stretches:
            self.release()
        return results

    def release(self) -> None:
        """Unpersist the current segment's cached batches."""
        if self._leg:
            self._leg.cached.unpersist()
        self._leg = None

    @cached_property
    def _log_layout(self) -> pa.Schema:
        return to_arrow_schema(StructType.fromDDL(LOSS_LOG_SCHEMA))

    def _dealt(self, segment_id: int) -> _CachedSegment:
        rounds = next(self.legs(segment_id * self.leg_stretches))
        round_offset = (
            expr(f"batch_id div {self.replicas * self.sync_steps}") - rounds.start
        )
        partition_id = (
            round_offset * self.replicas + col("batch_id") % self.replicas
        ).cast("int")
        segment_batches = self.batches.filter(col("leg") == segment_id).withColumn(
            "block", partition_id
        )
        with_vectors, run = attach_batch_vectors(
            segment_batches, self.vectors, len(rounds) * self.replicas
        )
        cached = with_vectors.mapInArrow(
            lambda batches: (
                pa.record_batch({"packed": [arrays.pack(batch)]}) for batch in batches
            ),
            "packed binary",
        ).persist()
        cached.count()
        return _CachedSegment(segment_id, cached, cached.rdd, run)

    def _train_one(
        self, round_offset: int, steps_left: int, learner: Learner
    ) -> tuple[Learner, DataFrame | pa.Table]:
        rdd = self._leg.packed
        run = self._leg.run
        schema = self._log_layout

        def train_partition(
            batches: Iterator[pa.RecordBatch], *readers: VectorReader
        ) -> Iterator[_ReplicaResult]:
            replica = _Replica(learner, learner.steps + steps_left - 1)
            logs = (
                replica.train(stack, *stack.sequences(*readers))
                for stack in BatchStack.split(batches)
            )
            yield replica.report(
                [pa.record_batch(columns, schema=schema) for columns in logs]
            )

        def run_replica(rows: Iterable[tuple[bytes]]) -> Iterator[_ReplicaResult]:
            return run(
                train_partition,
                [
                    batch
                    for (value,) in rows
                    for batch in arrays.unpack(value).to_batches()
                ],
            )

        partition_ids = range(rdd.getNumPartitions())[
            round_offset * self.replicas : (round_offset + 1) * self.replicas
        ]
        results = rdd.context.runJob(rdd, run_replica, list(partition_ids))
        log = pa.Table.from_batches(
            [batch for result in results for batch in result.log], schema
        ).combine_chunks()
        merged = self._merged(learner, results)
        return merged, (
            log if self.arrow_logs else self.batches.sparkSession.createDataFrame(log)
        )

    def _merged(self, learner: Learner, results: Sequence[_ReplicaResult]) -> Learner:
        """Average the replica states, weighted by step count."""
        n_steps = sum(result.n_steps for result in results)
        if not n_steps:
            return learner
        state = (
            sum(r.state.astype(np.float64) * r.n_steps for r in results) / n_steps
        ).astype(np.float32)
        if not np.isfinite(state).all():
            raise FloatingPointError("training diverged; lower the learning rate")
        return Learner(
            learner.settings,
            SequenceEncoder(learner.encoder.shape, state[0]),
            state[1:],
            learner.steps + math.ceil(n_steps / self.replicas),
            learner.n_examples + sum(result.n_examples for result in results),
        )
