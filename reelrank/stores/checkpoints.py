"""Model checkpoints, stored as Parquet tables with a ``ckpt_id`` and one column per weight tensor.

Training checkpoints also store the settings, optimiser state and training progress. Everything is in a single row,
so a checkpoint is committed atomically.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from reelrank.kernels import arrays
from reelrank.kernels.attention import named_weights, weight_shapes
from reelrank.operators.encoder import SequenceEncoder
from reelrank.operators.text_models import TextModel
from reelrank.operators.training import Learner
from reelrank.settings import DEFAULTS, Settings, require
from reelrank.sources.storage import write_table


def _to_single_row_array(values: np.ndarray) -> pa.Array:
    return arrays.to_lists(
        arrays.to_vectors(values) if values.ndim == 2 else values,
        np.array([len(values)]),
    )


@dataclass(frozen=True)
class Checkpoint:
    """Learner state after ``epoch`` training epochs, with the validation NDCG of each validated epoch.

    ``text_model`` identifies the text model used for training, if known.
    """

    ckpt_id: int
    learner: Learner
    epoch: int = 0
    val_ndcgs: tuple[float, ...] = ()
    text_model: str | None = None

    @property
    def encoder(self) -> SequenceEncoder:
        return self.learner.encoder

    @property
    def settings(self) -> Settings:
        return self.learner.settings

    def updated(self, **overrides: dict) -> Checkpoint:
        """Return a copy of this checkpoint with the given settings overridden."""
        return replace(
            self,
            learner=replace(self.learner, settings=self.settings.updated(**overrides)),
        )

    def require_text_model(self, text_model: TextModel) -> None:
        """Validate that ``text_model`` matches the one used for training, if that was recorded."""
        if self.text_model is not None:
            require(
                self.text_model == text_model.identity,
                f"the checkpoint needs the text model {self.text_model}",
            )

    def write(self, spark: SparkSession, path: str) -> None:
        """Write this checkpoint as a single-row table."""
        weights = named_weights(self.encoder.shape, self.encoder.weights)
        row = {
            "ckpt_id": [self.ckpt_id],
            **{name: _to_single_row_array(values) for name, values in weights.items()},
            "settings": [json.dumps(self.settings.to_dict())],
            "moments": _to_single_row_array(self.learner.moments),
            "steps": [self.learner.steps],
            "n_examples": [self.learner.n_examples],
            "epoch": [self.epoch],
            "val_ndcgs": _to_single_row_array(np.array(self.val_ndcgs, np.float64)),
            "text_model": pa.array([self.text_model], pa.string()),
        }
        write_table(spark.createDataFrame(pa.table(row)), path)


def list_checkpoint_ids(checkpoints: DataFrame) -> list[int]:
    """Return the checkpoint ids in ascending order."""
    return sorted(row.ckpt_id for row in checkpoints.select("ckpt_id").collect())


def load_checkpoint(
    checkpoints: DataFrame, ckpt_id: int | None = None, settings: Settings = DEFAULTS
) -> Checkpoint:
    """Load a checkpoint by id, defaulting to the highest. ``settings`` is used only for weights-only checkpoints."""
    matching_df = (
        checkpoints
        if ckpt_id is None
        else checkpoints.filter(col("ckpt_id") == ckpt_id)
    )
    table = matching_df.orderBy(desc("ckpt_id")).limit(1).toArrow()
    if not len(table):
        raise LookupError("no such checkpoint")
    is_resumable = "settings" in table.schema.names
    if is_resumable:
        settings = DEFAULTS.updated(**json.loads(table["settings"][0].as_py()))
    weights = {
        name: arrays.flat(table[name]) for name in weight_shapes(settings.encoder)
    }
    for name, shape in weight_shapes(settings.encoder).items():
        require(
            weights[name].size == np.prod(shape),
            f"{name} doesn't have the shape {shape}",
        )
    encoder = SequenceEncoder(
        settings.encoder, np.concatenate(list(weights.values()), dtype=np.float32)
    )
    if not is_resumable:
        return Checkpoint(table["ckpt_id"][0].as_py(), Learner.start(settings, encoder))
    row = table.drop_columns([*weights, "moments"]).to_pylist()[0]
    learner = Learner(
        settings,
        encoder,
        arrays.flat(table["moments"]).reshape(2, -1),
        row["steps"],
        row["n_examples"],
    )
    return Checkpoint(
        row["ckpt_id"],
        learner,
        row["epoch"],
        tuple(row["val_ndcgs"]),
        row.get("text_model"),
    )
