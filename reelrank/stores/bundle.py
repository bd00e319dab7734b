"""Model bundles: self-contained serving artifacts stored under ``<registry>/<name>/<version>``.

The manifest is written last, and a version without a committed manifest is never loaded.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import SparkSession

from reelrank.operators.serving import Recommender
from reelrank.operators.text_models import TextModel
from reelrank.session import run_concurrently
from reelrank.sources.storage import list_committed_names, write_table
from reelrank.sources.tables import create_local_df
from reelrank.stores.checkpoints import Checkpoint, load_checkpoint
from reelrank.stores.item_store import ItemStore
from reelrank.stores.text_models import load_text_model, save_text_model
from reelrank.stores.user_store import UserStore

DEFAULT_MODEL_NAME = "reelrank"

_MANIFEST_SCHEMA = (
    "model_name string, model_version string, ckpt_id bigint, settings string"
)


@dataclass(frozen=True)
class ModelBundle:
    """One version of a named model."""

    spark: SparkSession
    registry: str
    name: str
    version: str

    @classmethod
    def new(
        cls, spark: SparkSession, registry: str, name: str = DEFAULT_MODEL_NAME
    ) -> ModelBundle:
        """Create a handle for a new version without writing any files. Version IDs sort by creation time."""
        return cls(
            spark,
            registry,
            name,
            f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}",
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        registry: str,
        name: str = DEFAULT_MODEL_NAME,
        version: str | None = None,
    ) -> ModelBundle:
        """Load a published version, defaulting to the latest."""
        versions = [
            v
            for v in list_bundle_versions(spark, registry, name)
            if version in (None, v)
        ]
        if not versions:
            raise FileNotFoundError(
                f"no finished bundle {name}:{version or 'latest'} in {registry}"
            )
        return cls(spark, registry, name, versions[-1])

    @property
    def folder(self) -> str:
        return f"{self.registry}/{self.name}/{self.version}"

    @cached_property
    def checkpoint(self) -> Checkpoint:
        return load_checkpoint(self.spark.read.parquet(f"{self.folder}/checkpoint"))

    @cached_property
    def text_model(self) -> TextModel:
        return load_text_model(self.spark, f"{self.folder}/text_model")

    @cached_property
    def item_store(self) -> ItemStore:
        return ItemStore(self.spark, f"{self.folder}/item_store")

    @cached_property
    def user_store(self) -> UserStore:
        return UserStore(self.spark, f"{self.folder}/user_store")

    def write_model(self, checkpoint: Checkpoint, text_model: TextModel) -> None:
        """Write the checkpoint (encoder and settings) and the text model to the bundle."""
        checkpoint.write(self.spark, f"{self.folder}/checkpoint")
        save_text_model(self.spark, text_model, f"{self.folder}/text_model")

    def publish(self, checkpoint: Checkpoint) -> None:
        """Write the manifest, committing this version and making it available to ``load``."""
        row = (
            self.name,
            self.version,
            checkpoint.ckpt_id,
            json.dumps(checkpoint.settings.to_dict()),
        )
        write_table(
            create_local_df(self.spark, [row], _MANIFEST_SCHEMA),
            f"{self.folder}/manifest",
        )

    def recommender(self) -> Recommender:
        """Build a recommender using only this bundle's files."""
        text_model = self.text_model
        catalogue, users = run_concurrently(
            self.spark,
            lambda: self.item_store.catalogue(
                self.checkpoint.settings.search, text_model
            ),
            self.user_store.audience,
        )
        return Recommender(text_model, self.checkpoint.encoder, catalogue, users)


def list_bundle_versions(
    spark: SparkSession, registry: str, name: str = DEFAULT_MODEL_NAME
) -> list[str]:
    """List a model's published versions, oldest first."""
    return list_committed_names(spark, f"{registry}/{name}", "manifest")
