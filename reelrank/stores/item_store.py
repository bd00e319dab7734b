"""The item store: catalogue embeddings optimised for lookup by id, with a cosine similarity search index.

``movies`` stores embeddings as 32-bit floats. The index stores them at full precision, so that search results match
the model's ranking exactly. Upserted movies are assigned to the nearest existing cell and codewords until
``retrain`` refits the codebooks.
"""

from __future__ import annotations

from dataclasses import asdict, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from reelrank.operators.catalogue import Catalogue, embed_movies
from reelrank.operators.cell_index import MEMBER_ORDER, CellIndex, index_rows
from reelrank.operators.clustering import Codebooks
from reelrank.operators.encoder import SequenceEncoder
from reelrank.operators.text_models import TextModel
from reelrank.session import run_concurrently
from reelrank.settings import DEFAULTS, SearchSettings, require
from reelrank.sources.scratch import stage
from reelrank.sources.storage import exists
from reelrank.stores.change_table import ChangeTable
from reelrank.stores.store import (
    OUTCOME_COLUMNS,
    Store,
    get_delivery_outcome,
    with_outcome,
)

_MOVIES_SCHEMA = (
    "movie_id bigint, movie_text string, text_vector array<double>, embedding array<float>, last_line_id bigint, "
    f"{OUTCOME_COLUMNS}"
)
_MEMBERS_SCHEMA = "movie_id bigint, vector array<double>, cell int, similarity double, codes array<int>"


def _with_embedding(movies: DataFrame) -> DataFrame:
    return movies.withColumn("embedding", col("vector").cast("array<float>")).drop(
        "vector"
    )


class ItemStore(Store):
    """Movie records and their search index, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._movies = ChangeTable(
            spark, f"{folder}/movies", _MOVIES_SCHEMA, ["movie_id"]
        )
        self._members = ChangeTable(
            spark,
            f"{folder}/members",
            _MEMBERS_SCHEMA,
            ["movie_id"],
            MEMBER_ORDER,
            self._movies,
        )

    @cached_property
    def _codebooks(self) -> tuple[Codebooks, Codebooks | None]:
        """The cell centroids and, if the index is quantised, the quantiser's codewords."""
        centroids = Codebooks.read(
            self.spark, f"{self.folder}/centroids", by_cosine=True
        )
        if self._search().method != "codes":
            return centroids, None
        return centroids, Codebooks.read(
            self.spark, f"{self.folder}/centroids/_codewords", by_cosine=False
        )

    def _search(self) -> SearchSettings:
        return SearchSettings(**self._description()["search"])

    def build(
        self,
        movies: DataFrame,
        encoder: SequenceEncoder,
        search: SearchSettings = DEFAULTS.search,
    ) -> ItemStore:
        """Embed and index movies with ``movie_text`` and ``text_vector`` columns, overwriting any existing store."""
        movies = movies.select("movie_id", "movie_text", "text_vector").hint(
            "rebalance"
        )
        return self._write(
            stage(embed_movies(movies, encoder)), encoder.shape.width, search
        )

    def retrain(
        self, search: SearchSettings | None = None, output_folder: str | None = None
    ) -> ItemStore:
        """Refit the index on all stored movies and rebuild the store, dropping superseded rows.

        An in-place rebuild makes the store unreadable while it runs, and leaves it incomplete if interrupted. Pass
        a new ``output_folder`` to write the retrained store there and leave this one unchanged.
        """
        require(
            output_folder is None or not exists(self.spark, output_folder),
            f"{output_folder} exists already",
        )
        target = self if output_folder is None else ItemStore(self.spark, output_folder)
        current_df = self._movies.read().join(
            self._members.read().select("movie_id", "vector"), "movie_id"
        )
        return target._write(
            stage(current_df), self._description()["width"], search or self._search()
        )

    def _write(
        self, embedded_df: DataFrame, width: int, search: SearchSettings
    ) -> ItemStore:
        def write_codebooks(centroids: Codebooks, quantiser: Codebooks | None) -> None:
            centroids.write(self.spark, f"{self.folder}/centroids")
            if quantiser:
                quantiser.write(self.spark, f"{self.folder}/centroids/_codewords")

        def write_index() -> None:
            index = CellIndex.fit(embedded_df, width, search)
            self._codebooks = codebooks = index.cells, index.quantiser
            run_concurrently(
                self.spark,
                lambda: self._members.replace(index.members),
                lambda: write_codebooks(*codebooks),
            )

        with self._building(width=width, search=asdict(search)):
            run_concurrently(
                self.spark,
                write_index,
                lambda: self._movies.replace(_with_embedding(embedded_df)),
            )
        return self

    def records(self) -> DataFrame:
        """Return each movie's ``movie_id``, ``last_line_id``, ``movie_text`` and ``embedding``."""
        return self._movies.read().select(
            "movie_id", "last_line_id", "movie_text", "embedding"
        )

    def outcomes(self, label: str) -> DataFrame:
        """Return each movie's text and embedding, with its upsert outcome for the given delivery."""
        return self._movies.read().select(
            "movie_id",
            get_delivery_outcome(label).alias("outcome"),
            "movie_text",
            "embedding",
        )

    def index(self) -> CellIndex:
        """Return the current index: its cells, members and any quantisation codes."""
        centroids, quantiser = self._codebooks
        return CellIndex(centroids, self._members.read(), quantiser)

    def catalogue(
        self, search: SearchSettings | None = None, text_model: TextModel | None = None
    ) -> Catalogue:
        """Return the current state as a searchable catalogue. ``search`` defaults to the build-time settings."""
        catalogue = Catalogue.of(
            self._movies.read(),
            self._description()["width"],
            search or self._search(),
            text_model,
        )
        index = self.index()
        return replace(
            catalogue, embedded=index.members.select("movie_id", "vector"), index=index
        )

    def label_for(self, fingerprint: str) -> str:
        """Return the latest label if its fingerprint matches, otherwise a new one, even if an older label matches."""
        labels = self._movies.labels()
        return (
            labels[-1]
            if labels and labels[-1].startswith(f"{fingerprint}.")
            else f"{fingerprint}.{len(labels)}"
        )

    def upsert(
        self,
        label: str,
        titles: DataFrame,
        text_model: TextModel,
        encoder: SequenceEncoder,
        by_line: bool = False,
    ) -> None:
        """Upsert movies, given one ``movie_text`` and ``last_line_id`` each. Only new or changed texts are encoded.

        With ``by_line``, rows no newer than the stored ``last_line_id`` are ignored. Idempotent per label.
        """
        if self._movies.has(label):
            return
        titles = stage(titles)
        existing_df = self._movies.read(only=titles.select("movie_id"))
        joined_df = titles.join(
            existing_df.select("movie_id", struct("*").alias("stored")),
            "movie_id",
            "left",
        )
        if by_line:
            joined_df = joined_df.filter(
                coalesce(col("last_line_id") > col("stored.last_line_id"), lit(True))
            )
        is_unchanged = col("movie_text").eqNullSafe(col("stored.movie_text"))
        changed_df = with_outcome(
            joined_df.filter(~is_unchanged), label, col("stored").isNotNull()
        ).drop("stored")
        changed_df = stage(
            embed_movies(text_model.with_vector(changed_df, "movie_text"), encoder)
        )
        line_id_updates = (
            col("stored").withField("last_line_id", col("last_line_id")).alias("stored")
        )
        line_id_updates = (
            joined_df.filter(is_unchanged).select(line_id_updates).select("stored.*")
        )
        self._members.apply(label, index_rows(changed_df, *self._codebooks))
        self._movies.apply(
            label, _with_embedding(changed_df).unionByName(line_id_updates)
        )
