"""Movie catalogue embeddings and vector search."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from reelrank.operators.cell_index import CellIndex
from reelrank.operators.cell_search import CellSearch
from reelrank.operators.encoder import SequenceEncoder
from reelrank.operators.features import build_text_vector_table
from reelrank.operators.search import Queries, broadcast_search
from reelrank.operators.text_models import TextModel
from reelrank.operators.vector_table import VectorTable
from reelrank.session import run_concurrently
from reelrank.settings import DEFAULTS, SearchSettings
from reelrank.sources.scratch import stage


def embed_movies(movies: DataFrame, encoder: SequenceEncoder) -> DataFrame:
    """Add ``vector``, the double-precision embedding of each movie's ``text_vector``."""
    return movies.withColumn("vector", encoder.embed_single("text_vector"))


@dataclass(frozen=True)
class Catalogue:
    """Movie ``titles``, the text vectors used to build user sequences, and the ``embedded`` vectors used for search."""

    titles: DataFrame
    text_vectors: VectorTable
    embedded: DataFrame
    settings: SearchSettings = DEFAULTS.search
    index: CellIndex | None = None

    @classmethod
    def of(
        cls,
        movies: DataFrame,
        width: int,
        settings: SearchSettings = DEFAULTS.search,
        text_model: TextModel | None = None,
    ) -> Catalogue:
        """Build a catalogue that searches on ``text_vector``, the text model's embedding of each ``movie_text``."""
        text_vectors = build_text_vector_table(movies, "movie", width, text_model)
        embeddings = text_vectors.rows.toDF("movie_id", "vector")
        return cls(
            movies.select("movie_id", "movie_text"), text_vectors, embeddings, settings
        )

    def embedded_by(self, encoder: SequenceEncoder) -> Catalogue:
        """Return a copy of the catalogue that searches on the given encoder's embeddings."""
        embeddings = embed_movies(
            self.text_vectors.rows.toDF("movie_id", "text_vector"), encoder
        )
        return replace(self, embedded=embeddings.drop("text_vector"), index=None)

    @cached_property
    def _vectors(self) -> VectorTable:
        return VectorTable(self.embedded, "movie_id", "vector", self.text_vectors.width)

    @cached_property
    def _cell_search(self) -> CellSearch:
        if self.index:
            return CellSearch(self.index, self.settings)
        index = CellIndex.fit(
            stage(self.embedded), self.text_vectors.width, self.settings
        )
        return CellSearch(
            replace(index, members=stage(index.members, lasting=True)), self.settings
        )

    def searched_by(self, method: str) -> Catalogue:
        """Return the catalogue configured with the given search method."""
        return (
            self
            if method == self.settings.method
            else replace(self, settings=replace(self.settings, method=method))
        )

    @property
    def _is_scanned(self) -> bool:
        """Whether to run exact search as a full scan. Above the broadcast limit, the index gives the same results."""
        return self.settings.method == "exact" and self._vectors.is_small

    def ready(self) -> Catalogue:
        """Eagerly build the broadcast or index needed by the first search, so setup can overlap with other work."""
        _ = self._vectors.broadcast if self._is_scanned else self._cell_search
        return self

    def search(self, queries: Queries) -> DataFrame:
        """Return the top-k results for each query using the configured search method."""
        if self._is_scanned:
            return broadcast_search(queries, self._vectors)
        searcher, vectors = run_concurrently(
            self.titles.sparkSession,
            lambda: self._cell_search,
            lambda: stage(queries.vectors),
        )
        if self.settings.method == "exact":
            return searcher.exact(Queries(vectors, stage(queries.exclusions)))
        return searcher.approximate(Queries(vectors, queries.exclusions))
