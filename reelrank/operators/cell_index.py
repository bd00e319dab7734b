"""Inverted file (IVF) index of movies clustered into cells, with optional product quantisation (Jégou et al., 2011)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.clustering import Codebooks
from reelrank.session import run_concurrently
from reelrank.settings import DEFAULTS, SearchSettings
from reelrank.sources.storage import read_committed_table, write_table

MEMBER_ORDER = ("cell", "movie_id")

_CODES_PER_SLICE = 256
_SLICE_WIDTH = 8


def default_cell_count(n_movies: int) -> int:
    """Return the largest power of two that does not exceed the square root of the catalogue size."""
    return 1 << (max(n_movies, 1).bit_length() - 1) // 2


def fit_quantiser(
    movies: DataFrame, width: int, settings: SearchSettings = DEFAULTS.search
) -> Codebooks:
    """Fit product quantisation (PQ) codebooks that compress a vector to one byte per subspace."""
    n_subspaces = settings.subspaces or max(1, width // _SLICE_WIDTH)
    return Codebooks.fit(
        movies,
        width,
        _CODES_PER_SLICE,
        n_subspaces,
        by_cosine=False,
        seed=settings.seed,
    )


def index_rows(
    movies: DataFrame, cells: Codebooks, quantiser: Codebooks | None = None
) -> DataFrame:
    """Return each ``movie_id`` and ``vector`` with its ``cell``, centroid ``similarity`` and optional PQ ``codes``."""
    assigned = movies.withColumn("nearest", cells.assign("vector")).selectExpr(
        "movie_id",
        "vector",
        "nearest.codes[0] AS cell",
        "nearest.fits[0] AS similarity",
    )
    return (
        assigned.withColumn("codes", quantiser.assign("vector")["codes"])
        if quantiser
        else assigned
    )


@dataclass(frozen=True)
class CellIndex:
    """Cell centroids, member rows from ``index_rows``, and the quantiser if the rows have PQ codes."""

    cells: Codebooks
    members: DataFrame
    quantiser: Codebooks | None = None

    @classmethod
    def fit(
        cls, movies: DataFrame, width: int, settings: SearchSettings = DEFAULTS.search
    ) -> CellIndex:
        """Index a materialised table of ``movie_id`` and unit ``vector``, with PQ codes if the search method uses them.

        Zero vectors are assigned to cell 0.
        """
        n_cells = settings.cells or default_cell_count(movies.count())
        cells, quantiser = run_concurrently(
            movies.sparkSession,
            lambda: Codebooks.fit(
                movies, width, n_cells, 1, by_cosine=True, seed=settings.seed
            ),
            lambda: (
                fit_quantiser(movies, width, settings)
                if settings.method == "codes"
                else None
            ),
        )
        return cls(cells, index_rows(movies, cells, quantiser), quantiser)

    def write_codebooks(self, path: str) -> None:
        """Write the centroids and, if present, the PQ codebooks."""
        spark = self.members.sparkSession
        run_concurrently(
            spark,
            lambda: self.cells.write(spark, f"{path}/centroids"),
            lambda: self.quantiser and self.quantiser.write(spark, f"{path}/codebooks"),
        )

    def write(self, path: str) -> None:
        """Write the centroids, the members sorted by cell and, if present, the PQ codebooks."""
        run_concurrently(
            self.members.sparkSession,
            lambda: self.write_codebooks(path),
            lambda: write_table(self.members.orderBy(*MEMBER_ORDER), f"{path}/members"),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> CellIndex:
        """Load a saved index from ``path``."""
        cells = Codebooks.read(spark, f"{path}/centroids", by_cosine=True)
        members = read_committed_table(spark, f"{path}/members")
        if "codes" not in members.columns:
            return cls(cells, members)
        return cls(
            cells, members, Codebooks.read(spark, f"{path}/codebooks", by_cosine=False)
        )
