"""Queries for indexing movie text vectors and running exact and approximate nearest-neighbour search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, lit, posexplode

from reelrank.operators.catalogue import Catalogue
from reelrank.operators.cell_index import CellIndex, fit_quantiser
from reelrank.operators.cell_search import CellSearch
from reelrank.operators.search import Queries
from reelrank.operators.serving import with_titles
from reelrank.queries.inputs import read_accepted_requests, build_text_catalogue
from reelrank.session import run_concurrently
from reelrank.settings import DEFAULTS, SearchSettings
from reelrank.sources.scratch import create_scratch_dir, stage
from reelrank.sources.storage import write_table

_PQ_SEARCH_SETTINGS = SearchSettings(method="codes")


def _load_vector_queries(spark: SparkSession, folder: str) -> Queries:
    requests = read_accepted_requests(spark, folder, "search_items")
    vector = col("embedding").cast("array<double>").alias("vector")
    queries = stage(
        requests.select(
            col("request_id").alias("query_id"), vector, "top_k", "exclude_item_ids"
        )
    )
    exclusions = queries.select(
        "query_id", explode("exclude_item_ids").alias("movie_id")
    )
    return Queries(queries.drop("exclude_item_ids"), exclusions)


def _materialize_index(catalogue: Catalogue, search: SearchSettings) -> CellIndex:
    spark = catalogue.titles.sparkSession
    index_dir = create_scratch_dir(spark, "index")
    CellIndex.fit(
        stage(catalogue.embedded), catalogue.text_vectors.width, search
    ).write(index_dir)
    return CellIndex.read(spark, index_dir)


def topk_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact top-k movies by cosine similarity, applying each search request's exclusions and limit."""
    catalogue, queries = run_concurrently(
        spark,
        lambda: build_text_catalogue(spark, folder).ready(),
        lambda: _load_vector_queries(spark, folder),
    )
    return with_titles(catalogue.search(queries), catalogue.titles)


def ivf_index(
    spark: SparkSession, folder: str, search: SearchSettings = DEFAULTS.search
) -> DataFrame:
    """Build an inverted file (IVF) index and return each movie's cell and similarity to the cell centroid."""
    index = _materialize_index(build_text_catalogue(spark, folder), search)
    centroids = index.cells.to_table(spark).select(
        col("code").alias("cell"), col("centre").alias("centroid")
    )
    n_cells = lit(index.cells.centres.shape[1]).alias("n_cells")
    return index.members.join(centroids, "cell").select(
        "movie_id", n_cells, "cell", "centroid", "similarity"
    )


def pq_codes(
    spark: SparkSession, folder: str, search: SearchSettings = DEFAULTS.search
) -> DataFrame:
    """Return each movie's one-byte product quantisation (PQ) code and squared error for each subspace."""
    catalogue = build_text_catalogue(spark, folder)
    scratch_dir = create_scratch_dir(spark, "codes")
    movies = stage(catalogue.embedded)
    quantiser = fit_quantiser(movies, catalogue.text_vectors.width, search)
    quantised = movies.select(
        "movie_id", quantiser.assign("vector").alias("nearest")
    ).select("movie_id", "nearest.*")
    codes, codebooks = run_concurrently(
        spark,
        lambda: write_table(quantised, f"{scratch_dir}/codes"),
        lambda: quantiser.write(spark, f"{scratch_dir}/codebooks"),
    )
    subspace_codes = codes.select(
        "movie_id", "fits", posexplode("codes").alias("subspace", "code")
    )
    return subspace_codes.join(
        codebooks.toDF("subspace", "code", "codeword"), ["subspace", "code"]
    ).select(
        "movie_id",
        "subspace",
        "code",
        "codeword",
        get("fits", "subspace").alias("sq_error"),
    )


def ann_search(
    spark: SparkSession, folder: str, search: SearchSettings = _PQ_SEARCH_SETTINGS
) -> DataFrame:
    """Run approximate IVF-PQ search for each request, computing exact scores only for the shortlisted candidates."""
    catalogue = build_text_catalogue(spark, folder)
    index, queries = run_concurrently(
        spark,
        lambda: _materialize_index(catalogue, search),
        lambda: _load_vector_queries(spark, folder),
    )
    return with_titles(CellSearch(index, search).approximate(queries), catalogue.titles)


def ann_probe_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure recall and search cost for each request as the number of probed cells increases."""
    catalogue = build_text_catalogue(spark, folder)
    index, queries, _ = run_concurrently(
        spark,
        lambda: _materialize_index(catalogue, DEFAULTS.search),
        lambda: _load_vector_queries(spark, folder),
        catalogue.ready,
    )
    sweep = CellSearch(index).probe_sweep(
        queries, catalogue.search(queries), [1, 2, 4, 8]
    )
    return sweep.withColumnRenamed("query_id", "request_id")
