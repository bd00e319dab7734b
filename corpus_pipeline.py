"""Five-stage pipeline from raw documents to shuffled training tokens. Each stage's output is materialized.

Every stage except the last returns input rows with the schema unchanged. Nulls, empty texts, duplicate rows and
empty tables are handled as documented by the operators in ``reelrank.llm``.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.corpus import read_corpus_table
from reelrank.llm.decontamination import drop_contaminated
from reelrank.llm.mixing import mix_sources
from reelrank.llm.quality import fit_quality_model
from reelrank.llm.queries import write_and_summarise_tokens
from reelrank.llm.simhash import drop_near_duplicates
from reelrank.session import build_session
from reelrank.settings import require
from reelrank.sources.scratch import stage
from reelrank.sources.storage import exists


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with classifiers co-trained on ``docs`` and ``labels``. Keep all if none is labelled."""
    return fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels")).keep(
        docs
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with less than 5% overlap with ``benchmark``, including documents with no words."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_and_shuffle(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch with rebalanced sources. A document may be dropped or repeated with the same id."""
    return mix_sources(docs).select("document.*")


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write all rows to token shards in mixture order, then read back each row's position and checksum."""
    return write_and_summarise_tokens(docs, out)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate_documents),
    ("source_mixing", mix_and_shuffle),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, each reading the materialized output of the previous one.

    Token shards are written to ``out``, which must not exist yet. If it is omitted, they only persist until the
    application exits.
    """
    require(
        out is None or not exists(spark, out),
        f"{out} exists already; name a new folder for the tokens",
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    *transforms, encode = (stage_fn for _, stage_fn in STAGES)
    for transform in transforms:
        docs = stage(transform(spark, docs, sf_dir))
    return stage(encode(spark, docs, sf_dir, out))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline as a job and write a ``documents`` table with each document's position in the shards."""
    parser = ArgumentParser(
        description="Turn raw documents into a shuffled stream of training tokens."
    )
    parser.add_argument(
        "--tables", required=True, help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="a new folder for the token shards"
    )
    args = parser.parse_args(argv)
    run(build_session(), args.tables, args.out).write.parquet(f"{args.out}/documents")


if __name__ == "__main__":
    main()
