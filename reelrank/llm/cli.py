"""CLI for the corpus operators. Each job reads one Parquet table and writes a new one, so jobs can be chained."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelrank.llm.corpus import read_corpus
from reelrank.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from reelrank.llm.embedding_dedup import find_near_duplicate_vectors
from reelrank.llm.language import LanguageModel
from reelrank.llm.lattice import PieceModel
from reelrank.llm.licenses import known_licenses, read_license_files, detect_licenses
from reelrank.llm.likelihood import score_likelihood
from reelrank.llm.mixing import Mixture, mix_sources
from reelrank.llm.quality import CoTrainingSettings, fit_quality_model, score_quality
from reelrank.llm.simhash import drop_near_duplicates, find_near_duplicate_texts
from reelrank.llm.substring_dedup import remove_repeated_passages
from reelrank.llm.token_shards import TokenShards
from reelrank.session import build_session
from reelrank.settings import require
from reelrank.sources.storage import exists

_OPTIONS = {
    "table": dict(required=True, help="the table to work on"),
    "out": dict(required=True, help="a new folder to write to"),
    "keep": dict(
        action="store_true",
        help="write the documents that stay, instead of a report on all",
    ),
    "labels": dict(required=True, help="table of doc_id and quality (0 or 1)"),
    "metadata": dict(
        nargs="+",
        default=CoTrainingSettings.metadata,
        help="the columns that describe a page",
    ),
    "examples": dict(
        help="table of text and lang to learn from (default: the table itself)"
    ),
    "min-margin": dict(
        type=float, default=0.02, help="the share of bytes by which a language must win"
    ),
    "license-files": dict(
        help="folder of further licence texts, each named after its licence"
    ),
    "vocabulary": dict(required=True, help="a SentencePiece model file"),
    "shingle-words": dict(type=int, default=4, help="words per shingle"),
    "max-distance": dict(
        type=int, default=4, help="the most bits in which linked fingerprints differ"
    ),
    "cosine": dict(type=float, default=0.9, help="the least cosine of linked vectors"),
    "passage-words": dict(
        type=int, default=50, help="the shortest passage that is removed"
    ),
    "benchmark": dict(required=True, help="table of item_id and text"),
    "window-words": dict(
        type=int,
        default=ContaminationRule.window_words,
        help="words per window of an item",
    ),
    "containment": dict(
        type=float,
        help="the share of a window's shingles that counts (default: word for word)",
    ),
    "weights": dict(
        type=json.loads,
        help="JSON object of weights by source (default: the root of each one's size)",
    ),
    "epochs": dict(
        type=float,
        default=Mixture.epochs,
        help="the mixture's size as a multiple of its sources'",
    ),
    "seed": dict(type=int, default=0),
    "tokenizer": dict(required=True, help="a tokenizers file"),
    "end-id": dict(type=int, required=True, help="the id that ends each document"),
}


def _run_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Score documents by quality, or keep the good ones."""
    inputs = (
        docs,
        read_corpus(docs.sparkSession, args.labels),
        CoTrainingSettings(tuple(args.metadata)),
    )
    return (
        fit_quality_model(*inputs).keep(docs) if args.keep else score_quality(*inputs)
    )


def _run_language_id(docs: DataFrame, args: Namespace) -> DataFrame:
    """Identify each document's language."""
    examples = read_corpus(docs.sparkSession, args.examples) if args.examples else docs
    return LanguageModel.fit(examples).identify(docs, args.min_margin)


def _run_license_scan(docs: DataFrame, args: Namespace) -> DataFrame:
    """Find the known licences in each document."""
    licenses = known_licenses(docs.sparkSession)
    if args.license_files:
        licenses = licenses.unionByName(
            read_license_files(docs.sparkSession, args.license_files)
        )
    return detect_licenses(docs, licenses)


def _run_likelihood(docs: DataFrame, args: Namespace) -> DataFrame:
    """Score each document by a subword language model."""
    return score_likelihood(docs, PieceModel.read(args.vocabulary))


def _run_text_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Group near copies, or keep one of each group."""
    return (drop_near_duplicates if args.keep else find_near_duplicate_texts)(
        docs, args.shingle_words, args.max_distance
    )


def _run_embedding_dedup(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Group near-duplicate embeddings."""
    return find_near_duplicate_vectors(embeddings, args.cosine, seed=args.seed)


def _run_substring_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Cut the passages that an earlier document already holds."""
    return remove_repeated_passages(docs, args.passage_words)


def _run_decontamination(docs: DataFrame, args: Namespace) -> DataFrame:
    """Find benchmark passages, or keep the documents that aren't contaminated by them."""
    benchmark = read_corpus(docs.sparkSession, args.benchmark)
    rule = ContaminationRule(args.window_words, containment=args.containment)
    return (drop_contaminated if args.keep else find_contamination)(
        docs, benchmark, rule
    )


def _run_mixing(docs: DataFrame, args: Namespace) -> DataFrame:
    """Repeat or skip documents to give each source its share, and shuffle them."""
    return mix_sources(
        docs, Mixture(args.weights, epochs=args.epochs, seed=args.seed)
    ).select("document.*")


def _run_tokenization(docs: DataFrame, args: Namespace) -> None:
    """Write the documents, in their order, as compressed token shards."""
    TokenShards.write(docs, args.out, args.tokenizer, args.end_id)


_COMMANDS = {
    "quality": (_run_quality, "labels", "metadata", "keep"),
    "languages": (_run_language_id, "examples", "min-margin"),
    "licenses": (_run_license_scan, "license-files"),
    "likelihood": (_run_likelihood, "vocabulary"),
    "near-copies": (_run_text_dedup, "shingle-words", "max-distance", "keep"),
    "near-vectors": (_run_embedding_dedup, "cosine", "seed"),
    "passages": (_run_substring_dedup, "passage-words"),
    "contamination": (
        _run_decontamination,
        "benchmark",
        "window-words",
        "containment",
        "keep",
    ),
    "mix": (_run_mixing, "weights", "epochs", "seed"),
    "tokens": (_run_tokenization, "tokenizer", "end-id"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Fails if the output directory already exists."""
    parser = ArgumentParser(
        prog="python -m reelrank.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ("table", "out", *options):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    spark = build_session()
    require(
        not exists(spark, args.out), f"{args.out} exists already; name a new folder"
    )
    if (result := args.run(read_corpus(spark, args.table), args)) is not None:
        result.write.parquet(args.out)
