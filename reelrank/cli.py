"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelrank.operators.text_models import TextModel, TokenVectors
from reelrank.plans import evaluate, export, prepare, refresh, serve, train, tune
from reelrank.plans.any_log import Columns
from reelrank.session import build_session
from reelrank.settings import DEFAULTS, Settings, require
from reelrank.sources.storage import read_json
from reelrank.sources.tables import Dataset, read_dataset, read_table
from reelrank.stores.bundle import DEFAULT_MODEL_NAME, ModelBundle
from reelrank.stores.checkpoints import Checkpoint, load_checkpoint
from reelrank.stores.text_models import load_text_model
from reelrank.stores.training_set import TrainingSet
from reelrank.streaming.batches import read_stream
from reelrank.streaming.ingest import RatingIngest
from reelrank.streaming.serving import RequestStream

_OPTIONS = {
    "tables": dict(required=True, help="folder of input tables"),
    "files": dict(
        required=True, help="folder with movies.dat, users.dat and ratings.dat"
    ),
    "inbox": dict(required=True, help="folder in which files land"),
    "out": dict(required=True, help="folder to write to"),
    "prepared": dict(
        help="take ratings, movies and users from the output of a preparation instead"
    ),
    "columns": dict(
        help="take the tables log, items and users instead; this JSON file names their columns"
    ),
    "text-model": dict(
        help="folder of a saved text model, instead of the token vectors among the tables"
    ),
    "settings": dict(help="JSON file of settings by section"),
    "set": dict(
        action="append",
        default=[],
        metavar="SECTION.NAME=VALUE",
        help="change one setting",
    ),
    "checkpoint": dict(help="checkpoint table (default: the one among the tables)"),
    "ckpt-id": dict(
        type=int, help="which checkpoint of that table (default: the highest)"
    ),
    "fine-tune": dict(
        action="store_true", help="start from the checkpoint instead of random weights"
    ),
    "training-set": dict(
        help="folder of a training set to share between runs (default: inside the run's)"
    ),
    "overwrite": dict(action="store_true", help="rebuild finished tables too"),
    "max-epochs": dict(type=int, help="a new limit for the run"),
    "trials": dict(type=int, default=8),
    "subset": dict(
        nargs="+",
        choices=evaluate.EVALUATED_SUBSETS,
        default=evaluate.EVALUATED_SUBSETS,
    ),
    "top-k": dict(type=int, help="movies per user"),
    "exclusions": dict(help="table of further (user_id, movie_id) pairs to leave out"),
    "registry": dict(required=True, help="folder of bundles"),
    "name": dict(default=DEFAULT_MODEL_NAME, help="the model's name"),
    "version": dict(help="the bundle's version (default: the latest)"),
    "interval": dict(
        help="keep polling this often, as in '30 seconds' (default: stop once caught up)"
    ),
}
_DATA_OPTIONS = ("tables", "prepared", "columns", "text-model", "settings", "set")
_CHECKPOINT_OPTIONS = ("checkpoint", "ckpt-id")
_BUNDLE_OPTIONS = ("registry", "name", "version")


def _changes(spark: SparkSession, args: Namespace) -> dict[str, dict]:
    """Return the overrides from ``--settings`` and ``--set``, grouped by section."""
    overrides = read_json(spark, args.settings) if args.settings else {}
    for assignment in args.set:
        key, raw_value = assignment.split("=", 1)
        section, name = key.split(".")
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        overrides.setdefault(section, {})[name] = value
    return overrides


def _settings(spark: SparkSession, args: Namespace) -> Settings:
    return DEFAULTS.updated(**_changes(spark, args))


def _load_dataset(spark: SparkSession, args: Namespace) -> Dataset:
    require(not (args.prepared and args.columns), "give either --prepared or --columns")
    if args.columns:
        tables = (
            spark.read.parquet(f"{args.tables}/{name}.parquet")
            for name in ("log", "items", "users")
        )
        return Columns(**read_json(spark, args.columns)).training_dataset(*tables)
    return (
        prepare.read_prepared(spark, args.prepared)
        if args.prepared
        else read_dataset(spark, args.tables)
    )


def _load_dataset_and_text_model(
    spark: SparkSession, args: Namespace
) -> tuple[Dataset, TextModel]:
    dataset = _load_dataset(spark, args)
    if args.text_model:
        return dataset, load_text_model(spark, args.text_model)
    return dataset, TokenVectors.read(spark, args.tables)


def _load_checkpoint(spark: SparkSession, args: Namespace) -> Checkpoint:
    checkpoints_df = spark.read.parquet(
        args.checkpoint or f"{args.tables}/encoder_checkpoints.parquet"
    )
    return load_checkpoint(checkpoints_df, args.ckpt_id, _settings(spark, args))


def _load_checkpoint_for_search(spark: SparkSession, args: Namespace) -> Checkpoint:
    """Load a checkpoint and apply search overrides. Other settings are tied to the weights and cannot change."""
    checkpoint = _load_checkpoint(spark, args)
    overrides = _changes(spark, args)
    updated = checkpoint.updated(search=overrides.get("search", {}))
    only_search_changed = updated.settings.updated(**overrides) == updated.settings
    require(
        only_search_changed,
        "only the search settings of a trained checkpoint can be changed",
    )
    return updated


def _load_bundle(spark: SparkSession, args: Namespace) -> ModelBundle:
    return ModelBundle.load(spark, args.registry, args.name, args.version)


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Write the prepared ratings, movies and users from the input tables."""
    tables = prepare.prepare_tables(
        read_dataset(spark, args.tables),
        args.out,
        _settings(spark, args),
        args.overwrite,
    )
    print(*(f"{name}: {table.outcome}" for name, table in tables.items()), sep="\n")


def _prepare_files(spark: SparkSession, args: Namespace) -> None:
    """Write the prepared ratings, movies and users from three delimited files."""
    tables = prepare.prepare_files(
        spark, args.files, args.out, _settings(spark, args), args.overwrite
    )
    print(*(f"{name}: {table.outcome}" for name, table in tables.items()), sep="\n")


def _fit(spark: SparkSession, args: Namespace) -> None:
    """Train an encoder and write its best checkpoint."""
    checkpoint = _load_checkpoint(spark, args) if args.fine_tune else None
    run = train.fit(
        *_load_dataset_and_text_model(spark, args),
        args.out,
        _settings(spark, args),
        checkpoint,
        args.training_set,
    )
    print(
        f"trained {run.finished_epochs()[-1]} epochs; the best checkpoint is {run.checkpoint_path()}"
    )


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Continue a stopped training run."""
    run = train.resume(spark, args.out, args.max_epochs, args.training_set)
    print(
        f"trained {run.finished_epochs()[-1]} epochs; the best checkpoint is {run.checkpoint_path()}"
    )


def _tune(spark: SparkSession, args: Namespace) -> None:
    """Search for the settings with the best validation NDCG."""
    settings = _settings(spark, args).updated(train={"validate": True})
    training_set = TrainingSet.prepare(
        *_load_dataset_and_text_model(spark, args), f"{args.out}/data", settings
    )
    tune.tune(training_set, tune.draw_trials(args.trials, settings), args.out).show(
        args.trials
    )


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Report a checkpoint's six ranking metrics."""
    evaluate.evaluate(
        *_load_dataset_and_text_model(spark, args),
        _load_checkpoint_for_search(spark, args),
        args.out,
        args.subset,
    ).show()


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Write a checkpoint's recommendations for every active user."""
    exclusions = spark.read.parquet(args.exclusions) if args.exclusions else None
    evaluate.predict(
        *_load_dataset_and_text_model(spark, args),
        _load_checkpoint_for_search(spark, args),
        args.out,
        args.top_k,
        exclusions,
    )


def _fit_and_predict(spark: SparkSession, args: Namespace) -> None:
    """Prepare, train, test and predict in one run."""
    train.fit_and_predict(
        *_load_dataset_and_text_model(spark, args), args.out, _settings(spark, args)
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Package a checkpoint and both stores as a new version of a bundle."""
    checkpoint = _load_checkpoint_for_search(spark, args)
    bundle = export.export_bundle(
        *_load_dataset_and_text_model(spark, args), checkpoint, args.registry, args.name
    )
    print(f"{bundle.name}:{bundle.version}")


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply the delivery in the table file_lines to a bundle's stores."""
    bundle = _load_bundle(spark, args)
    file_lines = read_table(spark, args.tables, "file_lines")
    movies = refresh.refresh_items(
        bundle.item_store, file_lines, bundle.text_model, bundle.checkpoint.encoder
    )
    for name, result_df in {
        "movies": movies,
        "users": refresh.refresh_users(bundle.user_store, file_lines),
    }.items():
        print(name, dict(sorted(result_df.groupBy("outcome").count().collect())))


def _retrain_index(spark: SparkSession, args: Namespace) -> None:
    """Fit a bundle's search index anew to all its movies, and clear out what deliveries have superseded."""
    _load_bundle(spark, args).item_store.retrain()


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Answer the table requests from a bundle."""
    responses = serve.serve(
        _load_bundle(spark, args), read_table(spark, args.tables, "requests"), args.out
    )
    responses.groupBy("status").count().show()


def _serve_stream(spark: SparkSession, args: Namespace) -> None:
    """Answer Parquet files of requests as they land."""
    requests = read_stream(spark, args.inbox, "requests")
    RequestStream(_load_bundle(spark, args), args.out).start(
        requests, args.interval
    ).awaitTermination()


def _ingest_stream(spark: SparkSession, args: Namespace) -> None:
    """Load text files of ratings as they land."""
    queries = RatingIngest(spark, args.out).start(args.inbox, args.interval)
    spark.streams.awaitAnyTermination()
    for query in queries:
        query.awaitTermination()


_COMMANDS = {
    "prepare": (_prepare, "tables", "out", "settings", "set", "overwrite"),
    "prepare-files": (_prepare_files, "files", "out", "settings", "set", "overwrite"),
    "fit": (
        _fit,
        *_DATA_OPTIONS,
        "out",
        "training-set",
        "fine-tune",
        *_CHECKPOINT_OPTIONS,
    ),
    "resume": (_resume, "out", "training-set", "max-epochs"),
    "tune": (_tune, *_DATA_OPTIONS, "out", "trials"),
    "evaluate": (_evaluate, *_DATA_OPTIONS, "out", *_CHECKPOINT_OPTIONS, "subset"),
    "predict": (
        _predict,
        *_DATA_OPTIONS,
        "out",
        *_CHECKPOINT_OPTIONS,
        "top-k",
        "exclusions",
    ),
    "fit-and-predict": (_fit_and_predict, *_DATA_OPTIONS, "out"),
    "export": (_export, *_DATA_OPTIONS, *_CHECKPOINT_OPTIONS, "registry", "name"),
    "refresh": (_refresh, "tables", *_BUNDLE_OPTIONS),
    "retrain-index": (_retrain_index, *_BUNDLE_OPTIONS),
    "serve": (_serve, "tables", "out", *_BUNDLE_OPTIONS),
    "serve-stream": (_serve_stream, "inbox", "out", *_BUNDLE_OPTIONS, "interval"),
    "ingest-stream": (_ingest_stream, "inbox", "out", "interval"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = ArgumentParser(
        prog="reelrank", description="Sequence-based movie recommendation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.run(build_session(), args)
