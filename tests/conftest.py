"""Spark session fixtures and the test cases used to compare full queries with SQL or brute-force references.

A case is a directory of input tables. The tests generate ``odd`` and its variants with empty tables; ``sf0.001``,
``sf0.01`` and ``sf0.1`` are read from TEST_DATA_DIR. The ``+spread`` suffix lowers the size thresholds so that every
operator takes its code path for large or skewed data. ``--cases=sf0.01,odd+spread`` runs all comparisons on the
given cases instead of their defaults.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
import pytest
from pyspark.sql import SparkSession

from reelrank.session import BROADCAST_BYTES, HOT_KEY_ROWS, TILE_ROWS, build_session

DISTRIBUTED_CONF = {
    BROADCAST_BYTES: "0",
    HOT_KEY_ROWS: "12",
    TILE_ROWS: "16",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}

# Maps each generated case to the tables it leaves empty.
SYNTHETIC_CASES = {
    "odd": (),
    "unrated": ("ratings",),
    "orphans": ("movies", "user_profiles"),
    "empty": (
        "ratings",
        "movies",
        "user_profiles",
        "file_lines",
        "requests",
        "logged_scores",
    ),
}


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--cases", help="comma-separated cases for every comparison of a whole query"
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "case" in metafunc.fixturenames:
        selected = metafunc.config.getoption("--cases", None)
        marker = metafunc.definition.get_closest_marker("cases")
        metafunc.parametrize(
            "case",
            selected.split(",") if selected else marker.args if marker else ["odd"],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        # Short jobs don't benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.unix.domain.socket.enabled": "true",
        # Use an unusual time zone to check that results don't depend on it.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return build_session("local[4,2]", settings)


@pytest.fixture(params=["whole", "spread"])
def either_route(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the default thresholds, then with every key treated as hot and broadcasting disabled."""
    with override_spark_conf(
        spark,
        (
            {**DISTRIBUTED_CONF, HOT_KEY_ROWS: "0", TILE_ROWS: "2"}
            if request.param == "spread"
            else {}
        ),
    ):
        yield
