import math
from collections import Counter
from itertools import count

import pytest
import xxhash

from reelrank.llm import queries
from reelrank.llm.mixing import Mixture, mix_sources
from tests.compare import get_executed_plan, collect_rows
from tests.llm.corpora import documents, generate_prose, with_edge_case_rows

SOURCE_COLUMN_DDL = ", source string"


def sample_poisson(doc_id: int, rate: float) -> int:
    remaining_mass = (
        (xxhash.xxh64_intdigest(f"0:{doc_id}".encode(), 42) >> 12) + 0.5
    ) / 2**52
    for n_copies in count():
        remaining_mass -= math.exp(
            n_copies * math.log(rate) - rate - math.lgamma(n_copies + 1)
        )
        if remaining_mass <= 0:
            return n_copies


def test_copy_counts_match_poisson_samples(spark, either_route):
    base_rows = with_edge_case_rows(
        [generate_prose(n, 20) for n in range(30)] + [generate_prose(30, 9000)]
    )
    rows = [
        (*row, [None, "web", "unwanted"][n % 3]) for n, row in enumerate(base_rows[:-1])
    ] + [(77, "tiny", "rare")]
    weights = {None: 1, "web": 2, "rare": 1, "absent": 5, "unwanted": 0}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += (len((text or "").encode()) + 1) * bool(weights[source])
    expected = Counter(
        (*row, copy + 1)
        for row in rows
        if weights[row[2]]
        for copy in range(
            sample_poisson(
                row[0], weights[row[2]] / 4 * 0.5 * sizes.total() / sizes[row[2]]
            )
        )
    )
    docs = documents(spark, rows, SOURCE_COLUMN_DDL)
    mixed_df = mix_sources(docs, Mixture(weights, epochs=0.5))
    assert mixed_df.select("document.*").columns == docs.columns
    copies = mixed_df.select(
        "document.doc_id", "document.text", "document.source", "copy"
    ).collect()
    assert Counter(map(tuple, copies)) == expected
    assert (77, "tiny", "rare", 1000) in expected


def test_source_proportions_match_targets_and_copies_are_shuffled(spark):
    rows = [
        (
            n if n % 7 else None,
            f"{n:09}",
            "hot" if n < 6400 else "mid" if n < 8000 else "low",
        )
        for n in range(8400)
    ]
    mixed_df = mix_sources(documents(spark, rows, SOURCE_COLUMN_DDL))
    actual = collect_rows(
        mixed_df.select("document.text", "document.source", "shuffle_key")
    )
    proportions = {
        source: n / len(actual)
        for source, n in Counter(row["source"] for row in actual).items()
    }
    assert proportions == pytest.approx(
        {"hot": 4 / 7, "mid": 2 / 7, "low": 1 / 7}, abs=0.02
    )
    assert len(actual) == pytest.approx(len(rows), rel=0.04)
    assert [row["shuffle_key"] for row in actual] == sorted(
        {row["shuffle_key"] for row in actual}
    )
    assert (
        sum(prev["text"] == curr["text"] for prev, curr in zip(actual, actual[1:])) < 10
    )
    assert "Python" not in get_executed_plan(
        mixed_df
    ) and "BroadcastHashJoin" in get_executed_plan(mixed_df)


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, [])).count() == 0
