import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import queries
from reelrank.llm.corpus import repartition_if_small
from reelrank.llm.packets import PACKET_SCHEMA, BucketPartitioner
from reelrank.llm.substring_dedup import remove_repeated_passages
from reelrank.sources.tables import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    generate_prose,
    with_edge_case_rows,
    split_words,
)


def brute_force_dedup(rows: list[tuple], window_size: int) -> list[dict]:
    tokenized_docs = [(doc_id, split_words(text, lower=False)) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window_size + 1):
            min_id_by_window.setdefault(
                tuple(words[start : start + window_size]), doc_id
            )
    expected = []
    for doc_id, words in tokenized_docs:
        removed = [False] * len(words)
        for start in range(len(words) - window_size + 1 if doc_id is not None else 0):
            if min_id_by_window[tuple(words[start : start + window_size])] < doc_id:
                removed[start : start + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__getitem__)
            if is_removed
        ]
        repeats = [dict(start=run[0], length=len(run)) for run in runs]
        text = " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        expected.append(
            dict(
                doc_id=doc_id,
                n_words=len(words),
                n_removed=sum(removed),
                repeats=repeats,
                text=text,
            )
        )
    return expected


def test_passages_at_every_alignment_match_brute_force(spark, either_route):
    passage = generate_prose(100, 50)
    near_miss = generate_prose(101, 49)
    long_text = generate_prose(102, 20_000)
    texts = [
        long_text,
        generate_prose(103, 7) + passage,
        long_text[:9000] + " edit " + long_text[9000:],
        "spam " * 300,
        "spam " * 60,
    ]
    texts += ["x " + "spam " * 50 + "y " + "spam " * 51, generate_prose(104, 60) * 2]
    for shift in range(27):
        shifted_passage = generate_prose(200 + shift, 50)
        texts += [
            f"{generate_prose(shift, shift)}{shifted_passage}u{shift} {near_miss}v{shift} {passage}",
            f"w{shift} {shifted_passage}",
        ]
    rows = with_edge_case_rows(texts)
    actual_df = remove_repeated_passages(
        documents(spark, rows).repartition(5), single_spaces=True
    )
    assert_same_rows(collect_rows(actual_df), brute_force_dedup(rows, 50))


@pytest.mark.parametrize(
    "size, buckets",
    [
        (1, None),
        (9, BucketPartitioner(1, 1)),
        (12, BucketPartitioner(11, 4, fan_out=3)),
    ],
)
def test_matches_brute_force_with_two_word_vocabulary(spark, size, buckets):
    rng = random.Random(size)
    rows = [
        (rng.randrange(40), " ".join(rng.choices("ab", k=rng.randint(0, 60))))
        for _ in range(50)
    ]
    actual_df = remove_repeated_passages(
        documents(spark, rows).repartition(4), size, True, buckets
    )
    assert_same_rows(collect_rows(actual_df), brute_force_dedup(rows, size))


def test_preserves_whitespace_in_remaining_text(spark):
    actual_df = remove_repeated_passages(
        documents(spark, [(1, "a b c"), (2, " x\n\na  b\tc y\nz a b c\n")]), 3
    )
    assert {row.doc_id: row.text for row in actual_df.collect()} == {
        1: "a b c",
        2: " x\n\ny\nz ",
    }


def test_handles_null_text_and_empty_input(spark):
    assert collect_rows(
        remove_repeated_passages(documents(spark, [(1, None)]))
    ) == brute_force_dedup([(1, None)], 50)
    assert remove_repeated_passages(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "buckets", [BucketPartitioner(6, 2), BucketPartitioner(6, 4, fan_out=2)]
)
def test_retried_task_output_is_independent_of_packet_order(spark, buckets):
    record_dtype = np.dtype([("bucket", "<u4"), ("value", "<u4")])
    records = np.array([(value % 6, value) for value in range(120)], record_dtype)
    packets = [
        tuple(row.values())
        for chunk in np.split(records, 10)
        for row in buckets.pack(chunk).to_pylist()
    ]

    def collect_bucket_values(input_packets: list[tuple]) -> list[list[int]]:
        delivered_df = buckets.deliver(
            create_local_df(spark, input_packets, PACKET_SCHEMA),
            record_dtype,
            lambda bucket_records: pa.record_batch(
                {"values": [bucket_records["value"].tolist()]}
            ),
            "values array<bigint>",
        )
        return sorted(row["values"] for row in delivered_df.collect())

    first_attempt = collect_bucket_values(packets)
    assert sorted(map(sorted, first_attempt)) == [
        list(range(bucket, 120, 6)) for bucket in range(6)
    ]
    assert collect_bucket_values(packets[::-1]) == first_attempt


def test_repartition_if_small_sorts_within_partitions(spark):
    ids = random.Random(0).sample(range(50), 50)
    repartitioned_df = repartition_if_small(
        documents(spark, [(doc_id, "text") for doc_id in ids]), ["doc_id"]
    )
    actual = repartitioned_df.selectExpr(
        "spark_partition_id() AS task", "doc_id"
    ).collect()
    assert (
        actual == sorted(actual)
        and len(actual) == 50
        and actual[0].task < actual[-1].task
    )
