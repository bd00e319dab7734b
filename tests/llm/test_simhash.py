from itertools import combinations

import numpy as np
import pytest
import xxhash

from reelrank.llm import queries
from reelrank.llm.simhash import (
    PivotTable,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_texts,
)
from reelrank.sources.tables import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    find_connected_components,
    documents,
    generate_prose,
    with_edge_case_rows,
    split_words,
)


def compute_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & 1 << bit) > len(hashes)
    )


def find_near_duplicate_groups(
    fingerprints: list[int], max_distance: int = 4
) -> list[set[int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return find_connected_components(
        len(fingerprints),
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ),
    )


def brute_force_dedup(rows: list[tuple]) -> list[dict]:
    fingerprints = [compute_simhash(text) for _, text in rows]
    expected = []
    for row, fingerprint, group in zip(
        rows, fingerprints, find_near_duplicate_groups(fingerprints)
    ):
        canonical_row = min(
            (rows[member] for member in group), key=lambda row: (row[0] is None, row[0])
        )
        expected.append(
            dict(
                doc_id=row[0],
                fingerprint=f"{fingerprint:016x}",
                component_id=canonical_row[0],
                kept=row == canonical_row,
            )
        )
    return expected


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    long_text = generate_prose(0, 2000)
    extended_texts = [long_text + generate_prose(1, 12 * step) for step in range(25)]
    short_texts = ["A", "b c d", "b  C\nd"]
    return with_edge_case_rows(
        [
            generate_prose(2, 50),
            generate_prose(3, 30_000),
            *extended_texts,
            long_text.upper(),
            *short_texts,
            "x y " * 900,
        ]
    )


def test_duplicate_groups_match_brute_force(spark, rows):
    assert_same_rows(
        collect_rows(find_near_duplicate_texts(documents(spark, rows))),
        brute_force_dedup(rows),
    )


def test_keeps_exactly_one_row_per_group(spark, rows, either_route):
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    expected = {
        row for row, result in zip(rows, brute_force_dedup(rows)) if result["kept"]
    }
    assert deduped_df.columns == docs.columns
    assert sorted((row[:2] for row in deduped_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(
    "n_fingerprints, max_distance, slice_rows",
    [(0, 4, 16), (10**10, 4, 4096), (0, 7, 4096)],
)
def test_links_preserve_components_across_table_sizes_and_skewed_buckets(
    spark, n_fingerprints, max_distance, slice_rows
):
    rng = np.random.default_rng(5)
    base_hashes = rng.integers(0, 2**64, 120, np.uint64).tolist()
    flip_masks = [
        sum(
            1 << int(bit) for bit in rng.choice(64, max_distance + n % 2, replace=False)
        )
        for n in range(120)
    ]
    cluster = [
        base_hashes[0] ^ int(low_bits) for low_bits in rng.integers(0, 1 << 20, 150)
    ]
    fingerprints = sorted(
        {
            *base_hashes,
            *(value ^ mask for value, mask in zip(base_hashes, flip_masks)),
            *cluster,
        }
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_local_df(spark, list(zip(signed)), "fingerprint bigint")
    links = link_fingerprints(
        fingerprints_df, PivotTable.sized(n_fingerprints, max_distance), slice_rows
    ).collect()
    assert find_connected_components(
        len(fingerprints), (map(signed.index, link) for link in links)
    ) == find_near_duplicate_groups(fingerprints, max_distance)


def test_handles_empty_input(spark):
    assert find_near_duplicate_texts(documents(spark, [])).count() == 0
