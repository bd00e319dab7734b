import random
from fractions import Fraction
from itertools import count

import pytest

from reelrank.llm import queries
from reelrank.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from reelrank.sources.tables import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    generate_prose,
    with_edge_case_rows,
    split_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def meets_containment_threshold(
    window: list[str], span: list[str], containment: Fraction | None
) -> bool:
    if containment is None or len(span) < len(window):
        return span == window
    window_shingles, span_shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))]
        for words in (window, span)
    )
    return sum(
        shingle in span_shingles for shingle in window_shingles
    ) >= containment * len(window_shingles)


def brute_force_decontaminate(
    rows: list[tuple],
    items: list[tuple],
    window_size: int = 13,
    containment: Fraction | None = None,
) -> list[dict]:
    tokenized_items = [
        (item_id, split_words(text, WORD_PATTERN)) for item_id, text in items
    ]
    windows = [
        (item_id, tokens[n : n + window_size])
        for item_id, tokens in tokenized_items
        for n in range(max(len(tokens) - window_size + 1, bool(tokens)))
    ]
    expected = []
    for doc_id, text in rows:
        words = split_words(text, WORD_PATTERN)
        candidates = [
            (item, n, window) for item, window in windows for n in range(len(words))
        ]
        matches = [
            (item, n, len(window))
            for item, n, window in candidates
            if meets_containment_threshold(
                window, words[n : n + len(window)], containment
            )
        ]
        hit_positions = {
            pos
            for _, offset, length in matches
            for pos in range(offset, offset + length)
        }
        starts, n_hit = sorted(
            pos for pos in hit_positions if pos - 1 not in hit_positions
        ), len(hit_positions)
        spans = [
            dict(
                start=start,
                length=next(n for n in count() if start + n not in hit_positions),
            )
            for start in starts
        ]
        item_ids = sorted({str(item) for item, _, _ in matches if item is not None})
        stats = dict(
            doc_id=doc_id,
            n_words=len(words),
            n_hit=n_hit,
            spans=spans,
            item_ids=item_ids,
        )
        expected.append(
            stats | dict(contaminated=n_hit > 0 and 20 * n_hit >= len(words))
        )
    return expected


def test_edge_case_rows_and_items_match_brute_force(spark):
    passage = generate_prose(100, 30)
    window = generate_prose(101, 13)
    items = [
        (10, passage),
        (9, passage + "more"),
        (10, passage),
        (2, window),
        (3, "Solo"),
        (4, "two words"),
    ]
    items += [(5, "é b c d"), (6, None), (7, " ?! "), (None, "no id here")]
    texts = [
        generate_prose(1, 40) + passage.upper(),
        window + generate_prose(2, 247),
        window + generate_prose(3, 248),
        generate_prose(4, 9000) + passage,
    ]
    texts += [
        " ".join(passage.split()[:12]),
        "two",
        "words solo, SOLO",
        "two-words",
        "É b c d",
        "x é b c d",
    ]
    rows = with_edge_case_rows([*texts, "no id here"])
    docs = documents(spark, rows)
    benchmark = create_local_df(spark, items, ITEMS_SCHEMA)
    expected = brute_force_decontaminate(rows, items)
    assert [row["contaminated"] for row in expected[:5]] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert_same_rows(collect_rows(find_contamination(docs, benchmark)), expected)

    clean_df = drop_contaminated(docs, benchmark)
    expected_clean = [
        row for row, result in zip(rows, expected) if not result["contaminated"]
    ]
    assert clean_df.columns == docs.columns
    assert sorted((row[:2] for row in clean_df.collect()), key=repr) == sorted(
        expected_clean, key=repr
    )


def test_matches_brute_force_when_all_shingles_are_frequent(spark):
    rng = random.Random(0)
    rows, items = (
        [
            (n, " ".join(rng.choices("abc", k=rng.randint(0, max_words))))
            for n in range(30)
        ]
        for max_words in (40, 9)
    )
    actual_df = find_contamination(
        documents(spark, rows),
        create_local_df(spark, items, ITEMS_SCHEMA),
        ContaminationRule(window_words=6),
    )
    assert_same_rows(collect_rows(actual_df), brute_force_decontaminate(rows, items, 6))


@pytest.mark.parametrize(
    "share", [Fraction(2, 5), Fraction(3, 5), Fraction(1)], ids=str
)
def test_prefix_filter_finds_all_spans_at_any_containment_threshold(spark, share):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [
            *(" ".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in range(30)),
            "y x y x",
        ]
    )
    items = [
        (n, " ".join(rng.choices("abcd", k=n_words)))
        for n, n_words in enumerate([2, 3, 4, 7, 7, 9, 12])
    ]
    items.append((10, "x y x y"))
    rule = ContaminationRule(window_words=7, containment=float(share))
    actual_df = find_contamination(
        documents(spark, rows), create_local_df(spark, items, ITEMS_SCHEMA), rule
    )
    expected = brute_force_decontaminate(rows, items, 7, share)
    assert expected != brute_force_decontaminate(rows, items, 7)
    assert_same_rows(collect_rows(actual_df), expected)


def test_containment_detects_copy_with_edits_in_every_window(spark):
    words = split_words(generate_prose(100, 40), WORD_PATTERN)
    edited = " ".join(
        f"{word} indeed" if pos % 10 == 9 else word for pos, word in enumerate(words)
    )
    docs = documents(spark, [(1, edited), (2, generate_prose(5, 200))])
    benchmark = create_local_df(spark, [(0, " ".join(words))], ITEMS_SCHEMA)
    assert drop_contaminated(docs, benchmark).count() == 2
    assert [
        row.doc_id
        for row in drop_contaminated(
            docs, benchmark, ContaminationRule(containment=0.7)
        ).collect()
    ] == [2]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    rows = [(1, "some words")]
    assert collect_rows(
        find_contamination(
            documents(spark, rows), create_local_df(spark, [], ITEMS_SCHEMA)
        )
    ) == brute_force_decontaminate(rows, [])
    assert (
        find_contamination(
            documents(spark, []), create_local_df(spark, rows, ITEMS_SCHEMA)
        ).count()
        == 0
    )
