import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from reelrank.llm import queries
from reelrank.llm.corpus import resolve_tokenizer_path
from reelrank.llm.lattice import PieceModel
from reelrank.llm.likelihood import score_likelihood
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    generate_prose,
    with_edge_case_rows,
    split_words,
)

SMALL_MODEL = PieceModel.from_scores(
    {b" a": -1.0, b"ab": -2.0, b"a": -2.5, b"b": -1.5, b"bab": -3.0, b" ab": -4.0}
)


@pytest.fixture(scope="module")
def pieces() -> PieceModel:
    return PieceModel.read(resolve_tokenizer_path(queries.PIECE_VOCABULARY))


def enumerate_segmentations(string: bytes) -> list[list[int]]:
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(SMALL_MODEL.pieces)
        if string.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(string[len(piece) :])
    ] or [[]]


def score_whole_text(text: str | None, model: PieceModel) -> float:
    """Compute the log10 likelihood by running the forward algorithm over the entire text rather than per word."""
    string = "".join(f" {word}" for word in split_words(text)).encode()
    weights = dict(zip(model.pieces, model.log_weights))
    forward = [0.0]
    for end in range(1, len(string) + 1):
        starts = (
            start
            for start in range(max(0, end - 48), end)
            if string[start:end] in weights
        )
        forward.append(
            np.logaddexp.reduce(
                [forward[start] + weights[string[start:end]] for start in starts]
            )
        )
    return float(forward[-1] + model.log_weights[-1]) / math.log(10)


def compute_unigram_stats(rows: list[tuple], is_training_doc) -> list[dict]:
    tokenized_docs = [[*split_words(text), None] for _, text in rows]
    token_counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if is_training_doc(doc_id)
        for token in tokens
    )
    total = token_counts.total()
    return [
        dict(
            doc_id=doc_id,
            n_tokens=len(tokens),
            n_known=sum(token in token_counts for token in tokens),
            train_tokens=total,
            base_score=sum(
                math.log10(
                    (token_counts[token] + 0.5)
                    / (total + 0.5 * (len(token_counts) + 1))
                )
                for token in tokens
            ),
        )
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    ]


def test_lattice_sums_over_all_segmentations():
    strings = [b" ababab", b"", b" b\xff", b"babab"]
    frequencies = np.array([1, 5, 2, 3])
    totals = []
    counts = np.zeros(len(SMALL_MODEL.log_weights))
    for string, frequency in zip(strings, frequencies):
        paths = [
            (path, math.exp(SMALL_MODEL.log_weights[path].sum()))
            for path in enumerate_segmentations(string)
        ]
        totals.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(counts, path, frequency * weight / totals[-1])
    assert np.exp(SMALL_MODEL.log_weights).sum() == pytest.approx(1)
    assert SMALL_MODEL.log_probabilities(pa.array(strings)) == pytest.approx(
        np.log(totals)
    )
    assert SMALL_MODEL.expected_counts(pa.array(strings), frequencies) == pytest.approx(
        counts
    )


def test_edge_case_scores_match_brute_force(spark, pieces, either_route):
    rows = with_edge_case_rows(
        [
            *(generate_prose(n, 40) for n in range(8)),
            generate_prose(8, 1500, "de"),
            "x " + "thé" * 900,
        ]
    )
    expected = compute_unigram_stats(
        rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0
    )
    expected = [
        row | {"score": score_whole_text(text, pieces)}
        for row, (_, text) in zip(expected, rows)
    ]
    assert_same_rows(
        collect_rows(
            score_likelihood(documents(spark, rows), pieces, col("doc_id") % 2 == 0, 0)
        ),
        expected,
    )


def test_adaptation_uses_only_training_rows(spark):
    train_texts = ["abab ab", "ab " + "ba" * 1100, None]
    held_out = "bab b"
    long_word = b" " + b"ba" * 1100
    counts = SMALL_MODEL.expected_counts(
        pa.array([b" abab", b" ab", long_word[:2048], long_word[2048:]]),
        np.array([1, 2, 1, 1]),
    )
    adapted_model = SMALL_MODEL.blended(np.append(counts[:-1], 3), 0.1)
    docs = documents(spark, enumerate([*train_texts, held_out]))
    scores = dict(
        score_likelihood(docs, SMALL_MODEL, col("doc_id") < 3)
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        {
            n: score_whole_text(text, adapted_model)
            for n, text in enumerate([*train_texts, held_out])
        }
    )


def test_handles_empty_training_set_and_empty_input(spark):
    rows = [(1, "ab b"), (2, None)]
    stats = compute_unigram_stats(rows, lambda _: False)
    expected = [
        row | {"score": score_whole_text(text, SMALL_MODEL)}
        for row, (_, text) in zip(stats, rows)
    ]
    assert_same_rows(
        collect_rows(
            score_likelihood(documents(spark, rows), SMALL_MODEL, trains=False)
        ),
        expected,
    )
    assert score_likelihood(documents(spark, []), SMALL_MODEL).count() == 0
