"""Tests for the corpus job CLI. All texts are synthetic."""

import pytest

from reelrank.llm import queries
from reelrank.llm.cli import main
from reelrank.llm.corpus import resolve_tokenizer_path
from reelrank.llm.token_shards import TokenShards
from tests.llm.corpora import generate_prose, read_rows, write_tables
from tests.llm.test_quality import generate_low_quality_text

PASSAGE = generate_prose(500, 30)
TERMS = "Anyone may whistle this tune."
COPY, CONTAMINATED, LICENSED = 60, 61, 62


@pytest.fixture
def folder(spark, tmp_path) -> str:
    texts = [
        *(
            generate_prose(n, 80) if n % 3 else generate_low_quality_text(n // 3)
            for n in range(60)
        ),
        generate_prose(1, 80),
        generate_prose(61, 60) + PASSAGE,
    ]
    ids = list(range(LICENSED + 1))
    (tmp_path / "licenses").mkdir()
    (tmp_path / "licenses/Whistle.txt").write_text(TERMS)
    return write_tables(
        tmp_path,
        documents={
            "doc_id": ids,
            "text": [*texts, TERMS],
            "lang": ["en"] * len(ids),
            "source": ["web"] * len(ids),
        },
        labels={"doc_id": ids[:60], "quality": [int(n % 3 > 0) for n in range(60)]},
        benchmark={"item_id": [1], "text": [PASSAGE]},
        embeddings={
            "vec_id": [0, 1, 2],
            "embedding": [[1.0, 0.0], [0.0, 1.0], [1.0, 0.6]],
        },
    )


def run(folder: str, command: str, input_table: str, output_table: str) -> None:
    main(
        [
            *command.split(),
            "--table",
            f"{folder}/{input_table}.parquet",
            "--out",
            f"{folder}/{output_table}.parquet",
        ]
    )


def test_jobs_chain_from_documents_to_tokens(spark, folder):
    steps = {
        "good": f"quality --keep --labels {folder}/labels.parquet",
        "unique": "near-copies --keep",
        "clean": f"contamination --keep --containment 0.8 --benchmark {folder}/benchmark.parquet",
        "mixed": 'mix --epochs 3 --weights {"web":1}',
        "tokens": f"tokens --end-id 2 --tokenizer {resolve_tokenizer_path(queries.TOKENIZER)}",
    }
    for input_table, (output_table, command) in zip(
        ["documents", *steps], steps.items()
    ):
        run(folder, command, input_table, output_table)
    good, unique, clean, mixed = (
        [row["doc_id"] for row in read_rows(folder, name)] for name in list(steps)[:4]
    )
    assert {n for n in good if n < COPY} == {n for n in range(COPY) if n % 3}
    assert (set(good) - set(unique), set(unique) - set(clean)) == (
        {COPY},
        {CONTAMINATED},
    )
    assert set(mixed) <= set(clean) and len(mixed) > 2 * len(clean)
    stored_df = TokenShards(spark, f"{folder}/tokens.parquet").documents()
    assert [row.doc_id for row in stored_df.orderBy("start").collect()] == mixed


@pytest.mark.parametrize(
    ("command", "table", "expected"),
    [
        ("languages", "documents", {"doc_id": 1, "lang": "en"}),
        (
            "licenses --license-files {folder}/licenses",
            "documents",
            {"doc_id": LICENSED, "license": "Whistle"},
        ),
        (
            "likelihood --vocabulary {vocabulary}",
            "documents",
            {"doc_id": 1, "n_tokens": 81, "n_known": 81},
        ),
        ("passages", "documents", {"doc_id": COPY, "n_removed": 80, "text": ""}),
        (
            "near-vectors --cosine 0.8",
            "embeddings",
            {"vec_id": 2, "component_id": 0, "n_links": 1},
        ),
    ],
)
def test_job_writes_report(folder, command, table, expected):
    run(
        folder,
        command.format(
            folder=folder, vocabulary=resolve_tokenizer_path(queries.PIECE_VOCABULARY)
        ),
        table,
        "report",
    )
    assert expected in [
        {name: row[name] for name in expected} for row in read_rows(folder, "report")
    ]


def test_job_fails_if_output_table_exists(folder):
    with pytest.raises(ValueError, match="exists already"):
        run(folder, "near-copies --keep", "documents", "documents")
