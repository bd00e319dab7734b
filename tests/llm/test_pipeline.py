from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelrank.llm import queries
from reelrank.llm.corpus import resolve_tokenizer_path
from tests.compare import assert_same_rows, collect_rows
from tests.llm import test_decontamination, test_simhash
from tests.llm.corpora import (
    documents,
    generate_prose,
    with_edge_case_rows,
    write_tables,
)
from tests.llm.test_quality import generate_low_quality_text
from tests.llm.test_token_shards import compute_token_summaries


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    passage = generate_prose(500, 30)
    texts = [
        *(
            generate_prose(n, 80) if n % 3 else generate_low_quality_text(n // 3)
            for n in range(1, 91)
        ),
        generate_prose(1, 80),
        generate_prose(501, 60) + passage,
    ]
    rows = with_edge_case_rows(texts)
    labels = {
        "doc_id": [doc_id for doc_id, _ in rows[:60]],
        "quality": [int(n % 3 > 0) for n in range(1, 61)],
    }
    folder = write_tables(
        tmp_path, labels=labels, benchmark={"item_id": [1], "text": [passage]}
    )
    rows_with_source = [
        (*row, [None, "web", "web", "books"][n % 4]) for n, row in enumerate(rows)
    ]
    docs = documents(spark, rows_with_source, ", source string")
    columns, results = docs.columns, []
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        run_stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        files = sorted(Path(folder, name).glob("part-*"))
        results.append(
            [row for file in files for row in pq.read_table(file).to_pylist()]
        )
    filtered, deduped, clean, mixed = (
        [(row["doc_id"], row["text"]) for row in result] for result in results[:4]
    )

    assert [row in filtered for row in rows[60:92]] == [True, True, False] * 10 + [
        True,
        True,
    ]
    expected_deduped = {
        row
        for row, result in zip(filtered, test_simhash.brute_force_dedup(filtered))
        if result["kept"]
    }
    assert (
        sorted(deduped, key=repr) == sorted(expected_deduped, key=repr)
        and rows[90] not in deduped
    )
    contamination_report = test_decontamination.brute_force_decontaminate(
        deduped, [(1, passage)]
    )
    contaminated = {
        row
        for row, result in zip(deduped, contamination_report)
        if result["contaminated"]
    }
    assert set(deduped) - set(clean) == contaminated == {rows[91]}
    assert set(mixed) < set(clean) and len(set(mixed)) < len(mixed)
    assert_same_rows(
        results[4],
        compute_token_summaries(resolve_tokenizer_path(queries.TOKENIZER), results[3]),
    )


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    empty_ints = pa.array([], pa.int64())
    empty_strings = pa.array([], pa.string())
    folder = write_tables(
        tmp_path,
        documents={
            "doc_id": empty_ints,
            "text": empty_strings,
            "lang": empty_strings,
            "source": empty_strings,
            "n_chars": empty_ints,
        },
        labels={"doc_id": empty_ints, "quality": empty_ints},
        benchmark={"item_id": empty_ints, "text": empty_strings},
    )
    assert collect_rows(corpus_pipeline.run(spark, folder)) == []
