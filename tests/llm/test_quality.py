import numpy as np
import pyarrow as pa

from reelrank.llm import queries
from reelrank.llm.quality import CoTrainingSettings, fit_quality_model, score_quality
from reelrank.llm.quality_features import extract_views
from reelrank.sources.tables import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import documents, generate_prose, with_edge_case_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed: int) -> str:
    words = generate_prose(seed, 80).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 80)][
        seed % 3
    ]


def test_co_training_propagates_pseudo_labels_between_views(spark):
    """Greek spam is unlabelled. The page view detects it by source and pseudo-labels it for the content view."""
    good = [(n, generate_prose(n, 80), "press") for n in range(100)]
    spam = [
        (n, generate_prose(n, 80, "de" if n < 200 else "el"), "farm")
        for n in range(100, 300)
    ]
    docs = documents(spark, [*good, *spam], ", source string")
    labels = create_local_df(
        spark, [(n, int(n < 100)) for n in range(0, 200, 2)], LABELS_SCHEMA
    )
    greek_features = extract_views(
        pa.array([generate_prose(999, 80, "el").encode()]), pa.array([[0]])
    )
    baseline, co_trained = (
        fit_quality_model(docs, labels, CoTrainingSettings(rounds=n)).scores(
            greek_features
        )
        for n in (0, 1)
    )
    assert co_trained["content_score"] < 0.05 < 0.2 < baseline["content_score"]


def test_scores_with_edge_case_rows_and_labels_are_independent_of_partitioning(spark):
    rows = with_edge_case_rows(
        [
            *(
                generate_prose(n, 80) if n % 2 else generate_low_quality_text(n)
                for n in range(60)
            ),
            generate_prose(60, 30_000),
        ]
    )
    labels = [(doc_id, n % 2) for n, (doc_id, _) in enumerate(rows[:40])]
    labels += [
        labels[3],
        (rows[50][0], 0),
        (rows[50][0], 1),
        (rows[51][0], None),
        (None, 0),
        (12345, 1),
    ]
    docs = documents(spark, rows)
    labels = create_local_df(spark, labels, LABELS_SCHEMA)
    settings = CoTrainingSettings(rounds=1)
    scored = collect_rows(score_quality(docs, labels, settings))
    kept_by_id = {row["doc_id"]: row["kept"] for row in scored}
    assert len(scored) == len(rows) and all(0 <= row["score"] <= 1 for row in scored)
    assert [kept_by_id[doc_id] for doc_id, _ in rows[40:60]] == [False, True] * 10
    repartitioned = collect_rows(score_quality(docs.repartition(5), labels, settings))
    assert_same_rows(
        *(
            sorted(result, key=lambda row: row["score"])
            for result in (repartitioned, scored)
        )
    )


def test_features_are_independent_of_other_documents_in_batch():
    texts = pa.array(
        [
            text.encode()
            for text in (
                generate_prose(1, 30),
                "",
                "a",
                generate_low_quality_text(2),
                " x ",
            )
        ]
    )
    batch_features = extract_views(texts, pa.array([[3]] * len(texts)))
    for i in range(len(texts)):
        doc_features = extract_views(texts[i : i + 1], pa.array([[3]]))
        assert all(
            np.array_equal(doc_features[view][0], batch_features[view][i])
            for view in batch_features
        )


def test_keeps_all_documents_without_labels_and_handles_empty_input(spark):
    empty_labels = create_local_df(spark, [], LABELS_SCHEMA)
    settings = CoTrainingSettings(rounds=1)
    scored_df = score_quality(
        documents(spark, [(1, generate_low_quality_text(1)), (2, None)]),
        empty_labels,
        settings,
    )
    assert [(row.score, row.kept) for row in scored_df.collect()] == [(0.5, True)] * 2
    assert score_quality(documents(spark, []), empty_labels, settings).count() == 0
