import zlib

import numpy as np

from reelrank.llm import queries
from reelrank.llm.language import LanguageModel
from tests.compare import collect_rows
from tests.llm.corpora import SYLLABLES, documents, generate_prose

LANG_COLUMN_DDL = ", lang string"


def test_handles_edge_case_rows_and_low_margins(spark):
    train_rows = [
        (n, generate_prose(n, 200, lang), lang) for n in range(20) for lang in SYLLABLES
    ]
    train_rows += [
        *train_rows[:1] * 50,
        (None, None, "xx"),
        (1, "12 34", "yy"),
        (2, generate_prose(1, 50), None),
    ]
    model = LanguageModel.fit(
        documents(spark, train_rows, LANG_COLUMN_DDL), dictionary_bytes=8192
    )
    assert model.dictionaries.keys() == SYLLABLES.keys()
    assert all(
        4096 < len(dictionary) < 8500 for dictionary in model.dictionaries.values()
    )
    assert model == LanguageModel.fit(
        documents(spark, train_rows[::-1], LANG_COLUMN_DDL).repartition(3),
        dictionary_bytes=8192,
    )

    mostly_greek_text = generate_prose(50, 300) + generate_prose(51, 20_000, "el")
    texts = [
        generate_prose(52, 30, "de"),
        generate_prose(53, 30, "el").upper(),
        mostly_greek_text,
        "汉字",
        None,
        "",
        "12 ½ €!",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    actual = collect_rows(
        model.identify(
            documents(spark, [(*row, "en") for row in rows], LANG_COLUMN_DDL)
        ).orderBy("doc_id")
    )
    assert [row["lang"] for row in actual] == [
        "de",
        "de",
        "de",
        "el",
        "el",
        "und",
        "und",
        "und",
        "und",
    ]
    assert [(row["best_lang"], row["margin"]) for row in actual[5:]] == [
        ("de", 0),
        *[("und", 0)] * 3,
    ]


def test_handles_single_language_empty_model_and_empty_input(spark):
    docs = documents(spark, [(1, "a", "en")], LANG_COLUMN_DDL)
    empty_df = documents(spark, [], LANG_COLUMN_DDL)
    assert tuple(LanguageModel.fit(docs).identify(docs).first()) == (1, "en", 1, "en")
    assert tuple(LanguageModel.fit(empty_df).identify(docs).first()) == (
        1,
        "und",
        0,
        "und",
    )
    assert LanguageModel({}).identify(empty_df).count() == 0
