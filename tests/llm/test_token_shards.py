import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from reelrank.llm import queries, tokenizing
from reelrank.llm.corpus import resolve_tokenizer_path
from reelrank.llm.grammar import Grammar
from reelrank.llm.token_shards import TokenShards
from reelrank.llm.tokenizing import TextEncoder
from tests.compare import collect_rows
from tests.llm.corpora import documents, generate_prose, with_edge_case_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    " ",
    "　",
    "'",
    "s",
    "'ll",
    "à",
    "ß",
    "😀",
]
EDGE_CASE_FRAGMENTS += ["the", "7", "!", "\x00", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.TOKENIZER)


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "word_bpe_49k.json"])
def both(request) -> tuple[TextEncoder, Tokenizer]:
    return TextEncoder(resolve_tokenizer_path(request.param)), Tokenizer.from_file(
        resolve_tokenizer_path(request.param)
    )


def encode_texts(path: str, texts: list[str | None]) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, queries.EOS_TOKEN_ID] for encoding in encodings]


def compute_token_summaries(path: str, docs: list[dict]) -> list[dict]:
    ids_per_doc = encode_texts(path, [row["text"] for row in docs])
    return [
        dict(
            doc_id=row["doc_id"],
            start=start,
            n_tokens=len(token_ids),
            ids_crc32=zlib.crc32(np.array(token_ids, "<u4")),
        )
        for row, token_ids, start in zip(
            docs, ids_per_doc, accumulate(map(len, ids_per_doc), initial=0)
        )
    ]


@settings(deadline=None, max_examples=200, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_cache_preserves_token_ids(both, texts):
    encoder, tokenizer = both
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_REMEMBERED_WORDS", 100)
        ids, lengths = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=200),
    st.integers(1, 40),
    st.data(),
)
def test_grammar_round_trips_any_token_range(pattern, repeats, data):
    ids = np.array(pattern * repeats, np.uint32)
    grammar = Grammar.from_bytes(
        Grammar.of(ids, data.draw(st.integers(0, 9))).to_bytes()
    )
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start, len(ids)))
    assert np.array_equal(grammar.expand(0, len(ids)), ids)
    assert np.array_equal(grammar.expand(start, stop), ids[start:stop])


@pytest.mark.parametrize("n_ids", [1, 300, 40_000])
def test_grammar_compresses_repeats_into_nested_rules(n_ids):
    ids = np.resize(np.random.default_rng(0).permutation(n_ids), 400_000).astype(
        np.uint32
    )
    grammar = Grammar.of(ids, rounds=8)
    assert len(grammar.sequence) < len(ids) / 8 and grammar.lengths.max() > 8
    assert np.array_equal(grammar.expand(1234, 345_678), ids[1234:345_678])


def test_shards_round_trip_edge_case_rows_in_order(spark, path, tmp_path):
    rows = with_edge_case_rows(
        [*(generate_prose(n, 90, "de") for n in range(12)), generate_prose(12, 20_000)]
    )
    ids_per_doc = encode_texts(path, [text for _, text in rows])
    output_dir = str(tmp_path)
    TokenShards.write(
        documents(spark, rows), output_dir, path, queries.EOS_TOKEN_ID, shard_bytes=2000
    )
    shards = TokenShards(spark, output_dir)
    actual = collect_rows(shards.documents().orderBy("start"))
    assert [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in actual
    ] == [(doc_id, token_ids) for (doc_id, _), token_ids in zip(rows, ids_per_doc)]
    assert [row["start"] + row["n_tokens"] for row in actual] == list(
        accumulate(map(len, ids_per_doc))
    )
    assert (
        sum((row.ids for row in sorted(shards.span(700, 9000).collect())), [])
        == sum(ids_per_doc, [])[700:9000]
    )
    assert shards.span(10**9, 10**10).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        TokenShards.write(
            documents(spark, rows), output_dir, path, queries.EOS_TOKEN_ID
        )


def test_incomplete_output_raises_and_empty_table_round_trips(spark, path, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenShards(spark, str(tmp_path)).documents()
    assert (
        TokenShards.write(documents(spark, []), str(tmp_path), path, 2)
        .documents()
        .count()
        == 0
    )
