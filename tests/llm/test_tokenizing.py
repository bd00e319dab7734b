"""Tests that the fast path for uncached words matches the full tokenizer's IDs. All texts are synthetic."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelrank.llm import queries, tokenizing
from reelrank.llm.corpus import resolve_tokenizer_path
from reelrank.llm.tokenizing import TextEncoder


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.TOKENIZER)


def assert_same_ids(encoder: TextEncoder, path: str, texts: list[str]) -> None:
    ids, lengths = encoder.encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch_fast(
        texts, add_special_tokens=False
    )
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == [encoding.ids for encoding in expected]


def test_only_irregular_words_fall_back_to_full_tokenizer(path):
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    fallback_texts = []

    class TokenizerSpy:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **kwargs):
            fallback_texts.extend(texts)
            return tokenizer.encode_batch_fast(texts, **kwargs)

    encoder._tokenizer = TokenizerSpy()
    assert_same_ids(
        encoder, path, ["Grüße, 12 zebras!\n\n  Then it's over<|endoftext|> 日本語 "]
    )
    assert "".join(fallback_texts) == " it's over<|endoftext|>"


def test_encoder_matches_tokenizer_on_arbitrary_unicode(path):
    rng = np.random.default_rng(0)
    rare_codepoints = np.append(np.arange(0xD800), rng.integers(0xE000, 0x110000, 5000))
    common_codepoints = rng.choice(
        list(map(ord, "   \n\t\x1c\x85\xa0\u2003'sdle7!")), 2 * len(rare_codepoints)
    )
    text = "".join(
        map(chr, rng.permutation(np.append(rare_codepoints, common_codepoints)))
    )
    assert_same_ids(
        TextEncoder(path),
        path,
        [text[start : start + 17] for start in range(0, len(text), 17)],
    )


def test_hash_collisions_preserve_token_ids(path, monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOTS", 2)
    encoder = TextEncoder(path)
    for text in ("one two three four", "", "five four three two one"):
        assert_same_ids(encoder, path, [text])


def test_encoder_matches_tokenizer_when_bpe_merges_separator(path, tmp_path):
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    modified_path = tmp_path / "tokenizer.json"
    model, config["added_tokens"] = config["model"], []
    model["vocab"]["ÿa"] = len(model["vocab"])
    model["merges"].insert(
        0, "ÿ a" if isinstance(model["merges"][0], str) else ["ÿ", "a"]
    )
    modified_path.write_text(json.dumps(config))
    assert_same_ids(TextEncoder(str(modified_path)), str(modified_path), ["a,apple"])
