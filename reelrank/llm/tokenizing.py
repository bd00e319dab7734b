"""Encode texts as token ids using a ``tokenizers`` file, caching the ids of each distinct word where it is safe."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelrank.kernels import arrays
from reelrank.llm.words import Words, byte_class

# Lookup table for the final UTF-8 bytes of ASCII and Unicode whitespace characters.
_IS_WHITESPACE_END_BYTE = np.frombuffer(
    byte_class(rb"[\x09-\x0D\x1C-\x20\x80-\x8A\x8E\x9F\xA0\xA8\xA9\xAF]"), bool
)
_REMEMBERED_WORDS = 1 << 20
_MAX_CACHED_WORD_BYTES = 64
_SLOTS = 1 << 22
_WORDS_PER_CALL = 512
_PIECES_PER_CALL = 128

# Byte-level BPE maps each byte to one character: printable bytes to themselves, the rest to code points from 256 up.
_UNPRINTABLE = np.frombuffer(byte_class(rb"[\x00-\x20\x7F-\xA0\xAD]"), bool)
_BYTE_TO_UNICODE = np.where(
    _UNPRINTABLE, 255 + np.cumsum(_UNPRINTABLE), np.arange(256)
).astype("<u2")
# This byte never occurs in valid UTF-8.
_SEPARATOR_BYTE = 0xFF
# The pre-tokenizer splits text into runs of letters, digits, symbols and whitespace.
_RUN_STARTS = "a1!"
_WHITESPACE_CLASS = len(_RUN_STARTS)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def _splits_before_spaces(config: dict) -> bool:
    """Return whether the config is plain byte-level BPE, where a space after a word always starts a new token."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    consumes_space = (
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    )
    return (
        (pre_tokenizer.get("type"), model.get("type"), config["normalizer"])
        == ("ByteLevel", "BPE", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(consumes_space)
    )


def _separator_blocks_merges(model: dict) -> bool:
    """Return whether pieces joined by the separator byte encode to the same ids as they do individually."""
    return (
        not model.get("ignore_merges")
        and sum(chr(_SEPARATOR_BYTE) in token for token in model["vocab"]) == 1
    )


def _encode_full_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
        map(len, ids), np.int64
    )


def _flatten_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``words`` and each word's start offset."""
    data, sizes = arrays.from_binaries(words.cast(pa.binary()), np.dtype(np.uint8))
    return data, arrays.starts(sizes)


def _interleave_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _hash_words(words: pa.Array) -> np.ndarray:
    data, starts = _flatten_words(words)
    padded = data.tobytes() + b" " * 8
    ends = np.append(starts, len(data))[1:]
    is_word_byte = np.pad(np.ones(len(data), bool), (0, 8))
    bounds = np.array([0, len(data) + 1])
    return Words(
        padded, is_word_byte, bounds, starts, ends, np.array([len(words)])
    ).hashes()


class TextEncoder:
    """Caching encoder that matches the tokenizer's full-text output, with no special tokens, padding or truncation.

    With byte-level BPE, texts are split before each space that follows a word, and the words' token ids are stored as
    bytes in a bounded cache. On a cache miss, the word is pre-tokenized into pieces. These are cached too, so only
    uncached pieces reach the tokenizer. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._by_word = _splits_before_spaces(config)
        self._by_piece = self._by_word and _separator_blocks_merges(config["model"])
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._irregular = "|".join(map(re.escape, [*_CONTRACTIONS, *added_tokens]))
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _merger(self) -> Tokenizer:
        """A model-only tokenizer that skips pre-tokenization and byte mapping, which dominate encoding time."""
        return Tokenizer(self._tokenizer.model)

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        return np.full(0x110000, -1, np.int8)

    @cached_property
    def _places(self) -> np.ndarray:
        """Hash table that maps each slot to the index of its cached word, or -1 if the slot is empty."""
        return np.full(_SLOTS, -1, np.int32)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a string array and return the concatenated token ids and the token count of each text."""
        if not self._by_word:
            return _encode_full_texts(self._tokenizer, texts.to_pylist())
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        text_bounds = np.append(0, np.cumsum(arrays.to_numpy(pc.binary_length(texts))))
        is_boundary = np.zeros(len(data) + 1, bool)
        space_idx = np.flatnonzero(data == ord(" "))
        is_boundary[space_idx] = ~_IS_WHITESPACE_END_BYTE[data[space_idx - 1]]
        is_boundary[text_bounds] = True
        return self._encode_cut(
            data, np.flatnonzero(is_boundary), text_bounds, self._encode_words
        )

    def _encode_cut(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        bounds: np.ndarray,
        encode_misses: Callable[[pa.Array], pa.Array],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the segments delimited by ``offsets`` and return their ids and the token counts between ``bounds``.

        ``bounds`` must be a subset of ``offsets``.
        """
        buffers = [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))]
        segments = pa.Array.from_buffers(
            pa.string(), len(offsets) - 1, buffers
        ).dictionary_encode()
        packed_ids = self._recall(segments.dictionary, encode_misses).take(
            segments.indices
        )
        ids, counts = arrays.from_binaries(packed_ids, np.dtype(np.uint32))
        return ids, np.diff(
            np.append(0, np.cumsum(counts))[np.searchsorted(offsets, bounds)]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Only words with a contraction or an added token need the full tokenizer."""
        if not self._by_piece:
            return self._tokenize(words)
        needs_fallback = arrays.to_numpy(
            pc.match_substring_regex(words, self._irregular)
        )
        data, word_starts = _flatten_words(words.filter(~needs_fallback))
        offsets, bounds = (
            np.append(starts, len(data))
            for starts in (self._piece_starts(data, word_starts), word_starts)
        )
        fast_path_ids = arrays.to_binaries(
            *self._encode_cut(data, offsets, bounds, self._merge)
        )
        return _interleave_by_mask(
            needs_fallback, self._tokenize(words.filter(needs_fallback)), fast_path_ids
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Encode words with the full tokenizer, joining adjacent words into one call if it would split them again."""
        data, starts = _flatten_words(words)
        joins_previous = (data[starts] == ord(" ")) & ~_IS_WHITESPACE_END_BYTE[
            data[starts - 1]
        ]
        joins_previous[::_WORDS_PER_CALL] = False
        texts = [
            str(data[start:end], "utf-8")
            for start, end in pairwise([*starts[~joins_previous], len(data)])
        ]
        return self._per_word(_encode_full_texts(self._tokenizer, texts)[0], starts)

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids. Pieces are sent to the BPE model in separator-delimited batches."""
        data, starts = _flatten_words(pieces)
        mapped_text = (
            _BYTE_TO_UNICODE[np.insert(data, starts, _SEPARATOR_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        bounds = [
            *(starts + np.arange(len(starts)))[::_PIECES_PER_CALL],
            len(mapped_text),
        ]
        ids, _ = _encode_full_texts(
            self._merger, [mapped_text[start:end] for start, end in pairwise(bounds)]
        )
        return self._per_word(
            ids[ids != self._merger.token_to_id(chr(_SEPARATOR_BYTE))], starts
        )

    def _piece_starts(self, data: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
        """Return the byte offset of each pre-tokenized piece, for words without contractions or added tokens.

        If whitespace precedes another run, its last character is split off and, if it is a space, joins that run.
        """
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        char_classes = self._kinds(code_points)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        is_boundary = np.zeros(len(code_points), bool)
        is_whitespace = char_classes == _WHITESPACE_CLASS
        is_boundary[np.searchsorted(char_offsets, word_starts)] = True
        is_boundary[:-1] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:]
        is_boundary[1:] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        return char_offsets[is_boundary]

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's character class, querying the pre-tokenizer to match its Unicode version."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(
            code_points[self._known_kinds[code_points] < 0]
        ).tolist():
            matches = (
                idx
                for idx, prefix in enumerate(_RUN_STARTS)
                if len(pre_tokenize(prefix + chr(code_point))) == 1
            )
            self._known_kinds[code_point] = next(matches, _WHITESPACE_CLASS)
        return self._known_kinds[code_points]

    def _per_word(self, ids: np.ndarray, word_starts: np.ndarray) -> pa.Array:
        token_offsets = np.searchsorted(
            arrays.starts(self._token_bytes[ids]), word_starts
        )
        return arrays.to_binaries(ids, np.diff(token_offsets, append=len(ids)))

    def _recall(
        self, words: pa.Array, encode_misses: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any misses.

        Each slot holds one word, so a lookup takes a single comparison regardless of cache size.
        """
        slots = (_hash_words(words) % _SLOTS).astype(np.intp)
        cache_idx = self._places[slots]
        cached_words = self._words.take(pa.array(cache_idx, mask=cache_idx < 0))
        is_miss = arrays.to_numpy(pc.not_equal(words, cached_words).fill_null(True))
        cached_ids = self._word_ids.take(cache_idx[~is_miss])
        new_words = words.filter(is_miss)
        new_ids = encode_misses(new_words)
        self._remember(new_words, new_ids, slots[is_miss])
        return _interleave_by_mask(is_miss, new_ids, cached_ids)

    def _remember(self, words: pa.Array, ids: pa.Array, slots: np.ndarray) -> None:
        """Cache short words whose slot is free. When full, evict the newest entries, which tend to be rarer words."""
        n_retained = len(self._words)
        if n_retained >= _REMEMBERED_WORDS:
            n_retained = _REMEMBERED_WORDS * 3 // 4
            self._places[self._places >= n_retained] = -1
        is_cacheable = (
            arrays.to_numpy(pc.binary_length(words)) <= _MAX_CACHED_WORD_BYTES
        ) & (self._places[slots] < 0)
        self._places[slots[is_cacheable]] = n_retained + np.arange(is_cacheable.sum())
        self._words = pa.concat_arrays(
            [self._words[:n_retained], words.filter(is_cacheable)]
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids[:n_retained], ids.filter(is_cacheable)]
        )
