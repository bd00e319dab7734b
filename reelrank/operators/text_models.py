"""Interchangeable frozen text embedding models that encode text as unit vectors."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    conv,
    count,
    explode_outer,
    expr,
    lit,
    md5,
    nullif,
    octet_length,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from reelrank.functions.texts import tokenize
from reelrank.functions.vectors import l2_normalize, zeros
from reelrank.kernels import arrays
from reelrank.operators.skew import HotKeys
from reelrank.operators.vector_table import CompactEncoding
from reelrank.session import fits_broadcast
from reelrank.sources.scratch import stage
from reelrank.sources.tables import read_table

ENCODED_TYPE = "struct<n_tokens: int, n_known: int, vec: array<double>>"
# Number of token vectors summed per chunk, so that memory usage doesn't grow with text length.
_CHUNK_TOKENS = 1 << 14


class TextModel(ABC):
    """Base class for ``width``-dimensional text embeddings. Null or out-of-vocabulary text maps to the zero vector."""

    width: int

    @property
    def identity(self) -> str:
        """A fingerprint that distinguishes models with different outputs. It is saved alongside stored vectors."""
        return f"{type(self).__name__}-{self.width}"

    @abstractmethod
    def encode(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add an ``encoded`` struct: token count ``n_tokens``, in-vocabulary count ``n_known`` and vector ``vec``."""

    def with_vector(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the embedding of a text column as ``text_vector``."""
        return (
            self.encode(df, text_col)
            .withColumn("text_vector", col("encoded.vec"))
            .drop("encoded")
        )

    def short_form(self, text_col: str) -> CompactEncoding | None:
        """Return a compact encoding to send instead of the vectors, or None if tasks can't rebuild them cheaply."""
        return None

    def encode_distinct(self, texts: DataFrame) -> DataFrame:
        """Deduplicate and encode a single text column, renaming it to ``input_text``."""
        return self.encode(texts.toDF("input_text").distinct(), "input_text").select(
            "input_text", "encoded.*"
        )


def build_encoded_array(
    n_tokens: np.ndarray, n_known: np.ndarray, sums: np.ndarray
) -> pa.Array:
    """Build the ``encoded`` struct array from per-text token counts and token vector sums."""
    columns = [
        pa.array(n_tokens, pa.int32()),
        pa.array(n_known, pa.int32()),
        arrays.to_vectors(arrays.normalize_rows(sums)),
    ]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "vec"])


class TokenVectors(TextModel):
    """Embeds text as the normalized sum of its token vectors, from a lookup table of ``token`` and ``vec``.

    A vocabulary within the broadcast limit is looked up inside each task; a larger one is joined.
    """

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def read(cls, spark: SparkSession, directory: str) -> TokenVectors:
        """Load the model from the ``token_vectors`` table in a directory."""
        return cls(read_table(spark, directory, "token_vectors"))

    @cached_property
    def _size(self) -> tuple[int, int]:
        return tuple(
            self.table.agg(
                F.max(size("vec")), F.sum(octet_length("token") + 8 * size("vec"))
            ).first()
        )

    @property
    def width(self) -> int:
        return self._size[0]

    @cached_property
    def identity(self) -> str:
        digest = self.table.agg(bit_xor(xxhash64("token", "vec"))).first()[0]
        return f"{super().identity}-{digest % 2**64:016x}"

    @cached_property
    def _vocabulary(self) -> Broadcast:
        table = self.table.toArrow()
        vocabulary = table["token"].combine_chunks(), arrays.to_matrix(
            table["vec"], self.width
        )
        return self.table.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(self, df: DataFrame, text_col: str) -> DataFrame:
        if fits_broadcast(df.sparkSession, self._size[1]):
            return df.withColumn("encoded", self._sum_in_task(tokenize(text_col)))
        return self._sum_by_join(stage(df), text_col)

    def short_form(self, text_col: str) -> CompactEncoding | None:
        """Encode text as its in-vocabulary token ids, or return None if the vocabulary is too large to broadcast."""
        if not fits_broadcast(self.table.sparkSession, self._size[1]):
            return None
        vocabulary = self._vocabulary
        id_dtype = np.min_scalar_type(len(vocabulary.value[0]))

        @arrow_udf("binary")
        def encode_token_ids(token_lists: pa.Array) -> pa.Array:
            vocab_indices = pc.index_in(
                pc.list_flatten(token_lists), vocabulary.value[0]
            )
            row_ids = arrays.parent_indices(arrays.list_lengths(token_lists))[
                arrays.to_numpy(vocab_indices.is_valid())
            ]
            token_ids = arrays.to_numpy(vocab_indices.drop_null()).astype(id_dtype)
            return arrays.to_binaries(
                token_ids, np.bincount(row_ids, minlength=len(token_lists))
            )

        def decode(entries: pa.Array) -> np.ndarray:
            token_ids, n_known = arrays.from_binaries(entries, id_dtype)
            return arrays.normalize_rows(
                arrays.gather_sum(vocabulary.value[1], token_ids, n_known)
            )

        return CompactEncoding(encode_token_ids(tokenize(text_col)), decode)

    def _sum_in_task(self, tokens_col: Column) -> Column:
        vocabulary = self._vocabulary

        @arrow_udf(ENCODED_TYPE)
        def sum_token_vectors(token_lists: pa.Array) -> pa.Array:
            vocab_tokens, vectors = vocabulary.value
            vocab_indices = pc.index_in(pc.list_flatten(token_lists), vocab_tokens)
            n_tokens = arrays.list_lengths(token_lists)
            row_ids = arrays.parent_indices(n_tokens)[
                arrays.to_numpy(vocab_indices.is_valid())
            ]
            token_ids = arrays.to_numpy(vocab_indices.drop_null())
            sums = np.zeros((len(token_lists), vectors.shape[1]))
            for start in range(0, len(token_ids), _CHUNK_TOKENS):
                chunk = slice(start, start + _CHUNK_TOKENS)
                chunk_rows, offsets = np.unique(row_ids[chunk], return_index=True)
                sums[chunk_rows] += np.add.reduceat(vectors[token_ids[chunk]], offsets)
            return build_encoded_array(
                n_tokens, np.bincount(row_ids, minlength=len(token_lists)), sums
            )

        return sum_token_vectors(tokens_col)

    def _sum_by_join(self, df: DataFrame, text_col: str) -> DataFrame:
        keyed = df.withColumn("text_key", unhex(sha2(coalesce(text_col, lit("")), 256)))
        distinct_texts = keyed.dropDuplicates(["text_key"])
        tokens = distinct_texts.select(
            "text_key", explode_outer(tokenize(text_col)).alias("token")
        )
        vector_sum = expr(
            f"array({', '.join(f'sum(vec[{i}])' for i in range(self.width))})"
        )
        sums = (
            HotKeys.find(tokens, "token")
            .join(tokens, self.table, "left")
            .groupBy("text_key")
            .agg(
                count("token").alias("n_tokens"),
                count("vec").alias("n_known"),
                vector_sum.alias("total"),
            )
        )
        vec = when(col("n_known") > 0, l2_normalize("total")).otherwise(
            zeros(self.width)
        )
        encoded = sums.select(
            "text_key",
            struct("n_tokens", "n_known", vec).cast(ENCODED_TYPE).alias("encoded"),
        )
        return keyed.join(stage(encoded), "text_key", "left").drop("text_key")


class HashedTokens(TextModel):
    """Signed feature hashing (Weinberger et al., 2009): a lexical model of any dimension that needs no vocabulary.

    With h the first 32 bits of its MD5 digest, a token adds 1 to component ``h mod width``, or -1 if h >= 2 ** 31.
    """

    def __init__(self, width: int = 384):
        self.width = width

    def encode(self, df: DataFrame, text_col: str) -> DataFrame:
        width = self.width

        @arrow_udf(ENCODED_TYPE)
        def count_hashes(hash_lists: pa.Array) -> pa.Array:
            n_tokens = arrays.list_lengths(hash_lists)
            hashes = arrays.flat(hash_lists)
            sums = np.zeros((len(hash_lists), width))
            np.add.at(
                sums,
                (arrays.parent_indices(n_tokens), hashes % width),
                np.where(hashes < 2**31, 1, -1),
            )
            return build_encoded_array(n_tokens, n_tokens, sums)

        hashed = transform(
            tokenize(text_col),
            lambda token: conv(substring(md5(token), 1, 8), 16, 10).cast("bigint"),
        )
        return df.withColumn("encoded", count_hashes(hashed))


class DigestTokens(TextModel):
    """Vocabulary-free random indexing: a token's vector is the 48 bytes of its SHA-384 digest, centred on zero."""

    width = 48

    def encode(self, df: DataFrame, text_col: str) -> DataFrame:
        width = self.width

        @arrow_udf(ENCODED_TYPE)
        def sum_digests(digest_lists: pa.Array) -> pa.Array:
            n_tokens = arrays.list_lengths(digest_lists)
            digests = b"".join(pc.list_flatten(digest_lists).to_pylist())
            vectors = np.frombuffer(digests, np.uint8).reshape(-1, width) - 127.5
            return build_encoded_array(
                n_tokens, n_tokens, arrays.reduce_lists(np.add, vectors, n_tokens)
            )

        digests = transform(tokenize(text_col), lambda token: unhex(sha2(token, 384)))
        return df.withColumn("encoded", sum_digests(digests))

    def short_form(self, text_col: str) -> CompactEncoding:
        """Encode text as a space-delimited string of its tokens."""
        width = self.width

        def decode(entries: pa.Array) -> np.ndarray:
            token_lists = pc.split_pattern(entries, " ")
            tokens = pc.list_flatten(token_lists).dictionary_encode()
            digests = b"".join(
                hashlib.sha384(token.encode()).digest()
                for token in tokens.dictionary.to_pylist()
            )
            vectors = np.frombuffer(digests, np.uint8).reshape(-1, width) - 127.5
            sums = arrays.gather_sum(
                vectors,
                arrays.to_numpy(tokens.indices),
                arrays.list_lengths(token_lists),
            )
            return arrays.normalize_rows(sums)

        return CompactEncoding(
            nullif(array_join(tokenize(text_col), " "), lit("")), decode
        )
