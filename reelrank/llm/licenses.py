"""License detection by digest lookup on canonical text, using only built-in Spark functions.

Documents and known licenses are normalized the same way: text is lowercased, punctuation, whitespace, list markers
and copyright lines are removed, and equivalent spellings are canonicalized. Each document is looked up by its full
text and by each paragraph and line, which detects notices embedded in other content.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    count_if,
    create_map,
    explode,
    flatten,
    get,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    when,
)

from reelrank.llm.corpus import doc_key, repartition_if_small, valid_utf8_text
from reelrank.llm.license_texts import (
    LONG_TEXT_DIGESTS,
    ALL_RIGHTS_RESERVED_ID,
    CANONICAL_SPELLINGS,
    iter_license_texts,
)
from reelrank.operators.joins import broadcast_if_small
from reelrank.sources.scratch import stage
from reelrank.sources.tables import create_local_df

_LIST_MARKER_PATTERN = r"^[^\p{L}\p{N}]*+(?:\d{1,2}|[a-z])[.)]\s"
_WORD_SEPARATOR_PATTERN = r"[^a-z\p{L}\p{N}]+"
# Matches copyright notices, but not lines of license text that happen to start with "copyright".
_COPYRIGHT_LINE_PATTERN = (
    r"^[^\p{L}\p{N}]*?(?:copyright\s*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\s*+\d{4})"
)
_RIGHTS_RESERVED = "allrightsreserved"


def _canonical_line(line: Column) -> Column:
    """Normalize a lowercased line to letters and digits. Copyright lines retain only "all rights reserved", if any."""
    spellings = create_map(*map(lit, chain.from_iterable(CANONICAL_SPELLINGS.items())))
    rights_notice = when(
        line.rlike(r"all\s+rights\s+reserved"), _RIGHTS_RESERVED
    ).otherwise("")
    words = split(
        regexp_replace(line, _LIST_MARKER_PATTERN, ""), _WORD_SEPARATOR_PATTERN
    )
    canonical = transform(
        words,
        lambda word: when(word.isin(*CANONICAL_SPELLINGS), spellings[word]).otherwise(
            word
        ),
    )
    return when(line.rlike(_COPYRIGHT_LINE_PATTERN), rights_notice).otherwise(
        array_join(canonical, "")
    )


def _canonical_lines() -> Column:
    lowered = replace(lower(valid_utf8_text()), lit("&"), lit(" and "))
    return transform(split(lowered, "\n"), _canonical_line).alias("lines")


def _split_paragraphs(lines: Column) -> Column:
    """Split into paragraphs at blank lines. "All rights reserved" counts as blank, like the copyright it belongs to."""
    delimited = transform(
        lines, lambda line: when(line.isin("", _RIGHTS_RESERVED), "\n").otherwise(line)
    )
    return split(array_join(delimited, ""), "\n")


def _concat_lines(lines: Column) -> Column:
    """Concatenate all lines, keeping "all rights reserved" only if there is no other content."""
    body = array_join(array_remove(lines, _RIGHTS_RESERVED), "")
    return coalesce(nullif(body, lit("")), array_max(lines))


def _digest(canonical: Column) -> Column:
    return sha2(canonical, 256).alias("digest")


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue of ``license`` rows, each with a ``text`` or ``digest``. Add rows to extend it."""
    text_rows = [(name, text, None) for name, text in iter_license_texts()]
    digest_rows = [(name, None, digest) for name, digest in LONG_TEXT_DIGESTS]
    return create_local_df(
        spark, text_rows + digest_rows, "license string, text string, digest string"
    )


def read_license_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder with one file per license, named after it with an optional ``.txt`` suffix."""
    file_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    license_name = regexp_replace(url_decode(file_name), r"\.txt$", "").alias("license")
    files = spark.read.text(folder, wholetext=True)
    return files.select(
        license_name,
        col("value").alias("text"),
        lit(None).cast("string").alias("digest"),
    )


def license_digests(catalogue: DataFrame) -> DataFrame:
    """Return each distinct ``digest`` in a catalogue, precomputed or derived from text, with its ``licenses``.

    The ``digest`` input column is optional. Rows with a null license and texts that normalize to empty are ignored.
    """
    normalized = (
        catalogue.dropna(subset="license")
        .hint("rebalance")
        .select("license", _canonical_lines())
    )
    texts = normalized.select(
        "license",
        explode(array_remove(array(_concat_lines(col("lines"))), "")).alias("wording"),
    )
    hashed = texts.select("license", _digest(col("wording")))
    if "digest" in catalogue.columns:
        hashed = hashed.union(catalogue.select("license", "digest").dropna())
    return hashed.groupBy("digest").agg(collect_set("license").alias("licenses"))


def detect_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Detect known licenses that match a document's full text, or a complete paragraph or line of it.

    Returns, for every row, ``doc_id``, the ``digest`` of its full canonical text, all matched ``licenses``, and the
    primary ``license`` with its match ``scope``: ``text``, ``paragraph`` or ``line``. Matches are ranked by widest
    scope, then by name; a bare "all rights reserved" ranks last. If nothing matches, as with null or blank text,
    ``license`` and ``scope`` are null and ``licenses`` is empty. Reworded licenses don't match. Duplicate rows get
    identical results.
    """
    digests = stage(
        license_digests(
            known_licenses(docs.sparkSession) if catalogue is None else catalogue
        )
    )
    digests = broadcast_if_small(digests, length("digest") + 32 * size("licenses"))

    lines = col("lines")
    scopes = ("text", "paragraph", "line")
    units_by_scope = [
        array(_concat_lines(lines)),
        array_remove(_split_paragraphs(lines), ""),
        array_remove(lines, ""),
    ]
    # The explode makes Spark normalize each text only once, however many expressions reference its lines.
    normalized = repartition_if_small(docs.select(doc_key(), "text")).select(
        "doc", explode(array(_canonical_lines())).alias("lines")
    )
    units = normalized.select(
        "doc", posexplode(array(*units_by_scope)).alias("level", "units")
    )
    hashed = units.select("doc", "level", explode("units").alias("unit")).withColumn(
        "digest", _digest(col("unit"))
    )

    is_full_text = col("level") == 0
    matches = hashed.join(digests, "digest", "left").filter(
        is_full_text | col("licenses").isNotNull()
    )
    name = array_min("licenses")
    sort_key = when(
        name.isNotNull(),
        struct(
            (name == ALL_RIGHTS_RESERVED_ID).alias("last"),
            "level",
            name.alias("license"),
        ),
    )
    per_doc = matches.groupBy("doc").agg(
        count_if(is_full_text).alias("n_rows"),
        F.max(when(is_full_text, col("digest"))).alias("digest"),
        sort_array(array_distinct(flatten(collect_set("licenses")))).alias("licenses"),
        F.min(sort_key).alias("main"),
    )
    per_row = per_doc.withColumn("row", explode(sequence(lit(1), "n_rows")))
    scope = get(lit(list(scopes)), "main.level").alias("scope")
    return per_row.select("doc.doc_id", "digest", "licenses", "main.license", scope)
