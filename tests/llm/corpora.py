"""Small test corpora. All texts are synthetic, and the unusual ones are deliberate edge cases."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.sources.tables import create_local_df

SYLLABLES = {
    "en": "th er on an re he in ed ing tion ly wh".split(),
    "de": "sch ung keit ein ge ver lich ü ä ß zu pf".split(),
    "el": "κα το πο λη μα ση νο δε ρα ος ει αυ".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "İß ÉX y\x00z 😀 <|endoftext|> ▁",
    "1234 !?",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "digest",
    "row",
    "score",
    "kept",
    "copy",
    "count",
    "name",
    "part",
    "token",
    "lines",
    "odd.`name",
)


def generate_prose(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    return "".join(
        rng.choice([word] * 9 + [word.title()]) + rng.choice([" "] * 12 + [", ", ".\n"])
        for word in words
    )


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Return (id, text) rows for ``texts``, plus edge-case texts, a duplicate row, a reused id and a null id."""
    rows = [
        ((index - 2) * 3_000_000_007, text)
        for index, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    return [*rows, rows[1], (rows[2][0], generate_prose(901, 70)), (None, rows[0][1])]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame of id, text and any ``extra_ddl`` columns, adding dummy columns to expose name collisions."""
    df = create_local_df(spark, list(rows), f"doc_id bigint, text string {extra_ddl}")
    missing_columns = {
        name: lit(None).cast("string")
        for name in ("lang", "source")
        if name not in df.columns
    }
    return df.withColumns(missing_columns).select(
        "*", *(lit(7).alias(name) for name in CONFLICTING_COLUMNS)
    )


def split_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = True
) -> list[str]:
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return components


def write_tables(folder: os.PathLike, **tables: dict[str, list]) -> str:
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, statement: str, *tables: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in tables:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table().to_pylist()
