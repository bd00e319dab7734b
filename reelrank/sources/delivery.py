"""Read and parse deliveries: three headerless, ``::``-delimited text files of movies, users and ratings.

Lines are parsed from raw bytes, so a malformed line is quarantined with a reason instead of failing the read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    btrim,
    col,
    concat,
    count,
    decode,
    explode_outer,
    get,
    length,
    lit,
    max_by,
    nullif,
    size,
    split,
    startswith,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from reelrank.functions.texts import movie_text, split_genres, user_text
from reelrank.functions.times import utc_time
from reelrank.sources.storage import exists
from reelrank.sources.tables import create_local_df

_SEPARATOR = "::"
_PADDING = " \t\r"
_INTEGER = r"\A-?[0-9]+\z"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


@dataclass(frozen=True)
class FileLayout:
    """A file's name, encoding and schema. Empty fields parse as null, and ``required`` fields are non-nullable."""

    name: str
    encoding: str
    fields: dict[str, str]
    required: tuple[str, ...]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse each non-blank ``raw_line`` into typed columns, setting a rejection ``reason`` on invalid lines."""
        text = decode("raw_line", self.encoding)
        if self.encoding == "UTF-8":
            text = try_validate_utf8(col("raw_line").cast("string"))
        # Wrap the split in a generator so it is evaluated once instead of inlined into every downstream filter.
        raw_fields = explode_outer(array(split(btrim(text, lit(_PADDING)), _SEPARATOR)))
        split_df = lines.filter(_is_non_blank()).withColumn("pieces", raw_fields)
        columns, has_invalid_number = {}, lit(False)
        for i, (name, dtype) in enumerate(self.fields.items()):
            raw_field = get("pieces", i)
            if dtype == "string":
                columns[name] = nullif(raw_field, lit(""))
            else:
                columns[name] = when(
                    raw_field.rlike(_INTEGER), raw_field.try_cast(dtype)
                )
                has_invalid_number |= col(name).isNull() & (
                    (raw_field != "") | (name in self.required)
                )
        reason = (
            when(col("pieces").isNull(), "encoding")
            .when(size("pieces") != len(self.fields), "fields")
            .when(has_invalid_number, "number")
        )
        return split_df.withColumns(columns).withColumn("reason", reason).drop("pieces")

    def accepted(self, lines: DataFrame) -> DataFrame:
        """Return the valid records, with genres split into an array and epoch seconds converted to a timestamp."""
        records = (
            self.parse(lines).filter(col("reason").isNull()).drop("reason", "raw_line")
        )
        if "genres" in self.fields:
            records = records.withColumn("genres", split_genres("genres"))
        if "epoch_s" in self.fields:
            records = records.withColumn("ts", utc_time("epoch_s"))
        return records

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return the invalid raw lines with their rejection ``reason``."""
        return self.parse(lines).filter(col("reason").isNotNull()).drop(*self.fields)

    def own_lines(self, delivery: DataFrame) -> DataFrame:
        """Filter a delivery to the lines whose ``file_name`` matches this layout."""
        return delivery.filter(col("file_name") == self.name)


MOVIES = FileLayout(
    "movies.dat",
    "ISO-8859-1",
    {"movie_id": "bigint", "title": "string", "genres": "string"},
    ("movie_id",),
)
USERS = FileLayout(
    "users.dat",
    "UTF-8",
    {
        "user_id": "bigint",
        "gender": "string",
        "age": "int",
        "occupation": "int",
        "zipcode": "string",
    },
    ("user_id",),
)
RATINGS = FileLayout(
    "ratings.dat",
    "UTF-8",
    {"user_id": "bigint", "movie_id": "bigint", "rating": "int", "epoch_s": "int"},
    ("user_id", "movie_id", "rating", "epoch_s"),
)
LAYOUTS = (MOVIES, USERS, RATINGS)


def _is_non_blank() -> Column:
    return length(btrim("raw_line", lit(_PADDING.encode()))) > 0


def _is_known_file() -> Column:
    return col("file_name").isin([layout.name for layout in LAYOUTS])


def read_raw_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read a text file or directory into a binary ``raw_line`` column, using a batch or streaming reader."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("value").cast("binary").alias("raw_line")
    )


def line_as_text() -> Column:
    """Convert ``raw_line`` to the string ``value`` column used by the text writer.

    Hadoop strips a byte order mark at the start of a file, so prepend a newline to any line that starts with one.
    """
    line = col("raw_line")
    bom_safe_line = when(
        startswith(line, lit(_BYTE_ORDER_MARK)), concat(lit(b"\n"), line)
    ).otherwise(line)
    return bom_safe_line.cast("string").alias("value")


def unpack_delivery(delivery: DataFrame, base_dir: str) -> str:
    """Write the lines of the three known files as text partitioned by ``file_name`` and return the output path."""
    output_dir = f"{base_dir}/files"
    delivery.filter(_is_known_file()).select(
        "file_name", line_as_text()
    ).write.partitionBy("file_name").text(output_dir)
    return output_dir


def read_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``file_name`` and ``raw_line`` from a directory of plain delivery files or ``file_name`` partitions."""
    if not exists(spark, input_dir):
        raise FileNotFoundError(input_dir)
    file_dfs = [
        read_raw_lines(spark.read, path).withColumn("file_name", lit(layout.name))
        for layout in LAYOUTS
        for path in (
            f"{input_dir}/{layout.name}",
            f"{input_dir}/file_name={layout.name}",
        )
        if exists(spark, path)
    ]
    return reduce(
        DataFrame.unionByName,
        file_dfs,
        create_local_df(spark, [], "file_name string, raw_line binary"),
    )


def quarantine(delivery: DataFrame) -> DataFrame:
    """Return all rejected non-blank lines with their ``reason``: file, encoding, fields or number."""
    unknown_file_df = delivery.filter(~_is_known_file() & _is_non_blank()).withColumn(
        "reason", lit("file")
    )
    return reduce(
        DataFrame.unionByName,
        [layout.rejected(layout.own_lines(delivery)) for layout in LAYOUTS],
        unknown_file_df,
    )


def _get_latest_records(
    layout: FileLayout, delivery: DataFrame, key: str, text_expr: Column
) -> DataFrame:
    records = layout.accepted(layout.own_lines(delivery)).select(
        key, "line_id", text_expr
    )
    text_col = records.columns[-1]
    return records.groupBy(key).agg(
        max_by(text_col, "line_id").alias(text_col),
        F.max("line_id").alias("last_line_id"),
    )


def get_latest_titles(delivery: DataFrame) -> DataFrame:
    """Return ``movie_text`` and ``last_line_id`` from the latest valid record for each movie in a delivery."""
    return _get_latest_records(MOVIES, delivery, "movie_id", movie_text())


def get_latest_profiles(delivery: DataFrame) -> DataFrame:
    """Return ``user_text`` from the latest valid record for each user in a delivery."""
    return _get_latest_records(USERS, delivery, "user_id", user_text()).drop(
        "last_line_id"
    )


def compute_fingerprint(delivery: DataFrame) -> str:
    """Compute a content-based fingerprint used to detect duplicate deliveries."""
    n_lines, digest = delivery.agg(
        count("*"), bit_xor(xxhash64("line_id", "file_name", "raw_line"))
    ).first()
    return f"lines{n_lines}x{(digest or 0) % 2**64:016x}"
