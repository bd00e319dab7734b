"""Small input tables covering edge cases. All data, including the corrupt lines, is synthetic.

One user and one movie each account for about a third of the ratings, and a third of the movies have identical text.
"""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.kernels.attention import weight_shapes
from reelrank.settings import DEFAULTS
from reelrank.sources.tables import SCHEMAS

SECONDS_PER_DAY = 86_400
START_EPOCH_S = 1_650_000_000
HOT_USER, HOT_MOVIE = 7, 3
MOVIE_IDS = [0, -5, 2**40, *range(1, 58)]
USER_IDS = [0, -9, 2**35, *range(1, 38)]
WORDS = [f"word{i}" for i in range(40)] + [
    "café",
    "добро",
    "heist",
    "trip",
    "f",
    "m",
    "30",
    "00917",
    "tb",
]


def _generate_vector(rng: random.Random) -> list[float]:
    return [rng.gauss(0, 1) for _ in range(48)]


def _movies(rng: random.Random) -> list[tuple]:
    edge_cases = [
        ("CAFÉ: Part II (1999)", "Heist|Heist|"),
        ('"word1" \\ /\tb 🍿', ""),
        (None, None),
        ("nothing that is known", "Unheard"),
        (" ".join(rng.choices(WORDS, k=400)), "Road Trip"),
        ("  ДОБРО é ", None),
    ]
    duplicates = [("word2 word3 (2001)", "Heist")] * 20
    regular_movies = [
        (" ".join(rng.sample(WORDS, 3)), rng.choice(["Heist", "Road Trip"]))
        for _ in MOVIE_IDS
    ]
    return [
        (movie_id, *record)
        for movie_id, record in zip(MOVIE_IDS, edge_cases + duplicates + regular_movies)
    ]


def _users(rng: random.Random) -> list[tuple]:
    edge_cases = [
        ("F", 30, 1, "00917"),
        (None, None, None, None),
        ("m", -4, 0, ""),
        ("X", 999, 2, " 12 ü"),
    ]
    regular_users = [
        (rng.choice("FM"), rng.choice([30, 41]), 5, rng.choice(WORDS)) for _ in USER_IDS
    ]
    cold_start_users = [
        (500, "F", 30, 1, "00917"),
        (501, "F", 30, 1, "00917"),
        (502, None, None, None, None),
    ]
    return [
        (user_id, *record)
        for user_id, record in zip(USER_IDS, edge_cases + regular_users)
    ] + cold_start_users


def _generate_ratings(rng: random.Random) -> list[tuple]:
    def make_rating(user_id: int, epoch_s: int) -> tuple:
        movie_id = (
            HOT_MOVIE
            if rng.random() < 1 / 3
            else rng.choice([*MOVIE_IDS[:-3], 900, 901])
        )
        return user_id, movie_id, rng.choice([-1, 0, 1, 2, 3, 4, 5, 5]), epoch_s

    rows = [
        make_rating(
            HOT_USER,
            START_EPOCH_S
            + rng.randrange(90) * SECONDS_PER_DAY
            + rng.choice([0, 0, 60, 70_000]),
        )
        for _ in range(260)
    ]
    rows += [
        make_rating(HOT_USER, START_EPOCH_S + 70 * SECONDS_PER_DAY) for _ in range(70)
    ]
    for user_id in [*USER_IDS[:3], *USER_IDS[10:], 800, 801]:
        rows += [
            make_rating(user_id, START_EPOCH_S + rng.randrange(60) * SECONDS_PER_DAY)
            for _ in range(rng.choice([3, 5, 9, 14, 25, 48]))
        ]
    rows += [make_rating(1, START_EPOCH_S) for _ in range(40)]
    rows += [
        make_rating(2, START_EPOCH_S + offset)
        for offset in (
            0,
            1,
            28 * SECONDS_PER_DAY - 1,
            28 * SECONDS_PER_DAY,
            28 * SECONDS_PER_DAY + 1,
            90 * SECONDS_PER_DAY,
        )
    ]
    rows += [
        make_rating(3, epoch_s)
        for epoch_s in (-(2**31), 1 - 2**31, -1, 0, 2**31 - 2, 2**31 - 1)
    ]
    rows += [(4, 900, 5, START_EPOCH_S + day * SECONDS_PER_DAY) for day in range(4)] + [
        (4, MOVIE_IDS[-2], -1, START_EPOCH_S + 9 * SECONDS_PER_DAY)
    ]
    rows += [(5, 10, 3, START_EPOCH_S), *rows[:12]]
    rows += [
        (None, 1, 5, START_EPOCH_S),
        (500, None, 5, START_EPOCH_S),
        (6, 1, None, START_EPOCH_S),
        (6, 1, 5, None),
    ]
    rng.shuffle(rows)
    return [(3 * i - 6, *row) for i, row in enumerate(rows)]


def _generate_file_lines(rng: random.Random) -> list[tuple]:
    movies = [
        "0::CAFÉ: Part II (1999)::Heist|Heist|".encode("latin-1"),
        b'1::"word5 word6::Road Trip\r',
        b" \t2::::",
        b"700::word7 \\::|",
        b"701:::word8::Heist",
        b"0000000000000000000000702:: word9 \xa0::Heist\x85",
        b"movie_id::title::genres",
        b"703::word1",
        b"704::a::b::c",
        b"9223372036854775808::word1::Heist",
        b"+705::word1::Heist",
        b"706\x85::word1::Heist",
        b"",
    ]
    users = [
        b"0::F::30::1::00917",
        b"8::m::::::00001",
        "800::F::30::2::ü".encode(),
        b"600::::-1::-0::",
        b"501::M::41::1::word4",
        b"601::F::30::1::\xff\xfe",
        b"602::F::thirty::1::1",
        b"603::F::2147483648::1::1",
        b"::F::30::1::1",
        b"604,F,30,1,1",
        b" \t\r",
    ]
    ratings = [
        b"\xef\xbb\xbf1::1::5::1650000000",
        b"1::1::4.5::1650000000",
        b"1::1::5::1650000000000",
        b"1:: 1::5::1650000000",
        b"1::1::::1650000000",
        "1::1::٥::1650000000".encode(),
        b"1::1::5::\xc3",
        b"1::1::5",
        b"  500::0::-1::-5\r",
        *[b"600::700::77::1650000000"] * 2,
    ]
    for _ in range(150):
        fields = (
            rng.choice([8, 8, 600, 602, 12, HOT_USER]),
            rng.choice([0, 1, 2, 700, 701, 999]),
            rng.randrange(6),
        )
        ratings.append(
            b"%d::%d::%d::%d"
            % (*fields, START_EPOCH_S + rng.randrange(-20, 120) * SECONDS_PER_DAY)
        )
    files = {
        "ratings.dat": ratings,
        "movies.dat": movies,
        "users.dat": users,
        "Movies.dat": [b"1::a::b", b" "],
    }
    lines = [(name, line) for name, content in files.items() for line in content]
    return [(2 * i, *line) for i, line in enumerate(lines)]


def _generate_logged_scores(rng: random.Random) -> list[tuple]:
    rows = [
        (
            user_id,
            ranker,
            rng.choice([*MOVIE_IDS, 900]),
            rng.choice([None, np.nan, -1.0, 0.5, *[rng.random()] * 4]),
        )
        for ranker in ("amber", "Amber", "slate")
        for user_id in rng.sample([*USER_IDS, 500, 800, 801], 30)
        for _ in range(rng.choice([1, 4, 70]))
    ]
    return (
        rows
        + rows[:40]
        + [(HOT_USER, "mute", 1, None), (HOT_USER, "slate", HOT_MOVIE, float("inf"))]
    )


def _generate_checkpoints() -> pa.Table:
    rng = np.random.default_rng(5)
    columns = {"ckpt_id": [11, 40, 2]}
    for name, shape in weight_shapes(DEFAULTS.encoder).items():
        values = rng.normal(float(name.startswith("gain")), 0.15, (3, *shape)).tolist()
        columns[name] = pa.array(
            values,
            pa.list_(pa.list_(pa.float32()) if len(shape) == 2 else pa.float32()),
        )
    return pa.table(columns)


def write_input_table(directory: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet using the schema of the named input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, directory / f"{name}.parquet")
