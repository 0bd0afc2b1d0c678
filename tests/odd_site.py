"""Synthetic ratings dataset for tests, covering edge-case rows and data skew."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from cotaste.sources.tables import SCHEMAS
from tests.support import arrow_table

LOWEST, HIGHEST = -(2**63), 2**63 - 1
START = datetime(2025, 1, 1, tzinfo=timezone.utc)

USERS = [LOWEST, -7, *range(50), 2**40, HIGHEST]
MOVIES = [LOWEST, -3, *range(36), 2**33, HIGHEST]
HOT_MOVIES = (5, 2**33)
HOT_USER = 11

_STANDARD_RATINGS = [half_stars / 2 for half_stars in range(1, 11)]
_EDGE_CASE_RATINGS = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 5.5, 7.0, 3.25]

# Synthetic input lines that are deliberately malformed or unusual.
EDGE_CASE_LINES = [
    "",
    ",",
    "3",
    "3,4",
    "3;4;5",
    '"3","4","5"',
    "3.0,4,5",
    "3,4,NaN",
    "3,4,4.0f",
    "3,4,",
    "3,4,1e999",
    "3,4,0x1p1",
    "３,4,5",
    "9223372036854775808,4,5",
    "+-3,4,5",
    "3 4,5,1",
    " +007 ,\t8\t, 35e-1 ,é,ü",
    "-0,9,.5",
    "2,9,4.",
    "0000000000000000000000012,3,-1",
]


def make_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def random_rating():
        return rng.choice(
            _EDGE_CASE_RATINGS if rng.random() < 0.08 else _STANDARD_RATINGS
        )

    def random_timestamp():
        return START + timedelta(hours=6 * rng.randrange(12))

    pairs = [
        (rng.choice(USERS[:30] + USERS[-2:]), rng.choice(MOVIES)) for _ in range(420)
    ]
    pairs += [
        (user, movie) for movie in HOT_MOVIES for user in USERS if rng.random() < 0.85
    ]
    pairs += [
        (HOT_USER, movie) for movie in [*MOVIES, *range(200, 215), *range(300, 304)]
    ]
    pairs += [(user, movie) for user in (40, 41, 42) for movie in range(100, 114)]
    pairs += [(user, movie) for user in (41, 42, 43) for movie in range(120, 123)]
    pairs += [(500 + i + offset, 309 - i) for i in range(10) for offset in range(3)]
    pairs += [(None, 1), (1, None), (None, None), (None, 999)]
    rng.shuffle(pairs)
    ratings = [
        (
            3 * n - 50,
            user,
            movie,
            4.0 if user == 3 else random_rating(),
            rng.choice([None, random_timestamp()]),
        )
        for n, (user, movie) in enumerate(pairs)
    ]

    unknown_pairs = [
        (777, 1),
        (1, 777),
        (777, 777),
        (777, 2),
        (778, 5),
        (None, 2),
        (2, None),
    ]
    test_pairs = rng.choices(pairs, k=110) + unknown_pairs + [(45, 7), (500, 309)]

    changed_pairs = (
        rng.choices(rng.sample(pairs, 70), k=110)
        + unknown_pairs * 2
        + [(40, 120), (43, 100)]
    )
    changes = [
        (
            change_id,
            user,
            movie,
            random_rating(),
            rng.random() < 0.3,
            random_timestamp(),
            random_timestamp(),
        )
        for change_id, (user, movie) in enumerate(changed_pairs)
    ]
    changes.append((-1, HOT_USER, 200, 1.0, True, START + timedelta(days=9), START))

    genres = [None, "", "|", "Drama", " drama |DRAMA", "Noir||Épopée", "Sci Fi|\tNoir"]
    requested_movies = [*MOVIES, *HOT_MOVIES * 8, 100, 101, 120, 777, None]

    def make_line_rows(header: str, records: list[str]) -> list[tuple]:
        records = records + EDGE_CASE_LINES + [header] * 3
        rng.shuffle(records)
        chunk_size = len(records) // 3
        files = {
            "b.csv": [header, *records[:chunk_size]],
            "a headless.csv": [
                "1,2,3.5",
                *records[chunk_size : 2 * chunk_size],
                "1,2,3.5",
            ],
            "c.csv": ["", *records[2 * chunk_size :]],
            "d.csv": [header],
        }
        file_lines = [
            (name, line) for name, content in files.items() for line in content
        ]
        return [(2 * index - 9, *line) for index, line in enumerate(file_lines)]

    return {
        "ratings": ratings + rng.sample(ratings, 30),
        "test_pairs": test_pairs,
        "rating_changes": changes + rng.sample(changes, 15),
        "movies": [
            (
                movie,
                rng.choice([None, "Twin (1999)", f"映画 {movie}"]),
                rng.choice(genres),
            )
            for movie in [*MOVIES[3:], 888]
        ],
        "pair_requests": [
            (n, rng.choice(requested_movies), rng.choice(requested_movies))
            for n in range(150)
        ]
        + [(150, 5, 5), (151, 777, 777), (152, 100, 101)],
        "rating_lines": make_line_rows(
            "user,movie,rating", [",".join(map(str, r[1:4])) for r in ratings]
        ),
        "test_lines": make_line_rows(
            "user,movie", [f"{user},{movie}" for user, movie in test_pairs]
        ),
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as Parquet, with no rows if absent from ``tables``, and return the folder."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
