"""Small edge-case tables for tests. All data, including the corrupted text, is synthetic."""

import random
from datetime import date, datetime, timedelta

from reelfactor.model import GRID_RANKS, GRID_REGS

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2024, 3, 28, 23, 30)
WEEK = timedelta(days=7)
SECOND = timedelta(seconds=1)

USERS = [*range(1, 25), 2**31, 5_000_000_001, -(2**31) - 1, 0]
MOVIES = [*range(100, 122), 2**31 - 1, 9_000_000_000]
HOT_USER, HOT_MOVIE, SEEN_ALL_USER = 1, 100, 2
RATING_HEADER = "user_id,movie_id,rating,rated_at"

INVALID_RATING_LINES = {
    "": "too_few_fields",
    "   ": "too_few_fields",
    "1,100": "too_few_fields",
    "1;100;4.0;5": "too_few_fields",
    RATING_HEADER.upper(): "bad_user_id",
    f"﻿{RATING_HEADER}": "bad_user_id",
    f"{RATING_HEADER} ": "bad_user_id",
    ",,": "bad_user_id",
    "-1,100,4.0": "bad_user_id",
    "+1,100,4.0": "bad_user_id",
    "\t1,100,4.0": "bad_user_id",
    "1 2,100,4.0": "bad_user_id",
    "１,100,4.0": "bad_user_id",
    '"1","100","4.0"': "bad_user_id",
    f"{'1' * 19},100,4.0": "bad_user_id",
    "1,100.0,9": "bad_movie_id",
    "1, 100,4.0": "bad_movie_id",
    "1,100,": "bad_rating",
    "1,100,4.": "bad_rating",
    "1,100,.5": "bad_rating",
    "1,100,4e0": "bad_rating",
    "1,100,4d": "bad_rating",
    "1,100,NaN": "bad_rating",
    "1,100,4.0\n": "bad_rating",
    "1,100,4.0 ": "bad_rating",
    "1,100,0.49": "rating_out_of_range",
    "1,100,5.01,7": "rating_out_of_range",
    f"1,100,{'9' * 400}": "rating_out_of_range",
}

VALID_EDGE_CASE_RATING_LINES = [
    " 003 , 0101 , 04.50 , 0 ",
    "3,102,5",
    "3,103,0.5,",
    "3,104,3.25,9999999999",
    "3,105,2.0,17000000000",
    "3,106,2.0,-5",
    f"{'9' * 18},100,1,1700000000,extra,{'x,' * 5000}",
]

MOVIE_LINES = [
    "movie_id,title,genres",
    "100,Plain (1999),Drama",
    '101,"Comma, The (2001)",Drama|Road',
    '102,"Say ""Hi"", Then (2002)","A,B",extra,"more, still"',
    '103,"Unclosed, The',
    '104,Stray "quote",Drama',
    '105,"Closed" early,Drama',
    '106,Fine,Drama,bad"tail',
    '107,"Ends in backslash\\",Back\\slash',
    " 0108 , Padded  ,",
    '109,"",""',
    "110,",
    '111,"""",İß🎬',
    "112",
    '"113",Quoted id,Drama',
    "m114,Bad id,Drama",
    ",No id,Drama",
    "",
    "movie_id,title,genres",
    "115,Movie 115,Drama",
    "116,movie 116,Drama",
    "900,New (2025),Drama",
    "900,Corrected (2025)",
    '900,"Broken correction',
    '901,"' + 'long "" text, ' * 4000 + '"' + ",x" * 4000,
]


def generate_edge_case_tables():
    rng = random.Random(7)
    ratings = _generate_ratings(rng)
    return {
        "ratings": ratings,
        "rating_lines": _generate_rating_lines(rng, ratings),
        "movies": [
            (
                movie_id,
                f"Movie {movie_id}" if movie_id % 10 else None,
                None if movie_id == 110 else "Drama",
            )
            for movie_id in [*MOVIES[:19], MOVIES[-1], 555]
        ],
        "movie_lines": [(5 + 2 * i, text) for i, text in enumerate(MOVIE_LINES)][::-1],
        "user_factors": _generate_vectors(rng, [*USERS[:18], *USERS[-3:], 777]),
        "movie_factors": _generate_vectors(rng, [*MOVIES[:21], MOVIES[-1], 888]),
        "score_requests": _add_duplicates(
            rng,
            [
                (i, _random_user_id(rng), _random_movie_id(rng), _random_timestamp(rng))
                for i in range(150)
            ],
        ),
        "list_requests": _add_duplicates(
            rng,
            [
                (
                    i,
                    _random_user_id(rng),
                    rng.choice([None, -1, 0, 1, 3, 12, 2**31 - 1]),
                    _random_timestamp(rng),
                )
                for i in range(120)
            ],
        ),
        "served_predictions": _generate_served_predictions(rng, ratings),
        "grid_sheets": _generate_grid_sheets(rng),
        "iteration_sheets": _generate_iteration_sheets(rng),
        "candidate_user_factors": _generate_vectors(
            rng, [*USERS[:3], *USERS[8:22], 778]
        ),
        "candidate_movie_factors": _generate_vectors(rng, MOVIES[::-1]),
    }


def _random_user_id(rng):
    return rng.choice([*USERS, *[HOT_USER] * 14, None, None, None])


def _random_movie_id(rng):
    return rng.choice([*MOVIES, *[HOT_MOVIE] * 12, None])


def _random_timestamp(rng):
    return (
        None
        if rng.random() < 0.1
        else START_TIME + timedelta(hours=6 * rng.randrange(90))
    )


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_ratings(rng):
    rating_values = [n / 2 for n in range(1, 11)] * 5 + [
        3.3,
        None,
        NAN,
        INF,
        -INF,
        0.0,
        0.49,
        5.5,
    ]
    events = [(HOT_USER, HOT_MOVIE, 4.0, START_TIME)]
    events += [
        (
            _random_user_id(rng),
            _random_movie_id(rng),
            rng.choice(rating_values),
            _random_timestamp(rng),
        )
        for _ in range(800)
    ]
    events += [
        (SEEN_ALL_USER, movie_id, 4.5, _random_timestamp(rng))
        for movie_id in [*MOVIES, 888]
    ]
    events += [
        (user_id, HOT_MOVIE, 3.0, _random_timestamp(rng)) for user_id in range(30, 45)
    ]
    events += [
        (user_id, 1000 + user_id, 2.0, _random_timestamp(rng))
        for user_id in range(15, 60)
    ]
    return [
        (*event, date(2024, 4, 1 + rng.randrange(9)))
        for event in _add_duplicates(rng, events)
    ]


def _generate_rating_lines(rng, ratings):
    texts = [*INVALID_RATING_LINES, *VALID_EDGE_CASE_RATING_LINES, RATING_HEADER]
    for user_id, movie_id, rating, rated_at, _ in rng.sample(ratings, 700):
        epoch_seconds = (
            "" if rated_at is None else (rated_at - datetime(1970, 1, 1)) // SECOND
        )
        duplicate_line = f"{user_id},{movie_id},{rating},{epoch_seconds}"
        modified_line = f"{user_id},{_random_movie_id(rng)},{rng.randint(1, 5)},{rng.choice([epoch_seconds, 1, 2**31])}"
        texts.append(rng.choice([duplicate_line, modified_line]))
    rng.shuffle(texts)
    lines = [
        (3 * i + 9, f"ratings_{i // 300}.csv", text) for i, text in enumerate(texts)
    ]
    return [*lines, (4, "only_header.csv", RATING_HEADER)]


def _generate_vectors(rng, ids):
    vectors = [[rng.randint(-8, 16) / 16 for _ in range(14)] for _ in ids]
    base = vectors[0]
    vectors[3:12] = [
        *(base, base, [2 * x for x in base], [0.0] * 14),
        *(None, base[:13], [*base, 1.0], [NAN, *base[1:]], [*base[:12], None, INF]),
    ]
    return rng.sample(list(zip(ids, vectors, strict=True)), len(ids))


def _generate_served_predictions(rng, ratings):
    lead_times = [timedelta(0), SECOND, -SECOND, WEEK, WEEK + SECOND, WEEK / 2]
    rows = [
        (0, "mf", HOT_USER, HOT_MOVIE, 3.5, START_TIME),
        (1, "broken", 3, 101, NAN, START_TIME),
    ]
    for i, (user_id, movie_id, _, rated_at, _) in enumerate(
        rng.sample(ratings, 300), start=2
    ):
        prediction = rng.choice(
            [None, NAN, -INF, *(rng.uniform(-1, 7) for _ in range(20))]
        )
        served_at = rated_at and rated_at - rng.choice(lead_times)
        rows.append(
            (
                i,
                rng.choice(["mf", "MF", "Zed", "é", ""]),
                user_id,
                movie_id,
                prediction,
                served_at,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_grid_sheets(rng):
    def make_cell(label, rmse):
        return {"reg_label": label, "rmse": rmse}

    labels = [*map(str, GRID_REGS), " 0.0500 ", "0.025", "0.125", "0.375", "1", "0"]
    labels += [None, "", "notes", "0,05", "5e-2", ".05", "-0.05", "NaN", "0.05\n"]
    rmse_values = [0.8, 0.81, 0.82, 0.83, 0.9, 1.5] * 3 + [None, NAN, INF, -INF]
    rows = [
        (1, rank, [make_cell(str(reg), 1 - rank / 100 - reg) for reg in GRID_REGS])
        for rank in GRID_RANKS
    ]
    rows += [
        (
            2,
            rank,
            [
                make_cell(str(reg), 1 + abs(rank - 6) + abs(reg - 0.2))
                for reg in (0.1, 0.2, 0.3)
            ],
        )
        for rank in (4, 6, 8)
    ]
    rows += [
        (3, 4, None),
        (4, 4, []),
        (5, 4, [None]),
        (6, None, [make_cell("0.05", 0.8)]),
    ]
    rows += [(7, 8, [make_cell("0.05", 0.8)]), (8, 8, [make_cell("0.05", NAN)])]
    for sweep_id, ranks in [(9, [4, 4, 6, 14, None]), (2**40, range(-2, 40))]:
        for rank in ranks:
            cells = [
                make_cell(label, rng.choice(rmse_values))
                for label in rng.choices(labels, k=20)
            ]
            rows.append((sweep_id, rank, cells))
    return _add_duplicates(rng, rows)


def _generate_iteration_sheets(rng):
    rows = [(1, iterations, 0.8 + 0.5**iterations) for iterations in range(1, 60)]
    rows += [(2, None, 0.8), (3, 10, NAN), (4, 10, 0.81), (5, 10, -1.0), (5, 12, -1.0)]
    rmse_values = [0.79, 0.7905, 0.8, 0.8004, 0.81, 0.8101, None, NAN, INF]
    rows += [
        (rng.randint(6, 12), rng.randrange(20), rng.choice(rmse_values))
        for _ in range(120)
    ]
    return _add_duplicates(rng, rows)
