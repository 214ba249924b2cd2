"""Brute-force reference implementations of the numerical jobs, using plain dictionaries.

``pairs`` maps (user, movie) to a rating. ``users`` and ``movies`` map an ID to a vector.
"""

import hashlib
import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq

from reelfactor.sources.tables import table_path

USER, MOVIE = 0, 1


def read_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


def read_valid_events(data_dir):
    return [
        (user, movie, rating, rated_at)
        for user, movie, rating, rated_at, _ in read_rows(data_dir, "ratings")
        if None not in (user, movie, rating) and 0.5 <= rating <= 5
    ]


def read_max_ratings(data_dir):
    events = sorted(read_valid_events(data_dir), key=lambda event: event[2])
    return {(user, movie): rating for user, movie, rating, _ in events}


def read_latest_ratings(data_dir):
    events = sorted(
        read_valid_events(data_dir),
        key=lambda event: (event[3] or datetime.min, event[2]),
    )
    return {(user, movie): rating for user, movie, rating, _ in events}


def read_stored_vectors(data_dir, table_name):
    vectors = {
        key: np.array(values or [], float)
        for key, values in read_rows(data_dir, table_name)
    }
    return {
        key: v for key, v in vectors.items() if len(v) == 14 and np.isfinite(v).all()
    }


def collect_vectors(df):
    return {row[0]: np.array(row["features"]) for row in df.collect()}


def hash_bucket(pair):
    return (
        int(hashlib.md5(f"{pair[USER]}|{pair[MOVIE]}".encode()).hexdigest()[:8], 16)
        % 10
    )


def split(pairs):
    """Split pairs into train, validation and test sets by hash bucket."""
    split_buckets = (range(6), (6, 7), (8, 9))
    return [
        {pair: r for pair, r in pairs.items() if hash_bucket(pair) in buckets}
        for buckets in split_buckets
    ]


def count_pairs(pairs, side):
    return Counter(pair[side] for pair in pairs)


def solve(pairs, side, fixed_vectors, reg):
    """Fit one side's vectors by ridge regression, skipping pairs that have no fixed vector."""
    samples = defaultdict(list)
    for pair, rating in pairs.items():
        if pair[1 - side] in fixed_vectors:
            samples[pair[side]].append((fixed_vectors[pair[1 - side]], rating))
    vectors = {}
    for key, rows in samples.items():
        x, y = map(np.array, zip(*rows))
        vectors[key] = np.linalg.solve(
            x.T @ x + reg * len(y) * np.eye(x.shape[1]), x.T @ y
        )
    return vectors


def fit_als(pairs, movies, reg, iterations):
    for _ in range(iterations):
        users = solve(pairs, USER, movies, reg)
        movies = solve(pairs, MOVIE, users, reg)
    return users, movies


def fit_from_random_init(pairs, setting):
    """Fit ALS from a random initialization independent of the library's."""
    rng = np.random.default_rng(0)
    scale = setting.als_rank**-0.5
    initial_vectors = {
        movie: rng.normal(0, scale, setting.als_rank)
        for movie in count_pairs(pairs, MOVIE)
    }
    return fit_als(pairs, initial_vectors, setting.reg, setting.iterations)


def compute_residuals(pairs, users, movies):
    return {
        (user, movie): rating - users[user] @ movies[movie]
        for (user, movie), rating in pairs.items()
        if user in users and movie in movies
    }


def rmse(residuals):
    return (
        math.sqrt(np.mean(np.square(list(residuals.values())))) if residuals else None
    )


def objective(pairs, users, movies, reg):
    return sum(
        error**2 + reg * (users[user] @ users[user] + movies[movie] @ movies[movie])
        for (user, movie), error in compute_residuals(pairs, users, movies).items()
    )


def recommend_top_k(users, movies, seen=(), k=10, decimals=12):
    """Return (user, rank, movie, score) rows for each user's top ``k`` unseen movies."""
    ids = np.array(list(movies))
    matrix = np.array(list(movies.values()))
    rows = []
    for user, vector in sorted(users.items()):
        scores = (matrix * vector).sum(axis=1)
        order = np.lexsort((ids, -scores.round(decimals)))
        unseen = (i for i in order if (user, ids[i]) not in seen)
        rows += [
            (user, rank, ids[i], scores[i]) for rank, i in zip(range(1, k + 1), unseen)
        ]
    return rows


def assert_same_recommendations(actual_df, expected):
    actual = sorted(
        map(tuple, actual_df.select("user_id", "place", "movie_id", "score").collect())
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3] for row in actual], [row[3] for row in expected], atol=1e-9
    )


def assert_same_vectors(actual, expected, tolerance=1e-8):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected],
        list(expected.values()),
        atol=tolerance,
        rtol=0,
    )


def assert_same_factors(factors, expected, expected_counts):
    """Assert that (id, factor_no, weight, n_pairs) rows match the expected vectors and counts."""
    weights = defaultdict(list)
    factors = sorted(map(tuple, factors.collect()))
    for key, factor_no, weight, n_pairs in factors:
        weights[key].append(weight)
        assert (factor_no, n_pairs) == (len(weights[key]), expected_counts[key])
    assert_same_vectors(weights, expected)
