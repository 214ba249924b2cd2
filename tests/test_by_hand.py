"""Check queries against hand-computed results on tiny tables.

The (user, movie) pairs (1, 3), (1, 4) and (7, 1) are in the validation split, (2, 3) and (2, 8) in
test, and the rest in train. For movies 1, 2 and 3, the stored model predicts ratings of 3, 2 and 1
for user 1, and twice those values for user 2.
"""

from datetime import date
from math import log2, sqrt

import pytest

from reelfactor.plans import evaluating, preparation, recommending, reporting
from tests.support import collect_sorted_tuples, write_tables

MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)
TRAIN = {(1, 1): 4, (1, 2): 2, (2, 1): 5, (3, 3): 1}
HELD_OUT = {(1, 3): 3, (1, 4): 5, (7, 1): 2, (2, 3): 4, (2, 8): 5}


def vectors(*weights):
    return [(key, [weight] + [0.0] * 13) for key, weight in enumerate(weights, start=1)]


def make_sheet_row(rank, *rmse_values):
    return (
        1,
        rank,
        [
            {"reg_label": f"0.{i}", "rmse": rmse}
            for i, rmse in enumerate(rmse_values, start=1)
        ],
    )


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    ratings = [
        (*pair, rating, None, MONDAY) for pair, rating in (TRAIN | HELD_OUT).items()
    ]
    late_events = [(1, 1, 3), (None, 1, 4), (2**31, 9, 7)]
    tables = {
        "ratings": ratings + [(*event, None, TUESDAY) for event in late_events],
        "movies": [(1, "One", None), (2, "Two", None), (3, "Three", None)],
        "user_factors": vectors(1, 2),
        "movie_factors": vectors(3, 2, 1),
        "list_requests": [(1, 2, None, None), (2, None, 2, None), (3, 7, 1, None)],
        "served_predictions": [
            (1, "a", 1, 1, 1.0, None),
            (2, "a", 1, 1, 3.0, None),
            (3, "b", 1, 1, 2.0, None),
            (4, "b", 5, 5, 2.0, None),
            (5, "b", 1, 2, None, None),
        ],
        "grid_sheets": [
            make_sheet_row(4, 0.9, 1.0),
            make_sheet_row(6, 0.8, 0.95),
            make_sheet_row(8, 0.8, 0.85),
        ],
        "iteration_sheets": [
            (1, 10, 0.9),
            (1, 12, 0.8005),
            (1, 14, 0.8),
            (1, 14, 0.85),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("tiny"), tables)


def bias_baseline_error(damping):
    """Return the absolute error on (1, 3). The global mean is 3; user 1's residuals are +1 and -1."""
    movie1_bias = 3 / (2 + damping)
    movie2_bias = -1 / (1 + damping)
    movie3_bias = -2 / (1 + damping)
    return abs(movie3_bias + (1 - movie1_bias - 1 - movie2_bias) / (2 + damping))


EXPECTED = {
    preparation.ratings_quality_report: [
        (MONDAY, 9, 0, 0, 2, 0, 0),
        (TUESDAY, 3, 1, 1, 1, 1, 1),
    ],
    preparation.cold_start_coverage: [
        ("test", 2, 1, 0, 1, 0, 1 / 2),
        ("train", 4, 4, 0, 0, 0, 1),
        ("validation", 3, 1, 1, 1, 0, 1 / 3),
    ],
    evaluating.stored_model_rmse: [(9, 5, sqrt(10 / 5), 10 + 0.05 * (11 + 24))],
    evaluating.rmse_by_user_activity: [
        (1, 2, 2, 0, None),
        (2, 1, 3, 2, sqrt(5 / 2)),
        (4, 1, 4, 3, sqrt(5 / 3)),
    ],
    evaluating.rmse_by_movie: [
        (1, "One", 3, 2, 4.5, 4.5, 1),
        (2, "Two", 1, 1, 2, 2, 0),
        (3, "Three", 3, 2, 3.5, 1.5, 2),
        (4, None, 1, 0, None, None, None),
        (8, None, 1, 0, None, None, None),
    ],
    evaluating.prediction_calibration: [
        (1, 1, 0, 1, 3, 2),
        (2, 2, 0, 2, 3, sqrt(2)),
        (3, 1, 0, 3, 4, 1),
        (5, 1, 1, 6, 5, 1),
    ],
    evaluating.ranking_quality: [(2, 2, 1, 0.5, 1 / (log2(3) + 1))],
    evaluating.baseline_rmse: [
        ("global_mean", 1, 0),
        ("movie_mean", 1, 2),
        ("user_mean", 1, 0),
    ],
    evaluating.bias_baseline_rmse: [
        (d, 1, bias_baseline_error(d)) for d in (0, 2, 5, 10, 25)
    ],
    evaluating.served_model_rmse: [("a", 2, 2, 2, sqrt(5)), ("b", 3, 2, 1, 2)],
    evaluating.compare_served_models: [("a", "b", 1, 1, 2)],
    recommending.recommend_for_requests: [(1, 1, 2, 2, "Two", 4)],
    recommending.popular_for_cold_requests: [
        (2, 1, 1, "One", 3),
        (2, 2, 3, "Three", 3),
        (3, 1, 3, "Three", 3),
    ],
    recommending.catalogue_exposure: [
        (1, "One", 3, 0, None),
        (2, "Two", 1, 1, 1),
        (3, "Three", 3, 0, None),
    ],
    reporting.best_setting: [(1, 6, 0.1, 0.8, 6, True)],
    reporting.slices_through_best: [
        (1, "rank", 4, 0.1, 0.9, 0.1),
        (1, "rank", 6, 0.1, 0.8, 0),
        (1, "rank", 8, 0.1, 0.8, 0),
        (1, "reg", 6, 0.1, 0.8, 0),
        (1, "reg", 6, 0.2, 0.95, 0.15),
    ],
    reporting.monotone_in_rank: [(1, 0.1, 3, False, 8), (1, 0.2, 3, True, None)],
    reporting.convergence_series: [
        (1, 10, 0.9, None, False, False),
        (1, 12, 0.8005, -0.0995, True, True),
        (1, 14, 0.8, -0.0005, True, True),
    ],
}


def approx_rows(rows):
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_matches_hand_computed_results(spark, tiny_dir, query):
    assert collect_sorted_tuples(query(spark, tiny_dir)) == approx_rows(EXPECTED[query])


def one_factor_training_curve(reg, iterations):
    """Yield the objective and absolute error on (1, 3) per rank-1 ALS iteration, using explicit sums."""
    v1 = v2 = v3 = 1
    for _ in range(iterations):
        u1 = (4 * v1 + 2 * v2) / (v1**2 + v2**2 + 2 * reg)
        u2 = 5 * v1 / (v1**2 + reg)
        u3 = v3 / (v3**2 + reg)
        v1 = (4 * u1 + 5 * u2) / (u1**2 + u2**2 + 2 * reg)
        v2 = 2 * u1 / (u1**2 + reg)
        v3 = u3 / (u3**2 + reg)
        fitted = (4, u1, v1), (2, u1, v2), (5, u2, v1), (1, u3, v3)
        yield sum(
            (r - u * v) ** 2 + reg * (u**2 + v**2) for r, u, v in fitted
        ), abs(3 - u1 * v3)
