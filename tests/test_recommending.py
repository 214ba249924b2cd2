from itertools import groupby

import numpy as np
import pytest

from reelfactor.limits import ROWS_PER_TASK
from reelfactor.plans import loading_sql, recommending
from reelfactor.sources.models import ModelStore
from reelfactor.sources.versions import VersionedDirectory, read_published
from reelfactor.streaming import predictions_sql
from tests import brute_force as brute
from tests.brute_force import MOVIE, USER
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    run_sql,
    session_settings,
    collect_sorted_tuples,
)


def read_stored_factors(data_dir, prefix=""):
    return [
        brute.read_stored_vectors(data_dir, f"{prefix}{side}_factors")
        for side in ("user", "movie")
    ]


def test_recommend_movies_returns_top_unseen_from_saved_model(
    spark, any_dir, output_dir
):
    recs_df = recommending.recommend_movies(spark, any_dir, output_dir)
    events = run_sql(loading_sql.LOADED_RATINGS, any_dir).sort_by("rating").to_pylist()
    pairs = {(event["user_id"], event["movie_id"]): event["rating"] for event in events}
    store = ModelStore(spark, f"{output_dir}/models")
    model = store.load(store.versions.latest())
    users = brute.collect_vectors(model.users)
    movies = brute.collect_vectors(model.movies)
    assert users.keys() == brute.count_pairs(pairs, USER).keys()
    brute.assert_same_vectors(
        movies, brute.solve(pairs, MOVIE, users, 0.05), tolerance=1e-5
    )
    brute.assert_same_recommendations(
        recs_df, brute.recommend_top_k(users, movies, pairs)
    )

    movie_rows = run_sql(loading_sql.LOADED_MOVIES, any_dir).to_pylist()
    titles = {row["movie_id"]: row["title"] for row in movie_rows}
    assert all(
        title == titles.get(movie)
        for movie, title in collect_sorted_tuples(recs_df, "movie_id", "title")
    )


def test_recommended_movies_have_above_average_ratings(spark, sample_dir):
    events = run_sql(loading_sql.LOADED_RATINGS, sample_dir).to_pandas()
    ratings = events.groupby(["user_id", "movie_id"])["rating"].max()
    recommended_ids = recommending.recommend_movies(spark, sample_dir).toPandas()[
        "movie_id"
    ]
    assert (
        recommended_ids.map(ratings.groupby("movie_id").mean()).mean()
        > ratings.mean() + 0.5
    )


def test_new_user_recommendations_match_brute_force(spark, any_dir):
    known_users, movies = read_stored_factors(any_dir)
    pairs = {
        pair: rating
        for pair, rating in brute.read_max_ratings(any_dir).items()
        if pair[USER] not in known_users and pair[MOVIE] in movies
    }
    recs_df = recommending.recommend_for_new_users(spark, any_dir)
    new_users = brute.solve(pairs, USER, movies, 0.05)
    brute.assert_same_recommendations(
        recs_df, brute.recommend_top_k(new_users, movies, pairs, decimals=6)
    )
    assert set(collect_sorted_tuples(recs_df, "user_id", "n_pairs")) <= set(
        brute.count_pairs(pairs, USER).items()
    )


def test_approx_top_movies_has_high_recall_and_exact_scores(spark, sample_dir):
    users, movies = read_stored_factors(sample_dir)
    recs_df = recommending.approx_top_movies(spark, sample_dir)
    rows = collect_sorted_tuples(recs_df)
    expected = []
    for user, user_rows in groupby(rows, key=lambda row: row[0]):
        expected += brute.recommend_top_k(
            {user: users[user]}, {row[2]: movies[row[2]] for row in user_rows}
        )
    brute.assert_same_recommendations(recs_df, expected)
    cutoff_scores = {
        user: score for user, _, _, score in brute.recommend_top_k(users, movies)
    }
    assert len(rows) == 10 * len(users)
    assert (
        0.93 < np.mean([score >= cutoff_scores[user] for user, _, _, score in rows]) < 1
    )


def test_approx_top_movies_has_high_recall_with_pruned_tiles(spark, sample_dir):
    users, movies = read_stored_factors(sample_dir)
    with session_settings(spark, {ROWS_PER_TASK: str(len(movies) // 2 + 1)}):
        recs_df = recommending.approx_top_movies(spark, sample_dir)
        assert "CoGroup" in get_executed_plan(recs_df)
        rows = collect_sorted_tuples(recs_df)
    cutoff_scores = {
        user: score for user, _, _, score in brute.recommend_top_k(users, movies)
    }
    assert len(rows) == 10 * len(users)
    # Recall below 1 confirms that the tiles are large enough for movies to be pruned.
    assert (
        0.93
        < np.mean([score >= cutoff_scores[user] - 1e-6 for user, _, _, score in rows])
        < 1
    )


def test_approx_top_movies_is_exact_on_small_edge_case_dataset(
    spark, odd_dir, any_plan
):
    recs_df = recommending.approx_top_movies(spark, odd_dir)
    brute.assert_same_recommendations(
        recs_df, brute.recommend_top_k(*read_stored_factors(odd_dir))
    )


def test_list_turnover_matches_brute_force(spark, any_dir):
    seen = {row[:2] for row in brute.read_rows(any_dir, "ratings")}
    ranks_by_model = []
    for prefix in "", "candidate_":
        users, movies = read_stored_factors(any_dir, prefix)
        ranks_by_model.append({user: {} for user in users})
        for user, rank, movie, _ in brute.recommend_top_k(users, movies, seen):
            ranks_by_model[-1][user][movie] = rank
    expected = []
    for user in sorted(ranks_by_model[0] | ranks_by_model[1]):
        old, new = (ranks_by_user.get(user, {}) for ranks_by_user in ranks_by_model)
        overlap, max_length = old.keys() & new.keys(), max(len(old), len(new))
        counts = (
            len(old),
            len(new),
            len(overlap),
            sum(old[movie] != new[movie] for movie in overlap),
        )
        expected.append(
            (user, *counts, 1 - len(overlap) / max_length if max_length else None)
        )
    assert collect_sorted_tuples(recommending.list_turnover(spark, any_dir)) == expected


def test_explanations_match_brute_force(spark, any_dir):
    users, movies = read_stored_factors(any_dir)
    titles = {movie: title for movie, title, _ in brute.read_rows(any_dir, "movies")}
    histories = {user: {} for user in users}
    for (user, movie), rating in sorted(brute.read_max_ratings(any_dir).items()):
        if user in users and movie in movies:
            histories[user][movie] = rating
    recs_df = recommending.explain_recommendations(spark, any_dir).cache()
    seen = {row[:2] for row in brute.read_rows(any_dir, "ratings")}
    brute.assert_same_recommendations(
        recs_df, brute.recommend_top_k(users, movies, seen)
    )

    for row in recs_df.collect():
        expected, history = (None,) * 4, histories[row.user_id]
        if history:
            rated_factors = np.array([movies[movie] for movie in history])
            normal_matrix = rated_factors.T @ rated_factors + 0.05 * len(
                rated_factors
            ) * np.eye(14)
            contributions = list(history.values()) * (
                rated_factors @ np.linalg.solve(normal_matrix, movies[row.movie_id])
            )
            top_index = contributions.round(6).argmax()
            top_contributor = list(history)[top_index]
            expected_scores = map(
                pytest.approx, (contributions[top_index], contributions.sum())
            )
            expected = top_contributor, titles.get(top_contributor), *expected_scores
        assert row[4:] == expected
    recs_df.unpersist()


def test_rerun_fully_replaces_published_recommendations(
    spark, sample_dir, odd_dir, output_dir
):
    recommending.top_unseen_with_titles(spark, sample_dir, output_dir)
    rerun_df = recommending.top_unseen_with_titles(spark, odd_dir, output_dir)
    assert_same_rows(read_published(spark, f"{output_dir}/lists"), rerun_df)


def test_unscored_requests_are_reported(spark, odd_dir, output_dir):
    recommending.score_pairs(spark, odd_dir, output_dir)
    outcome_counts = (
        run_sql(predictions_sql.RESPONSES, odd_dir)
        .to_pandas()["outcome"]
        .value_counts()
    )
    reported_counts = (
        VersionedDirectory(spark, f"{output_dir}/predictions")
        .latest()
        .details["unscored"]
    )
    assert reported_counts == outcome_counts.drop("scored").to_dict()


@pytest.mark.parametrize(
    "query",
    [
        recommending.top_movies_per_user,
        recommending.top_users_per_movie,
        recommending.similar_movies,
    ],
)
def test_top_k_queries_avoid_cross_join(spark, odd_dir, any_plan, query):
    plan = get_executed_plan(query(spark, odd_dir))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_top_users_per_movie_applies_limit_before_shuffle(spark, odd_dir):
    plan_lines = get_executed_plan(
        recommending.top_users_per_movie(spark, odd_dir)
    ).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)
