from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelfactor.kernels.peeling import prune_sparse_pairs
from reelfactor.limits import ROWS_PER_TASK
from reelfactor.operators import cores
from reelfactor.operators.neighbours import predict_from_neighbours
from reelfactor.plans.evaluating import neighbourhood_model
from reelfactor.plans.preparation import prune_sparse_ratings
from reelfactor.sources.versions import VersionedDirectory, read_published
from tests import brute_force as brute
from tests.brute_force import MOVIE, USER
from tests.support import (
    count_shuffled_rows,
    session_settings,
    collect_sorted_tuples,
    write_tables,
)


def neighbour_predictions(train, validation):
    user_index, movie_index = (
        {key: i for i, key in enumerate(sorted(brute.count_pairs(train, side)))}
        for side in (USER, MOVIE)
    )
    rating_matrix = np.full((len(movie_index), len(user_index)), np.nan)
    rated_by_user = defaultdict(list)
    for (user, movie), rating in sorted(train.items()):
        rating_matrix[movie_index[movie], user_index[user]] = rating
        rated_by_user[user].append(movie_index[movie])
    means = np.nanmean(rating_matrix, axis=1)
    centred = np.nan_to_num(rating_matrix - means[:, None])
    norms = np.linalg.norm(centred, axis=1)
    unit_vectors = centred / np.where(norms > 1e-9, norms, np.inf)[:, None]
    for (user, movie), rating in sorted(validation.items()):
        if user in user_index and movie in movie_index:
            cosines = zip(
                unit_vectors[rated_by_user[user]] @ unit_vectors[movie_index[movie]],
                rated_by_user[user],
            )
            ranked = sorted(
                (-round(cosine, 6), row, cosine) for cosine, row in cosines
            )[:20]
            neighbours = [
                (cosine, centred[row, user_index[user]])
                for key, row, cosine in ranked
                if key < 0
            ]
            offset = sum(c * deviation for c, deviation in neighbours) / (
                sum(c for c, _ in neighbours) or 1
            )
            yield user, movie, rating, len(neighbours), means[
                movie_index[movie]
            ] + offset


def test_neighbour_predictions_and_published_metrics_match_brute_force(
    spark, any_dir, output_dir
):
    train, validation, _ = brute.split(brute.read_max_ratings(any_dir))
    expected = list(neighbour_predictions(train, validation)) if train else []
    rows = collect_sorted_tuples(neighbourhood_model(spark, any_dir, output_dir))
    assert rows == [(*row[:4], pytest.approx(row[4])) for row in expected]
    expected_rmse = brute.rmse({row[:2]: row[2] - row[4] for row in expected})
    assert collect_sorted_tuples(
        read_published(spark, f"{output_dir}/neighbourhood_errors")
    ) == [
        (
            len(validation),
            len(rows),
            pytest.approx(expected_rmse),
            len(validation) - len(rows),
        )
    ]


def test_k_core_matches_brute_force_and_reports_dropped_counts(
    spark, any_dir, output_dir
):
    def get_counts(pairs):
        return np.array(
            [
                len(pairs),
                *(len(brute.count_pairs(pairs, side)) for side in (USER, MOVIE)),
            ]
        )

    pairs = core = brute.read_max_ratings(any_dir)
    previous_core = None
    while core != previous_core:
        user_counts, movie_counts = (
            brute.count_pairs(core, side) for side in (USER, MOVIE)
        )
        previous_core = core
        core = {
            (u, m): r
            for (u, m), r in core.items()
            if min(user_counts[u], movie_counts[m]) >= 8
        }
    expected = sorted(
        (u, m, rating, user_counts[u], movie_counts[m])
        for (u, m), rating in core.items()
    )
    assert bool(core) == bool(pairs)
    assert (
        collect_sorted_tuples(
            prune_sparse_ratings(spark, any_dir, output_dir, min_pairs=8)
        )
        == expected
    )
    dropped = (
        VersionedDirectory(spark, f"{output_dir}/core_ratings")
        .latest()
        .details["dropped"]
    )
    assert list(dropped.values()) == list(get_counts(pairs) - get_counts(core))


def test_k_core_prunes_long_chain_in_one_pass(spark):
    core_pairs = [(0, 0), (0, -1), (-1, 0), (-1, -1)]
    chain_pairs = [(n, n - step) for n in range(1, 500) for step in (0, 1)]
    pairs_df = spark.createDataFrame(
        core_pairs + chain_pairs, "user_id bigint, movie_id bigint"
    )
    with patch.object(
        cores, "_with_counts", wraps=cores._with_counts
    ) as with_counts_spy:
        assert collect_sorted_tuples(cores.compute_k_core(pairs_df, 2)) == sorted(
            (*pair, 2, 2) for pair in core_pairs
        )
    assert with_counts_spy.call_count == 2


def test_prune_sparse_pairs_limits_batch_size():
    columns = ["user_id", "movie_id", "rating", "n_user_pairs", "n_movie_pairs"]
    batch = pa.record_batch(dict.fromkeys(columns, 20 + np.arange(10_000)))
    batch_sizes = [
        len(output_batch) for output_batch in prune_sparse_pairs([batch] * 200, 20)
    ]
    assert sum(batch_sizes) == 2_000_000
    assert max(batch_sizes) < 700_000


def test_neighbours_are_aggregated_before_shuffle(spark):
    rng = np.random.default_rng(0)
    rating_matrix = rng.uniform(1, 4, (200, 1)) + rng.random((200, 40))
    rows = [
        (u, m, float(r), (u + m) % 4 == 0)
        for (u, m), r in np.ndenumerate(rating_matrix)
    ]
    schema = "user_id bigint, movie_id bigint, rating double, held_out boolean"
    predictions_df = predict_from_neighbours(spark.createDataFrame(rows, schema))
    assert count_shuffled_rows(predictions_df) < 5 * 2000
    assert collect_sorted_tuples(predictions_df, "n_neighbours") == [(20,)] * 2000


def test_train_ratings_are_not_rescanned_or_reshuffled_after_grouping_by_user(spark):
    rating_matrix = np.random.default_rng(0).uniform(1, 5, (100, 120))
    rows = [(u, m, float(r), u == m) for (u, m), r in np.ndenumerate(rating_matrix)]
    schema = "user_id bigint, movie_id bigint, rating double, held_out boolean"
    # This limit produces one column block and two row blocks.
    with session_settings(spark, {ROWS_PER_TASK: "1000"}):
        predictions_df = predict_from_neighbours(spark.createDataFrame(rows, schema))
        assert count_shuffled_rows(predictions_df) < len(rows) / 2
    assert (
        sum(pq.read_metadata(file).num_rows for file in predictions_df.inputFiles())
        == 100 + 100
    )


@pytest.mark.parametrize(
    "limit", ["1000", "60", "11"], ids=["one_tile", "one_across", "grid"]
)
def test_edge_case_neighbour_predictions_are_independent_of_tiling(
    spark, tmp_path, limit
):
    rng = np.random.default_rng(1)
    rating_matrix = rng.integers(1, 11, (30, 70)) / 2
    rating_matrix[:, 5] = 3
    rows = [
        (u, m, float(r))
        for (u, m), r in np.ndenumerate(rating_matrix)
        if rng.random() < u / 30
    ]
    duplicate_rows = rows[::7] + [(u, m, 2.5) for u, m, _ in rows[::11]]
    singleton_rows = [
        row for n in range(100, 110) for row in [(n, 1, 4.0), (29, n, 4.0)]
    ]
    invalid_rows = [
        (None, 1, 3.0),
        (1, None, 3.0),
        (2, 2, None),
        (3, 3, float("nan")),
        (4, 4, 9.0),
    ]
    ratings = [
        (*row, None, None)
        for row in rows + duplicate_rows + singleton_rows + invalid_rows
    ]
    data_dir = write_tables(tmp_path, {"ratings": ratings})
    train, validation, _ = brute.split(brute.read_max_ratings(data_dir))
    conf = {ROWS_PER_TASK: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, conf):
        assert collect_sorted_tuples(neighbourhood_model(spark, data_dir)) == [
            (*row[:4], pytest.approx(row[4]))
            for row in neighbour_predictions(train, validation)
        ]
