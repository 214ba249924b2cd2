"""Compare each query that can be expressed in SQL with its reference SQL implementation."""

import pytest

from reelfactor.plans import (
    evaluating,
    evaluating_sql,
    preparation,
    preparation_sql,
    recommending,
    recommending_sql,
    reporting,
    reporting_sql,
)
from reelfactor.streaming import predictions, predictions_sql, ratings, ratings_sql
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    preparation.ratings_quality_report: preparation_sql.DAILY_QUALITY_REPORT,
    preparation.collapse_repeated_ratings: preparation_sql.DEDUPLICATED_RATINGS,
    preparation.dense_id_index: preparation_sql.DENSE_IDS,
    preparation.stable_split: preparation_sql.STABLE_SPLIT,
    preparation.cold_start_coverage: preparation_sql.SPLIT_COVERAGE,
    evaluating.stored_model_rmse: evaluating_sql.STORED_MODEL_ERROR,
    evaluating.rmse_by_user_activity: evaluating_sql.ERRORS_BY_ACTIVITY,
    evaluating.rmse_by_movie: evaluating_sql.ERRORS_BY_MOVIE,
    evaluating.prediction_calibration: evaluating_sql.CALIBRATION,
    evaluating.ranking_quality: evaluating_sql.LIST_QUALITY,
    evaluating.baseline_rmse: evaluating_sql.BASELINE_ERRORS,
    evaluating.bias_baseline_rmse: evaluating_sql.BIAS_ERRORS,
    evaluating.join_truth_and_predictions: evaluating_sql.RATINGS_WITH_PREDICTIONS,
    evaluating.served_model_rmse: evaluating_sql.SERVED_MODEL_ERRORS,
    evaluating.compare_served_models: evaluating_sql.HEAD_TO_HEAD_ERRORS,
    recommending.score_pairs: recommending_sql.SCORED_REQUESTS,
    recommending.top_movies_per_user: recommending_sql.TOP_MOVIES,
    recommending.top_unseen_with_titles: recommending_sql.UNSEEN_MOVIES_WITH_TITLES,
    recommending.recommend_for_requests: recommending_sql.PERSONALIZED_RECOMMENDATIONS,
    recommending.popular_for_cold_requests: recommending_sql.COLD_START_RECOMMENDATIONS,
    recommending.top_users_per_movie: recommending_sql.TOP_USERS,
    recommending.similar_movies: recommending_sql.SIMILAR_MOVIES,
    recommending.catalogue_exposure: recommending_sql.CATALOGUE_EXPOSURE,
    reporting.tuning_report: reporting_sql.CHART_POINTS,
    reporting.error_sheet_unpivot: reporting_sql.UNPIVOTED_ERRORS,
    reporting.error_matrix: reporting_sql.ERROR_MATRIX,
    reporting.best_setting: reporting_sql.BEST_SETTINGS,
    reporting.slices_through_best: reporting_sql.SLICES_AT_BEST,
    reporting.monotone_in_rank: reporting_sql.RANK_TRENDS,
    reporting.pending_grid_cells: reporting_sql.MISSING_SETTINGS,
    reporting.convergence_series: reporting_sql.CONVERGENCE,
    ratings.stream_load_ratings: ratings_sql.FILE_LOAD_STATS,
    ratings.stream_latest_ratings: ratings_sql.LATEST_RATINGS,
    predictions.stream_score_requests: predictions_sql.RESPONSES,
    predictions.stream_daily_rmse: predictions_sql.DAILY_ERRORS,
    predictions.stream_prediction_outcomes: predictions_sql.OUTCOMES,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_reference_sql_on_sample_tables(spark, sample_dir, query):
    expected = run_sql(REFERENCE_SQL[query], sample_dir)
    assert expected.num_rows
    assert_same_rows(query(spark, sample_dir), expected)


@parametrize_queries
def test_matches_reference_sql_on_edge_case_tables(spark, odd_dir, any_plan, query):
    expected = run_sql(REFERENCE_SQL[query], odd_dir)
    assert expected.num_rows
    assert_same_rows(query(spark, odd_dir), expected)


@parametrize_queries
def test_matches_reference_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_rows(query(spark, empty_dir), run_sql(REFERENCE_SQL[query], empty_dir))
