"""Evaluate a model, the logged predictions of other models, and baselines.

A pair is *scored* if it has a prediction. Error metrics cover only scored pairs, so they are
reported with ``n_scored`` and are null if it is 0. Predictions are never clipped to the rating
scale.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelfactor.functions.metrics import error_summary
from reelfactor.operators import baselines, evaluation, served
from reelfactor.operators.neighbours import predict_from_neighbours
from reelfactor.operators.recommendations import with_titles
from reelfactor.operators.splits import hold_out_validation
from reelfactor.sources.models import read_model
from reelfactor.sources.tables import read_rated_pairs, read_table
from reelfactor.sources.versions import publish_table
from reelfactor.sources.workspace import new_temp_path, materialize_to_parquet

log = logging.getLogger(__name__)


def stored_model_rmse(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return one row with the model's coverage, RMSE and training objective on all ratings.

    ``objective`` sums each scored pair's squared error and ``reg`` times the squared L2 norms of
    its two factor vectors. Training minimises it, so it shows how much retraining could gain.
    """
    model = read_model(spark, data_dir, models_dir)
    return evaluation.overall_error(read_table(spark, data_dir, "ratings"), model)


def rmse_by_user_activity(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute the model's coverage and RMSE by user activity level.

    Returns one row per bucket of users with 1, 2-3, 4-7, ... pairs; ``activity_from`` is the
    bucket's lower bound.
    """
    model = read_model(spark, data_dir, models_dir)
    return evaluation.errors_by_activity(read_table(spark, data_dir, "ratings"), model)


def rmse_by_movie(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute RMSE per movie and show where the model overpredicts or underpredicts.

    Returns one row per rated movie, with the mean rating and mean prediction of its scored pairs.
    """
    model = read_model(spark, data_dir, models_dir)
    errors = evaluation.errors_by_movie(read_table(spark, data_dir, "ratings"), model)
    return with_titles(errors, read_table(spark, data_dir, "movies")).select(
        "movie_id",
        "title",
        "n_total",
        "n_scored",
        "mean_rating",
        "mean_prediction",
        "rmse",
    )


def prediction_calibration(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Measure the calibration of the predicted ratings shown to users.

    Returns one row per ``shown_stars`` (the prediction rounded to the nearest half star on the
    scale), with the mean actual rating and the number of out-of-range predictions.
    """
    model = read_model(spark, data_dir, models_dir)
    return evaluation.calibration(read_table(spark, data_dir, "ratings"), model)


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Estimate the median and tail quantiles of the model's absolute error, which a mean hides.

    Returns one row each for percentiles 50, 75, 90, 95 and 99, accurate to 0.1 percentile.
    """
    model = read_model(spark, data_dir, models_dir)
    return evaluation.error_quantiles(read_table(spark, data_dir, "ratings"), model)


def ranking_quality(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute recall@10 and NDCG@10, since a low RMSE does not guarantee good rankings.

    Returns one row per user with a factor vector and at least one relevant movie, meaning one rated
    4 or higher in the test split. Recommendations exclude the user's train and validation movies.
    """
    model = read_model(spark, data_dir, models_dir)
    return evaluation.list_quality(read_table(spark, data_dir, "ratings"), model)


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation RMSE of the mean baselines that a factor model should outperform.

    Returns one row each for the global, per-user and per-movie training mean. All three are
    evaluated on the pairs a factor model could score: those whose user and movie occur in train.
    """
    return baselines.evaluate_mean_baselines(read_rated_pairs(spark, data_dir))


def bias_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation RMSE of a bias-only baseline with no user-movie interaction term.

    It adds movie and user biases to the global mean, and is a stronger baseline than any single
    mean. Returns one row per ``damping``, the pseudo-count that shrinks each bias towards zero.
    """
    return baselines.evaluate_bias_baselines(read_rated_pairs(spark, data_dir))


def neighbourhood_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict validation ratings with item-based k-NN, the classic alternative to a factor model.

    Returns one row per validation pair whose user and movie occur in train, using up to 20 of the
    user's train movies as neighbours. Writes the error metrics and the number of unscored pairs
    to ``neighbourhood_errors``.
    """
    output_dir = output_dir or new_temp_path(spark)
    split_pairs = materialize_to_parquet(
        hold_out_validation(read_rated_pairs(spark, data_dir))
    )
    predictions = materialize_to_parquet(predict_from_neighbours(split_pairs))
    errors = predictions.agg(*error_summary())
    errors = errors.withColumn("n_unscored", col("n_total") - col("n_scored"))
    errors = publish_table(errors, f"{output_dir}/neighbourhood_errors")
    log.info("neighbourhood model on validation: %s", errors.first().asDict())
    return predictions.filter(col("prediction").isNotNull())


def join_truth_and_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join finite logged predictions to valid ratings by pair and add the squared error.

    Duplicates are kept and timestamps are ignored: k ratings and m predictions produce k * m rows.
    """
    prediction_log = read_table(spark, data_dir, "served_predictions")
    return served.join_with_ratings(
        prediction_log, read_table(spark, data_dir, "ratings")
    )


def served_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's RMSE and the number of predictions that could be evaluated.

    Duplicate log entries count once. Model names are case-sensitive.
    """
    prediction_log = read_table(spark, data_dir, "served_predictions")
    return served.errors_by_model(prediction_log, read_rated_pairs(spark, data_dir))


def compare_served_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged models pairwise on the pairs both predicted, to avoid coverage bias.

    Uses each model's latest finite prediction per pair. Models with no pairs in common get no row.
    """
    prediction_log = read_table(spark, data_dir, "served_predictions")
    return served.compare_models_pairwise(
        prediction_log, read_rated_pairs(spark, data_dir)
    )
