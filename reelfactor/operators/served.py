"""Evaluate logged predictions against actual user ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    max_by,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from reelfactor.functions.metrics import is_finite, rmse, squared_error
from reelfactor.operators.joins import many_to_many_join, skew_join
from reelfactor.operators.pairs import PAIR_KEYS, has_both_ids, filter_valid_events


def filter_valid_predictions(prediction_log: DataFrame) -> DataFrame:
    """Keep logged rows that can be evaluated: non-null ids and a finite prediction."""
    return prediction_log.filter(has_both_ids() & is_finite(col("prediction")))


def join_with_ratings(prediction_log: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join valid predictions and ratings by pair and add the squared error. Duplicates are kept."""
    ground_truth = filter_valid_events(ratings).select(*PAIR_KEYS, "rating")
    predictions = filter_valid_predictions(prediction_log).select(
        *PAIR_KEYS, "prediction_id", "model_name", "prediction"
    )
    return many_to_many_join(ground_truth, predictions, PAIR_KEYS).select(
        *PAIR_KEYS,
        "prediction_id",
        "model_name",
        "rating",
        "prediction",
        squared_error().alias("squared_error"),
    )


def errors_by_model(prediction_log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute each model's RMSE and its counts of served, finite and scored predictions."""
    finite_prediction = when(is_finite(col("prediction")), col("prediction")).alias(
        "prediction"
    )
    predictions = prediction_log.select(
        "prediction_id", "model_name", *PAIR_KEYS, finite_prediction
    ).distinct()
    return (
        skew_join(predictions, pairs, PAIR_KEYS, "left", source=prediction_log)
        .groupBy("model_name")
        .agg(
            count("*").alias("n_served"),
            count("prediction").alias("n_finite"),
            count(squared_error()).alias("n_scored"),
            rmse().alias("rmse"),
        )
    )


def compare_models_pairwise(prediction_log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare models pairwise by RMSE on the rated pairs both predicted, using latest predictions.

    Errors are pre-aggregated by ``line_up``, the distinct set of models that predicted a pair.
    Model combinations are then expanded from those few aggregates rather than per rated pair.
    """
    errors = (
        filter_valid_predictions(prediction_log)
        .groupBy(*PAIR_KEYS, "model_name")
        .agg(max_by("prediction", "prediction_id").alias("prediction"))
        .join(pairs, PAIR_KEYS)
        .withColumn("error", squared_error())
    )
    totals = (
        errors.groupBy(*PAIR_KEYS)
        .agg(sort_array(collect_list(struct("model_name", "error"))).alias("entries"))
        .filter(size("entries") > 1)
        .select(col("entries.model_name").alias("line_up"), inline("entries"))
        .groupBy("line_up", "model_name")
        .agg(count("*").alias("n"), F.sum("error").alias("error"))
    )
    is_model_a = col("model_name") < col("rival")
    n_pairs = F.sum(when(is_model_a, col("n")))
    return (
        totals.withColumn("rival", explode("line_up"))
        .filter(col("model_name") != col("rival"))
        .groupBy(
            least("model_name", "rival").alias("model_a"),
            greatest("model_name", "rival").alias("model_b"),
        )
        .agg(
            n_pairs.alias("n_pairs"),
            sqrt(F.sum(when(is_model_a, col("error"))) / n_pairs).alias("rmse_a"),
            sqrt(F.sum(when(~is_model_a, col("error"))) / n_pairs).alias("rmse_b"),
        )
    )
