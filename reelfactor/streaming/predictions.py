"""Streaming jobs that score prediction requests and monitor prediction error."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lit,
    sqrt,
    try_divide,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from reelfactor.functions.metrics import squared_error
from reelfactor.model import FactorModel
from reelfactor.operators.joins import many_to_many_join, skew_join
from reelfactor.operators.pairs import PAIR_KEYS, filter_valid_events
from reelfactor.operators.scoring import answer_requests
from reelfactor.operators.served import filter_valid_predictions
from reelfactor.sources.increments import IncrementalTable
from reelfactor.sources.models import read_model
from reelfactor.sources.workspace import new_temp_path, materialize_to_parquet
from reelfactor.streaming.sinks import start_stream
from reelfactor.streaming.sources import stream_table

# A rating is attributed to a prediction if it occurs within this many days after serving.
OUTCOME_WINDOW_DAYS = 7

_OUTCOME_INTERVAL = f"INTERVAL '{OUTCOME_WINDOW_DAYS}' DAY"
_EVENT_COLUMNS = [*PAIR_KEYS, "rating", "rated_at"]
_PREDICTION_COLUMNS = [
    "prediction_id",
    "model_name",
    *PAIR_KEYS,
    "prediction",
    "served_at",
]

# Request IDs follow arrival order and most events are recent, so a batch touches few buckets.
_REQUEST_BUCKET_EXPR = "pmod(shiftright(request_id, 24), 256)"
_MONTH_BUCKET_EXPR = "pmod(12 * year({0}) + month({0}), 256)"

RESPONSES = IncrementalTable(
    "answers",
    "request_id bigint, user_id bigint, movie_id bigint, outcome string, prediction double",
    bucket=_REQUEST_BUCKET_EXPR,
)
COUNTED_EVENTS = IncrementalTable(
    "counted_events",
    "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz",
    bucket=_MONTH_BUCKET_EXPR.format("rated_at"),
)
MATCHED_EVENTS = replace(COUNTED_EVENTS, name="matched_events")
MATCHED_PREDICTIONS = IncrementalTable(
    "matched_predictions",
    "prediction_id bigint, model_name string, user_id bigint, movie_id bigint, "
    "prediction double, served_at timestamp_ntz",
    bucket=_MONTH_BUCKET_EXPR.format("served_at"),
)
DAILY_ERRORS = IncrementalTable(
    "daily_errors",
    "rated_on date, n_total bigint, n_scored bigint, squared_error double, rmse double",
    keys=("rated_on",),
)
OUTCOMES = IncrementalTable(
    "prediction_outcomes",
    "prediction_id bigint, rated_at timestamp_ntz, rating double, model_name string, "
    "user_id bigint, movie_id bigint, prediction double, squared_error double",
)


def start_scoring(
    requests: DataFrame,
    model: FactorModel,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one row per request to ``RESPONSES``, deduplicating on ``request_id``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_requests = RESPONSES.unknown(
            batch_df.select("request_id", *PAIR_KEYS), output_dir, ["request_id"]
        )
        RESPONSES.write(
            answer_requests(new_requests, model, source=batch_df), output_dir, batch_id
        )

    return start_stream(
        requests, write_batch, f"{output_dir}/checkpoints/scoring", interval
    )


def start_daily_errors(
    ratings: DataFrame, model: FactorModel, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the model's coverage and error per rating date into ``DAILY_ERRORS``.

    The table stores running sums, so a late event updates its date without rescoring earlier ones.
    """
    sum_columns = ("n_total", "n_scored", "squared_error")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = _append_new_rows(
            COUNTED_EVENTS, batch_df, _EVENT_COLUMNS, output_dir, batch_id
        )
        event_metrics = answer_requests(events, model).select(
            col("rated_at").cast("date").alias("rated_on"),
            lit(1).alias("n_total"),
            col("prediction").isNotNull().cast("int").alias("n_scored"),
            squared_error().alias("squared_error"),
        )
        daily_metrics = (
            event_metrics.unionByName(
                DAILY_ERRORS.read(batch_df.sparkSession, output_dir).drop("rmse")
            )
            .groupBy("rated_on")
            .agg(*(F.sum(name).alias(name) for name in sum_columns))
            .withColumn("rmse", sqrt(try_divide("squared_error", "n_scored")))
        )
        DAILY_ERRORS.write(daily_metrics, output_dir, batch_id)

    checkpoint_dir = f"{output_dir}/checkpoints/daily_errors"
    return start_stream(
        _get_timestamped_events(ratings), write_batch, checkpoint_dir, interval
    )


def start_outcomes(
    served_predictions: DataFrame,
    ratings: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Join predictions to the next 7 days' ratings on user and movie, appending to ``OUTCOMES``.

    New predictions are joined to all ratings so far, and new ratings to predictions from earlier
    batches, so each match is emitted once. The calendar week is part of the join key, so a rating
    is compared with two weeks of its pair's predictions instead of the full history.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions = batch_df.filter(col("served_at").isNotNull()).select(
            *_PREDICTION_COLUMNS
        )
        predictions = _append_new_rows(
            MATCHED_PREDICTIONS, predictions, ["prediction_id"], output_dir, batch_id
        )
        events = batch_df.filter(col("rated_at").isNotNull()).select(*_EVENT_COLUMNS)
        events = _append_new_rows(
            MATCHED_EVENTS, events, _EVENT_COLUMNS, output_dir, batch_id
        )

        def read_candidates(
            table: IncrementalTable,
            new_df: DataFrame,
            bounds_expr: str,
            max_batch_id: int,
        ) -> DataFrame:
            """Read rows through ``max_batch_id`` in nearby buckets whose pair is in ``new_df``."""
            time_bounds = new_df.selectExpr(bounds_expr)
            batch_filter = col("batch_id") <= max_batch_id
            stored_df = table.read(
                new_df.sparkSession,
                output_dir,
                lambda df: df.filter(batch_filter),
                time_bounds,
            )
            return materialize_to_parquet(
                skew_join(
                    stored_df, new_df.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "semi"
                )
            )

        lookahead_expr = (
            f"explode(array(served_at, served_at + {_OUTCOME_INTERVAL})) AS rated_at"
        )
        matches = _join_within_outcome_window(
            predictions,
            read_candidates(MATCHED_EVENTS, predictions, lookahead_expr, batch_id),
        )
        if batch_id > 0:
            lookback_expr = (
                f"explode(array(rated_at - {_OUTCOME_INTERVAL}, rated_at)) AS served_at"
            )
            prior_predictions = read_candidates(
                MATCHED_PREDICTIONS, events, lookback_expr, batch_id - 1
            )
            matches = matches.unionByName(
                _join_within_outcome_window(prior_predictions, events)
            )
        OUTCOMES.write(matches, output_dir, batch_id)

    combined = filter_valid_predictions(served_predictions).unionByName(
        _get_timestamped_events(ratings), allowMissingColumns=True
    )
    return start_stream(
        combined, write_batch, f"{output_dir}/checkpoints/outcomes", interval
    )


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return a prediction for each available request, or the reason it could not be scored.

    ``outcome`` is, in order of precedence, 'missing_id', 'cold_user', 'cold_movie' or 'scored'.
    """
    output_dir = output_dir or new_temp_path(spark)
    requests = stream_table(spark, data_dir, "score_requests")
    start_scoring(
        requests, read_model(spark, data_dir, models_dir), output_dir
    ).awaitTermination()
    return RESPONSES.read(spark, output_dir)


def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return the model's daily coverage and RMSE, to detect when it needs retraining.

    Distinct timestamped rating events are grouped by event date, not arrival date. Each event is
    scored once, using the model of the run that first processes it.
    """
    output_dir = output_dir or new_temp_path(spark)
    ratings = stream_table(spark, data_dir, "ratings")
    model = read_model(spark, data_dir, models_dir)
    start_daily_errors(ratings, model, output_dir).awaitTermination()
    return DAILY_ERRORS.read(spark, output_dir).drop("squared_error")


def stream_prediction_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join served predictions to the ratings that followed within a week, for online evaluation.

    Window bounds are inclusive, either side may arrive first, and both are deduplicated.
    """
    output_dir = output_dir or new_temp_path(spark)
    predictions = stream_table(spark, data_dir, "served_predictions")
    start_outcomes(
        predictions, stream_table(spark, data_dir, "ratings"), output_dir
    ).awaitTermination()
    return OUTCOMES.read(spark, output_dir)


def _get_timestamped_events(ratings: DataFrame) -> DataFrame:
    """Return valid rating events with a non-null timestamp, dropping the load date."""
    return (
        filter_valid_events(ratings)
        .filter(col("rated_at").isNotNull())
        .select(*_EVENT_COLUMNS)
    )


def _append_new_rows(
    table: IncrementalTable,
    df: DataFrame,
    dedup_keys: list[str],
    output_dir: str,
    batch_id: int,
) -> DataFrame:
    """Append and return the rows whose ``dedup_keys`` are not already in the table."""
    return table.write(table.unknown(df, output_dir, dedup_keys), output_dir, batch_id)


def _join_within_outcome_window(predictions: DataFrame, events: DataFrame) -> DataFrame:
    served_at = col("served_at")
    rated_at = col("rated_at")
    window_end = served_at + expr(_OUTCOME_INTERVAL)
    predictions = predictions.withColumn(
        "week", explode(array(_week_index(served_at), _week_index(window_end)))
    )
    return (
        many_to_many_join(
            predictions,
            events.withColumn("week", _week_index(rated_at)),
            [*PAIR_KEYS, "week"],
        )
        .filter(rated_at.between(served_at, window_end))
        .withColumn("squared_error", squared_error())
        .drop("week", "served_at")
    )


def _week_index(timestamp: Column) -> Column:
    return floor(unix_date(timestamp.cast("date")) / OUTCOME_WINDOW_DAYS)
