"""Streaming jobs that ingest ratings and incrementally update user vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide
from pyspark.sql.streaming import StreamingQuery

from reelfactor.model import BEST_SETTING, Setting
from reelfactor.operators import parsing
from reelfactor.operators.joins import skew_join
from reelfactor.operators.pairs import PAIR_KEYS, RECENCY_COLUMNS, get_latest_ratings
from reelfactor.operators.ridge import explode_factors, solve_users
from reelfactor.sources.increments import BY_USER, IncrementalTable
from reelfactor.sources.models import read_model_factors
from reelfactor.sources.tables import RATING_EVENTS_SCHEMA
from reelfactor.sources.workspace import new_temp_path
from reelfactor.streaming.sinks import start_stream
from reelfactor.streaming.sources import stream_table, stream_text_lines

# Declared explicitly because a stream has no first line to infer the header from.
RATING_HEADER = "user_id,movie_id,rating,rated_at"

_EVENT_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"

LOADED_RATINGS = IncrementalTable("loaded_ratings", RATING_EVENTS_SCHEMA)
REJECTED_LINES = IncrementalTable(
    "rejected_lines",
    "line_id bigint, file_name string, line_text string, reason string",
)
FILE_LOAD_COUNTS = IncrementalTable(
    "file_tallies",
    "file_name string, n_lines bigint, n_headers bigint, n_loaded bigint, n_rejected bigint, "
    "rating_sum double",
)
LATEST_RATINGS = IncrementalTable(
    "latest_ratings", _EVENT_SCHEMA, keys=tuple(PAIR_KEYS), newest_by=RECENCY_COLUMNS
)
USER_RATINGS = IncrementalTable(
    "user_ratings", _EVENT_SCHEMA, tuple(PAIR_KEYS), RECENCY_COLUMNS, bucket=BY_USER
)
USER_VECTORS = IncrementalTable(
    "user_vectors",
    "user_id bigint, n_pairs bigint, features array<double>",
    keys=("user_id",),
)


def start_ingestion(
    lines: DataFrame,
    output_dir: str,
    interval: str | None = None,
    header: str = RATING_HEADER,
) -> StreamingQuery:
    """Route lines to ``LOADED_RATINGS`` or ``REJECTED_LINES`` and record per-file counts."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        LOADED_RATINGS.write(parsing.parse_ratings(batch_df), output_dir, batch_id)
        REJECTED_LINES.write(
            parsing.rejected_ratings(batch_df, header), output_dir, batch_id
        )
        FILE_LOAD_COUNTS.write(
            parsing.tally_rating_files(batch_df, header), output_dir, batch_id
        )

    return start_stream(
        lines, write_batch, f"{output_dir}/checkpoints/loading", interval
    )


def read_file_load_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return cumulative line counts and the mean loaded rating for each file."""
    count_columns = ("n_lines", "n_headers", "n_loaded", "n_rejected")
    return (
        FILE_LOAD_COUNTS.read(spark, output_dir)
        .groupBy("file_name")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            try_divide(F.sum("rating_sum"), F.sum("n_loaded")).alias("mean_rating"),
        )
    )


def start_latest_ratings(
    ratings: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest rating for each user-movie pair into ``LATEST_RATINGS``.

    The table ranks a pair's rows by event time, not batch ID, so a late row never overwrites a
    newer one. Each batch is stateless and does not read earlier batches.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        LATEST_RATINGS.write(get_latest_ratings(batch_df), output_dir, batch_id)

    return start_stream(
        ratings, write_batch, f"{output_dir}/checkpoints/latest_ratings", interval
    )


def start_user_vectors(
    ratings: DataFrame,
    movies: DataFrame,
    output_dir: str,
    interval: str | None = None,
    setting: Setting = BEST_SETTING,
) -> StreamingQuery:
    """Fit user vectors against fixed movie vectors and upsert them into ``USER_VECTORS``.

    Each batch writes its ratings to ``USER_RATINGS`` and then scans the affected users' buckets.
    Only those users have their ratings shuffled and their vectors refitted.
    """
    spark = ratings.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_ratings = USER_RATINGS.write(
            get_latest_ratings(batch_df), output_dir, batch_id
        )
        affected_users = new_ratings.select("user_id").distinct()
        pairs = USER_RATINGS.read(
            spark,
            output_dir,
            lambda df: skew_join(df, affected_users, ["user_id"], "semi"),
            affected_users,
        )
        vectors = solve_users(pairs, movies, setting.als_rank, [setting.reg])
        USER_VECTORS.write(vectors, output_dir, batch_id)

    return start_stream(
        ratings, write_batch, f"{output_dir}/checkpoints/user_vectors", interval
    )


def load_new_rating_files(
    spark: SparkSession, inbox_dir: str, output_dir: str, header: str = RATING_HEADER
) -> DataFrame:
    """Ingest text files added since the last run and return load statistics for all files.

    Files must appear atomically, so move them into ``inbox_dir`` instead of writing them in place.
    """
    lines = stream_text_lines(spark, inbox_dir)
    start_ingestion(lines, output_dir, header=header).awaitTermination()
    return read_file_load_stats(spark, output_dir)


def stream_load_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the available rating lines exactly once and return load statistics.

    Returns one row per file, where ``n_lines`` is the sum of its header, loaded and rejected lines.
    """
    output_dir = output_dir or new_temp_path(spark)
    start_ingestion(
        stream_table(spark, data_dir, "rating_lines"), output_dir
    ).awaitTermination()
    return read_file_load_stats(spark, output_dir)


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the available ratings and return the latest one for each user-movie pair.

    Rows are ranked by ``rated_at`` descending, nulls last, with ties broken by the higher rating.
    """
    output_dir = output_dir or new_temp_path(spark)
    start_latest_ratings(
        stream_table(spark, data_dir, "ratings"), output_dir
    ).awaitTermination()
    return LATEST_RATINGS.read(spark, output_dir)


def stream_user_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Process the available ratings and fit user vectors against the model's movie vectors.

    Returns one row per user and factor, fitted to the user's latest ratings of movies that have a
    vector. The vectors are model-specific, so use a separate ``output_dir`` for each model.
    """
    output_dir = output_dir or new_temp_path(spark)
    ratings = stream_table(spark, data_dir, "ratings")
    movies, rank, reg = read_model_factors(spark, data_dir, models_dir, "movie")
    start_user_vectors(
        ratings, movies, output_dir, setting=Setting(rank, reg)
    ).awaitTermination()
    return explode_factors(USER_VECTORS.read(spark, output_dir), "user_id")
