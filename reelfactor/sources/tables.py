"""Schemas and readers for the service's tables, each stored as a Parquet file or directory."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfactor.functions.vectors import is_valid_vector
from reelfactor.model import BEST_SETTING, FactorModel
from reelfactor.operators.pairs import get_highest_stored_ratings

SCHEMAS = {
    "ratings": (
        "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, loaded_on date"
    ),
    "rating_lines": "line_id bigint, file_name string, line_text string",
    "movies": "movie_id bigint, title string, genres string",
    "movie_lines": "line_id bigint, line_text string",
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "candidate_user_factors": "user_id bigint, features array<float>",
    "candidate_movie_factors": "movie_id bigint, features array<float>",
    "score_requests": (
        "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp_ntz"
    ),
    "list_requests": "request_id bigint, user_id bigint, list_size int, requested_at timestamp_ntz",
    "served_predictions": (
        "prediction_id bigint, model_name string, user_id bigint, movie_id bigint, "
        "prediction double, served_at timestamp_ntz"
    ),
    "grid_sheets": (
        "sweep_id bigint, als_rank int, cells array<struct<reg_label: string, rmse: double>>"
    ),
    "iteration_sheets": "sweep_id bigint, iterations int, rmse double",
}

# Schemas of the typed tables that the load jobs parse from raw input lines.
RATING_EVENTS_SCHEMA = "line_id bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"
MOVIE_ENTRIES_SCHEMA = "movie_id bigint, title string, genres string, line_id bigint"

STORED_RANK = BEST_SETTING.als_rank


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def is_parquet_path(path: str) -> bool:
    """Return whether a path refers to a Parquet table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as stored, using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid ratings as model input, deduplicated to the highest rating per user-movie pair."""
    return get_highest_stored_ratings(read_table(spark, data_dir, "ratings"))


def read_vectors(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a user or movie factor table, dropping null, too-short and non-finite vectors."""
    return read_table(spark, data_dir, table_name).where(
        is_valid_vector("features", STORED_RANK)
    )


def read_stored_model(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> FactorModel:
    """Read a model from the ``user_factors`` and ``movie_factors`` tables, optionally prefixed."""
    user_factors = read_vectors(spark, data_dir, f"{prefix}user_factors")
    movie_factors = read_vectors(spark, data_dir, f"{prefix}movie_factors")
    return FactorModel(user_factors, movie_factors, STORED_RANK)


def create_summary_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records (e.g. one per fit), ignoring keys not in the schema."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
