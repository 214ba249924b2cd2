"""Streaming file sources. Backlogs are processed in micro-batches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from reelfactor.limits import bytes_per_batch
from reelfactor.sources.tables import read_table, table_path


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, **options
) -> DataFrame:
    """Read a Parquet table as a stream. ``options`` are passed to Spark's file source."""
    # A plain path must be a directory. Braces make it a glob, which can also match a single file
    # or nothing at all. Getting the declared schema from a batch read fails fast on a bad path.
    schema = read_table(spark, data_dir, table_name).schema
    path_glob = table_path(data_dir, f"{{{table_name}}}")
    return (
        _create_stream_reader(spark, basePath=data_dir, **options)
        .schema(schema)
        .parquet(path_glob)
    )


def stream_text_lines(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Read the text files in a directory as a stream of lines. ``line_id`` is always null."""
    return (
        _create_stream_reader(spark, **options)
        .text(input_dir)
        .select(
            lit(None).cast("bigint").alias("line_id"),
            "_metadata.file_name",
            col("value").alias("line_text"),
        )
    )


def _create_stream_reader(spark: SparkSession, **options) -> DataStreamReader:
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", bytes_per_batch(spark))
    return spark.readStream.options(**options)
