"""Corpus table schemas and helpers shared by the corpus operators."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from reelfactor.limits import rows_per_task, estimate_write_partitions
from reelfactor.sources.tables import table_path
from reelfactor.sources.workspace import materialize_to_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from Parquet without transforming it."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def materialise(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in shared storage and return a DataFrame that reads it back.

    This truncates the lineage, so Spark can delete upstream shuffle files immediately. A job then
    only needs disk space for its largest step rather than for all steps combined.

    Small inputs are coalesced to a few files regardless of the shuffle partition count. On a mounted
    filesystem, Hadoop without its native library spawns subprocesses for every file it creates.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize_to_parquet(df.coalesce(estimate_write_partitions(df)))
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Expects a narrow, materialised DataFrame."""
    return broadcast(df) if df.count() <= rows_per_task(df.sparkSession) else df


def evaluate_before_explode(*columns: Column | str) -> Column:
    """Force the columns to be evaluated once per row in a ``select`` that precedes an explode.

    Spark's codegen defers an expression until its first use, so a plain column would be recomputed
    for every exploded element. Passing it through a generator evaluates it up front.
    """
    return inline(array(struct(*columns)))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def row_key() -> Column:
    """Return a document key that tolerates null or duplicate ids. It sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def join_on_row_key(docs: DataFrame, other: DataFrame, how: str = "left") -> DataFrame:
    """Join on the ``row`` key, nesting document columns in ``doc`` to avoid name collisions."""
    return docs.select(row_key().alias("row"), struct("*").alias("doc")).join(
        other, "row", how
    )


def bounded_sample(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Sample distinct rows for classifier training, up to ``max_rows`` and ``max_bytes`` of text.

    Rows with the smallest hashes are selected, so the sample is independent of partitioning.
    Sizes are summed before any text is collected, and rows over the remaining budget are skipped.
    """
    hashed = df.withColumn("lot", xxhash64(*df.columns))
    sizes = hashed.select("lot", octet_length(text_or_empty())).distinct()
    selected_hashes, remaining_bytes = [], max_bytes
    for row_hash, size in sizes.orderBy("lot").limit(max_rows).collect():
        if size <= remaining_bytes:
            selected_hashes.append(row_hash)
            remaining_bytes -= size
    sample_keys = df.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected_hashes, pa.int64())})
    )
    sample = hashed.join(broadcast(sample_keys), "lot", "left_semi").distinct()
    return sample.toArrow().sort_by("lot").drop_columns("lot")
