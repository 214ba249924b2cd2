"""Size limits used to select an execution plan. They never affect exact results.

Approximate results from ``nearly_best_movies`` may differ: above :func:`vectors_per_task` movies,
each tile prunes candidates based only on its own movies.
"""

import math

from pyspark.sql import DataFrame, SparkSession

BROADCAST_BYTES = "spark.reelfactor.broadcastBytes"
BYTES_PER_BATCH = "spark.reelfactor.bytesPerBatch"
ROWS_PER_TASK = "spark.reelfactor.rowsPerTask"

# Below this row count, task startup overhead exceeds the processing time.
_MIN_ROWS_PER_TASK = 2_000

# Minimum input size that justifies an extra task and its output file.
_FEWEST_BYTES = 4 << 20


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per key or block that a task processes before it is split."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def bytes_per_batch(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch. A batch always reads at least one file."""
    return int(spark.conf.get(BYTES_PER_BATCH, str(32 << 30)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for_rows(spark: SparkSession, n_rows: float) -> int:
    """Return a partition count that uses all cores, with at most :func:`rows_per_task` rows each.

    Spark's shuffle partition count is fixed, so partition size would otherwise grow with the input.
    """
    target_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows / rows_per_task(spark)
    )
    return max(1, math.ceil(min(target_partitions, n_rows / _MIN_ROWS_PER_TASK)))


def estimate_write_partitions(df: DataFrame) -> int:
    """Estimate the maximum useful write partitions: one per core, scaling up with input size."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(
        int(inputs.apply(i).stats().sizeInBytes()) for i in range(inputs.size())
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    # Cap the result because Spark reports an unknown input size as the maximum possible value.
    return min(n_cores * (1 + n_bytes // (n_cores * _FEWEST_BYTES)), (1 << 31) - 1)


def vectors_per_task(spark: SparkSession, width: int) -> int:
    """Return how many vectors of ``width`` doubles, plus ids, fit in one broadcast or tile."""
    max_bytes = int(spark.conf.get(BROADCAST_BYTES, str(128 * 1024 * 1024)))
    return max(1, min(rows_per_task(spark), max_bytes // (8 * (width + 1))))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )
