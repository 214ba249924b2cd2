"""Equi-joins that handle data skew by salting hot keys.

Hot keys are detected by sampling, which only affects the query plan: a missed or overestimated key
still joins correctly. Sampling triggers a separate job, so its input should be materialized.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    xxhash64,
)

from reelfactor.limits import is_broadcastable, rows_per_task, get_shuffle_partitions

# Any key outside the 1,000 most frequent holds under 0.1% of the rows and is not salted.
_MAX_SALTED_KEYS = 1000

# Expected number of sampled rows for a key that is exactly at the per-task row limit.
_SAMPLES_PER_TASK = 200


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join where ``rows`` may have hot keys, including null.

    Salting is skipped if either side is below Spark's broadcast threshold. If ``rows`` is expensive
    to compute, pass its materialized input as ``source`` to sample that for hot keys instead.
    ``n_tasks`` overrides the session's shuffle partition count.
    """
    if is_broadcastable(other) or is_broadcastable(rows):
        return rows.join(other, list(keys), how)
    hot_keys = find_hot_keys(rows if source is None else source, keys)
    return salted_join(rows, other, keys, how, hot_keys, n_tasks)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame | None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Join with the keys from :func:`find_hot_keys` salted, replicating matches in ``other``."""
    if hot_keys is not None:
        # The partition id spreads duplicate rows and, unlike a random salt, is stable on retry.
        salt = pmod(
            xxhash64(spark_partition_id(), *rows.columns), _salt_count("_n_tasks")
        )
        rows = _add_salt(rows, hot_keys, keys, _salt=salt)
        other = _add_salt(other, hot_keys, keys, _salt=_explode_salts("_n_tasks"))
        keys = [*keys, "_salt"]
    if n_tasks:
        rows, other = (side.repartition(n_tasks, *keys) for side in (rows, other))
    return rows.join(other, list(keys), how).drop("_salt")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys estimated to exceed the per-task row limit with their task counts, or None."""
    row_limit = rows_per_task(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / row_limit)
    counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return _broadcast_hot_keys(counts, keys, col("count") / (fraction * row_limit))


def split_by_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those matching a key from :func:`find_hot_keys` and the rest."""
    return rows.join(hot_keys, _hot_key_condition(keys), "semi"), rows.join(
        hot_keys, _hot_key_condition(keys), "anti"
    )


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to the join keys in ``other``, if those keys can be broadcast.

    A broadcast semi join drops rows before any shuffle. With a larger key set, it would only
    duplicate the downstream join.
    """
    lookup_keys = other.select(*keys)
    return (
        rows.join(lookup_keys, list(keys), "semi")
        if is_broadcastable(lookup_keys)
        else rows
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join materialized inputs, salting keys whose left times right row count is large.

    Each hot key is spread over a 2D grid of tasks. Salts are assigned round-robin, which also
    spreads exact duplicates. This is safe on retry because materialized rows keep their order.
    """
    spark = left.sparkSession
    row_limit = rows_per_task(spark)
    fraction = min(1.0, math.sqrt(_SAMPLES_PER_TASK / row_limit))
    is_left = col("is_left")
    tagged_keys = left.select(*keys, lit(True).alias("is_left"))
    tagged_keys = tagged_keys.union(right.select(*keys, lit(False)))
    # Add one to each count, since a side missing from the sample may still have rows.
    k, m = ((count_if(side) + 1) / fraction for side in (is_left, ~is_left))
    counts = (
        tagged_keys.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(k.alias("_k"), m.alias("_m"))
    )
    hot_keys = _broadcast_hot_keys(
        counts, keys, col("_k") * col("_m") / row_limit, "_k", "_m"
    )
    if hot_keys is None:
        return left.join(right, list(keys))

    n_left = least("_n_tasks", ceil(sqrt(col("_n_tasks") * col("_k") / col("_m"))))
    n_right = ceil(col("_n_tasks") / n_left)
    row_id = monotonically_increasing_id() + spark_partition_id()
    left = _add_salt(
        left,
        hot_keys,
        keys,
        _row=row_id % _salt_count(n_left),
        _column=_explode_salts(n_right),
    )
    right = _add_salt(
        right,
        hot_keys,
        keys,
        _column=row_id % _salt_count(n_right),
        _row=_explode_salts(n_left),
    )
    # Small inputs fan out to many rows here, so fix the partition count to prevent AQE coalescing.
    salted_keys = [*keys, "_row", "_column"]
    left, right = (
        side.repartition(get_shuffle_partitions(spark), *salted_keys)
        for side in (left, right)
    )
    return left.join(right, salted_keys).drop("_row", "_column")


def _broadcast_hot_keys(
    counts: DataFrame, keys: Sequence[str], n_tasks: Column, *extra_cols: str
) -> DataFrame | None:
    spark = counts.sparkSession
    hot_keys = (
        counts.filter(n_tasks > 1)
        .orderBy(n_tasks.desc())
        .limit(_MAX_SALTED_KEYS)
        .select(
            *(col(key).alias(f"_hot_{key}") for key in keys),
            least(ceil(n_tasks), lit(4 * get_shuffle_partitions(spark))).alias(
                "_n_tasks"
            ),
            *extra_cols,
        )
    )
    table = hot_keys.toArrow()
    return (
        broadcast(spark.createDataFrame(table, hot_keys.schema))
        if table.num_rows
        else None
    )


def _hot_key_condition(keys: Sequence[str]) -> Column:
    return reduce(and_, (col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys))


def _add_salt(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], **salts: Column
) -> DataFrame:
    salted = rows.join(hot_keys, _hot_key_condition(keys), "left")
    for name, salt in salts.items():
        salted = salted.withColumn(name, salt)
    return salted.select(*rows.columns, *salts)


def _salt_count(count: Column | str) -> Column:
    return coalesce(count, lit(1))


def _explode_salts(count: Column | str) -> Column:
    return explode(sequence(lit(0), _salt_count(count) - 1))
