"""Cumulative sum, row number and lag for groups of any size.

A standard window sorts each group in a single task. Here, large groups are range-partitioned, and
each range runs its own window, seeded with a one-row aggregate of the preceding ranges.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from reelfactor.limits import rows_per_task
from reelfactor.sources.workspace import cut_lineage


def with_exclusive_cumsum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group, or 0 for the first row."""
    totals = _with_preceding_aggregate(
        df, keys, order_by, value.cast("bigint"), F.sum, output_col
    )
    return totals.withColumn(output_col, coalesce(output_col, lit(0)))


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    first: int = 1,
) -> DataFrame:
    """Add consecutive int row numbers within each group, starting at ``first``."""
    numbered = with_exclusive_cumsum(df, keys, order_by, lit(1), output_col)
    return numbered.withColumn(output_col, (col(output_col) + first).cast("int"))


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col``, or null for the first row of a group.

    ``order_by`` must be unique within each group.
    """
    lagged = _with_preceding_aggregate(
        df, keys, order_by, struct(*order_by, value_col), F.max, output_col
    )
    return lagged.withColumn(output_col, col(output_col)[value_col])


def _with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    agg_func: Callable[[Column], Column],
    output_col: str,
) -> DataFrame:
    """Add ``agg_func(value)`` over the preceding rows in each group.

    ``agg_func`` must be able to merge its own partial results, as sum and max can.
    """
    max_group_size = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if max_group_size <= rows_per_task(df.sparkSession):
        return df.withColumn(
            output_col, agg_func(value).over(_preceding_rows_window(keys, order_by))
        )

    # Range boundaries are sampled, so checkpoint to give both consumers the same partitioning.
    partitioned = cut_lineage(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_range": spark_partition_id(), "_value": value}
        )
    )
    agg_expr = agg_func(col("_value"))
    prefix_aggregates = (
        partitioned.groupBy(*keys, "_range")
        .agg(agg_expr.alias("_value"))
        .withColumn("_value", agg_expr.over(_preceding_rows_window(keys, ["_range"])))
        .filter(col("_value").isNotNull())
    )
    return (
        partitioned.withColumn("_is_row", lit(True))
        .unionByName(
            prefix_aggregates.withColumn("_is_row", lit(False)),
            allowMissingColumns=True,
        )
        .withColumn(
            output_col,
            agg_expr.over(
                _preceding_rows_window([*keys, "_range"], ["_is_row", *order_by])
            ),
        )
        .filter("_is_row")
        .select(*df.columns, output_col)
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
