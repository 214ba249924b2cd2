"""Analyse hyperparameter sweep results: best settings, slices, trends and chart data.

*Cells* have one row per ``sweep_id``, ``als_rank`` and ``reg``; *series* have one per ``sweep_id``
and ``iterations``. Both include ``rmse``. A sweep may be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_get,
    bit_or,
    bround,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    nullifzero,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from reelfactor.functions.fields import parse_decimal
from reelfactor.functions.metrics import is_finite
from reelfactor.model import GRID_RANKS, GRID_REGS, standard_grid
from reelfactor.operators.joins import skew_join
from reelfactor.operators.ordering import with_row_number, with_lag
from reelfactor.sources.workspace import materialize_to_parquet

CELL_KEYS = ["sweep_id", "als_rank", "reg"]

# Expected validation RMSE of a converged model.
EXPECTED_RMSE_RANGE = (0.8, 0.81)

# A series has converged once its RMSE stays within this factor of its minimum.
CONVERGENCE_RATIO = 1.001


def validate_cells(sheets: DataFrame) -> DataFrame:
    """Explode sheets to one row per cell or empty sheet row, with a ``reason`` if it is invalid."""
    reason = (
        when(col("cell").isNull(), "no_cell")
        .when(col("als_rank").isNull(), "missing_rank")
        .when(col("reg").isNull(), "bad_label")
        .when(~is_finite(col("rmse")).eqNullSafe(True), "bad_rmse")
    )
    return (
        sheets.select("sweep_id", "als_rank", explode_outer("cells").alias("cell"))
        .select("*", "cell.*", parse_decimal(col("cell.reg_label")).alias("reg"))
        .select(*CELL_KEYS, "reg_label", "rmse", reason.alias("reason"))
    )


def unpivot_sheets(sheets: DataFrame) -> DataFrame:
    """Unpivot wide sheets to cells, keeping the lowest RMSE of a setting's ``n_cells`` entries."""
    return (
        validate_cells(sheets)
        .filter(col("reason").isNull())
        .groupBy(*CELL_KEYS)
        .agg(F.min("rmse").alias("rmse"), count("*").alias("n_cells"))
    )


def to_iteration_series(sheets: DataFrame) -> DataFrame:
    """Convert iteration sheets to series, keeping the lowest RMSE per sweep and iteration count."""
    valid_rows = sheets.filter(col("iterations").isNotNull() & is_finite(col("rmse")))
    return valid_rows.groupBy("sweep_id", "iterations").agg(F.min("rmse").alias("rmse"))


def pivot_cells(
    cells: DataFrame, group_keys: list[str], reg_by_column: dict[str, float]
) -> DataFrame:
    """Pivot RMSE to one named column per reg value. Cells with other reg values are dropped."""
    rmse_columns = (
        F.min(when(col("reg") == reg, col("rmse"))).alias(name)
        for name, reg in reg_by_column.items()
    )
    return (
        cells.filter(col("reg").isin(*reg_by_column.values()))
        .groupBy(*group_keys)
        .agg(*rmse_columns)
    )


def select_best_cells(cells: DataFrame) -> DataFrame:
    """Select each sweep's lowest-RMSE cell, breaking ties by lowest rank, then lowest reg.

    ``on_grid_edge`` warns that a better setting may lie outside the searched grid.
    """
    best = F.min(struct("rmse", "als_rank", "reg"))
    on_rank_edge, on_reg_edge = (
        best[axis].isin(F.min(axis), F.max(axis)) for axis in CELL_KEYS[1:]
    )
    return cells.groupBy("sweep_id").agg(
        *(best[name].alias(name) for name in ("als_rank", "reg", "rmse")),
        count("*").alias("n_settings"),
        (on_rank_edge | on_reg_edge).alias("on_grid_edge"),
    )


def slices_at_best(cells: DataFrame) -> DataFrame:
    """Return the slices through each sweep's best cell, varying only rank or only reg."""
    cells = materialize_to_parquet(cells)
    best_cells = select_best_cells(cells).select(
        "sweep_id", struct("als_rank", "reg", "rmse").alias("best")
    )
    slices = array(
        when(col("reg") == col("best.reg"), "rank"),
        when(col("als_rank") == col("best.als_rank"), "reg"),
    )
    return (
        skew_join(cells, best_cells, ["sweep_id"])
        .withColumn("varied", explode(slices))
        .filter(col("varied").isNotNull())
        .withColumn("excess", col("rmse") - col("best.rmse"))
        .select("sweep_id", "varied", "als_rank", "reg", "rmse", "excess")
    )


def rank_trends(cells: DataFrame) -> DataFrame:
    """Report per sweep and reg whether RMSE strictly decreases with rank, and where it stops."""
    lagged = with_lag(
        materialize_to_parquet(cells),
        ["sweep_id", "reg"],
        ["als_rank"],
        "rmse",
        "before",
    )
    first_break_rank = F.min(when(col("rmse") >= col("before"), col("als_rank")))
    return lagged.groupBy("sweep_id", "reg").agg(
        count("*").alias("n_ranks"),
        first_break_rank.isNull().alias("decreasing"),
        first_break_rank.alias("first_break_rank"),
    )


def find_missing_settings(sheets: DataFrame) -> DataFrame:
    """Find the standard grid settings with no valid cell in each sweep, numbered in grid order.

    A sweep's completed settings are aggregated into a bitmask to avoid a join.
    """
    rank_index = _index_in(GRID_RANKS, "als_rank")
    reg_index = _index_in(GRID_REGS, "reg")
    position = when(
        col("reason").isNull(), rank_index * len(GRID_REGS) + reg_index
    ).cast("int")
    grid = standard_grid()
    return (
        validate_cells(sheets)
        .withColumn("position", position)
        .groupBy("sweep_id")
        .agg(zeroifnull(bit_or(expr("shiftleft(1L, position)"))).alias("finished"))
        .select("*", posexplode(lit([s.reg for s in grid])).alias("position", "reg"))
        .filter(bit_get("finished", "position") == 0)
        .select(
            "sweep_id",
            (col("position") + 1).alias("fit_no"),
            get(lit([s.als_rank for s in grid]), "position").alias("als_rank"),
            "reg",
        )
    )


def analyse_convergence(series: DataFrame) -> DataFrame:
    """Add each point's RMSE change and flag whether it is in the expected range and converged."""
    series = materialize_to_parquet(series)
    rmse = col("rmse")
    iterations = col("iterations")
    min_rmse = series.groupBy("sweep_id").agg(F.min(rmse).alias("lowest"))
    last_unconverged = F.max(when(rmse > CONVERGENCE_RATIO * col("lowest"), iterations))
    sweeps = (
        skew_join(series, min_rmse, ["sweep_id"])
        .groupBy("sweep_id")
        .agg(last_unconverged.alias("last_unsettled"))
    )
    points = skew_join(series, sweeps, ["sweep_id"])
    return with_lag(points, ["sweep_id"], ["iterations"], "rmse", "before").select(
        "sweep_id",
        "iterations",
        "rmse",
        (rmse - col("before")).alias("rmse_change"),
        rmse.between(*EXPECTED_RMSE_RANGE).alias("in_band"),
        coalesce(iterations > col("last_unsettled"), lit(True)).alias("settled"),
    )


def chart_points(cells: DataFrame, series: DataFrame) -> DataFrame:
    """Build the numbered data points for each sweep's four charts.

    These are the convergence curve, the heatmap, and the heatmap's slices at its largest reg
    (``by_rank``) and its largest rank (``by_reg``). ``reg_axis`` is only a heatmap axis label.
    """
    cells = materialize_to_parquet(cells.select(*CELL_KEYS, "rmse"))
    grid_maxima = cells.groupBy("sweep_id").agg(
        F.max("als_rank").alias("last_rank"), F.max("reg").alias("last_reg")
    )
    charts = array(
        lit("heatmap"),
        when(col("reg") == col("last_reg"), "by_rank"),
        when(col("als_rank") == col("last_rank"), "by_reg"),
    )
    points = (
        skew_join(cells, grid_maxima, ["sweep_id"])
        .select(*cells.columns, explode(charts).alias("chart"))
        .filter(col("chart").isNotNull())
        .unionByName(
            series.withColumn("chart", lit("convergence")), allowMissingColumns=True
        )
    )
    chart_keys = ["sweep_id", "chart"]
    sort_keys = ["iterations", "als_rank", "reg"]
    reg_axis = when(col("chart") == "heatmap", bround("reg", 2)).alias("reg_axis")
    numbered = with_row_number(points, chart_keys, sort_keys, "point_no")
    return numbered.select(*chart_keys, "point_no", *sort_keys, reg_axis, "rmse")


def _index_in(values: tuple, column: str) -> Column:
    """Return the 0-based index of the column's value in ``values``, or null if not found."""
    return nullifzero(array_position(lit(list(values)), col(column))) - 1
