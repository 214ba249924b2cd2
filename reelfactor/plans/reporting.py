"""Reports on the RMSE sheets of past hyperparameter sweeps.

The sheets are maintained manually. A cell is valid if it has a rank, a plain decimal label and a
finite RMSE. Duplicate settings and iteration counts are deduplicated by keeping the lowest RMSE.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelfactor.model import GRID_REGS
from reelfactor.operators import surfaces
from reelfactor.sources.sheets import read_grid_sheets, read_iteration_sheets
from reelfactor.sources.tables import read_table, table_path
from reelfactor.sources.versions import publish_csv, publish_table
from reelfactor.sources.workspace import new_temp_path


def chart_sheets(
    spark: SparkSession, grid_path: str, iterations_path: str, output_dir: str
) -> DataFrame:
    """Write the data for each sweep's convergence chart, heat map and two slices.

    The charts are published together as ``charts``, with one ``chart=<name>`` partition each.
    """
    cells = surfaces.unpivot_sheets(read_grid_sheets(spark, grid_path))
    series = surfaces.to_iteration_series(read_iteration_sheets(spark, iterations_path))
    return publish_table(
        surfaces.chart_points(cells, series), f"{output_dir}/charts", ["chart"]
    )


def tuning_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the data points for the four charts of each sweep in the stored sheets.

    'convergence' shows RMSE by iteration count and 'heatmap' shows RMSE by rank and reg. 'by_rank'
    slices the heat map at its largest reg, and 'by_reg' slices it at its largest rank.
    """
    paths = (table_path(data_dir, name) for name in ("grid_sheets", "iteration_sheets"))
    return chart_sheets(spark, *paths, output_dir or new_temp_path(spark))


def error_sheet_unpivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the sheets into one long table with numeric keys and quarantine invalid cells."""
    output_dir = output_dir or new_temp_path(spark)
    sheets = read_table(spark, data_dir, "grid_sheets")
    invalid_cells = (
        surfaces.validate_cells(sheets).filter(col("reason").isNotNull()).drop("reg")
    )
    publish_table(invalid_cells, f"{output_dir}/cell_quarantine")
    return publish_table(surfaces.unpivot_sheets(sheets), f"{output_dir}/sheet_errors")


def error_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot each sweep's RMSE into a rank-by-reg matrix, export it as CSV and read it back.

    Columns ``reg_1`` to ``reg_9`` map to the standard grid's reg values, from 0.00555556 to 0.05.
    """
    reg_columns = {f"reg_{index}": reg for index, reg in enumerate(GRID_REGS, start=1)}
    matrix = surfaces.pivot_cells(
        _read_grid_cells(spark, data_dir), ["sweep_id", "als_rank"], reg_columns
    )
    return publish_csv(matrix, f"{output_dir or new_temp_path(spark)}/sheet_matrices")


def best_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sweep's lowest-RMSE setting and whether it lies on the grid boundary.

    Ties are broken by lower rank, then lower reg. If the best setting is on the boundary, a better
    one may exist outside the grid.
    """
    return surfaces.select_best_cells(_read_grid_cells(spark, data_dir))


def slices_through_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how RMSE grows when only the rank or only the reg varies from a sweep's best setting.

    ``varied`` is the hyperparameter being varied, and ``excess`` is a cell's RMSE minus the best.
    """
    return surfaces.slices_at_best(_read_grid_cells(spark, data_dir))


def monotone_in_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether RMSE strictly decreases as rank increases, for each sweep and reg.

    ``first_break_rank`` is the first rank that does not improve on the previous one.
    """
    return surfaces.rank_trends(_read_grid_cells(spark, data_dir))


def pending_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard grid settings that each interrupted or failed sweep has yet to fit.

    ``fit_no`` is the setting's position in the grid, from 1 to 54. Complete sweeps return no rows.
    """
    return surfaces.find_missing_settings(read_table(spark, data_dir, "grid_sheets"))


def convergence_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sweep's RMSE by iteration count, with its change and convergence status.

    ``in_band`` flags an RMSE between 0.8 and 0.81. ``settled`` is true once the RMSE stays within
    0.1% of the series minimum, meaning further iterations are unnecessary.
    """
    return surfaces.analyse_convergence(
        surfaces.to_iteration_series(read_table(spark, data_dir, "iteration_sheets"))
    )


def _read_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return surfaces.unpivot_sheets(read_table(spark, data_dir, "grid_sheets")).drop(
        "n_cells"
    )
