"""Read RMSE sheets from manually maintained tables or CSV files exported by the tuning jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from reelfactor.sources.tables import SCHEMAS, is_parquet_path
from reelfactor.sources.versions import VersionedDirectory

# A CSV sheet contains a single sweep and has no sweep id column.
CSV_SWEEP_ID = 1


def read_grid_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read grid sheets from a ``.parquet`` table or a CSV (rank first, then one column per reg)."""
    if is_parquet_path(path):
        return spark.read.schema(SCHEMAS["grid_sheets"]).parquet(path)
    sheet = spark.read.csv(_current(spark, path), header=True)
    reg_labels = sheet.columns[1:]
    cell_columns = [f"cell_{index}" for index in range(len(reg_labels))]
    cells = (
        struct(
            lit(label).alias("reg_label"), col(column).try_cast("double").alias("rmse")
        )
        for label, column in zip(reg_labels, cell_columns)
    )
    return sheet.toDF("als_rank", *cell_columns).select(
        lit(CSV_SWEEP_ID).cast("bigint").alias("sweep_id"),
        col("als_rank").try_cast("int"),
        array(*cells).alias("cells"),
    )


def read_iteration_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read iteration sheets from a ``.parquet`` table or a CSV of iteration counts and RMSE."""
    if is_parquet_path(path):
        return spark.read.schema(SCHEMAS["iteration_sheets"]).parquet(path)
    sheet = spark.read.csv(
        _current(spark, path), "iterations int, rmse double", header=True
    )
    return sheet.select(lit(CSV_SWEEP_ID).cast("bigint").alias("sweep_id"), "*")


def _current(spark: SparkSession, path: str) -> str:
    version = VersionedDirectory(spark, path).latest()
    return version.path if version else path
