"""Evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log2, rint, sqrt


def is_finite(value: Column) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so one test excludes both."""
    return F.abs(value) < float("inf")


def round_like_numpy(value: Column, decimals: int) -> Column:
    """Round exactly as NumPy does, so that Spark and the kernels produce the same ties."""
    return rint(value * 10.0**decimals) / 10.0**decimals


def squared_error(
    prediction_col: str = "prediction", label_col: str = "rating"
) -> Column:
    """Return the squared difference between two columns."""
    residual = col(label_col) - col(prediction_col)
    return residual * residual


def rmse(prediction_col: str = "prediction", label_col: str = "rating") -> Column:
    """Return the RMSE over rows where both columns are non-null, or null if there are none."""
    return sqrt(avg(squared_error(prediction_col, label_col)))


def error_summary() -> list[Column]:
    """Aggregate ``rmse`` with the coverage needed to interpret it (``n_total``, ``n_scored``)."""
    return [
        count("*").alias("n_total"),
        count("prediction").alias("n_scored"),
        rmse().alias("rmse"),
    ]


def discounted_gain(position: Column) -> Column:
    """Return the DCG contribution of a hit at the given 1-based position."""
    return 1 / log2(position + 1)
