"""Validation RMSE of baseline predictors that use no latent factors.

Like the factor models, they are scored only on pairs whose user and movie are in the training set.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from reelfactor.operators.joins import skew_join
from reelfactor.operators.splits import hold_out_validation
from reelfactor.sources.workspace import materialize_to_parquet

DAMPINGS = (0, 2, 5, 10, 25)


def evaluate_mean_baselines(pairs: DataFrame) -> DataFrame:
    """Compute the RMSE of predicting the global, per-user and per-movie mean training rating.

    Predicting a constant c for n ratings has a squared error of ``n * (variance + (mean - c)**2)``.
    One aggregate per movie therefore covers the movie and global means without a join on movie.
    """
    split = materialize_to_parquet(hold_out_validation(pairs))
    train_rating = when(~col("held_out"), col("rating"))
    held_out_rating = when(col("held_out"), col("rating"))
    user_means = (
        split.groupBy("user_id").agg(avg(train_rating).alias("user_mean")).dropna()
    )
    movie_stats = (
        skew_join(split, user_means, ["user_id"])
        .groupBy("movie_id")
        .agg(
            count(train_rating).alias("n_train"),
            avg(train_rating).alias("movie_mean"),
            count(held_out_rating).alias("n"),
            avg(held_out_rating).alias("mean"),
            var_pop(held_out_rating).alias("variance"),
            avg((held_out_rating - col("user_mean")) ** 2).alias("user_error"),
        )
        .filter(col("n_train") > 0)
    )
    mean = col("mean")
    variance = col("variance")
    movie_mean = col("movie_mean")
    global_mean = _weighted_mean(movie_mean, "n_train")
    mse_exprs = {
        "global_mean": (
            _weighted_mean(variance + mean**2)
            - 2 * global_mean * _weighted_mean(mean)
            + global_mean**2
        ),
        "user_mean": _weighted_mean(col("user_error")),
        "movie_mean": _weighted_mean(variance + (mean - movie_mean) ** 2),
    }
    rmse_exprs = (sqrt(F.abs(mse)).alias(name) for name, mse in mse_exprs.items())
    return (
        movie_stats.agg(zeroifnull(F.sum("n")).alias("n_scored"), *rmse_exprs)
        .unpivot("n_scored", list(mse_exprs), "baseline", "rmse")
        .select("baseline", "n_scored", "rmse")
    )


def evaluate_bias_baselines(
    pairs: DataFrame, dampings: Sequence[int] = DAMPINGS
) -> DataFrame:
    """Compute the RMSE of the global mean plus movie and user biases per damping (Koren, 2010).

    Movie biases are fitted before user biases. A bias is the sum of its n training residuals
    divided by ``n + damping``. All damping values are computed in the same passes, one column each.
    """
    split = materialize_to_parquet(hold_out_validation(pairs))
    global_mean = split.filter(~col("held_out")).agg(avg("rating")).first()[0]
    col_names = {damping: str(damping) for damping in dampings}
    residuals = split.withColumns(
        dict.fromkeys(col_names.values(), col("rating") - global_mean)
    )
    for key in ("movie_id", "user_id"):
        bias_exprs = (
            F.sum(name) / (count("*") + damping) for damping, name in col_names.items()
        )
        train = residuals.filter(~col("held_out"))
        biases = materialize_to_parquet(
            train.groupBy(key).agg(array(*bias_exprs).alias("bias"))
        )
        debiased = {
            name: col(name) - col("bias")[i]
            for i, name in enumerate(col_names.values())
        }
        residuals = (
            skew_join(residuals, biases, [key], source=split)
            .withColumns(debiased)
            .drop("bias")
        )
    rmse_exprs = (sqrt(avg(col(name) ** 2)).alias(name) for name in col_names.values())
    return (
        residuals.filter("held_out")
        .agg(count("*").alias("n_scored"), *rmse_exprs)
        .unpivot("n_scored", list(col_names.values()), "damping", "rmse")
        .select(col("damping").cast("int"), "n_scored", "rmse")
    )


def _weighted_mean(value: Column, weight: str = "n") -> Column:
    return try_divide(F.sum(value * col(weight)), F.sum(weight))
