"""Tests that skew-aware joins and windows match native Spark results while balancing tasks."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lit,
    nullifzero,
    row_number,
    spark_partition_id,
)

from reelfactor.limits import ROWS_PER_TASK
from reelfactor.operators.joins import many_to_many_join, skew_join
from reelfactor.operators.ordering import (
    with_row_number,
    with_lag,
    with_exclusive_cumsum,
)
from reelfactor.plans.evaluating import stored_model_rmse
from reelfactor.plans.recommending import top_unseen_with_titles
from reelfactor.sources.tables import read_rated_pairs, read_stored_model
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    session_settings,
    collect_sorted_tuples,
    write_tables,
)

N_ROWS = 6000


@pytest.fixture(autouse=True)
def many_small_tasks(spark, large_data_plans):
    with session_settings(
        spark, {ROWS_PER_TASK: "50", "spark.sql.shuffle.partitions": "24"}
    ):
        yield


@pytest.fixture
def rows(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END")
    return spark.range(N_ROWS, numPartitions=24).withColumn("key", key)


def max_task_share(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_native_join(spark, rows, how):
    right_df = spark.range(800).select(
        (col("id") % 400).alias("key"), col("id").alias("partner")
    )
    joined_df = skew_join(rows, right_df, ["key"], how)
    baseline_df = rows.join(right_df, "key", how)
    assert_same_rows(joined_df, baseline_df)
    assert max_task_share(joined_df) < 0.2 < 0.33 < max_task_share(baseline_df)


def test_many_to_many_join_matches_native_join_with_less_skew(rows):
    left_df = rows.where("id < 900").drop("id")
    right_df = rows.where("id % 7 = 0").select(coalesce("key", lit(4)).alias("key"))
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    baseline_df = left_df.join(right_df, "key")
    assert_same_rows(joined_df, baseline_df)
    assert max_task_share(joined_df) < max_task_share(baseline_df) / 2


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_many_to_many_join_spreads_exact_duplicates_across_tasks_by_default(
    spark, broadcast_limit
):
    df = spark.range(6000, numPartitions=1).selectExpr("greatest(id - 3999, 0) AS key")
    conf = {
        ROWS_PER_TASK: "1000000",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with session_settings(spark, conf):
        joined_df = many_to_many_join(df, df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        counts = joined_df.groupBy("task", "key").count().toPandas()
    assert counts.groupby("key")["count"].sum().tolist() == [4000 * 4000] + [1] * 2000
    assert counts["count"].max() < 4000 * 4000 / 4


def test_rating_deduplication_and_user_vector_join_share_one_shuffle(spark, sample_dir):
    model = read_stored_model(spark, sample_dir)
    sampled_plans = []
    original_sample = type(model.users).sample

    def sample_spy(df, *args, **kwargs):
        sampled_plans.append(get_executed_plan(df))
        return original_sample(df, *args, **kwargs)

    with session_settings(spark, {ROWS_PER_TASK: "1000000"}):
        with patch.object(type(model.users), "sample", sample_spy):
            plan = get_executed_plan(stored_model_rmse(spark, sample_dir)).split(
                "== Initial Plan =="
            )[0]
    assert sampled_plans and not any(
        "Exchange" in sampled_plan for sampled_plan in sampled_plans
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#\w+, [0-9]+\)", plan)
    assert sorted(shuffle_keys) == ["movie_id", "movie_id", "user_id", "user_id"]
    assert plan.count("Exchange hashpartitioning") == 4


def test_row_number_matches_native_window_on_skewed_groups(rows):
    numbered_df = with_row_number(rows, ["key"], ["id"], "n")
    baseline_df = rows.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(numbered_df, baseline_df)
    assert max_task_share(numbered_df) < 0.2 < 0.33 < max_task_share(baseline_df)


def test_lag_carries_values_and_nulls_across_range_boundaries(rows):
    rows = rows.withColumn("value", nullifzero(col("id") % 5))
    baseline_df = rows.withColumn(
        "before", lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(with_lag(rows, ["key"], ["id"], "value", "before"), baseline_df)


def test_exclusive_cumsum_without_partition_keys_spans_whole_table(rows):
    cumsum_df = with_exclusive_cumsum(rows, [], ["id"], col("id"), "total")
    assert_same_rows(cumsum_df, rows.withColumn("total", expr("id * (id - 1) DIV 2")))


@pytest.fixture
def ten_tasks_of_ratings(spark, tmp_path):
    """Yield a data directory with 10x ROWS_PER_TASK ratings, with shuffle partitions set to 2."""
    ratings = [(n % 400, n // 400, 4.0, None, date(2020, 1, 1)) for n in range(20_000)]
    vectors = [(n, [0.5] * 14) for n in range(400)]
    tables = {
        "ratings": ratings,
        "user_factors": vectors,
        "movie_factors": vectors,
        "movies": [],
    }
    with session_settings(
        spark, {ROWS_PER_TASK: "2000", "spark.sql.shuffle.partitions": "2"}
    ):
        yield write_tables(tmp_path, tables)


def test_deduplication_parallelism_scales_with_rating_count(
    spark, ten_tasks_of_ratings
):
    pairs_df = read_rated_pairs(spark, ten_tasks_of_ratings)
    assert pairs_df.count() == 20_000
    assert max_task_share(pairs_df) < 0.15


def test_deduplication_stays_balanced_with_heavily_duplicated_pair(
    spark, ten_tasks_of_ratings
):
    duplicates = [
        (7, 7, rating, None, date(2020, 1, 1)) for rating in [3.0] * 6000 + [5.0]
    ]
    pairs_df = read_rated_pairs(
        spark, write_tables(ten_tasks_of_ratings, {"ratings": duplicates}, part=1)
    )
    assert pairs_df.count() == 20_000
    assert collect_sorted_tuples(pairs_df.where("rating != 4")) == [(7, 7, 5.0)]
    assert max_task_share(pairs_df) < 0.15
