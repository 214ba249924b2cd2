from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from reelfactor import limits
from reelfactor.llm.buckets import find_bucket_components, merge_buckets, assign_tiles
from reelfactor.llm.components import connected_components
from reelfactor.llm.corpus import bounded_sample, materialise
from reelfactor.llm.kernels.graphs import label_components
from tests.llm.support import find_connected_components
from tests.support import session_settings, collect_sorted_tuples


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = np.random.default_rng(0)
    path = rng.permutation(300).tolist()
    edges = [
        *zip(path, path[1:]),
        *((600, n) for n in range(300, 600)),
        (700, 700),
        (700, 700),
    ]
    edges += map(tuple, rng.integers(601, 900, (200, 2)).tolist())
    expected = {
        node: min(component)
        for node, component in find_connected_components(range(900), edges).items()
    }

    labels = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert collect_sorted_tuples(labels) == [
        (node, root) for node, root in expected.items() if node != root
    ]
    assert label_components(900, *np.transpose(edges)).tolist() == list(
        expected.values()
    )


def test_bounded_tiles_cover_each_pair_once_unless_both_nodes_are_settled(spark):
    members = spark.range(300).selectExpr("7 AS bucket", "id AS node", "0.05 AS load")
    assignments = assign_tiles(
        members.withColumn("settled", col("node") >= 50)
    ).collect()
    rows_by_tile = defaultdict(list)
    for row in assignments:
        rows_by_tile[row.tile].append(row)
    pair_counts = Counter(
        pair
        for rows in rows_by_tile.values()
        for pair in {
            (min(x.node, y.node), max(x.node, y.node))
            for x, y in product(rows, rows)
            if x.left and y.right and x.node != y.node
        }
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(300), 2) if pair[0] < 50
    )
    assert max(map(len, rows_by_tile.values())) < 60


def test_finds_large_and_small_components_with_linear_comparison_count(spark):
    comparison_counts = []

    def compare(tiled_df):
        left = tiled_df.filter(col("left")).select("tile", col("node").alias("a"))
        right = tiled_df.filter(col("right")).select("tile", col("node").alias("b"))
        pairs = left.join(right, "tile").drop("tile")
        comparison_counts.append(pairs.count())
        return pairs.filter((col("a") < 2000) == (col("b") < 2000))

    members = spark.range(2003).selectExpr(
        "id AS node", "explode(sequence(1, 5)) AS bucket"
    )
    labels = find_bucket_components(
        merge_buckets(members).withColumn("load", lit(0.01)), compare
    )
    assert collect_sorted_tuples(labels) == [(n, 0) for n in range(1, 2000)] + [
        (2001, 2000),
        (2002, 2000),
    ]
    assert sum(comparison_counts) < 5 * 2003


def test_bounded_sample_respects_limits_regardless_of_partitioning(spark):
    texts = spark.range(600).select(expr("repeat('x', int(id % 300))").alias("text"))
    row_limited = bounded_sample(texts, 20, 10**6)
    size_limited = bounded_sample(texts, 200, 2000)
    assert len(set(row_limited["text"])) == len(row_limited) == 20
    assert 1900 < sum(map(len, size_limited["text"].to_pylist())) <= 2000
    assert bounded_sample(texts.repartition(5), 200, 2000) == size_limited


def test_materialise_file_count_scales_with_input_size(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    source_df = materialise(spark.range(2000 * n_cores))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repartitioned_df = source_df.repartition(5 * n_cores, "id")
        small_df = materialise(
            repartitioned_df.withColumn("node", monotonically_increasing_id())
        )
        monkeypatch.setattr(limits, "_FEWEST_BYTES", 100, raising=False)
        large_df = materialise(repartitioned_df)
    assert len(small_df.inputFiles()) <= n_cores
    assert len(large_df.inputFiles()) == 5 * n_cores
    assert (
        collect_sorted_tuples(small_df, "id")
        == collect_sorted_tuples(large_df)
        == collect_sorted_tuples(source_df)
    )
    assert small_df.select("node").distinct().count() == 2000 * n_cores
