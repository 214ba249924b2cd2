"""Find near-duplicate embeddings with multi-table p-stable LSH and exact cosine verification."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    greatest,
    lit,
    posexplode,
    size,
)

from reelfactor.limits import get_shuffle_partitions
from reelfactor.llm.buckets import numbered, assign_tiles
from reelfactor.llm.components import connected_components, with_component_min
from reelfactor.llm.corpus import materialise
from reelfactor.llm.kernels.projections import (
    HashTables,
    hash_vectors,
    find_tile_components,
)

# LSH cell width, as a multiple of the distance between two unit vectors at the cosine threshold.
_CELL_WIDTH = 3.5

# Target for the expected number of unrelated vectors per bucket. Comparing a vector with this many
# costs about as much as shuffling it for one more hash table.
_TARGET_RANDOM_COLLISIONS = 2048


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    block_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Pairs below the threshold never match. A pair exactly at the threshold is found with probability
    ``recall`` regardless of input size, and more similar pairs with higher probability. Identical
    vectors are hashed and compared once. Buckets with more than ``block_size`` vectors are split
    into tiles that are compared in separate tasks.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of directly matching rows),
    ``component_id`` (minimum id in the connected component) and ``kept`` (whether the two ids are
    equal). Vectors that are null, empty, all zeros or contain a null or non-finite value never
    match, nor do vectors of different lengths. Duplicate rows match each other and get identical
    results. ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input returns no rows.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie strictly between 0 and 1")
    is_valid = _is_valid_embedding(col("embedding"))
    valid_vectors = vectors.filter(is_valid).select("vec_id", "embedding")
    nodes = numbered(
        valid_vectors.groupBy("embedding").agg(
            F.min("vec_id").alias("first"), count("*").alias("copies")
        )
    )
    tables = plan_hash_tables(nodes.count(), min_cosine, recall, seed)
    edges = materialise(
        _find_similarity_edges(nodes.drop("first"), tables, min_cosine, block_size)
    )

    labels = connected_components(
        edges.select(col("root").alias("a"), col("node").alias("b"))
    )
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_stats = with_component_min(nodes, labels, "first", "component_id").join(
        link_counts, "node", "left"
    )
    n_links = (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links")
    valid_results = valid_vectors.join(node_stats, "embedding").select(
        "vec_id", n_links, "component_id"
    )
    invalid_results = vectors.filter(~is_valid).select(
        "vec_id", lit(0).cast("bigint"), "vec_id"
    )
    return valid_results.union(invalid_results).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def plan_hash_tables(
    n_vectors: int, min_cosine: float, recall: float, seed: int = 0
) -> HashTables:
    """Choose enough projections to keep buckets small and enough tables to reach ``recall``."""
    width = _CELL_WIDTH * math.sqrt(2 - 2 * min_cosine)
    p_near = _collision_probability(_CELL_WIDTH)
    p_orthogonal = _collision_probability(width / math.sqrt(2))
    n_projections = max(
        2,
        math.ceil(
            math.log(_TARGET_RANDOM_COLLISIONS / max(n_vectors, 1), p_orthogonal)
        ),
    )
    n_tables = math.ceil(math.log1p(-recall) / math.log1p(-(p_near**n_projections)))
    return HashTables(n_tables, n_projections, width, seed)


def _collision_probability(ratio: float) -> float:
    """Return the per-projection collision probability, where ``ratio`` is cell width / distance."""
    correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - correction


def _is_valid_embedding(vector: Column) -> Column:
    """Check that a vector is non-zero and contains only finite, non-null values.

    Spark sorts NaN above infinity, so checking the min and max detects any non-finite value.
    """
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    has_no_nulls = size(array_compact(vector)) == size(vector)
    return coalesce((max_abs > 0) & (max_abs < math.inf) & has_no_nulls, lit(False))


def _find_similarity_edges(
    nodes: DataFrame, tables: HashTables, min_cosine: float, block_size: int
) -> DataFrame:
    schema = nodes.withColumn("keys", lit(None).cast("array<bigint>")).schema
    hashed = materialise(nodes.mapInArrow(partial(hash_vectors, tables=tables), schema))
    members = hashed.select(
        "node",
        posexplode("keys").alias("table", "bucket"),
        lit(1 / block_size).alias("load"),
        lit(False).alias("settled"),
    )
    return (
        assign_tiles(members)
        .join(hashed, "node")
        .withColumn("earlier_keys", F.slice("keys", 1, col("table")))
        .drop("keys", "table")
        .repartition(get_shuffle_partitions(nodes.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: find_tile_components(tile, min_cosine),
            "node bigint, root bigint, n_links bigint",
        )
    )
