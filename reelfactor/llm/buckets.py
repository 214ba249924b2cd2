"""Build verified clusters from hash buckets of any size without enumerating all pairs.

Exact duplicates are first collapsed into a single *node*. Nodes are then compared in *tiles*:
pairs of size-bounded blocks. A task holds only one tile in memory at a time.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from reelfactor.llm.components import connected_components, with_component
from reelfactor.llm.corpus import broadcast_if_small, materialise


def numbered(distinct_rows: DataFrame) -> DataFrame:
    """Add a unique ``node`` id and materialise the result. Rows with more ``copies`` get lower ids.

    The most duplicated member of a cluster is usually the original, which makes it the best
    representative to compare the others against.
    """
    id_offset = shiftleft(floor(log2("copies")), 56)
    return materialise(
        distinct_rows.withColumn("node", monotonically_increasing_id() - id_offset)
    )


def merge_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets that share the same minimum ``node``, using that node as the ``bucket`` id.

    Nodes that collide in many hash tables are then compared roughly once. Singleton buckets are
    dropped.
    """
    has_collision = count("*") > 1
    representatives = members.groupBy("bucket").agg(
        F.min("node").alias("head"), has_collision.alias("wanted")
    )
    candidates = members.join(
        broadcast_if_small(
            materialise(representatives.filter("wanted").drop("wanted"))
        ),
        "bucket",
    )
    return materialise(
        candidates.select(col("head").alias("bucket"), "node").distinct()
    )


def find_bucket_components(
    members: DataFrame, compare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the connected components that an all-pairs comparison within each bucket would give.

    ``members`` is the output of :func:`merge_buckets` plus a ``load`` column. ``compare`` takes the
    output of :func:`assign_tiles`, with each row's current ``component``, and returns edges
    ``a``-``b`` that connect matching nodes.

    Each member is first compared only with its bucket's representative, which resolves a cluster of
    near-duplicates in linear time. If a bucket still has multiple components, nodes outside the
    largest one are then compared with all members.
    """
    is_representative = col("node") == col("bucket")
    first_pass = members.withColumns(
        {"settled": ~is_representative, "component": col("node")}
    )
    labels = connected_components(compare(assign_tiles(first_pass)))

    other_members = materialise(
        with_component(members.filter(~is_representative), labels)
    )
    unresolved_buckets = (
        other_members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", "count").alias("largest"),
            count("*").alias("n_components"),
        )
        .filter(col("n_components") > 1)
    )
    is_settled = (col("component") == col("largest")).alias("settled")
    second_pass = materialise(
        other_members.join(unresolved_buckets, "bucket").select(
            *other_members.columns, is_settled
        )
    )
    return (
        labels
        if second_pass.isEmpty()
        else connected_components(compare(assign_tiles(second_pass)), labels)
    )


def assign_tiles(members: DataFrame) -> DataFrame:
    """Partition each ``bucket`` into tiles so that each node pair is compared in exactly one tile.

    ``load`` is the fraction of a block that a ``node`` occupies. Pairs of ``settled`` nodes need no
    comparison. Returns one row per member and ``tile``, with ``left`` and ``right`` flags for the
    member's side. Both flags are true when a block is compared with itself.
    """
    is_settled = col("settled")
    load = least("load", lit(1.0))
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(
            ceil(F.sum(when(~is_settled, load).otherwise(0))).alias("open_blocks"),
            ceil(F.sum(when(is_settled, load).otherwise(0))).alias("settled_blocks"),
            count_if(~is_settled).alias("n_open"),
        )
        .filter(col("n_open") > 0)
    )
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    node_hash = xxhash64("node")
    settled_block_id = when(is_settled, open_blocks + pmod(node_hash, settled_blocks))
    n_partners = when(is_settled, open_blocks).otherwise(open_blocks + settled_blocks)
    block, partner = col("block"), col("partner")
    low = least(block, partner).alias("low")
    high = greatest(block, partner).alias("high")
    return (
        members.join(materialise(bucket_sizes), "bucket")
        .withColumn("block", settled_block_id.otherwise(pmod(node_hash, open_blocks)))
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .filter((block != partner) | (col("n_open") > 1))
        .select(
            *members.drop("bucket", "load", "settled").columns,
            struct("bucket", low, high).alias("tile"),
            (block <= partner).alias("left"),
            (block >= partner).alias("right"),
        )
    )
