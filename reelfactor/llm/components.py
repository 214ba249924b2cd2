"""Connected components of an edge list, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from reelfactor.llm.corpus import materialise


def connected_components(
    edges: DataFrame, initial_labels: DataFrame | None = None
) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node reachable by edges ``a``-``b``.

    Root nodes are omitted from the result; :func:`with_component` fills them in. ``initial_labels``
    is a previous result to update with the new edges.

    Each iteration points every node at its smallest neighbour, flattens the trees by pointer
    jumping, and contracts the edges onto the roots. Two iterations at least halve the number of
    connected nodes. Minima are aggregated before each shuffle, and every join supports Spark's
    skew join optimisation.
    """
    labels = initial_labels
    edges = materialise(_contract_edges(edges, initial_labels))
    while not edges.isEmpty():
        roots = _compress_paths(_min_neighbour_pointers(edges))
        labels = (
            roots
            if labels is None
            else materialise(_follow_pointers(labels, roots).unionByName(roots))
        )
        edges = materialise(_contract_edges(edges, roots))
    return _min_neighbour_pointers(edges).limit(0) if labels is None else labels


def with_component(
    df: DataFrame,
    labels: DataFrame,
    node_col: str = "node",
    output_col: str = "component",
) -> DataFrame:
    """Add the component label of ``node_col`` as ``output_col``, defaulting to the node itself."""
    lookup = labels.select(col("node").alias(node_col), col("component").alias("_root"))
    return (
        df.join(lookup, node_col, "left")
        .withColumn(output_col, coalesce("_root", node_col))
        .drop("_root")
    )


def with_component_min(
    nodes: DataFrame, labels: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add each component's minimum ``value_col`` as ``output_col``. Expects one row per node."""
    members = nodes.join(labels, "node").select("component", value_col)
    roots = nodes.select(col("node").alias("component"), col(value_col).alias("_own"))
    min_values = (
        members.groupBy("component")
        .agg(F.min(value_col).alias("_least"))
        .join(roots, "component")
    )
    min_values = materialise(
        min_values.select("component", least("_least", "_own").alias("_least"))
    )
    return (
        with_component(nodes, labels)
        .join(min_values, "component", "left")
        .select(*nodes.columns, coalesce("_least", value_col).alias(output_col))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Return the distinct edges between different components, ordered so that ``a < b``."""
    if labels is not None:
        edges = with_component(
            with_component(edges, labels, "a", "a"), labels, "b", "b"
        )
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _min_neighbour_pointers(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("component"))


def _follow_pointers(pointers: DataFrame, labels: DataFrame) -> DataFrame:
    return with_component(pointers, labels, "component").select("node", "component")


def _compress_paths(pointers: DataFrame) -> DataFrame:
    while True:
        grandparents = materialise(
            with_component(pointers, pointers, "component", "next")
        )
        pointers = grandparents.select("node", col("next").alias("component"))
        if grandparents.filter(col("next") != col("component")).isEmpty():
            return pointers
