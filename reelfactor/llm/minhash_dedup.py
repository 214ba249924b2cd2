"""Detect near-duplicate documents using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each signature is split into *half keys*, and each pair of half keys indexes one hash table. By
default, 80 MinHash values give 190 tables keyed on 8 values; independent bands would need 1,520.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    unhex,
    xxhash64,
)

from reelfactor.limits import get_shuffle_partitions
from reelfactor.llm.buckets import find_bucket_components, merge_buckets, numbered
from reelfactor.llm.components import with_component_min
from reelfactor.llm.corpus import row_key, materialise, text_or_empty, join_on_row_key
from reelfactor.llm.kernels.minhash import find_tile_edges, sign_texts


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity criteria, LSH parameters and block size limits for near-duplicate detection."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    n_halves: int = 20
    half_size: int = 4
    seed: int = 0
    block_texts: int = 512
    block_bytes: int = 2 << 20

    def miss_probability(self, similarity: float) -> float:
        """Return the false-negative rate at this similarity: P(fewer than two half keys match)."""
        p_match = similarity**self.half_size
        return (1 - p_match) ** (self.n_halves - 1) * (
            1 + (self.n_halves - 1) * p_match
        )


def find_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their word shingles.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width
    forms a single shingle. Every edge is verified against the full shingle sets.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the component) and ``kept`` (whether the two ids are equal). A text that is null or has no words
    never matches. Duplicate rows get identical results, and ``component_id`` is null only if all
    ids in the component are null. Other columns are ignored, and empty input returns no rows.
    """
    doc_id = col("row.doc_id")
    component_id = col("keeper.doc_id")
    return _with_canonical_rows(docs, settings).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one document per :func:`find_near_duplicates` component, preserving all columns.

    The document with the smallest id is kept. Rows with the same id and text are deduplicated.
    """
    canonical = (
        _with_canonical_rows(docs, settings)
        .filter(col("row") == col("keeper"))
        .select("row")
    )
    canonical_docs = join_on_row_key(docs, materialise(canonical), "left_semi")
    return canonical_docs.dropDuplicates(["row"]).select("doc.*")


def _with_canonical_rows(docs: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return each document's ``row``, ``n_shingles`` and ``keeper`` (its component's first row)."""
    if not 0 < settings.min_similarity <= 1:
        raise ValueError("min_similarity must lie above 0 and not above 1")
    texts = docs.select(row_key().alias("row"), text_or_empty().alias("text"))
    signatures = materialise(_compute_signatures(texts, settings))
    nodes = numbered(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_bytes", "halves")
        .agg(F.min("row").alias("row"), count("*").alias("copies"))
    )

    load = greatest(
        lit(1 / settings.block_texts), col("n_bytes") / settings.block_bytes
    )
    members = merge_buckets(_lsh_bucket_keys(nodes))
    candidates = nodes.join(members, "node", "left_semi").select(
        "row", "node", load.alias("load")
    )
    candidates = materialise(
        texts.join(candidates, "row").dropDuplicates(["row"]).drop("row")
    )
    labels = find_bucket_components(
        materialise(members.join(candidates.select("node", "load"), "node")),
        partial(
            _verify_candidates,
            texts=candidates.select("node", "text"),
            settings=settings,
        ),
    )

    components = with_component_min(
        nodes.select("node", "digest", "row"), labels, "row", "keeper"
    )
    return signatures.join(
        components.select("digest", "keeper"), "digest", "left"
    ).select("row", "n_shingles", coalesce("keeper", "row").alias("keeper"))


def _compute_signatures(texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    compute_minhash = partial(
        sign_texts,
        width=settings.shingle_words,
        n_halves=settings.n_halves,
        half_size=settings.half_size,
        seed=settings.seed,
    )
    hashed = texts.withColumns(
        {"digest": unhex(sha2("text", 256)), "n_bytes": octet_length("text")}
    )
    base_schema = hashed.drop("text").schema.toDDL()
    return hashed.mapInArrow(
        compute_minhash, f"{base_schema}, n_shingles bigint, halves array<bigint>"
    )


def _lsh_bucket_keys(nodes: DataFrame) -> DataFrame:
    """Return each node's LSH buckets, skipping unique half keys since they can't yield a match."""
    halves = nodes.select("node", explode("halves").alias("half"))
    shared = materialise(
        halves.groupBy("half").count().filter(col("count") > 1).select("half")
    )
    return (
        halves.join(shared, "half", "left_semi")
        .groupBy("node")
        .agg(sort_array(collect_list("half")).alias("halves"))
        .select("node", "halves", posexplode("halves").alias("n_before", "second"))
        .select(
            "node",
            "second",
            explode(F.slice("halves", 1, col("n_before"))).alias("first"),
        )
        .select("node", xxhash64("first", "second").alias("bucket"))
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, settings: MinHashConfig
) -> DataFrame:
    width = settings.shingle_words
    threshold = Fraction(settings.min_similarity).limit_denominator(1_000_000)
    return (
        tiles.join(texts, "node")
        .repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: find_tile_edges(tile, width, threshold), "a bigint, b bigint"
        )
    )
