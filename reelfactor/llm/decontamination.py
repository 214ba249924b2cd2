"""Detect benchmark contamination in training documents.

A SimHash is computed over the shingles of each window with the same word count as a benchmark item.
A multi-index Hamming search finds all candidate items within the radius, which are then verified
by exact weighted shingle similarity.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, log, xxhash64

from reelfactor.llm.corpus import row_key, materialise, valid_utf8_text, join_on_row_key
from reelfactor.llm.kernels.windows import (
    FULL_WEIGHT,
    MatchConfig,
    find_items,
    index_items,
    shingle_items,
)
from reelfactor.operators.ordering import with_exclusive_cumsum

# Number of benchmark shingles per broadcast. The index uses about 70 bytes per shingle.
SHINGLES_PER_PART = 2_000_000


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    shingles_per_part: int = SHINGLES_PER_PART,
) -> DataFrame:
    """Return each matching document ``row`` and ``item_id``, with the best window's ``similarity``.

    The window is defined by ``first_word`` (zero-based) and ``n_words``. Words are case-insensitive
    runs of letters and digits. Similarity is the weighted Jaccard index of the distinct shingles.
    Shingles common to many items are down-weighted, so a shared question template does not count as
    contamination. An item shorter than a shingle must match in full, and a document shorter than an
    item is treated as a single window. Null text and text without words never match.

    Documents are never shuffled. A benchmark with more than ``shingles_per_part`` shingles is split
    into parts, and the documents are scanned once per part.
    """
    texts = docs.select(row_key().alias("row"), valid_utf8_text())
    match_fields = (
        "item_id bigint, similarity double, first_word bigint, n_words bigint"
    )
    schema = f"{texts.select('row').schema.toDDL()}, {match_fields}"
    shingles = _weighted_shingles(benchmark, config.shingle_words, shingles_per_part)
    matches = []
    for (part,) in shingles.select("part").distinct().collect() or [(0,)]:
        indexes = index_items(shingles.filter(col("part") == part).toArrow(), config)
        broadcast_indexes = docs.sparkSession.sparkContext.broadcast(indexes)
        matches.append(
            materialise(
                texts.mapInArrow(partial(find_items, shared=broadcast_indexes), schema)
            )
        )
        broadcast_indexes.unpersist()
    return reduce(DataFrame.unionByName, matches).distinct()


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag, matched item count and maximum similarity per input row.

    Null ids and duplicate rows in either table are processed normally; a duplicate item counts
    once. Other columns are ignored. If the benchmark is empty, no document is flagged.
    """
    matches_by_doc = find_benchmark_matches(docs, benchmark, config).groupBy("row")
    summary = matches_by_doc.agg(
        count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    return join_on_row_key(docs, summary).select(
        "row.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_matches`, preserving all columns."""
    contaminated_keys = (
        find_benchmark_matches(docs, benchmark, config).select("row").distinct()
    )
    return join_on_row_key(docs, contaminated_keys, "left_anti").select("doc.*")


def _weighted_shingles(
    benchmark: DataFrame, width: int, shingles_per_part: int
) -> DataFrame:
    """Return one row per item and distinct shingle, with its ``weight`` and the item's ``part``."""
    items = benchmark.select(col("item_id").cast("bigint"), valid_utf8_text())
    items = items.withColumn("item", xxhash64("item_id", "text"))
    schema = "item bigint, item_id bigint, width int, size int, shingle bigint"
    shingles = materialise(
        items.mapInArrow(partial(shingle_items, width=width), schema).distinct()
    )

    weight = F.round(FULL_WEIGHT / (1 + log(count("*")))).cast("int")
    weights = shingles.groupBy("shingle").agg(weight.alias("weight"))
    item_sizes = shingles.groupBy("item").count()
    item_sizes = with_exclusive_cumsum(item_sizes, [], ["item"], col("count"), "before")
    parts = item_sizes.select(
        "item", floor(col("before") / shingles_per_part).alias("part")
    )
    return materialise(shingles.join(weights, "shingle").join(parts, "item"))
