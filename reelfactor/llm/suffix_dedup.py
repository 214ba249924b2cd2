"""Remove long duplicate substrings from a corpus using suffix arrays (Lee et al., 2022).

A single task can't sort the suffixes of a whole corpus, so it is partitioned by content. Each
minimum-length *window* has an *anchor*: its minimizer, or substring with the smallest hash.
Consecutive windows with the same anchor form a *piece*. Identical windows have identical anchors,
so partitioning pieces by anchor misses no duplicates.

Pieces with a duplicate 128-bit digest are removed whole without further comparison, which handles
all exact copies. Suffix arrays are needed only for unique pieces whose anchor occurs more than
once. Anchors with no such piece are never sorted.
"""

import math
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from reelfactor.llm.buckets import numbered
from reelfactor.llm.corpus import row_key, materialise, text_or_empty
from reelfactor.llm.kernels.repeats import cut_out, cut_pieces, find_repeats
from reelfactor.sources.workspace import is_local, get_shared_dir

_RESULT_SCHEMA = "doc_id bigint, spans array<struct<start: int, end: int>>, kept binary"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Minimum duplicate length and partitioning settings. Only ``min_bytes`` affects the results.

    The sort spills its queues to anonymous temporary files in ``spill_dir``, which every executor
    must be able to access. It defaults to the shared directory. If that isn't mounted (HDFS, an
    object store), the queues stay in memory and use about 25 times ``shard_bytes``.
    """

    min_bytes: int = 400
    anchor_bytes: int = 128
    shard_bytes: int = 6 << 20
    spill_dir: str | None = None


def remove_duplicate_substrings(
    docs: DataFrame, settings: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same text and may overlap, but
    never cross document boundaries. All occurrences are removed, including the first.

    Returns one row per input row: ``doc_id``, the maximal removed ``spans`` (``start`` and ``end``
    byte offsets), and the ``kept`` bytes, which may contain partial UTF-8 characters. Null text is
    treated as empty. Duplicate rows match each other, and null ids get no special handling. Other
    columns are ignored, and empty input returns no rows.
    """
    if not 8 <= settings.anchor_bytes <= settings.min_bytes <= 1 << 20:
        raise ValueError("8 <= anchor_bytes <= min_bytes <= 2^20 must hold")
    settings = replace(
        settings, spill_dir=settings.spill_dir or _get_mounted_dir(docs.sparkSession)
    )
    texts = docs.select(
        row_key().alias("row"), text_or_empty().cast("binary").alias("data")
    )
    spans = (
        materialise(_find_duplicate_ranges(texts, settings))
        .groupBy("row")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("spans"))
    )
    return (
        texts.join(spans, "row", "left")
        .select(col("row.doc_id").cast("bigint").alias("doc_id"), "data", "spans")
        .mapInArrow(cut_out, _RESULT_SCHEMA)
    )


def _find_duplicate_ranges(
    texts: DataFrame, settings: SubstringDedupConfig
) -> DataFrame:
    """Return (``start``, ``end``) ranges covering exactly the duplicated bytes of each ``row``."""
    pieces = _pieces_with_shared_anchors(texts, settings)
    distinct_pieces = numbered(
        pieces.groupBy("anchor", "digest", "size", "n_anchors").agg(
            F.min(struct("row", "start")).alias("place"), count("*").alias("copies")
        )
    )
    duplicates = pieces.join(
        distinct_pieces.filter(col("copies") > 1), "digest", "left_semi"
    )
    piece_ranges = duplicates.select(
        "row", "start", (col("start") + col("size")).alias("end")
    )

    matches = _find_duplicates_by_suffix_array(
        materialise(_find_candidate_pieces(texts, distinct_pieces, settings)), settings
    )
    locations = distinct_pieces.filter(col("copies") == 1).select(
        col("node").alias("row"), "place"
    )
    start, end = (col("place.start") + col(name) for name in ("start", "end"))
    return piece_ranges.union(
        matches.join(locations, "row").select("place.row", start, end)
    )


def _pieces_with_shared_anchors(
    texts: DataFrame, settings: SubstringDedupConfig
) -> DataFrame:
    split = partial(
        cut_pieces, length=settings.min_bytes, anchor_length=settings.anchor_bytes
    )
    piece_schema = "start int, size int, anchor bigint, n_anchors int, digest binary"
    pieces = materialise(
        texts.mapInArrow(split, f"{texts.select('row').schema.toDDL()}, {piece_schema}")
    )
    shared = (
        pieces.groupBy("anchor").agg(F.sum("n_anchors").alias("n")).filter(col("n") > 1)
    )
    return materialise(pieces.join(materialise(shared), "anchor", "left_semi"))


def _find_candidate_pieces(
    texts: DataFrame, distinct_pieces: DataFrame, settings: SubstringDedupConfig
) -> DataFrame:
    """Extract the bytes of the distinct pieces that need a suffix array search."""
    anchors = (
        distinct_pieces.groupBy("anchor")
        .agg(
            ((F.sum("n_anchors") > 1) & (F.min("copies") == 1)).alias("is_open"),
            (F.sum("size") > settings.shard_bytes).alias("is_hot"),
        )
        .filter("is_open")
    )
    candidates = collect_list(struct("node", "anchor", "is_hot", "place.start", "size"))
    by_text = materialise(distinct_pieces.join(materialise(anchors), "anchor")).groupBy(
        "place.row"
    )
    return (
        texts.join(by_text.agg(candidates.alias("wanted")), "row")
        .select("data", inline("wanted"))
        .withColumn("data", col("data").substr(col("start") + 1, col("size")))
        .select(col("node").alias("row"), "anchor", "is_hot", "size", "data")
        .distinct()
    )


def _find_duplicates_by_suffix_array(
    pieces: DataFrame, settings: SubstringDedupConfig
) -> DataFrame:
    """Find duplicate ranges within the pieces, using one suffix array per shard.

    To handle skew, the pieces of a hot anchor (one exceeding ``shard_bytes``) are split again with
    each window as its own anchor. This distributes them evenly, as equal windows are deduplicated.
    """
    is_hot = col("is_hot") & lit(settings.anchor_bytes < settings.min_bytes)
    n_bytes = dict(pieces.groupBy(is_hot).sum("size").collect())
    n_shards = max(1, math.ceil(n_bytes.get(False, 0) / settings.shard_bytes))
    search_shard = partial(
        find_repeats, length=settings.min_bytes, spill_dir=settings.spill_dir
    )
    shards = (
        pieces.filter(~is_hot).repartition(n_shards, "anchor").select("row", "data")
    )
    matches = shards.mapInArrow(search_shard, "row bigint, start int, end int")
    if True not in n_bytes:
        return matches
    skew_settings = replace(settings, anchor_bytes=settings.min_bytes)
    return matches.union(
        _find_duplicate_ranges(
            pieces.filter(is_hot).select("row", "data"), skew_settings
        )
    )


def _get_mounted_dir(spark: SparkSession) -> str | None:
    """Return the shared directory as a local filesystem path, or None if it isn't one."""
    uri = urlparse(get_shared_dir(spark))
    scheme = uri.scheme or urlparse(spark.sparkContext.getCheckpointDir() or "").scheme
    return uri.path if scheme == "file" or (not scheme and is_local(spark)) else None
