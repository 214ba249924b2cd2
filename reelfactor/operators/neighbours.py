"""Item-based collaborative filtering for rating prediction (Sarwar et al., 2001).

The movie similarity matrix is split into tiles that fit in a task, and each tile's users into
shards (the ``share`` column). A user's ratings are only paired inside a task, so n ratings never
explode into n**2 rows, and a hot movie costs one matrix row per shard like any other.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from reelfactor.functions.metrics import round_like_numpy
from reelfactor.kernels.neighbours import (
    NEIGHBOURS_SCHEMA,
    SHIFTS_SCHEMA,
    SIMILARITY_ROWS_SCHEMA,
    sum_partial_similarities,
    pick_neighbours,
    compute_partial_similarities,
    compute_weighted_shifts,
)
from reelfactor.limits import rows_per_task, get_shuffle_partitions
from reelfactor.operators.joins import skew_join
from reelfactor.operators.ordering import with_row_number
from reelfactor.operators.pairs import PAIR_KEYS
from reelfactor.operators.recommendations import TIE_DECIMALS
from reelfactor.sources.workspace import materialize_to_parquet

N_NEIGHBOURS = 20

# Cells per tile, as a multiple of the per-task row limit. A shard has about as many ratings as a
# tile has cells, so shuffling the tile to it costs no more than shuffling its ratings.
_CELLS_PER_ROW = 12


def predict_from_neighbours(
    split: DataFrame, n_neighbours: int = N_NEIGHBOURS
) -> DataFrame:
    """Return a materialized split's ``held_out`` pairs with ``n_neighbours`` and ``prediction``.

    Movies are compared by the cosine similarity of their mean-centred training ratings. The
    prediction is the movie's mean plus the similarity-weighted average of the user's deviations on
    the most similar movies, using positive similarities only. It is null for an unknown user or
    movie.
    """
    spark = split.sparkSession
    train = split.filter(~col("held_out"))
    held_out = split.filter("held_out")
    movies = materialize_to_parquet(_compute_movie_stats(train))
    n_cells = _CELLS_PER_ROW * rows_per_task(spark)
    # Use wide tiles, since each column block emits its own candidate neighbours for every pair.
    # A column block spans a whole number of row blocks, so row blocks can be sliced from it.
    min_rows = math.isqrt(n_cells) // 3
    max_columns = 9 * min_rows
    n_movies, max_block_ratings = _measure_blocks(movies, max_columns)
    n_columns = min(n_movies, max_columns)
    n_rows = min_rows if n_movies > max_columns else min(n_movies, n_cells // n_columns)
    shape = (n_rows, n_columns)
    n_across = math.ceil(n_movies / n_columns)
    n_tiles = n_across * math.ceil(n_movies / n_rows)

    movies = movies.drop("n_ratings")
    held_out = materialize_to_parquet(
        skew_join(held_out, movies.drop("scale"), ["movie_id"], "left")
    )
    train = skew_join(train, movies, ["movie_id"], "left")
    deviation = col("rating") - col("mean")
    train = train.withColumns(
        {"deviation": deviation, "weight": deviation * col("scale")}
    )
    train_blocks = materialize_to_parquet(
        _group_by_block(train, n_columns, "weight", "deviation")
    )
    cores = spark.sparkContext.defaultParallelism
    n_for_parallelism = min(
        2 * cores / n_tiles, 2 * max_block_ratings / rows_per_task(spark)
    )
    n_shards = math.ceil(max(max_block_ratings / n_cells, n_for_parallelism))
    join_tiles = partial(_join_into_tiles, n_across=n_across, n_shares=n_shards)
    repartition_by_shard = partial(
        _repartition_by_tile_shard, n_tiles=n_tiles, n_shares=n_shards
    )

    by_column_block = by_row_block = train_blocks.drop("deviation")
    if n_rows < n_columns:
        # Repartition before splitting so both sides of the join reuse one scan and one shuffle.
        by_column_block = by_column_block.repartition("user_id")
        by_row_block = _split_into_row_blocks(by_column_block, shape)
    train_tiles = join_tiles(
        _side(by_row_block, "weight"), _side(by_column_block, "weight")
    )
    similarities = _compute_similarities(
        repartition_by_shard(train_tiles.drop("user_id")), shape
    )
    replicated = similarities.withColumn(
        "share", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    targets = _group_by_block(held_out.dropna(), n_rows, "movie_id")
    query_tiles = join_tiles(
        _side(targets, "movie_id"), _side(train_blocks, "deviation")
    )
    rows = repartition_by_shard(
        query_tiles.unionByName(replicated, allowMissingColumns=True)
    )
    rows = rows.sortWithinPartitions(2 * col("tile") + col("slot").isNull().cast("int"))
    select_top_k = partial(
        pick_neighbours, shape=shape, n_neighbours=n_neighbours, decimals=TIE_DECIMALS
    )
    if n_across == 1:
        shifts = rows.mapInArrow(
            lambda batches: compute_weighted_shifts(select_top_k(batches)),
            SHIFTS_SCHEMA,
        )
    else:
        shifts = _aggregate_shifts(
            rows.mapInArrow(select_top_k, NEIGHBOURS_SCHEMA), n_neighbours
        )

    train_users = train_blocks.select("user_id", lit(True).alias("is_known"))
    if n_across > 1:
        train_users = train_users.distinct()
    prediction = when(col("is_known"), col("mean") + zeroifnull("shift"))
    return (
        skew_join(held_out, train_users, ["user_id"], "left")
        .join(shifts, PAIR_KEYS, "left")
        .withColumns(
            {"n_neighbours": zeroifnull("n_neighbours"), "prediction": prediction}
        )
        .select(*PAIR_KEYS, "rating", "n_neighbours", "prediction")
    )


def _compute_movie_stats(train: DataFrame) -> DataFrame:
    """Compute each movie's ``n_ratings``, ``mean``, ``scale`` and zero-based index ``number``.

    ``scale`` normalises the movie's mean-centred ratings to unit L2 norm.
    """
    has_variance = F.min("rating") < F.max("rating")
    scale = when(has_variance, try_divide(lit(1), sqrt(count("*") * var_pop("rating"))))
    movies = train.groupBy("movie_id").agg(
        count("*").alias("n_ratings"), avg("rating").alias("mean"), scale.alias("scale")
    )
    indexed = with_row_number(
        materialize_to_parquet(movies), [], ["movie_id"], "number", first=0
    )
    return indexed.withColumn("scale", zeroifnull("scale"))


def _measure_blocks(movies: DataFrame, block_size: int) -> tuple[int, int]:
    """Return the movie count and the maximum number of ratings in a block, both at least 1."""
    blocks = movies.groupBy(floor(col("number") / block_size)).agg(
        count("*").alias("n_movies"), F.sum("n_ratings").alias("n_ratings")
    )
    n_movies, max_block_ratings = blocks.agg(
        F.sum("n_movies"), F.max("n_ratings")
    ).first()
    return n_movies or 1, max_block_ratings or 1


def _group_by_block(pairs: DataFrame, block_size: int, *value_cols: str) -> DataFrame:
    """Collect ``slot`` and ``value_cols`` into arrays per user and ``block``, sorted by slot."""
    movie_index = col("number")
    entry = struct((movie_index % block_size).cast("int").alias("slot"), *value_cols)
    return (
        pairs.repartition("user_id")
        .groupBy("user_id", floor(movie_index / block_size).alias("block"))
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            "user_id", "block", *(f"entries.{name}" for name in ("slot", *value_cols))
        )
    )


def _split_into_row_blocks(
    column_blocks: DataFrame, shape: tuple[int, int]
) -> DataFrame:
    """Split slots and weights by row block. Slots are sorted, so each block is one slice."""
    n_rows, n_columns = shape
    blocks = transform(
        "slot", lambda slot: floor((col("block") * n_columns + slot) / n_rows)
    )
    start = array_position("blocks", col("block")).cast("int")
    length = size("blocks") - size(array_remove("blocks", col("block")))
    slots = transform(F.slice("slot", start, length), lambda slot: slot % n_rows)
    return (
        column_blocks.withColumn("blocks", blocks)
        .withColumn("block", explode(array_distinct("blocks")))
        .withColumns({"slot": slots, "weight": F.slice("weight", start, length)})
        .drop("blocks")
    )


def _side(blocks: DataFrame, value_col: str) -> DataFrame:
    sparse_vector = struct(col("slot").alias("slots"), col(value_col).alias("values"))
    return blocks.select("user_id", "block", sparse_vector)


def _join_into_tiles(
    targets: DataFrame, known: DataFrame, n_across: int, n_shares: int
) -> DataFrame:
    """Join row blocks to column blocks, producing one row per user and tile with data in both.

    Each input has at most one row per user and block.
    """
    return (
        targets.toDF("user_id", "row_block", "targets")
        .join(known.toDF("user_id", "column_block", "known"), "user_id")
        .select(
            "user_id",
            "targets",
            "known",
            (col("row_block") * n_across + col("column_block")).alias("tile"),
            pmod(F.hash("user_id"), n_shares).alias("share"),
        )
    )


def _compute_similarities(user_tiles: DataFrame, shape: tuple[int, int]) -> DataFrame:
    return (
        user_tiles.sortWithinPartitions("tile")
        .mapInArrow(
            lambda batches: compute_partial_similarities(batches, shape),
            SIMILARITY_ROWS_SCHEMA,
        )
        .groupBy("tile", "slot")
        .applyInArrow(
            lambda rows: sum_partial_similarities(rows, shape[1]),
            SIMILARITY_ROWS_SCHEMA,
        )
    )


def _repartition_by_tile_shard(
    rows: DataFrame, n_tiles: int, n_shares: int
) -> DataFrame:
    """Assign shards to partitions round-robin; they are too few and costly to balance by hash."""
    n_tasks = min(n_tiles, get_shuffle_partitions(rows.sparkSession)) * n_shares
    partition_id = (col("tile") * n_shares + col("share")) % n_tasks
    return rows.repartitionById(n_tasks, partition_id.cast("int"))


def _aggregate_shifts(candidates: DataFrame, n_neighbours: int) -> DataFrame:
    """Compute each pair's weighted mean deviation over its nearest neighbours across all tiles."""
    similarity = col("similarity")
    window = Window.partitionBy(*PAIR_KEYS).orderBy(
        -round_like_numpy(similarity, TIE_DECIMALS), "turn"
    )
    return (
        candidates.withColumn("place", row_number().over(window))
        .filter(col("place") <= n_neighbours)
        .groupBy(*PAIR_KEYS)
        .agg(
            count("*").alias("n_neighbours"),
            (F.sum(similarity * col("deviation")) / F.sum(similarity)).alias("shift"),
        )
    )
