"""Train factor models with alternating least squares (ALS).

Each iteration solves for the user factors with the movie factors fixed, and then the reverse.
``pyspark.ml``'s ALS minimises the same objective, but it only accepts 32-bit ids, puts all ratings
of a movie into one task, and supports neither warm starts nor pausing between iterations.

    with RatingMatrix(pairs) as matrix:
        fit = matrix.start([Setting(als_rank=8, reg=0.05), Setting(als_rank=8, reg=0.1)])
        reports = fit.run()
        store.save(fit.model(0))
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    count,
    count_if,
    xxhash64,
    zeroifnull,
)

from reelfactor.functions.vectors import is_valid_vector, random_unit_vector
from reelfactor.kernels.arrays import index_vectors, to_matrix
from reelfactor.kernels.least_squares import SUMMARIES_SCHEMA, summarise_movies
from reelfactor.limits import rows_per_task, vectors_per_task
from reelfactor.model import FactorModel, Setting
from reelfactor.operators import ridge
from reelfactor.sources.workspace import cut_lineage

# Below this many pairs or movie summaries, task startup overhead outweighs the actual work.
_MIN_BLOCK_SIZE = 125_000
_MIN_SUMMARIES_PER_TASK = 8_000

# Past this block count, blocks get larger instead; a task processes its block in bounded chunks.
_MAX_BLOCKS = 100_000

# Coalesce blocks by the lower factor until there is one per core, then by up to the upper factor.
_FEWEST_JOINED, _MOST_JOINED = 4, 32


@dataclass(frozen=True)
class FitReport:
    """Metrics for one model after ``iterations`` iterations.

    ``n_total`` counts the held-out pairs and ``n_scored`` those whose user and movie appear in the
    training set. ``rmse`` is computed on the scored pairs, and is None if there are none.
    """

    als_rank: int
    reg: float
    iterations: int
    seed: int
    n_train: int
    objective: float
    n_total: int
    n_scored: int
    rmse: float | None

    @property
    def setting(self) -> Setting:
        return Setting(self.als_rank, self.reg, self.iterations, self.seed)


class RatingMatrix:
    """Distinct rated pairs, cached for reuse across fits until the ``with`` block exits.

    Pairs flagged by the optional ``held_out`` column are used only for evaluation.
    ``fingerprint`` changes with the pairs, so saved results are reused only for the same input.

    ``concurrent_fits`` is the maximum number of fits sharing the cluster. The attribute of that
    name is lower if fewer fits saturate the cluster, so they finish and are recorded incrementally.
    """

    def __init__(self, pairs: DataFrame, concurrent_fits: int = 1) -> None:
        self.spark = pairs.sparkSession
        self.pairs = ridge.with_held_out_flag(pairs).persist()
        self._census = (
            self.pairs.groupBy("movie_id")
            .agg(
                count_if(~col("held_out")).alias("n_train"),
                count_if("held_out").alias("n_held_out"),
                bit_xor(xxhash64(*self.pairs.columns)).alias("digest"),
            )
            .transform(cut_lineage)
        )
        totals = self._census.agg(
            count("*"),
            count_if(col("n_train") > 0),
            F.sum("n_train"),
            F.sum("n_held_out"),
            bit_xor("digest"),
        ).first()
        n_rated, self.n_movies, self.n_train, self.n_held_out, digest = (
            n or 0 for n in totals
        )
        self.fingerprint = f"{self.n_train}/{self.n_held_out}/{digest}"
        self.movies = self._census.filter(col("n_train") > 0).select("movie_id")

        cores = self.spark.sparkContext.defaultParallelism
        n_partitions = self._n_blocks(cores / concurrent_fits)
        self.concurrent_fits = min(concurrent_fits, max(2, 2 * cores // n_partitions))
        n_blocks = self._n_joined_blocks(n_partitions, cores)
        rows_per_solver = min(_MIN_SUMMARIES_PER_TASK, rows_per_task(self.spark))
        self.n_solvers = min(n_blocks, cores, n_blocks * n_rated // rows_per_solver + 1)

        # A user has at most one pair per movie, so the rated movie count bounds each history's size.
        self.histories = None
        if n_rated <= vectors_per_task(self.spark, 1):
            partitioned = self.pairs.repartition(
                n_blocks * math.ceil(n_partitions / n_blocks), "user_id"
            )
            self.histories = (
                ridge.build_user_histories(partitioned).coalesce(n_blocks).persist()
            )

    def __enter__(self) -> "RatingMatrix":
        return self

    def __exit__(self, *_) -> None:
        if self.histories is not None:
            self.histories.unpersist()
        self.pairs.unpersist()

    def start(
        self,
        settings: Sequence[Setting],
        movies: DataFrame | None = None,
        iteration: int = 0,
    ) -> "Fit":
        """Initialise a fit for settings of the same rank, which share every pass over the pairs.

        Initialisation is random unless ``movies`` provides a vector for every training movie.
        To resume training, pass the saved movie factors and the last completed ``iteration``.
        """
        if len({(setting.als_rank, setting.iterations) for setting in settings}) != 1:
            raise ValueError(
                "settings fitted together need the same rank and iterations"
            )
        rank = settings[0].als_rank
        if movies is None:
            movies = self.movies
            init_vectors = [
                random_unit_vector("movie_id", rank, setting.seed)
                for setting in settings
            ]
        else:
            movies = movies.filter(is_valid_vector("features", rank)).join(
                self.movies, "movie_id", "semi"
            )
            init_vectors = [col("features")] * len(settings)
            if movies.count() != self.n_movies:
                raise ValueError(
                    f"every trained movie needs one start vector of {rank} numbers"
                )
        movies = movies.select("movie_id", concat(*init_vectors).alias("features"))
        fit_cls = (
            _BroadcastFit if self._can_broadcast(rank, len(settings)) else _ShuffledFit
        )
        return fit_cls(self, settings, movies, iteration)

    def batches(self, settings: Iterable[Setting]) -> Iterator[list[Setting]]:
        """Yield batches of settings that can be trained together, highest rank first.

        A batch is split only when doing so makes its movie factors small enough to broadcast.
        """
        batch_key = attrgetter("als_rank", "iterations")
        for (rank, _), group in groupby(
            sorted(settings, key=batch_key, reverse=True), key=batch_key
        ):
            compatible = list(group)
            broadcastable_sizes = (
                n for n in range(len(compatible), 0, -1) if self._can_broadcast(rank, n)
            )
            batch_size = next(broadcastable_sizes, len(compatible))
            yield from (
                compatible[i : i + batch_size]
                for i in range(0, len(compatible), batch_size)
            )

    def _can_broadcast(self, rank: int, n_models: int) -> bool:
        """Return whether the movie factors are small enough to broadcast.

        Allows for the two errors per model and two counts that evaluation collects for each movie.
        """
        width = (rank + 2) * n_models + 2
        return self.histories is not None and self.n_movies <= vectors_per_task(
            self.spark, width
        )

    def _n_blocks(self, cores: float) -> int:
        """Return the fewest blocks that keep the cores busy and each fit in a task.

        Fewer blocks are cheaper because each one emits a row per movie.
        """
        n_pairs = self.n_train + self.n_held_out
        n_for_parallelism = min(cores, n_pairs / _MIN_BLOCK_SIZE)
        n_for_row_limit = min(n_pairs / rows_per_task(self.spark), _MAX_BLOCKS)
        return math.ceil(max(1, n_for_parallelism, n_for_row_limit))

    def _n_joined_blocks(self, n_partitions: int, cores: int) -> int:
        """Return the number of blocks after coalescing.

        Only the group-by on user needs small partitions; an iteration can stream through several.
        """
        n_for_full_waves = cores * math.ceil(n_partitions / (_MOST_JOINED * cores))
        n_coalesced = min(n_partitions / _FEWEST_JOINED, n_for_full_waves)
        return min(
            n_partitions, math.ceil(max(n_coalesced, cores / self.concurrent_fits))
        )


class Fit(ABC):
    """Training state for a batch of models. ``features`` concatenates vectors in settings order."""

    def __init__(
        self,
        matrix: RatingMatrix,
        settings: Sequence[Setting],
        movies: DataFrame,
        iteration: int,
    ) -> None:
        self.settings = tuple(settings)
        self.rank = settings[0].als_rank
        self.iteration = iteration
        self._matrix = matrix
        self._regs = [setting.reg for setting in settings]
        self._set_movies(movies)

    def run(self, until: int | None = None) -> list[FitReport]:
        """Train to iteration ``until`` (default: from the settings) and return a report per model."""
        until = until or self.settings[0].iterations
        if until <= self.iteration:
            raise ValueError(f"the fit is already at iteration {self.iteration}")
        while self.iteration < until:
            self._iterate(measure=self.iteration + 1 == until)
            self.iteration += 1
        n_scored, objectives, squared_errors = self._totals()
        return [
            FitReport(
                als_rank=self.rank,
                reg=setting.reg,
                iterations=self.iteration,
                seed=setting.seed,
                n_train=self._matrix.n_train,
                objective=objective,
                n_total=self._matrix.n_held_out,
                n_scored=n_scored,
                rmse=math.sqrt(squared_error / n_scored) if n_scored else None,
            )
            for setting, objective, squared_error in zip(
                self.settings, objectives, squared_errors
            )
        ]

    def course(self, index: int = 0) -> Iterator[FitReport]:
        """Train lazily, yielding the report for setting ``index`` after each iteration."""
        while self.iteration < self.settings[index].iterations:
            yield self.run(self.iteration + 1)[index]

    def model(self, index: int = 0, precision: str = "float") -> FactorModel:
        """Return the current model for setting ``index``. Save it before the matrix is closed."""
        features = F.slice("features", index * self.rank + 1, self.rank).cast(
            f"array<{precision}>"
        )
        users, movies = self.users(), self.movies()
        return FactorModel(
            users.withColumn("features", features),
            movies.withColumn("features", features),
            self.rank,
            self.settings[index].reg,
        )

    @abstractmethod
    def users(self) -> DataFrame:
        """Return ``user_id``, ``n_pairs`` and ``features`` from the latest iteration."""

    @abstractmethod
    def movies(self) -> DataFrame:
        """Return ``movie_id``, ``n_pairs`` and ``features`` from the latest iteration."""

    @abstractmethod
    def _set_movies(self, movies: DataFrame) -> None:
        """Materialize the movie factors for the next iteration."""

    @abstractmethod
    def _iterate(self, measure: bool) -> None:
        """Run one iteration, evaluating on the held-out pairs only if ``measure`` is set."""

    @abstractmethod
    def _totals(self) -> tuple[int, list[float], list[float]]:
        """Return the scored held-out pair count, and each model's objective and squared error."""


class _BroadcastFit(Fit):
    """Broadcast-based ALS, for any number of users when the movie factors fit in one task.

    Each task reads its cached partition, solves its users against the broadcast movie factors and
    computes the movie summaries in the same pass, so neither pairs nor user factors are shuffled.
    """

    _current = _previous = None

    def users(self) -> DataFrame:
        return ridge.solve_user_histories(
            self._matrix.histories, self._previous, self._regs
        )

    def movies(self) -> DataFrame:
        vectors = self._solved.select(["movie_id", "n_pairs", "features"])
        return self._matrix.spark.createDataFrame(vectors).coalesce(1)

    def _set_movies(self, movies: DataFrame) -> None:
        self._solved: pa.Table = movies.toArrow()
        if self._previous is not None:
            self._previous.unpersist()
        index = index_vectors(self._solved, "movie_id", self.rank * len(self._regs))
        self._previous = self._current
        self._current = self._matrix.spark.sparkContext.broadcast(index)

    def _iterate(self, measure: bool) -> None:
        movies, regs = self._current, self._regs
        histories = self._matrix.histories.select(
            ["train", "held_out"] if measure else ["train"]
        )
        summaries = histories.mapInArrow(
            lambda batches: summarise_movies(batches, movies.value, regs),
            SUMMARIES_SCHEMA,
        )
        rank, n_tasks = self.rank, self._matrix.n_solvers
        self._set_movies(
            ridge.merge_and_solve_summaries(
                summaries, "movie_id", rank, regs, measure, n_tasks
            )
        )

    def _totals(self) -> tuple[int, list[float], list[float]]:
        objectives, squared_errors = (
            to_matrix(self._solved[name].combine_chunks(), len(self._regs))
            .sum(axis=0)
            .tolist()
            for name in ("objective", "squared_error")
        )
        return (
            int(self._solved["n_scored"].to_numpy().sum()),
            objectives,
            squared_errors,
        )


class _ShuffledFit(Fit):
    """Shuffle-based ALS for any catalogue size. Each half-step is a join, then a checkpoint."""

    def users(self) -> DataFrame:
        return self._users

    def movies(self) -> DataFrame:
        return self._solved.select("movie_id", "n_pairs", "features")

    def _set_movies(self, movies: DataFrame) -> None:
        self._solved = cut_lineage(movies)

    def _iterate(self, measure: bool) -> None:
        pairs = self._matrix.pairs
        self._users = cut_lineage(
            ridge.solve_users(pairs, self._solved, self.rank, self._regs)
        )
        input_pairs = pairs if measure else pairs.filter(~col("held_out"))
        movies = ridge.solve_movies(
            input_pairs, self._users, self.rank, self._regs, measure
        )
        self._set_movies(movies)

    def _totals(self) -> tuple[int, list[float], list[float]]:
        per_model_sums = (
            array(*(zeroifnull(F.sum(col(name)[i])) for i in range(len(self._regs))))
            for name in ("objective", "squared_error")
        )
        return tuple(
            self._solved.agg(zeroifnull(F.sum("n_scored")), *per_model_sums).first()
        )
