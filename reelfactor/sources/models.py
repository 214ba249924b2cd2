"""Versioned model storage and tracking of the serving version."""

from dataclasses import replace
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelfactor.model import BEST_SETTING, FactorModel
from reelfactor.sources.tables import STORED_RANK, read_stored_model, read_vectors
from reelfactor.sources.versions import Version, VersionedDirectory


class ModelStore:
    """Stores each model's ``users``, ``movies`` and hyperparameters under ``<root>/versions``.

    A single marker commits both factor tables, and ``<root>/in_service`` points to a single
    version, so readers never mix user and movie factors from different models.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.versions = VersionedDirectory(spark, f"{root}/versions")
        self.promotions = VersionedDirectory(spark, f"{root}/in_service")
        self._spark = spark

    def save(self, model: FactorModel, **metadata) -> Version:
        """Save a model as a new version without promoting it."""
        metadata |= {"als_rank": model.rank, "reg": model.reg}
        with self.versions.publish(**metadata) as version:
            model.users.write.parquet(f"{version.path}/users")
            model.movies.write.parquet(f"{version.path}/movies")
        return version

    def load(self, version: Version) -> FactorModel:
        """Read a saved model."""
        user_factors = self._spark.read.parquet(f"{version.path}/users")
        movie_factors = self._spark.read.parquet(f"{version.path}/movies")
        return FactorModel(
            user_factors,
            movie_factors,
            version.details["als_rank"],
            version.details["reg"],
        )

    def promote(self, version: Version, **metadata) -> None:
        """Make a saved version the serving version. Promote an older version to roll back."""
        self.promotions.record(model_version=version.number, **metadata)

    def in_service(self) -> Version | None:
        """Return the most recently promoted version, if any."""
        promotion = self.promotions.latest()
        return promotion and self.versions.get(promotion.details["model_version"])


class ModelFactors(NamedTuple):
    """A model's user or movie factors (ids and ``features``) and its hyperparameters."""

    vectors: DataFrame
    rank: int
    reg: float


def read_model(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> FactorModel:
    """Read the scoring model from the store at ``models_dir`` if given, else from ``data_dir``.

    With a model store, use the serving version, or the latest if none has been promoted.
    """
    if models_dir is None:
        return read_stored_model(spark, data_dir)
    store = ModelStore(spark, models_dir)
    version = store.in_service() or store.versions.latest()
    if version is None:
        raise FileNotFoundError(f"no model has been saved in {models_dir}")
    model = store.load(version)
    return replace(
        model, users=model.users.drop("n_pairs"), movies=model.movies.drop("n_pairs")
    )


def read_model_factors(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None,
    side: Literal["user", "movie"],
) -> ModelFactors:
    """Read user or movie factors as in :func:`read_model`, without requiring the other table."""
    if models_dir is None:
        vectors = read_vectors(spark, data_dir, f"{side}_factors")
        return ModelFactors(vectors, STORED_RANK, BEST_SETTING.reg)
    model = read_model(spark, data_dir, models_dir)
    return ModelFactors(
        model.users if side == "user" else model.movies, model.rank, model.reg
    )
