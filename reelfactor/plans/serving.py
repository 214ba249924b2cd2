"""List saved model versions and manually promote one for serving."""

from pyspark.sql import DataFrame, SparkSession

from reelfactor.sources.models import ModelStore
from reelfactor.sources.tables import create_summary_df

_VERSIONS_SCHEMA = "version int, in_service boolean, als_rank int, reg double, iterations int, rmse double"


def list_models(spark: SparkSession, models_dir: str) -> DataFrame:
    """List saved models, newest first, with their hyperparameters and validation RMSE, if any."""
    store = ModelStore(spark, models_dir)
    serving_version = store.in_service()
    records = (
        {
            **version.details,
            "version": version.number,
            "in_service": version == serving_version,
        }
        for version in store.versions.newest_first()
    )
    return create_summary_df(spark, records, _VERSIONS_SCHEMA)


def promote_model(spark: SparkSession, models_dir: str, version: int) -> DataFrame:
    """Promote or roll back to a saved model version and return the updated model list."""
    store = ModelStore(spark, models_dir)
    target_version = store.versions.get(version)
    if target_version is None:
        raise FileNotFoundError(f"{models_dir} has no model version {version}")
    store.promote(target_version)
    return list_models(spark, models_dir)
