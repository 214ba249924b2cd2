"""Command-line interface that maps library functions to commands and parameters to options."""

import inspect
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from reelfactor.plans import (
    evaluating,
    loading,
    preparation,
    recommending,
    refresh,
    reporting,
    serving,
    training,
    tuning,
)
from reelfactor.sources.versions import publish_table
from reelfactor.sources.workspace import is_local
from reelfactor.streaming import predictions, ratings

_FILE_JOBS = (
    loading.load_rating_files,
    loading.load_movie_file,
    tuning.sweep_grid,
    tuning.sweep_iterations,
    reporting.chart_sheets,
    recommending.recommend_from_files,
    ratings.load_new_rating_files,
    serving.list_models,
    serving.promote_model,
)
_TABLE_JOB_MODULES = (
    refresh,
    loading,
    preparation,
    tuning,
    training,
    evaluating,
    recommending,
    reporting,
    ratings,
    predictions,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map command names to file-based jobs and public ``(spark, data_dir, ...)`` functions."""
    table_jobs = (
        job
        for module in _TABLE_JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    )
    return {job.__name__.replace("_", "-"): job for job in (*_FILE_JOBS, *table_jobs)}


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to :func:`discover_jobs`."""
    parser = ArgumentParser(
        prog="reelfactor", description="Run one of the library's Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
        subparser.add_argument(
            "--save-as", help="publish the result as a table in this folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run one command. The master, memory and other settings come from ``spark-submit``."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, save_as, n_rows_to_show = (
        options.pop(name) for name in ("job", "save_as", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelfactor").setLevel(logging.INFO)

    result = job(_get_spark_session(job.__name__), **options)
    if save_as:
        result = publish_table(result, save_as)
    if n_rows_to_show:
        result.show(n_rows_to_show, truncate=60)


def _get_spark_session(job_name: str) -> SparkSession:
    """Get or create the session. In local mode, default to one shuffle partition per core."""
    conf = (
        SparkConf()
        .setAppName(f"reelfactor {job_name}")
        .set("spark.ui.enabled", "false")
    )
    conf.set("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def _argument_options(parameter: inspect.Parameter) -> dict:
    """Build ``add_argument`` kwargs from a ``T``, ``T | None`` or ``Sequence[T]`` parameter."""
    annotation = parameter.annotation
    options = {"type": (get_args(annotation) or [annotation])[0]}
    if get_origin(annotation) is Sequence:
        options["nargs"] = "+"
    if parameter.default is parameter.empty:
        return {**options, "required": True}
    return {**options, "default": parameter.default, "help": "default: %(default)s"}
