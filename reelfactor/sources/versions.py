"""Atomic publishing of versioned outputs.

Each write goes to a new numbered subdirectory and is committed by an empty marker file, written
last. Readers use the latest published version. Nothing is overwritten, renamed or deleted, so an
interrupted job leaves the previous version current, even on object stores. Assumes a single writer.
"""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_PUBLISHED_MARKER = "_PUBLISHED"
_METADATA_FILE = "_details.json"


@dataclass(frozen=True)
class Version:
    """A version directory and its metadata, such as hyperparameters and error metrics."""

    number: int
    path: str
    details: dict


class VersionedDirectory:
    """Manages the versions under a root path on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.root).getFileSystem(hadoop_conf)

    @contextmanager
    def publish(self, **metadata) -> Iterator[Version]:
        """Yield the next version to write to, and publish it if the ``with`` block succeeds.

        The block may add metadata to the version's ``details``.
        """
        number = max(self.numbered("v", self.root), default=0) + 1
        version = Version(number, self.path(number), metadata)
        yield version
        self._create(f"{version.path}/{_METADATA_FILE}", json.dumps(version.details))
        self._create(f"{version.path}/{_PUBLISHED_MARKER}", "")

    def record(self, **metadata) -> Version:
        """Publish a metadata-only version."""
        with self.publish(**metadata) as version:
            return version

    def get(self, number: int) -> Version | None:
        """Return the version with this number, or None if it has not been published."""
        path = self.path(number)
        if not self._files.exists(self._hadoop_path(f"{path}/{_PUBLISHED_MARKER}")):
            return None
        stream = self._files.open(self._hadoop_path(f"{path}/{_METADATA_FILE}"))
        try:
            return Version(number, path, json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    def newest_first(self, **metadata) -> Iterator[Version]:
        """Yield the published versions that match the given metadata, newest first."""
        for number in sorted(self.numbered("v", self.root), reverse=True):
            version = self.get(number)
            if version and metadata.items() <= version.details.items():
                yield version

    def latest(self, **metadata) -> Version | None:
        """Return the latest published version that matches the given metadata, if any."""
        return next(self.newest_first(**metadata), None)

    def path(self, number: int) -> str:
        """Return the directory path for a version number."""
        return f"{self.root}/v{number:06d}"

    def numbered(self, prefix: str, directory: str) -> list[int]:
        """Return the numeric suffixes of directory entries named ``<prefix><digits>``."""
        path = self._hadoop_path(directory)
        if not self._files.exists(path):
            return []
        names = (status.getPath().getName() for status in self._files.listStatus(path))
        return [
            int(name[len(prefix) :])
            for name in names
            if re.fullmatch(f"{prefix}[0-9]+", name)
        ]

    def _create(self, path: str, text: str) -> None:
        overwrite = False
        stream = self._files.create(self._hadoop_path(path), overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def publish_table(
    df: DataFrame, root: str, partition_by: Sequence[str] = (), **metadata
) -> DataFrame:
    """Atomically replace the table at ``root`` with a new version and read it back."""
    with VersionedDirectory(df.sparkSession, root).publish(**metadata) as version:
        return write_table(df, version.path, partition_by)


def publish_csv(df: DataFrame, root: str) -> DataFrame:
    """Publish a new version of the CSV export at ``root``, with a header, and read it back."""
    spark = df.sparkSession
    with VersionedDirectory(spark, root).publish() as version:
        df.write.csv(version.path, header=True)
    return spark.read.csv(version.path, schema=df.schema, header=True)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version of a table written by :func:`publish_table`."""
    version = VersionedDirectory(spark, root).latest()
    if version is None:
        raise FileNotFoundError(f"nothing has been published in {root}")
    return spark.read.parquet(version.path)


def read_or_initialize_table(initial_df: DataFrame, root: str) -> DataFrame:
    """Read the latest version of a table, publishing ``initial_df`` first if none exists."""
    if VersionedDirectory(initial_df.sparkSession, root).latest() is None:
        return publish_table(initial_df, root)
    return read_published(initial_df.sparkSession, root)
