"""Atomic, versioned table writes.

Overwriting a directory deletes the old table before the new one exists, so a failure in between
loses both. Here each write goes to its own subdirectory and is committed by a marker file under
``published`` that maps a version number to it. Readers never see a partial version, an interrupted
write needs no cleanup, and a version can be looked up by number without listing the others.
"""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfit.session import run_concurrently
from tallyfit.sources.file_system import FileSystem


class VersionedFolder:
    """A directory of numbered versions, each containing one or more named Parquet tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = FileSystem(spark, path)
        self.path = self._files.absolute(path)
        self._markers = f"{self.path}/published"
        self._written: list[tuple[int, str]] = []

    def versions(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        return [
            int(path.rpartition("/")[2])
            for path in self._files.matching(f"{self._markers}/*")
        ]

    def has(self, version: int) -> bool:
        """Return whether the given version has been published."""
        return self._files.exists(self._marker(version))

    def publish(
        self, tables: Mapping[str, DataFrame], version: int | None = None
    ) -> None:
        """Write and commit the tables as one version, defaulting to the next version number."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        dir_name = f"v{version:012d}-{uuid.uuid4().hex}"
        version_dir = f"{self.path}/{dir_name}"
        writes = [
            partial(df.write.parquet, f"{version_dir}/{table}")
            for table, df in tables.items()
        ]
        run_concurrently(self.spark, writes)
        self._files.create(f"{version_dir}/marker", dir_name.encode())
        self._files.move(f"{version_dir}/marker", self._marker(version))
        self._written.append((version, version_dir))

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Read a table at the given version, defaulting to the latest."""
        version_dir = self.latest() if version is None else self.folder_of(version)
        return self.spark.read.parquet(f"{version_dir}/{table}")

    def read_all(self, table: str) -> DataFrame:
        """Read the union of a table across all published versions, for append-only outputs."""
        published_df = self.spark.read.text(self._markers).toDF("_version")
        df = self.spark.read.parquet(f"{self.path}/v*/{table}").selectExpr(
            "*", "split_part(_metadata.file_path, '/', -3) AS _version"
        )
        return df.join(published_df, "_version", "left_semi").drop("_version")

    def latest(self) -> str:
        """Return the directory of the latest version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return self.folder_of(versions[-1])

    def folder_of(self, version: int) -> str:
        """Return the directory of a published version."""
        return f"{self.path}/{self._files.read(self._marker(version)).decode()}"

    def superseded(self, keep: int) -> list[str]:
        """List marker and data paths of all but the last ``keep`` versions, for a retention job."""
        expired = self.versions()[: -max(keep, 1)]
        return [
            path
            for version in expired
            for path in (self._marker(version), self.folder_of(version))
        ]

    def drop_superseded(self, keep: int) -> None:
        """Delete the versions written by this instance, except for its latest ``keep``."""
        while len(self._written) > keep:
            version, version_dir = self._written.pop(0)
            self._files.delete(self._marker(version))
            self._files.delete(version_dir)

    def _marker(self, version: int) -> str:
        return f"{self._markers}/{version:012d}"
