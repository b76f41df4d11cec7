"""Versioned Parquet tables that never expose partial writes after an interruption or retry.

Each write attempt is a regular Spark write to a new directory under ``version=N``. It is committed once
Spark creates the ``_SUCCESS`` marker there. Files are never modified or deleted, including those left by
failed attempts. Only one writer per table is supported at a time.
"""

import re
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import SUCCESS_MARKER_OPTIONS, glob_paths


class VersionedTable:
    """A table of numbered versions, read either as a batch log (all versions) or as a snapshot (the latest)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def folder(self, version: int) -> str:
        """Return the data directory of a committed version."""
        return self._finished(version)[version]

    def has(self, version: int) -> bool:
        return bool(self._finished(version))

    def versions(self) -> list[int]:
        """Return committed versions in ascending order. This lists the whole table, so batches use ``has`` instead."""
        return sorted(self._finished())

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as ``version`` (the next by default). Does nothing if that version is already committed."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        if not self.has(version):
            df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                f"{self.path}/version={version}/{uuid.uuid4().hex}"
            )

    def stored_once(self, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return version 0, building and writing it only if no previous run has committed it."""
        if not self.has(0):
            self.write(build_df(), 0)
        return self.read_version(0)

    def read_version(self, version: int) -> DataFrame:
        return self._read(self._finished(version))

    def read_all(self) -> DataFrame:
        return self._read(self._finished())

    def read_latest(self) -> DataFrame:
        return self.read_version(max(self.versions(), default=0))

    def _finished(self, version: int | str = "*") -> dict[int, str]:
        markers = sorted(
            glob_paths(self.spark, f"{self.path}/version={version}/*/_SUCCESS")
        )
        matches = (
            re.fullmatch(r"(.*/version=(\d+)/\w+)/_SUCCESS", marker)
            for marker in markers
        )
        return {int(match[2]): match[1] for match in matches}

    def _read(self, version_dirs: Mapping[int, str]) -> DataFrame:
        if not version_dirs:
            raise FileNotFoundError(
                f"No such version has been written to {self.path} yet"
            )
        return self.spark.read.parquet(*version_dirs.values())
