"""Storage for intermediate results that tolerates executor loss.

Results are written to new, uniquely named folders under the shared directory configured in
``spark.checkpoint.dir``. This module only deletes folders that it created.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local, session_settings
from tallyhouse.sources.filesystem import get_filesystem_and_path


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = f"{_shared_root(spark)}/tallyhouse-{label}-{uuid.uuid4().hex}"
    fs, path = get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create an empty folder on shared storage that is deleted when the context exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        fs, path = get_filesystem_and_path(spark, folder)
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating lineage and giving accurate size statistics."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    # The shuffle files are not needed after the write, so clean them up without waiting for garbage collection.
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost partitions are recomputed."""
    # Without this setting, AQE cannot coalesce the small shuffle partitions of a cached aggregate.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
