"""File listing and small-file I/O using the Hadoop FileSystem API, to support any location Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# By default, a file stream silently skips files more than a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# Force writers to create a _SUCCESS marker even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Convert a location to the fully qualified, percent-encoded URI that non-Spark libraries expect."""
    filesystem, path = get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString().rstrip("/")


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = get_filesystem_and_path(spark, location)
    return filesystem.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a path or glob pattern."""
    filesystem, path = get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or ()]


def require_input(spark: SparkSession, location: str) -> None:
    """Fail fast if a job's input is missing, including its path in the error."""
    if not glob_paths(spark, location):
        raise FileNotFoundError(f"No input at {location}")


def rename_to_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    filesystem, path = get_filesystem_and_path(spark, target)
    filesystem.mkdirs(path.getParent())
    if filesystem.exists(path) or not filesystem.rename(
        get_filesystem_and_path(spark, source)[1], path
    ):
        raise FileExistsError(f"Could not create {target}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent`` and delete anything left there on exit."""
    staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield staging_dir
    finally:
        filesystem, path = get_filesystem_and_path(spark, staging_dir)
        filesystem.delete(path, True)


def read_small_file(spark: SparkSession, location: str) -> bytes:
    filesystem, path = get_filesystem_and_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_small_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a new file atomically by writing a temporary file and renaming it."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    filesystem, path = get_filesystem_and_path(spark, temp_location)
    stream = filesystem.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename_to_new(spark, temp_location, location)
