"""Distribute code and vocabularies to Python workers, which cannot access the driver's local disk."""

import io
import os
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path
from typing import Generic, TypeVar
from weakref import WeakSet

from pyspark.sql import SparkSession

from tallyhouse.sources.filesystem import create_small_file
from tallyhouse.workspace import create_scratch_folder

MAX_VOCABULARY_BYTES = 64 * 2**20

Tool = TypeVar("Tool")

_shipped_contexts = WeakSet()
_worker_cache: dict[str, object] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, shipping it once per SparkContext."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = (
        f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-tasks.zip"
    )
    create_small_file(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
    _shipped_contexts.add(spark.sparkContext)


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file on the driver, raising ValueError if it is too large to broadcast."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_bytes()


class WorkerResource(Generic[Tool]):
    """A resource built once per Python worker from a broadcast vocabulary and reused across a job's tasks.

    Each worker caches only its latest resource, so resources from finished jobs do not accumulate in memory.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[[bytes], Tool], vocabulary: bytes
    ):
        ship_package(spark)
        self._name = uuid.uuid4().hex
        self._build = factory
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def get(self) -> Tool:
        if self._name not in _worker_cache:
            _worker_cache.clear()
            _worker_cache[self._name] = self._build(self._vocabulary.value)
        return _worker_cache[self._name]
