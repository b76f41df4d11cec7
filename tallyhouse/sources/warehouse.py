"""File-based warehouse of named Parquet tables, with a common write API for batch and streaming jobs.

Each write is a regular Spark write to a new folder under the table's path. A numbered manifest in
``_commits`` then lists the folders that make up each table. Readers use the latest manifest, so a
failed or interrupted write has no effect and a running query keeps reading the same snapshot.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import session_settings
from tallyhouse.sources import filesystem
from tallyhouse.sources.database import JdbcWarehouse, credentials_from_environment
from tallyhouse.sources.parts import (
    REPLACES_COL,
    Part,
    find_compaction_start,
    get_merge_keys,
    read_merged_parts,
)
from tallyhouse.sources.tables import Warehouse, validate_table_name

# Concurrent writers keep one file open per table, so a multi-table write avoids sorting by table.
_CONCURRENT_WRITER_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.optimizer.plannedWrite.enabled": "false",
}


class ConflictError(RuntimeError):
    """Raised when a write is based on a stale table state."""


@dataclass
class _TableState:
    """A table's parts and each stream's last committed batch ID since the table was overwritten."""

    parts: list[Part] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)


class FolderWarehouse:
    """Stores each table as a folder of parts under ``root``. Supports one writer per table at a time.

    ``fan_in`` parts of similar size are compacted into one. Superseded parts are retained by default. If
    ``retain_commits`` is set, this instance deletes the parts it wrote that many commits after their last use.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fan_in: int = 8,
        retain_commits: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.fan_in = fan_in
        self.retain_commits = retain_commits
        self._last_use_of_own_part: dict[str, int] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{validate_table_name(table)}"

    def tables(self) -> list[str]:
        return sorted(self._latest()[1])

    def parts(self, table: str) -> list[Part]:
        """Return the table's active parts. Any other folder under its path may be expired."""
        return (self._latest()[1].get(table) or self._uncommitted(table)).parts

    def read(self, table: str) -> DataFrame:
        return self._rows(table, self.parts(table))

    def count(self, table: str) -> int:
        parts = self.parts(table)
        return (
            self.read(table).count()
            if get_merge_keys(parts[1:]) or not parts
            else sum(part.n_rows for part in parts)
        )

    def replace(self, table: str, df: DataFrame) -> None:
        with self.changes() as changes:
            changes.replace(table, df)

    def append(self, table: str, df: DataFrame) -> None:
        with self.changes() as changes:
            changes.append(table, df)

    @contextmanager
    def changes(self) -> Iterator["FolderChanges"]:
        _, snapshot = self._latest()
        changes = FolderChanges(self, snapshot)
        yield changes
        if not changes.tables:
            return
        version, tables = self._latest()
        if conflicts := [
            table
            for table in changes.tables
            if tables.get(table) != snapshot.get(table)
        ]:
            raise ConflictError(
                f"Another job changed {', '.join(conflicts)} meanwhile; run this one again"
            )
        tables |= changes.tables
        manifest_json = json.dumps(
            {name: asdict(table) for name, table in tables.items()}
        )
        filesystem.create_small_file(
            self.spark, self._commit_file(version + 1), manifest_json.encode()
        )
        if self.retain_commits is not None:
            self._expire_own_parts(version + 1, changes.written, tables)

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version}.json"

    def _latest(self) -> tuple[int, dict[str, _TableState]]:
        """Return the latest commit. Versions are contiguous from 1, so binary search avoids a file listing."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 4
        if not (version := bisect_left(range(1, upper_bound), True, key=is_missing)):
            return 0, {}
        manifest = json.loads(
            filesystem.read_small_file(self.spark, self._commit_file(version))
        )
        return version, {
            name: _TableState([Part(**p) for p in t["parts"]], t["batches"])
            for name, t in manifest.items()
        }

    def _uncommitted(self, table: str) -> _TableState:
        """Return the state of a table with no commits, using any existing Parquet output as its first part."""
        path = self.path(table)
        if all(
            filesystem.glob_paths(self.spark, f"{path}/{pattern}")
            for pattern in ("_SUCCESS", "*.parquet")
        ):
            df = self.spark.read.parquet(f"{path}/*.parquet")
            return _TableState(
                [Part(f"{table}/*.parquet", df.schema.json(), df.count())]
            )
        if filesystem.glob_paths(self.spark, f"{path}/*[.=]*"):
            raise FileExistsError(
                f"{path} holds files that are not a finished, unpartitioned Spark write"
            )
        return _TableState()

    def _rows(
        self, table: str, parts: Sequence[Part], key_filter: Column | None = None
    ) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"No table at {self.path(table)}")
        return read_merged_parts(self.spark, self.root, parts, key_filter).drop(
            REPLACES_COL
        )

    def _expire_own_parts(
        self,
        version: int,
        written_folders: Sequence[str],
        tables: Mapping[str, _TableState],
    ) -> None:
        owned_parts = self._last_use_of_own_part
        active_folders = {
            part.folder for table in tables.values() for part in table.parts
        }
        owned_parts |= dict.fromkeys(
            active_folders.intersection(owned_parts).union(written_folders), version
        )
        for folder in [
            folder
            for folder, last_use in owned_parts.items()
            if version - last_use > self.retain_commits
        ]:
            fs, path = filesystem.get_filesystem_and_path(
                self.spark, f"{self.root}/{folder}"
            )
            fs.delete(path, True)
            del owned_parts[folder]


class FolderChanges:
    """``TableWriter`` for a single ``FolderWarehouse`` commit. Creates tables that do not exist."""

    def __init__(
        self, warehouse: FolderWarehouse, before: Mapping[str, _TableState]
    ) -> None:
        self._warehouse, self._before = warehouse, before
        self._spark = warehouse.spark
        self._root = warehouse.root
        self.tables: dict[str, _TableState] = {}
        self.written: list[str] = []

    def read(self, table: str, key_filter: Column | None = None) -> DataFrame:
        """Read the table, including pending changes. ``key_filter`` may only reference merge keys."""
        return self._warehouse._rows(table, self._table(table).parts, key_filter)

    def replace(self, table: str, df: DataFrame) -> None:
        self.tables[table] = _TableState([self._write(table, df)])

    def append(self, table: str, df: DataFrame) -> None:
        self._add(table, self._write(table, df))

    def merge(self, table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``df`` on ``keys`` and return the written rows, read back from storage."""
        part = self._write(table, df, keys)
        self._add(table, part)
        return part.read(self._spark, self._root)

    def replace_split(
        self, df: DataFrame, destination: Column, tables: Mapping[str, Sequence[str]]
    ) -> None:
        for table, part in self._write_split(df, destination, tables).items():
            self.tables[table] = _TableState([part])

    def append_split(
        self, df: DataFrame, destination: Column, tables: Mapping[str, Sequence[str]]
    ) -> None:
        for table, part in self._write_split(df, destination, tables).items():
            self._add(table, part)

    def claim_batch(self, table: str, stream_id: str, batch_id: int) -> bool:
        """Record a stream's batch ID for the table in this commit. Return False if it was already committed."""
        last_batch_id = self._before.get(table, _TableState()).batches.get(
            stream_id, -1
        )
        if batch_id > last_batch_id + 1:
            raise ConflictError(
                f"{table} was replaced after this stream's last batch; start a stream of another name"
            )
        if batch_id > last_batch_id:
            self._table(table).batches[stream_id] = batch_id
        return batch_id > last_batch_id

    def _table(self, table: str) -> _TableState:
        if table not in self.tables:
            base_state = self._before.get(table) or self._warehouse._uncommitted(table)
            self.tables[table] = _TableState(
                list(base_state.parts), dict(base_state.batches)
            )
        return self.tables[table]

    def _add(self, table: str, part: Part) -> None:
        parts = self._table(table).parts
        keys = get_merge_keys([*parts, part])
        if part.n_rows or not parts:
            parts.append(part)
        while (
            start := find_compaction_start(parts, self._warehouse.fan_in)
        ) is not None:
            compacted_df = read_merged_parts(self._spark, self._root, parts[start:])
            if keys:
                # Sort by key so selective reads can use Parquet statistics to skip most of a large part.
                compacted_df = compacted_df.repartitionByRange(
                    *keys
                ).sortWithinPartitions(*keys)
            parts[start:] = [
                self._write(table, compacted_df, get_merge_keys(parts[start:]))
            ]

    def _new_folder(self, table: str) -> str:
        self._table(table)
        self.written.append(f"{table}/{uuid.uuid4().hex}")
        return self.written[-1]

    def _counted(
        self, folder: str, schema: StructType, keys: Sequence[str] = ()
    ) -> Part:
        n_rows = (
            self._spark.read.schema(schema).parquet(f"{self._root}/{folder}").count()
        )
        return Part(folder, schema.json(), n_rows, list(keys))

    def _write(self, table: str, df: DataFrame, keys: Sequence[str] = ()) -> Part:
        folder = self._new_folder(table)
        df.write.parquet(f"{self._root}/{folder}")
        return self._counted(folder, df.schema, keys)

    def _write_split(
        self, df: DataFrame, destination: Column, tables: Mapping[str, Sequence[str]]
    ) -> dict[str, Part]:
        folders = {table: self._new_folder(table) for table in tables}
        with filesystem.staging_folder(self._spark, self._root) as staging_dir:
            fs, staging_path = filesystem.get_filesystem_and_path(
                self._spark, staging_dir
            )
            with session_settings(df.sparkSession, _CONCURRENT_WRITER_CONF):
                df.withColumn("_table", destination).write.parquet(
                    staging_dir, partitionBy="_table"
                )
            for table, folder in folders.items():
                fs.mkdirs(staging_path.suffix(f"/_table={table}"))
                filesystem.rename_to_new(
                    self._spark,
                    f"{staging_dir}/_table={table}",
                    f"{self._root}/{folder}",
                )
        schemas = {
            table: StructType([df.schema[name] for name in columns])
            for table, columns in tables.items()
        }
        return {
            table: self._counted(folders[table], schemas[table]) for table in tables
        }


def open_warehouse(
    spark: SparkSession, target: str, options: Mapping[str, str] | None = None
) -> Warehouse:
    """Return a ``JdbcWarehouse`` for a ``jdbc:`` URL, otherwise a ``FolderWarehouse``.

    Credentials missing from ``options`` are read from ``TALLYHOUSE_DB_USER`` and
    ``TALLYHOUSE_DB_PASSWORD``.
    """
    if not target.startswith("jdbc:"):
        return FolderWarehouse(spark, target)
    return JdbcWarehouse(
        spark, target, {**credentials_from_environment(), **(options or {})}
    )


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the warehouse table at ``location``, falling back to plain Parquet files."""
    root, _, name = location.rstrip("/").rpartition("/")
    warehouse = FolderWarehouse(spark, root or ".")
    return (
        warehouse.read(name)
        if name in warehouse.tables()
        else spark.read.parquet(location)
    )
