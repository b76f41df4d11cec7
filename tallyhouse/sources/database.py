"""JDBC warehouse backend for relational databases."""

import math
import os
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.tables import TableWriter, validate_table_name, verify_row_count
from tallyhouse.workspace import materialize

_CREDENTIAL_VARIABLES = {
    "user": "TALLYHOUSE_DB_USER",
    "password": "TALLYHOUSE_DB_PASSWORD",
}
_MAX_PARTITIONS_PER_CONNECTION = 4
_COLUMN_STAT_TEMPLATES = ("COUNT({})", "MIN({})", "MAX({})", "AVG({} * 1e0)")


def credentials_from_environment() -> dict[str, str]:
    return {
        key: os.environ[env_var]
        for key, env_var in _CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }


@dataclass(frozen=True)
class _JdbcPartition:
    """A read partition's SQL predicate and row count, plus two predicates that split it, if it is splittable."""

    condition: str
    n_rows: int
    halves: tuple[str, ...]


@dataclass(frozen=True)
class JdbcWarehouse:
    """Reads and writes database tables using at most ``connections`` parallel JDBC connections.

    Reads query the database for row counts and column bounds, then split the largest partition until all
    are roughly balanced or below ``min_slice_rows``. Splits use ``split_column`` first and fall back to
    other integer or decimal columns where it is missing, null or constant. ``options`` are passed to
    Spark's JDBC source and include the credentials.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    split_column: str = "row_id"
    min_slice_rows: int = 50_000

    def read(self, table: str) -> DataFrame:
        schema = self._load(validate_table_name(table)).schema
        numeric_columns = [
            column.name
            for column in schema
            if isinstance(column.dataType, IntegralType | DecimalType)
        ]
        split_columns = [
            self._quoted(name)
            for name in sorted(
                numeric_columns, key=lambda name: name != self.split_column
            )
        ]
        partitions = [self._measure(table, split_columns, "1 = 1")]
        target_rows = max(
            1.25 * partitions[0].n_rows / self.connections, self.min_slice_rows
        )
        while len(partitions) < _MAX_PARTITIONS_PER_CONNECTION * self.connections:
            largest = max(
                partitions,
                key=lambda partition: partition.n_rows if partition.halves else 0,
            )
            if largest.n_rows <= target_rows or not largest.halves:
                break
            partitions.remove(largest)
            partitions += (
                self._measure(
                    table, split_columns, f"{largest.condition} AND {predicate}"
                )
                for predicate in largest.halves
            )
        return self._load(
            table, [partition.condition for partition in partitions]
        ).coalesce(self.connections)

    def count(self, table: str) -> int:
        return int(self._ask(["COUNT(*)"], validate_table_name(table))[0])

    def changes(self) -> AbstractContextManager[TableWriter]:
        return nullcontext(self)

    def replace(self, table: str, df: DataFrame) -> None:
        # Materialize before overwriting, because the input may read from the target table or fail to compute.
        self._save(table, materialize(df, "outgoing"), "overwrite")

    def append(self, table: str, df: DataFrame) -> None:
        self._create(table, df)
        self._save(table, materialize(df, "outgoing"), "append", self.count(table))

    def merge(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert by rewriting the table, since Spark cannot update rows over JDBC."""
        self._create(table, df)
        df = materialize(df, "outgoing")
        unmatched_df = join_lookup(
            self.read(table), df.select(*keys), keys, "left_anti"
        )
        self.replace(table, unmatched_df.unionByName(df, allowMissingColumns=True))

    def replace_split(
        self,
        df: DataFrame,
        destination: Column,
        table_columns: Mapping[str, Sequence[str]],
    ) -> None:
        routed_df = materialize(df.withColumn("_table", destination), "outgoing")
        for table, columns in table_columns.items():
            extra_columns = set(routed_df.columns).difference(columns)
            self._save(
                table,
                routed_df.filter(F.col("_table") == table).drop(*extra_columns),
                "overwrite",
            )

    def _measure(
        self, table: str, split_columns: Sequence[str], predicate: str
    ) -> _JdbcPartition:
        stat_exprs = [
            template.format(name)
            for name in split_columns
            for template in _COLUMN_STAT_TEMPLATES
        ]
        n_rows, *stats = self._ask(
            ["COUNT(*)", *stat_exprs], f"{table} WHERE {predicate}"
        )
        for i, name in enumerate(split_columns):
            n_non_null, min_value, max_value, mean = stats[4 * i : 4 * i + 4]
            if 0 < n_non_null < n_rows:
                return _JdbcPartition(
                    predicate, int(n_rows), (f"{name} IS NULL", f"{name} IS NOT NULL")
                )
            if (
                n_non_null
                and min_value <= (split_point := math.floor(mean)) < max_value
            ):
                return _JdbcPartition(
                    predicate,
                    int(n_rows),
                    (f"{name} <= {split_point}", f"{name} > {split_point}"),
                )
        return _JdbcPartition(predicate, int(n_rows), ())

    def _ask(self, aggregates: Sequence[str], source: str) -> tuple:
        select_list = ", ".join(
            f"{aggregate} AS figure_{i}" for i, aggregate in enumerate(aggregates)
        )
        return self._load(f"(SELECT {select_list} FROM {source}) figures").first()

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def _settings(self) -> dict[str, str]:
        return {"fetchsize": "10000", "batchsize": "10000", **self.options}

    def _load(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=self._settings()
        )

    def _create(self, table: str, template_df: DataFrame) -> None:
        template_df.limit(0).write.jdbc(
            self.url, validate_table_name(table), "ignore", self._settings()
        )

    def _save(
        self, table: str, df: DataFrame, mode: str, n_existing_rows: int = 0
    ) -> None:
        df.write.option("numPartitions", self.connections).jdbc(
            self.url, validate_table_name(table), mode, self._settings()
        )
        # JDBC writes commit per task, so a retried task can insert duplicate rows.
        verify_row_count(self, table, n_existing_rows + df.count())
