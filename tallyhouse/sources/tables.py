"""Warehouse table names and the protocols that storage backends implement."""

import re
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from typing import Protocol

from pyspark.sql import Column, DataFrame

SALES = "sales_data"
REJECTED = "sales_data_rejected"
REJECTED_FEED = "sales_feed_rejected"
QUARANTINE = "sales_quarantine"
PREDICTIONS = "sales_with_predictions"
COMBINED = "sales_combined"
COMBINED_REJECTED = "sales_combined_rejected"
KPI_CUBE = "kpi_cube"
CUSTOMER_SKETCHES = "customer_sketches"
FOREST = "anomaly_forest"
PROFIT_MODEL = "profit_model"


class TableWriter(Protocol):
    """Table write operations. Failed writes raise an exception, and ``df`` may read from the target table."""

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, even if ``df`` is empty."""

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table."""

    def merge(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing all existing rows that match on ``keys``. Key comparison is null-safe."""

    def replace_split(
        self,
        df: DataFrame,
        destination: Column,
        table_columns: Mapping[str, Sequence[str]],
    ) -> None:
        """Compute ``df`` once, route rows by ``destination`` and overwrite each table using its listed columns."""


class Warehouse(Protocol):
    """Storage backend for a job's tables."""

    def read(self, table: str) -> DataFrame:
        """Read the full table."""

    def count(self, table: str) -> int:
        """Return the table's row count."""

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with a single ``TableWriter.replace``."""

    def append(self, table: str, df: DataFrame) -> None:
        """Append to the table with a single ``TableWriter.append``."""

    def changes(self) -> AbstractContextManager[TableWriter]:
        """Group related writes. The file backend commits them atomically; the JDBC backend commits each separately."""


class IncompleteWriteError(RuntimeError):
    """Raised when a table's row count does not match the expected count after a write."""


def verify_row_count(warehouse: Warehouse, table: str, expected: int) -> None:
    if (actual := warehouse.count(table)) != expected:
        raise IncompleteWriteError(
            f"{table} holds {actual:,} rows instead of {expected:,}"
        )


def validate_table_name(table: str) -> str:
    """Reject table names that could allow path traversal or SQL injection."""
    if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", table, re.ASCII):
        raise ValueError(f"Not a table name: {table!r}")
    return table
