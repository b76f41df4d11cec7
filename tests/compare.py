"""Helpers for comparing Spark results with each other and with DuckDB."""

import importlib
import importlib.util
import io
import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.plans.catalog import PLANS


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL from a plan's companion ``_sql`` module, or None if there is none."""
    module = f"{PLANS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_matrix(df: DataFrame, *columns: str) -> np.ndarray:
    """Collect the columns into a matrix of doubles, converting nulls to NaN."""
    return np.array(to_tuples(df.select(*columns)), dtype=float).reshape(
        -1, len(columns)
    )


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute ``df`` and sum its shuffle row counts, which the plan reports to three significant digits."""
    df.collect()
    return sum(
        map(
            float,
            re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", physical_plan(df)),
        )
    )


def read_data_files(folder: Path | str) -> dict[Path, bytes]:
    """Return the contents of every Spark part file under ``folder``, keyed by path."""
    return {path: path.read_bytes() for path in Path(folder).rglob("part-*")}


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-7)
    return actual == expected


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    if isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    expected_rows = (
        to_tuples(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else list(expected)
    )
    actual_rows = to_tuples(actual)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
