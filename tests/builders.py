"""Builders for small test DataFrames. Fields that a test omits get default values."""

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.schema import FIELDS, HEADERS
from tests.awkward_data import SCHEMAS

_IDS = {
    "order_id": "O1",
    "customer_id": "C1",
    "product_id": "P1",
    "segment": "Consumer",
}
_NUMBERS = {"row_id": 1, "sales": 10, "quantity": 1, "discount": 0, "profit": 1}
_DEFAULT_RECORD = (
    _IDS
    | {name: str(value) for name, value in _NUMBERS.items()}
    | {"order_date": "1/2/2025"}
)


def _create_dataframe(spark: SparkSession, dataset: str, rows: list[dict]) -> DataFrame:
    types = SCHEMAS[dataset]

    def cast_value(name: str, value: object) -> object:
        if value is not None and pa.types.is_decimal(types[name]):
            return round(Decimal(str(value)), types[name].scale)
        if isinstance(value, str) and pa.types.is_temporal(types[name]):
            return (date if pa.types.is_date(types[name]) else datetime).fromisoformat(
                value
            )
        return value

    typed_rows = [
        {name: cast_value(name, value) for name, value in row.items()} for row in rows
    ]
    table = pa.Table.from_pylist(typed_rows, pa.schema(types))
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def lines(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of typed order lines."""
    return _create_dataframe(
        spark,
        "sales_history",
        [_IDS | _NUMBERS | {"order_date": "2025-01-02"} | row for row in rows],
    )


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of raw string records, with ``record_no`` starting at 1."""
    return _create_dataframe(
        spark,
        "sales_export",
        [_DEFAULT_RECORD | {"record_no": n} | row for n, row in enumerate(rows, 1)],
    )


def feed(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of sales feed rows, with ``feed_seq`` starting at 1."""
    defaults = (
        _IDS
        | _NUMBERS
        | {
            "order_date": "2025-01-02",
            "sent_at": "2025-01-02",
            "arrived_at": "2025-01-02",
        }
    )
    return _create_dataframe(
        spark,
        "sales_feed",
        [defaults | {"feed_seq": n} | row for n, row in enumerate(rows, 1)],
    )


def write_sales_csv(path: Path, *rows: dict) -> str:
    """Write a CSV file in the standard layout, with a UTF-8 BOM like a spreadsheet export."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file)
        writer.writerow(HEADERS.values())
        writer.writerows(
            [(_DEFAULT_RECORD | row).get(name) for name in FIELDS] for row in rows
        )
    return str(path)


def column(df: DataFrame, col: Column | str) -> list:
    return df.select(col).toArrow().column(0).to_pylist()
