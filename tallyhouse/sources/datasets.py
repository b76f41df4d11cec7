"""Readers for the Parquet datasets in a data directory, and a helper for creating small DataFrames."""

from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Cutoff date of the sales history, used as the default as-of date in reports.
AS_OF_DATE = date(2025, 6, 30)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse's typed order lines."""
    return spark.read.parquet(f"{data_dir}/sales_history.parquet")


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales export as raw strings, with ``record_no`` and ``landed_at``."""
    return spark.read.parquet(f"{data_dir}/sales_export.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live feed's order lines, with ``feed_seq``, ``sent_at`` and ``arrived_at``."""
    return spark.read.parquet(f"{data_dir}/sales_feed.parquet")


def read_branch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text lines of the branch CSV files."""
    return spark.read.parquet(f"{data_dir}/branch_csv.parquet")


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer profiles, one row per ``customer_id``."""
    return spark.read.parquet(f"{data_dir}/customer_profiles.parquet")


def read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved dashboard filter settings, one row per ``view_id``."""
    return spark.read.parquet(f"{data_dir}/dashboard_views.parquet")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients, using Arrow to avoid a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), arrow_schema))
