"""Incrementally load deliveries of order lines into a month-partitioned table and maintain its totals."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import line_totals, merged_line_totals
from tallyhouse.operators.cleaning import with_month
from tallyhouse.schema import FIELDS, TYPES
from tallyhouse.session import get_parallelism
from tallyhouse.sources.filesystem import (
    exists,
    glob_paths,
    rename_to_new,
    staging_folder,
)
from tallyhouse.sources.warehouse import ConflictError, FolderWarehouse
from tallyhouse.workspace import materialize

INITIAL_DELIVERY = "opening"

_PARTITION_COLUMNS = ["order_month", "delivery"]
_SCHEMA = ", ".join(
    f"{name} {TYPES.get(name, 'string')}" for name in (*FIELDS, *_PARTITION_COLUMNS)
)


class MonthlyTable:
    """Table of order lines partitioned by month, then by delivery.

    A delivery writes only its own partitions and leaves other months untouched. Loads are idempotent,
    so resending a delivery after a failure or by mistake creates no duplicates. Totals are stored per
    partition, so late-arriving lines update an old month's totals without rescanning that month.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.path = f"{folder}/lines"
        self.warehouse = FolderWarehouse(spark, folder)

    def add(self, delivery: str, lines: DataFrame) -> None:
        """Write a named delivery and update its months' totals. Raises if the name exists with different totals.

        In the totals, ``n_before`` counts the lines of ``INITIAL_DELIVERY`` and ``n_added`` all others.
        """
        if not delivery:
            raise ValueError("A delivery needs a name")
        month = F.col("order_month")
        delivery_lines = with_month(lines.select(*FIELDS)).withColumn(
            "delivery", F.lit(delivery)
        )
        delivery_totals = materialize(
            _partition_totals(delivery_lines), "delivery-sums"
        )
        # Safe to collect: both sets have at most one row per month.
        expected_totals = set(delivery_totals.collect())
        stored_totals = self._stored_sums(delivery)
        months = [row.order_month for row in expected_totals]
        if None in months:
            raise ValueError(f"Delivery {delivery} has lines without an order date")
        if not stored_totals <= expected_totals:
            raise ConflictError(
                f"Delivery {delivery} is already stored with other lines; give these another name"
            )
        if missing_months := [
            row.order_month for row in expected_totals - stored_totals
        ]:
            self._write(
                _salt_by_month(
                    delivery_lines.filter(month.isin(missing_months)), delivery_totals
                )
            )

        n_before = F.sum(
            F.when(F.col("delivery") == INITIAL_DELIVERY, F.col("n_rows")).otherwise(0)
        )
        counts = [
            n_before.alias("n_before"),
            (F.sum("n_rows") - n_before).alias("n_added"),
        ]
        with self.warehouse.changes() as changes:
            changes.merge("deliveries", delivery_totals, _PARTITION_COLUMNS)
            subtotals = changes.read("deliveries", month.isin(months))
            changes.merge(
                "totals",
                subtotals.groupBy(month).agg(*counts, *merged_line_totals()),
                ["order_month"],
            )

    def totals(self) -> DataFrame:
        return self.warehouse.read("totals")

    def read(self) -> DataFrame:
        """Read all lines, including the ``order_month`` and ``delivery`` partition columns."""
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def _stored_sums(self, delivery: str) -> set[Row]:
        if not exists(self.spark, self.path):
            return set()
        return set(
            _partition_totals(
                self.read().filter(F.col("delivery") == delivery)
            ).collect()
        )

    def _write(self, lines: DataFrame) -> None:
        """Write to a staging directory, then move each complete partition into the table."""
        with staging_folder(self.spark, self.warehouse.root) as staging_dir:
            lines.write.parquet(staging_dir, partitionBy=_PARTITION_COLUMNS)
            for partition_dir in glob_paths(
                self.spark, f"{staging_dir}/order_month=*/delivery=*"
            ):
                rename_to_new(
                    self.spark,
                    partition_dir,
                    "/".join([self.path, *partition_dir.split("/")[-2:]]),
                )


def _partition_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*_PARTITION_COLUMNS).agg(*line_totals())


def _salt_by_month(lines: DataFrame, month_counts: DataFrame) -> DataFrame:
    """Salt each month in proportion to its row count, so small months get one file and large ones many tasks."""
    n_tasks = 2 * get_parallelism(lines.sparkSession)
    row_fraction = F.col("n_rows") / month_counts.agg(F.sum("n_rows")).scalar()
    salts = month_counts.select(
        "order_month", F.ceil(row_fraction * n_tasks).alias("n_salts")
    )
    salted = lines.join(F.broadcast(salts), "order_month").withColumn(
        "salt", F.spark_partition_id() % F.col("n_salts")
    )
    return salted.hint("rebalance", "order_month", "salt").select(*lines.columns)
