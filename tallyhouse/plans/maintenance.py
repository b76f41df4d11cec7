"""Plans for maintaining warehouse tables incrementally, without a full reload."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.combine import combine
from tallyhouse.jobs.merge import merge_feed, retry_rejected
from tallyhouse.jobs.monthly import INITIAL_DELIVERY, MonthlyTable
from tallyhouse.jobs.quarantine import (
    load_with_quarantine,
    quarantine_rejected,
    retry_quarantined,
)
from tallyhouse.operators.cleaning import clean_feed, clean_sales
from tallyhouse.operators.csv_layouts import file_headers, parse_records
from tallyhouse.operators.dashboard import freshness, monthly_metrics
from tallyhouse.operators.duplicates import deduplicate_records
from tallyhouse.operators.validation import accepted_rows, validate
from tallyhouse.schema import FIELDS
from tallyhouse.sources.datasets import (
    AS_OF_DATE,
    read_branch_lines,
    read_export,
    read_feed,
    read_history,
)
from tallyhouse.sources.tables import QUARANTINE, SALES
from tallyhouse.sources.warehouse import FolderWarehouse
from tallyhouse.streaming.loading import IncrementalLoad
from tallyhouse.streaming.replay import replay_sales_files
from tallyhouse.workspace import create_scratch_folder


def warehouse_health_check(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Report whether the warehouse has data, and count rows dated no earlier than seven days before `as_of`."""
    return freshness(read_history(spark, data_dir), as_of)


def upsert_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected order lines from the feed into a stored copy of the warehouse."""
    warehouse = FolderWarehouse(spark, create_scratch_folder(spark, "warehouse"))
    warehouse.replace(
        SALES,
        read_history(spark, data_dir).select(*FIELDS, F.lit("kept").alias("outcome")),
    )
    merge_feed(warehouse, read_feed(spark, data_dir))
    return warehouse.read(SALES)


def maintain_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, streaming load, reject retry and feed upsert on one table, with monthly metrics after each."""
    warehouse = FolderWarehouse(spark, create_scratch_folder(spark, "warehouse"))
    stages = (
        lambda: warehouse.replace(SALES, read_history(spark, data_dir)),
        lambda: replay_sales_files(
            IncrementalLoad(spark, warehouse.root), read_export(spark, data_dir)
        ),
        lambda: retry_rejected(warehouse),
        lambda: merge_feed(warehouse, read_feed(spark, data_dir)),
    )
    stage_metrics = []
    for stage_no, stage in enumerate(stages, 1):
        stage()
        # Each read returns a snapshot that is unaffected by later writes.
        stage_metrics.append(
            monthly_metrics(warehouse.read(SALES)).select(
                F.lit(stage_no).alias("stage_no"), "*"
            )
        )
    return reduce(DataFrame.union, stage_metrics)


def append_to_monthly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales history partitioned by month, append valid feed rows as a delivery, and return monthly totals."""
    table = MonthlyTable(spark, create_scratch_folder(spark, "monthly"))
    table.add(INITIAL_DELIVERY, read_history(spark, data_dir))
    table.add("feed", accepted_rows(validate(clean_feed(read_feed(spark, data_dir)))))
    return table.totals()


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history, export, branch files and feed to one typed table, and return monthly control totals."""
    branch_lines_df = read_branch_lines(spark, data_dir)
    source_dfs = {
        "export": clean_sales(read_export(spark, data_dir)),
        "branch": clean_sales(
            parse_records(branch_lines_df, file_headers(branch_lines_df))
        ),
        "feed": clean_feed(read_feed(spark, data_dir)),
    }
    return combine(
        read_history(spark, data_dir),
        source_dfs,
        FolderWarehouse(spark, create_scratch_folder(spark, "warehouse")),
    )


def dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate export records, keeping the first occurrence, so that a load does not double-count them."""
    return deduplicate_records(read_export(spark, data_dir))


def quarantine_with_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected export records with their rejection reasons and raw text, so they can be fixed."""
    warehouse = FolderWarehouse(spark, create_scratch_folder(spark, "warehouse"))
    quarantine_rejected(read_export(spark, data_dir), warehouse)
    return warehouse.read(QUARANTINE)


def reprocess_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry rejected records with ISO date parsing and segment normalization, moving valid ones out of quarantine."""
    warehouse = FolderWarehouse(spark, create_scratch_folder(spark, "warehouse"))
    load_with_quarantine(read_export(spark, data_dir), warehouse)
    retried_df = retry_quarantined(warehouse)
    return retried_df.select(
        "record_no",
        "reasons_before",
        "order_date",
        "segment",
        "reasons_after",
        "recovered",
    )
