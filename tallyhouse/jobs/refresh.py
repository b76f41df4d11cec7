"""Full refresh job: archive the sales file, load it, and score the accepted rows."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse.jobs.load import load_sales_file
from tallyhouse.jobs.publish import LoadCounts
from tallyhouse.jobs.scoring import ScoringRun, score_and_publish
from tallyhouse.operators.cleaning import DEFAULT_PARSE_OPTIONS, ParseOptions
from tallyhouse.sources.sales_csv import archive_files
from tallyhouse.sources.tables import SALES, Warehouse


@dataclass(frozen=True)
class RefreshRun:
    raw_copy: str
    counts: LoadCounts
    scoring: ScoringRun


def refresh(
    spark: SparkSession,
    input_path: str,
    archive_dir: str,
    warehouse: Warehouse,
    reading: ParseOptions = DEFAULT_PARSE_OPTIONS,
    *,
    schema: StructType | None = None,
    header: bool = True,
) -> RefreshRun:
    """Overwrite the accepted, rejected and predictions tables from a sales file.

    The load reads a snapshot in a new subdirectory of ``archive_dir``, so concurrent writes to the
    source file cannot affect it. The first failing step raises. Every step overwrites its entire
    output, so rerunning the job recovers from a failure at any point.
    """
    snapshot_dir = (
        f"{archive_dir}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    )
    archive_files(spark, input_path, snapshot_dir)
    read_options = {"schema": schema, "header": header, "recursiveFileLookup": True}
    counts = load_sales_file(spark, snapshot_dir, warehouse, reading, **read_options)
    return RefreshRun(
        snapshot_dir, counts, score_and_publish(warehouse.read(SALES), warehouse)
    )
