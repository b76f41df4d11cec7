"""Quarantine rejected records in raw form for later reprocessing.

Records must have a unique ``record_no``, which makes retries idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import (
    LENIENT_PARSE_OPTIONS,
    ParseOptions,
    clean_sales,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.validation import (
    IS_REJECTED_COL,
    REJECTION_REASONS_COL,
    accepted_rows,
    rejected_rows,
    validate,
    validate_raw_records,
)
from tallyhouse.sources.tables import QUARANTINE, SALES, Warehouse
from tallyhouse.workspace import materialize


def quarantine_rejected(records: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the quarantine table with the raw records that fail validation and their rejection reasons."""
    warehouse.replace(
        QUARANTINE, rejected_rows(validate_raw_records(records, clean_sales))
    )


def load_with_quarantine(records: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the accepted and quarantine tables from the same input records."""
    warehouse.replace(SALES, accepted_rows(validate(clean_sales(records))))
    quarantine_rejected(records, warehouse)


def retry_quarantined(
    warehouse: Warehouse, reading: ParseOptions = LENIENT_PARSE_OPTIONS
) -> DataFrame:
    """Move quarantined records that pass validation with more lenient parse options to the accepted table.

    Returns every retried record, typed, with ``reasons_before``, ``reasons_after`` and ``recovered``.
    Rows are appended idempotently before being removed from quarantine, so it is safe to rerun
    after a failure between the two steps.
    """
    clean = partial(clean_sales, reading=reading)
    quarantined = warehouse.read(QUARANTINE).withColumnRenamed(
        REJECTION_REASONS_COL, "reasons_before"
    )
    retried = materialize(validate_raw_records(quarantined, clean), "retried")

    recovered = clean(accepted_rows(retried).drop("reasons_before"))
    already_loaded = join_lookup(
        warehouse.read(SALES), recovered.select("record_no"), ["record_no"], "left_semi"
    )
    warehouse.append(
        SALES,
        materialize(
            recovered.join(already_loaded, "record_no", "left_anti"), "recovered"
        ),
    )
    warehouse.replace(QUARANTINE, rejected_rows(retried).drop("reasons_before"))

    result = clean(retried).withColumnRenamed(REJECTION_REASONS_COL, "reasons_after")
    return result.withColumn("recovered", ~F.col(IS_REJECTED_COL)).drop(IS_REJECTED_COL)
