"""Apply corrections to ``sales_data`` by upserting feed lines and reprocessing rejected records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.jobs.publish import DATE_AS_SENT
from tallyhouse.operators.cleaning import (
    LENIENT_PARSE_OPTIONS,
    clean_feed,
    cleaning_expressions,
)
from tallyhouse.operators.duplicates import get_latest_versions
from tallyhouse.operators.joins import join_sparse
from tallyhouse.operators.validation import (
    accepted_rows,
    rejected_rows,
    validate,
    validate_raw_records,
)
from tallyhouse.schema import FIELDS, LINE_KEY
from tallyhouse.sources.tables import REJECTED, SALES, REJECTED_FEED, Warehouse
from tallyhouse.workspace import materialize


def merge_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert the latest valid version of each line in ``feed``, replacing all rows with the same order and product.

    Returns the merged lines with their ``outcome`` (updated or inserted), which is also stored if the
    target has that column. Invalid rows go to the rejected feed table with their reasons. No other rows
    are written, and the merge is idempotent. A later merge always takes precedence; for out-of-order
    corrections, see the ``LatestLinesUpsert`` streaming job.
    """
    validated = validate_raw_records(feed, clean_feed)
    target = warehouse.read(SALES)
    valid_lines = accepted_rows(validated).select("feed_seq", "sent_at", *FIELDS)
    latest_lines = materialize(clean_feed(get_latest_versions(valid_lines)), "winners")
    # Look up the feed's keys in the target to avoid shuffling the much larger target table.
    matched_keys = join_sparse(
        target.select(*LINE_KEY), latest_lines.select(*LINE_KEY), LINE_KEY, "left_semi"
    ).distinct()
    # Materialize the matched keys so that the outcomes stay the same after the target is updated.
    updates = materialize(matched_keys, "known-lines").withColumn(
        "outcome", F.lit("updated")
    )
    outcomes = join_sparse(latest_lines, updates, LINE_KEY, "left")
    merged = outcomes.fillna({"outcome": "inserted"}).select(*FIELDS, "outcome")
    with warehouse.changes() as changes:
        changes.merge(REJECTED_FEED, rejected_rows(validated), ["feed_seq"])
        changes.merge(
            SALES,
            merged if "outcome" in target.columns else merged.drop("outcome"),
            LINE_KEY,
        )
    return merged


def retry_rejected(warehouse: Warehouse) -> int:
    """Recover rejected records that pass with ISO order dates or lenient segment matching, and return their count.

    The others stay rejected with their remaining reasons. In a folder warehouse both tables are updated
    atomically, so an interrupted or repeated retry creates no duplicates.
    """
    with warehouse.changes() as changes:
        repair_exprs = {
            "order_date": F.coalesce("order_date", parse_iso_date(F.col(DATE_AS_SENT))),
            "segment": cleaning_expressions(LENIENT_PARSE_OPTIONS)["segment"],
        }
        retried = materialize(
            validate(warehouse.read(REJECTED).withColumns(repair_exprs)), "retried"
        )
        recovered = accepted_rows(retried).drop(DATE_AS_SENT)
        if n_recovered := recovered.count():
            changes.append(SALES, recovered)
            changes.replace(REJECTED, rejected_rows(retried))
    return n_recovered
