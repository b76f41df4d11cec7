"""Deduplicate order lines and detect duplicate keys.

These operators use aggregations rather than window functions, so partial aggregation collapses
heavily duplicated lines within each task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total
from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.schema import FIELDS, LINE_KEY
from tallyhouse.workspace import materialize


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate on all 21 fields, keeping the lowest ``record_no`` and counting occurrences in ``n_copies``."""
    deduplicated = records.groupBy(*FIELDS).agg(
        F.min("record_no").alias("record_no"),
        F.min_by("landed_at", "record_no").alias("landed_at"),
        F.count("*").alias("n_copies"),
    )
    return deduplicated.select("record_no", "landed_at", *FIELDS, "n_copies")


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest row per order and product by ``sent_at``. Nulls count as oldest; ``feed_seq`` breaks ties."""
    value_columns = [
        name for name in feed.columns if name not in (*LINE_KEY, "sent_at", "feed_seq")
    ]
    latest = feed.groupBy(*LINE_KEY).agg(
        F.max(F.struct("sent_at", "feed_seq", *value_columns)).alias("latest")
    )
    return latest.select(*LINE_KEY, "latest.*").select(*feed.columns)


def repeated_row_ids(lines: DataFrame) -> DataFrame:
    """Classify each repeated ``row_id`` as exact duplicates (``copies``), conflicting lines (``clash``) or ``both``."""
    lines = lines.filter(F.isnotnull("row_id"))
    duplicate_ids = materialize(
        lines.groupBy("row_id").count().filter(F.col("count") > 1).drop("count"),
        "repeated-ids",
    )
    # Duplicate IDs are normally rare, and only their lines need to be shuffled and compared.
    if fits_broadcast(duplicate_ids):
        lines = lines.join(F.broadcast(duplicate_ids), "row_id", "left_semi")
    versions = lines.groupBy(*FIELDS).count()
    id_stats = versions.groupBy("row_id").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.count_distinct("order_id").alias("n_orders"),
        total(F.col("sales") * (F.col("count") - 1)).alias("surplus_sales"),
    )
    n_versions = F.col("n_versions")
    kind = (
        F.when(n_versions == 1, "copies")
        .when(n_versions == F.col("n_rows"), "clash")
        .otherwise("both")
    )
    return id_stats.filter(F.col("n_rows") > 1).select(
        "row_id",
        "n_rows",
        "n_versions",
        "n_orders",
        kind.alias("kind"),
        "surplus_sales",
    )
