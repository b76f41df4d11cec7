"""Combine order lines from multiple sources into one table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index, format_month
from tallyhouse.functions.measures import mean, totals
from tallyhouse.operators.validation import accepted_rows, rejected_rows, validate
from tallyhouse.schema import FIELDS
from tallyhouse.sources.tables import COMBINED, COMBINED_REJECTED, Warehouse


def _union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            lines.select(*FIELDS, F.lit(name).alias("source_name"))
            for name, lines in sources.items()
        ),
    )


def combine(
    history: DataFrame, sources: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Write the union of ``history`` and the typed sources' valid lines. Invalid lines go to a rejected table.

    Returns control totals per source and month, computed from the written table. As in the
    load job, each output table scans the sources separately, which is cheaper than caching them.
    """
    validated = validate(_union_sources(sources))
    warehouse.replace(
        COMBINED, _union_sources({"history": history}).union(accepted_rows(validated))
    )
    warehouse.replace(COMBINED_REJECTED, rejected_rows(validated))

    grouped = warehouse.read(COMBINED).groupBy("source_name", month_index())
    totals_df = grouped.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        *totals("sales", "profit"),
        mean("discount").alias("mean_discount"),
    )
    return totals_df.select(
        "source_name",
        format_month(),
        "n_rows",
        "n_customers",
        "sales",
        "profit",
        "mean_discount",
    )
