"""Apply the dashboard's four filters to order lines."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_sales(
    lines: DataFrame,
    category: str | None = None,
    region: str | None = None,
    segment: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Return the lines that match all given filters. Missing or empty filters are ignored."""
    for name, value in {
        "category": category,
        "region": region,
        "segment": segment,
    }.items():
        if value:
            lines = lines.filter(F.col(name) == value)
    return filter_month(lines, month) if month else lines


def filter_month(lines: DataFrame, month: str) -> DataFrame:
    """Return the lines ordered in a ``yyyy-MM`` month, using a date range to allow predicate pushdown."""
    first_day = F.lit(datetime.strptime(month, "%Y-%m").date())
    return lines.filter(F.col("order_date").between(first_day, F.last_day(first_day)))
