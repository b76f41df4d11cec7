"""Aggregates and ratios with the conventions that all reports share."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schema import TOTAL_TYPE


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount, ignoring nulls, or 0 if there are no values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def totals(*col_names: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in col_names]


def line_totals() -> list[Column]:
    """Return the ``n_rows``, ``sales`` and ``profit`` aggregates for a group of order lines."""
    return [F.count("*").alias("n_rows"), *totals("sales", "profit")]


def merged_line_totals() -> list[Column]:
    """Return aggregates that roll up partial ``line_totals`` to a coarser grain."""
    return [F.sum("n_rows").alias("n_rows"), *totals("sales", "profit")]


def mean(value: Column | str) -> Column:
    """Compute the mean from an exact sum. Spark's decimal ``avg`` adds only four digits of scale."""
    return F.try_divide(F.sum(value), F.count(value)).cast("double")


def root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def ratio(
    numerator: Column | str,
    denominator: Column | str,
    scale: int = 1,
    otherwise: float | None = 0.0,
) -> Column:
    """Return ``scale * numerator / denominator`` if the denominator is positive, else ``otherwise``."""
    numerator = _to_column(numerator)
    denominator = _to_column(denominator)
    return F.when(
        denominator > 0, scale * numerator.cast("double") / denominator.cast("double")
    ).otherwise(otherwise)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; null unless the denominator is positive."""
    return ratio(numerator, denominator, 100, otherwise=None)


def margin_pct(
    profit: Column | str = "profit", sales: Column | str = "sales"
) -> Column:
    """Return profit as a percentage of sales; 0 unless sales are positive."""
    return ratio(profit, sales, 100).alias("margin_pct")


def first_sorted_struct(*col_names: str) -> Column:
    """Return a struct of the given columns from the group's first row when sorted by them, nulls last."""
    sort_key = [
        field
        for name in col_names
        for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]
    return F.min(F.struct(*sort_key))
