"""Dashboard KPIs and chart data for a set of order lines, each saved view, or every filter combination."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index, format_month
from tallyhouse.functions.display import format_dollars, format_number
from tallyhouse.functions.measures import (
    margin_pct,
    merged_line_totals,
    ratio,
    total,
    totals,
)
from tallyhouse.operators.cells import (
    FILTER_SETTING_COLUMNS,
    FilterSelections,
    view_settings,
)
from tallyhouse.operators.joins import join_null_safe

KPI_NAMES = (
    "total_sales",
    "total_profit",
    "total_orders",
    "avg_order_value",
    "total_customers",
)


def kpis(lines: DataFrame, order_key: str | None = None) -> DataFrame:
    """Return the five KPIs in one row. Every line counts as an order unless ``order_key`` is given."""
    n_orders = F.count_distinct(order_key) if order_key else F.count("*")
    metrics = (
        total("sales"),
        total("profit"),
        n_orders,
        ratio(total("sales"), n_orders),
    )
    return lines.agg(*metrics, F.count_distinct("customer_id")).toDF(*KPI_NAMES)


def format_kpis(metrics: DataFrame) -> DataFrame:
    """Format the KPIs for the dashboard tiles."""
    count_kpis = ("total_orders", "total_customers")
    return metrics.withColumns(
        {
            name: (
                format_number(F.col(name))
                if name in count_kpis
                else format_dollars(F.col(name))
            )
            for name in KPI_NAMES
        }
    )


def sales_by_category(lines: DataFrame) -> DataFrame:
    return lines.groupBy("category").agg(*totals("sales"))


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Return sales per month in chronological order, omitting months without order lines."""
    months = lines.groupBy(month_index()).agg(*totals("sales"))
    return months.orderBy("month_no").select(format_month(), "sales")


def monthly_metrics(lines: DataFrame) -> DataFrame:
    """Return the line count, distinct customer count, sales and profit per month."""
    counts = [
        F.count("*").alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
    ]
    months = lines.groupBy(month_index()).agg(*counts, *totals("sales", "profit"))
    return months.select(format_month(), "n_rows", "n_customers", "sales", "profit")


def margin_by_region(
    lines: DataFrame, profit_columns: Sequence[str] = ("profit",)
) -> DataFrame:
    """Return sales per region with each profit column and its margin, e.g. ``net_margin_pct`` for ``net_profit``."""
    regions = lines.groupBy("region").agg(*totals("sales", *profit_columns))
    margins = {
        name: margin_pct(name).alias(name.removesuffix("profit") + "margin_pct")
        for name in profit_columns
    }
    return regions.select(
        "region", "sales", *(column for pair in margins.items() for column in pair)
    )


def segment_counts(lines: DataFrame) -> DataFrame:
    """Count order lines (not customers) per segment."""
    return lines.groupBy("segment").agg(F.count("*").alias("n_rows"))


def freshness(lines: DataFrame, as_of: date, lookback_days: int = 7) -> DataFrame:
    """Report whether any lines exist, and how many are dated at most ``lookback_days`` before ``as_of``."""
    return lines.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("order_date") >= as_of - timedelta(lookback_days)).alias(
            "n_recent"
        ),
        (F.count("*") > 0).alias("has_data"),
    )


def view_metrics(lines: DataFrame, views: DataFrame) -> DataFrame:
    """Return all metrics for each saved view in long format: ``view_id``, ``widget``, ``label`` and ``figure``.

    The lines are scanned twice regardless of the number of views: once for totals, once for distinct customers.
    """
    selections = FilterSelections(lines, views)
    settings = join_null_safe(
        view_settings(views), selections.totals, FILTER_SETTING_COLUMNS, "left"
    )
    tiles = _tile_metrics(
        settings.join(
            selections.count_distinct("customer_id", "n_customers"),
            "setting_no",
            "left",
        )
    )
    charts = settings.join(
        _chart_metrics(selections.spread(selections.cells)), "setting_no"
    )
    return tiles.union(charts.select(*tiles.columns))


def _tile_metrics(views: DataFrame) -> DataFrame:
    metrics = ("sales", "profit", "n_rows", ratio("sales", "n_rows"), "n_customers")
    tiles = [
        F.coalesce(metric, F.lit(0)).cast("double").alias(name)
        for name, metric in zip(KPI_NAMES, metrics)
    ]
    wide = views.select("view_id", F.lit("kpi").alias("widget"), *tiles)
    return wide.unpivot(["view_id", "widget"], list(KPI_NAMES), "label", "figure")


def _chart_metrics(cells: DataFrame) -> DataFrame:
    # Map each chart to its dimension and metric.
    charts = {
        "category_sales": ("category", F.col("sales")),
        "monthly_sales": ("order_month", F.col("sales")),
        "region_margin": ("region", margin_pct()),
        "segment_rows": ("segment", F.col("n_rows")),
    }
    dimensions = [
        F.col(dimension).alias(widget) for widget, (dimension, _) in charts.items()
    ]
    metrics = [
        F.when(F.col("widget") == widget, metric.cast("double"))
        for widget, (_, metric) in charts.items()
    ]
    return (
        cells.unpivot(
            ["setting_no", "n_rows", "sales", "profit"], dimensions, "widget", "label"
        )
        .groupBy("setting_no", "widget", "label")
        .agg(*merged_line_totals())
        .select("setting_no", "widget", "label", F.coalesce(*metrics).alias("figure"))
    )


def kpi_cube(lines: DataFrame) -> DataFrame:
    """Compute KPIs, with exact order and customer counts, for every filter combination that matches a line."""
    selections = FilterSelections(lines)
    cube = selections.totals
    for key, name in (("order_id", "n_orders"), ("customer_id", "n_customers")):
        cube = cube.join(selections.count_distinct(key, name), "setting_no")
    average = ratio("sales", "n_rows").alias("avg_order_value")
    return cube.select(
        *FILTER_SETTING_COLUMNS,
        "n_rows",
        "n_orders",
        "n_customers",
        "sales",
        "profit",
        average,
        margin_pct()
    )
