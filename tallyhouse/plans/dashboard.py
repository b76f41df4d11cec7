"""Plans for the sales dashboard's KPIs, charts and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.profit import PROFIT_REGRESSION
from tallyhouse.operators import customers, dashboard, filters, products
from tallyhouse.operators.cleaning import clean_with_alternate_values
from tallyhouse.operators.validation import accepted_rows, validate
from tallyhouse.sources.datasets import (
    read_export,
    read_history,
    read_profiles,
    read_views,
)
from tallyhouse.sources.tables import KPI_CUBE
from tallyhouse.sources.warehouse import FolderWarehouse
from tallyhouse.workspace import create_scratch_folder


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five KPIs and four chart datasets for each saved view."""
    return dashboard.view_metrics(
        read_history(spark, data_dir), read_views(spark, data_dir)
    )


def slice_sales(
    spark: SparkSession,
    data_dir: str,
    category: str = "Stationery",
    region: str = "",
    segment: str = "Consumer",
    month: str = "2024-11",
) -> DataFrame:
    """Return the order lines matching the given filters; an empty filter matches all values."""
    return filters.filter_sales(
        read_history(spark, data_dir), category, region, segment, month
    )


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five KPIs for the unfiltered dashboard."""
    return dashboard.kpis(read_history(spark, data_dir))


def formatted_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the KPIs for display on the dashboard tiles."""
    return dashboard.format_kpis(sales_kpis(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category for the category chart."""
    return dashboard.sales_by_category(read_history(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month for the trend chart, in chronological order."""
    return dashboard.monthly_sales(read_history(spark, data_dir))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by segment for the segment chart."""
    return dashboard.segment_counts(read_history(spark, data_dir))


def margin_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin by region for valid export rows, both as loaded and with parenthesized losses as negatives."""
    valid_df = accepted_rows(
        validate(clean_with_alternate_values(read_export(spark, data_dir)))
    )
    return dashboard.margin_by_region(valid_df, ("profit", "signed_profit"))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, profit and margin per product name, with its first-seen category."""
    summary_df = products.product_summary(read_history(spark, data_dir))
    return summary_df.select(
        "product_name", "category", "n_rows", "sales", "profit", "margin_pct"
    )


def formatted_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the product summary for display: whole dollars, margin to one decimal place and a profit label."""
    return products.format_products(
        products.product_summary(read_history(spark, data_dir))
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by sales for each saved view, with margin and mean predicted profit."""
    history_df = read_history(spark, data_dir)
    # Score only rows with a non-null profit, so that actual and predicted profit are comparable.
    scored_df = history_df.withColumn(
        "predicted_profit",
        F.when(F.isnotnull("profit"), PROFIT_REGRESSION.fit(history_df).prediction()),
    )
    return products.top_products_per_view(
        scored_df, read_views(spark, data_dir)
    ).select(
        "view_id",
        "place",
        "product_name",
        "category",
        "sales",
        "profit",
        "margin_pct",
        "mean_predicted_profit",
    )


def formatted_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each saved view's top 10 products for display."""
    return products.format_top_products(top_products(spark, data_dir), by=["view_id"])


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines by customer: revenue, purchases, profit and days active."""
    return customers.customer_summary(read_history(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by revenue, with display name and tier badge."""
    return customers.top_customers(
        read_history(spark, data_dir), read_profiles(spark, data_dir)
    )


def formatted_customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the top 10 customers for display."""
    return customers.format_customers(top_customers(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the KPIs for every filter combination, so that the dashboard only needs a lookup."""
    warehouse = FolderWarehouse(spark, create_scratch_folder(spark, "warehouse"))
    warehouse.replace(KPI_CUBE, dashboard.kpi_cube(read_history(spark, data_dir)))
    return warehouse.read(KPI_CUBE)


def top_products_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by sales for every filter combination."""
    return products.top_products_cube(read_history(spark, data_dir))
