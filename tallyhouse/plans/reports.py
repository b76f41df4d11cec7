"""Drill-down reports that supplement the dashboard: categories, trends, orders, branches and customers."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.clustering import customer_value_groups
from tallyhouse.operators import breakdowns, customers
from tallyhouse.sources.datasets import read_history, read_profiles


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by category and sub-category, with margin and share of the parent level."""
    return breakdowns.category_rollup(read_history(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly sales by region, with month-over-month and year-over-year change and YTD totals."""
    return breakdowns.monthly_trend(read_history(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines to one row per order, since the dashboard's order count is a count of lines."""
    return breakdowns.order_summary(read_history(spark, data_dir))


def branch_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches by yearly sales within their region."""
    return breakdowns.branch_ranking(read_history(spark, data_dir))


def discount_profit_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report margin and losses by category and discount band."""
    return breakdowns.discount_bands(read_history(spark, data_dir))


def customer_profile_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue and purchases across tier, gender, age, newsletter and voucher groups."""
    return customers.profile_breakdown(
        read_history(spark, data_dir), read_profiles(spark, data_dir)
    )


def new_and_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's customers and sales into first-time and returning buyers."""
    return customers.new_and_returning(read_history(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into three value groups as a basis for the three tiers."""
    return customer_value_groups(read_history(spark, data_dir))
