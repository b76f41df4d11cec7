"""Customer tables. Lines are aggregated per customer before any join, so a walk-in account cannot cause skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index, format_month
from tallyhouse.functions.display import display_name, format_dollars, tier_badge
from tallyhouse.functions.measures import first_sorted_struct, ratio, total, totals
from tallyhouse.operators.ranking import top_k_per_group
from tallyhouse.schema import TOTAL_TYPE
from tallyhouse.workspace import materialize


def line_activity() -> list[Column]:
    """Return the customer activity columns for a single order line."""
    return [
        F.lit(1).cast("bigint").alias("purchases"),
        F.col("sales").cast(TOTAL_TYPE).alias("revenue"),
        F.col("profit").cast(TOTAL_TYPE),
        F.col("order_date").alias("first_order"),
        F.col("order_date").alias("last_order"),
    ]


def merged_activity() -> list[Column]:
    """Return aggregate expressions that merge line-level or pre-aggregated activity."""
    return [
        F.sum("purchases").alias("purchases"),
        *totals("revenue", "profit"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    ]


def with_averages(activity: DataFrame) -> DataFrame:
    """Add the non-additive measures ``avg_purchase`` and ``days_active``."""
    return activity.withColumns(
        {
            "avg_purchase": ratio("revenue", "purchases"),
            "days_active": F.datediff("last_order", "first_order"),
        }
    )


def customer_activity(lines: DataFrame) -> DataFrame:
    """Aggregate purchases (lines, not orders), revenue, profit, and first and last order date per customer."""
    return (
        lines.select("customer_id", *line_activity())
        .groupBy("customer_id")
        .agg(*merged_activity())
    )


def customer_summary(lines: DataFrame) -> DataFrame:
    """Return each customer's activity, with the name and segment from the line with the lowest ``row_id``."""
    group_keys = ["customer_id", "customer_name", "segment"]
    # Selecting a string value requires a sort-based aggregate, so pre-aggregate the lines first.
    customers = (
        lines.select(*group_keys, "row_id", *line_activity())
        .groupBy(*group_keys)
        .agg(F.min("row_id").alias("row_id"), *merged_activity())
        .groupBy("customer_id")
        .agg(
            first_sorted_struct("row_id", "customer_name", "segment").alias("first"),
            *merged_activity(),
        )
    )
    return with_averages(customers).select(
        "customer_id",
        "first.customer_name",
        "first.segment",
        "revenue",
        "purchases",
        "avg_purchase",
        "profit",
        "days_active",
    )


def rank_customers_by_revenue(customers: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of a customer table by revenue, with their rank in ``place``."""
    return top_k_per_group(customers, [F.desc("revenue"), "customer_id"], k)


def top_customers(lines: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by revenue, enriched with display names and tier badges from their profiles."""
    top_k = materialize(
        rank_customers_by_revenue(customer_activity(lines), k), "top-customers"
    )
    # Both joins broadcast at most k rows, so the profiles are scanned but not shuffled.
    matched_profiles = profiles.join(F.broadcast(top_k), "customer_id", "left_semi")
    return with_averages(
        top_k.join(F.broadcast(matched_profiles), "customer_id", "left")
    ).select(
        "place",
        "customer_id",
        display_name(F.col("customer_name"), F.col("customer_id")).alias(
            "display_name"
        ),
        "tier",
        tier_badge(F.col("tier")).alias("badge"),
        "revenue",
        "purchases",
        "avg_purchase",
        "profit",
        "days_active",
    )


def format_customers(customers: DataFrame) -> DataFrame:
    """Format the output of ``top_customers`` for the dashboard table."""
    return customers.select(
        "place",
        "display_name",
        "tier",
        "badge",
        "purchases",
        *(
            format_dollars(F.col(name)).alias(f"{name}_text")
            for name in ("revenue", "avg_purchase", "profit")
        ),
        F.format_string("%d days", "days_active").alias("days_active_text"),
    )


def profile_breakdown(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate customers, buyers and purchases per value of each profile attribute.

    Profiles without purchases count as customers; buyers without a profile are grouped under null.
    """
    attributes = {
        name: F.col(name) for name in ("tier", "gender", "newsletter", "voucher")
    }
    attributes["age_decade"] = F.floor(F.col("age") / 10) * 10
    values = [value.cast("string").alias(name) for name, value in attributes.items()]
    groups = (
        customer_activity(lines)
        .join(profiles, "customer_id", "full")
        .unpivot(
            ["purchases", "revenue", "profit"], values, "attribute", "attribute_value"
        )
        .groupBy("attribute", "attribute_value")
        .agg(
            F.count("*").alias("n_customers"),
            F.count("purchases").alias("n_buyers"),
            F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"),
            *totals("revenue", "profit"),
        )
    )
    return groups.withColumn("avg_purchase", ratio("revenue", "purchases"))


def new_and_returning(lines: DataFrame) -> DataFrame:
    """Return monthly counts and sales for new and returning customers, with a cumulative customer count.

    In both windows, each partition has at most one row per calendar month.
    """
    is_new = F.col("is_new")
    months = (
        lines.groupBy("customer_id", month_index())
        .agg(*totals("sales"))
        .withColumn(
            "is_new",
            F.col("month_no")
            == F.min("month_no").over(Window.partitionBy("customer_id")),
        )
        .groupBy("month_no")
        .agg(
            F.count_if(is_new).alias("n_new"),
            F.count_if(~is_new).alias("n_returning"),
            total(F.when(is_new, F.col("sales"))).alias("new_sales"),
            total(F.when(~is_new, F.col("sales"))).alias("returning_sales"),
        )
    )
    running_total = (
        F.sum("n_new").over(Window.orderBy("month_no")).alias("customers_to_date")
    )
    return months.select(
        format_month(),
        "n_new",
        "n_returning",
        "new_sales",
        "returning_sales",
        running_total,
    )
