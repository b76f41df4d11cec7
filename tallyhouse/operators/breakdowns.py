"""Sales breakdowns by category, month, order, branch and discount.

Window functions run only on aggregated rows, whose count is bounded by the number of months or branches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index, format_month
from tallyhouse.functions.measures import (
    line_totals,
    margin_pct,
    merged_line_totals,
    percent,
    ratio,
    totals,
)
from tallyhouse.operators.joins import join_null_safe, split_by_hot_keys
from tallyhouse.schema import BRANCH_KEY, TOTAL_TYPE
from tallyhouse.session import get_parallelism
from tallyhouse.workspace import materialize


def category_rollup(lines_df: DataFrame) -> DataFrame:
    """Compute grand, category and sub-category totals, with each row's share of its parent's sales."""
    depth = F.col("depth")
    sub_categories_df = lines_df.groupBy("category", "sub_category").agg(*line_totals())
    rollup_df = sub_categories_df.rollup("category", "sub_category").agg(
        (2 - F.bit_count(F.grouping_id())).alias("depth"), *merged_line_totals()
    )
    rollup_df = materialize(rollup_df, "rollup")
    parents_df = rollup_df.select((depth + 1).alias("depth"), "category", "sales").toDF(
        "depth", "parent", "parent_sales"
    )
    children_df = rollup_df.withColumn("parent", F.when(depth == 2, F.col("category")))
    return join_null_safe(
        children_df, parents_df.filter(depth <= 2), ["depth", "parent"], "left"
    ).select(
        "depth",
        "category",
        "sub_category",
        "n_rows",
        "sales",
        "profit",
        margin_pct(),
        F.when(depth > 0, ratio("sales", "parent_sales", 100)).alias("share_pct"),
    )


def monthly_trend(lines_df: DataFrame) -> DataFrame:
    """Compute monthly sales per region with MoM and YoY changes and YTD totals, filling gaps between months with 0."""
    region_window = Window.partitionBy("region").orderBy("month_no")
    month = F.col("month_no")
    monthly_df = lines_df.groupBy("region", month_index()).agg(*totals("sales"))
    gap_end = F.coalesce(F.lead(month).over(region_window) - 1, month)
    gap_filled_df = (
        monthly_df.withColumn("gap_end", gap_end)
        .select(
            "region",
            "sales",
            F.posexplode(F.sequence(month, "gap_end")).alias("gap", "month_no"),
        )
        .withColumn("sales", F.when(F.col("gap") == 0, F.col("sales")).otherwise(0))
    )

    def change_pct(lag_months: int) -> Column:
        previous_sales = F.lag("sales", lag_months).over(region_window)
        return percent(F.col("sales") - previous_sales, previous_sales)

    ytd_window = Window.partitionBy("region", F.floor(month / 12)).orderBy(month)
    return gap_filled_df.select(
        "region",
        format_month(),
        "sales",
        change_pct(1).alias("month_change_pct"),
        change_pct(12).alias("year_change_pct"),
        F.sum("sales").over(ytd_window).cast(TOTAL_TYPE).alias("year_to_date"),
    )


def order_summary(lines_df: DataFrame, lines_per_task: int = 200_000) -> DataFrame:
    """Return one row per order with its size, value, margin and days until its last line shipped.

    There are almost as many orders as lines, so task memory grows with input size. Lines are repartitioned by
    order, about ``lines_per_task`` per task. Hot orders are partially aggregated before the shuffle to avoid skew.
    """
    n_partitions = max(
        get_parallelism(lines_df.sparkSession), lines_df.count() // lines_per_task + 1
    )
    hot_df, regular_df = split_by_hot_keys(lines_df, ["order_id"])
    orders_df = _order_totals(regular_df.repartition(n_partitions, "order_id")).union(
        _order_totals(hot_df)
    )
    return orders_df.select(
        "*", margin_pct(), F.datediff("ship_date", "order_date").alias("ship_days")
    ).drop("ship_date")


def _order_totals(lines_df: DataFrame) -> DataFrame:
    min_order_date = F.min("order_date").alias("order_date")
    measures = [
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
        *totals("sales", "profit"),
        F.max("ship_date").alias("ship_date"),
    ]
    # Two distinct counts in one aggregation would triple the rows and add a shuffle. Instead, explode each line
    # into a product row and a customer row, keeping the amounts only on the product row.
    amount_cols = ("quantity", "sales", "profit")
    is_product = F.col("role") == 0
    exploded_ids = F.posexplode(
        F.array(F.col("product_id").cast("string"), F.col("customer_id").cast("string"))
    )
    exploded_df = lines_df.select(
        "order_id",
        "order_date",
        "ship_date",
        *amount_cols,
        exploded_ids.alias("role", "member"),
    )
    exploded_df = exploded_df.withColumns(
        {name: F.when(is_product, F.col(name)) for name in amount_cols}
    )
    partial_totals_df = exploded_df.groupBy("order_id", "role", "member").agg(
        min_order_date, F.count_if(is_product).alias("n"), *measures
    )
    return partial_totals_df.groupBy("order_id").agg(
        min_order_date,
        F.sum("n").alias("n_lines"),
        F.count(F.when(is_product, F.col("member"))).alias("n_products"),
        F.count(F.when(~is_product, F.col("member"))).alias("n_customers"),
        *measures,
    )


def branch_ranking(lines_df: DataFrame) -> DataFrame:
    """Compute each branch's yearly totals and sales rank within its region. Ties share a rank."""
    branches_df = lines_df.groupBy(
        F.year("order_date").alias("order_year"), "region", *BRANCH_KEY
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        *totals("sales", "profit"),
    )
    sales_rank = F.rank().over(
        Window.partitionBy("order_year", "region").orderBy(F.desc("sales"))
    )
    return branches_df.select("*", margin_pct(), sales_rank.alias("place"))


def discount_bands(lines_df: DataFrame) -> DataFrame:
    """Compute margin and percentage of loss-making lines per category and 10-percentage-point discount band."""
    band = (F.floor(F.col("discount") * 10) * 10).cast("int").alias("band_pct")
    n_losses = F.count_if(F.col("profit") < 0)
    bands_df = lines_df.groupBy("category", band).agg(
        *line_totals(),
        n_losses.alias("n_losses"),
        percent(n_losses, F.count("profit")).alias("loss_pct"),
    )
    return bands_df.select(
        "category",
        "band_pct",
        "n_rows",
        "sales",
        "profit",
        margin_pct(),
        "n_losses",
        "loss_pct",
    )
