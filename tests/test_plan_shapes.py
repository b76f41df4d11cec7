"""Test physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.breakdowns import order_summary
from tallyhouse.operators.cells import FilterSelections
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.csv_layouts import file_headers, parse_records
from tallyhouse.operators.validation import accepted_rows, validate
from tallyhouse.plans import anomalies, dashboard, profit
from tallyhouse.session import session_settings
from tallyhouse.sources.datasets import read_branch_lines, read_export, read_history
from tests import builders
from tests.compare import assert_same_rows, physical_plan, count_shuffled_rows


def scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))
    return set(re.findall(r"(\w+):", ",".join(schemas)))


def get_shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((\w+)", physical_plan(df, "simple"))


def test_filters_are_pushed_down_to_scan(spark, data_dir):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", physical_plan(dashboard.slice_sales(spark, data_dir))
    )
    assert (
        "EqualTo(category,Stationery)" in pushed_filters
        and "LessThanOrEqual(order_date,2024-11-30)" in pushed_filters
    )


def test_cleaning_preserves_column_pruning(spark, data_dir):
    validation_cols = {"order_id", "customer_id", "product_id", "order_date", "segment"}
    assert scanned_columns(
        dashboard.margin_by_region(spark, data_dir)
    ) == validation_cols | {"region", "sales", "profit"}


@pytest.mark.parametrize("plan", [anomalies.anomaly_scores, profit.predict_profit])
def test_model_scoring_does_not_shuffle(spark, data_dir, plan):
    assert "Exchange" not in physical_plan(plan(spark, data_dir))


def test_branch_csv_parsing_does_not_shuffle(spark, data_dir):
    lines = read_branch_lines(spark, data_dir)
    assert get_shuffle_keys(parse_records(lines, file_headers(lines))) == []


def test_count_distinct_does_not_shuffle_by_key_after_filter_selection_fan_out(
    spark, data_dir
):
    counts = FilterSelections(read_history(spark, data_dir)).count_distinct(
        "order_id", "n_orders"
    )
    assert get_shuffle_keys(counts) == ["setting_no", "order_id", "order_id"]


def test_load_codegen_stays_below_jit_method_size_limit(spark, data_dir):
    lines = read_branch_lines(spark, data_dir)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for raw_df in (
            read_export(spark, data_dir),
            parse_records(lines, file_headers(lines)),
        ):
            code = physical_plan(
                accepted_rows(validate(clean_sales(raw_df))), "codegen"
            )
            method_sizes = [
                int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", code)
            ]
            assert method_sizes and all(0 < size < 8000 for size in method_sizes)


def generate_lines(spark, n_lines, **column_exprs):
    """Generate order lines that differ only in ``column_exprs``, SQL expressions over the row number ``id``."""
    base_df = spark.range(0, n_lines, numPartitions=4).crossJoin(
        F.broadcast(builders.lines(spark, {}))
    )
    return base_df.withColumns(
        {name: F.expr(expr).cast("string") for name, expr in column_exprs.items()}
    ).drop("id")


def test_order_summary_bounds_partition_size_with_one_shuffle_partition(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        orders_df = order_summary(generate_lines(spark, 500_000, order_id="id"))
        partition_sizes = builders.column(
            orders_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 500_000 and max(partition_sizes) <= 200_000


def test_skewed_order_key_is_aggregated_before_shuffle(spark):
    sales_df = generate_lines(
        spark,
        30_000,
        order_id="if(id % 10 = 0, id, NULL)",
        product_id="id % 7",
        customer_id="id % 3",
    )
    orders_df = order_summary(sales_df).select(
        "order_id", "n_lines", "n_products", "n_customers", "sales"
    )
    assert_same_rows(
        orders_df,
        [
            (None, 27_000, 7, 3, 270_000),
            *((str(n), 1, 1, 1, 10) for n in range(0, 30_000, 10)),
        ],
    )
    assert 3000 <= count_shuffled_rows(orders_df) < 10_000
