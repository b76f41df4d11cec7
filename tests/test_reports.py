"""Test dashboard metrics on a dataset small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import customers, dashboard, products, quality
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.filters import filter_sales
from tallyhouse.operators.validation import validate
from tests.builders import column, lines, records
from tests.compare import assert_same_rows, to_tuples


@pytest.fixture
def sales(spark):
    columns = (
        "row_id",
        "order_id",
        "order_date",
        "customer_id",
        "region",
        "category",
        "product_name",
        "sales",
        "profit",
    )
    rows = [
        (2, "O1", "2023-01-01", "C1", "East", "Furniture", "Phone", 300, -30),
        (1, "O1", "2023-01-31", "C1", "East", "Technology", "Phone", 100, 20),
        (3, "O2", "2023-02-01", "C2", "West", "Furniture", "Chair", 400, 80),
        (4, "O3", "2023-02-28", "C1", "South", None, "Paper", 0, -5),
    ]
    return lines(spark, *(dict(zip(columns, row)) for row in rows))


def test_kpis_count_rows_as_orders_unless_order_key_is_set(sales):
    assert to_tuples(dashboard.kpis(sales)) == [(800, 65, 4, 200.0, 2)]
    assert_same_rows(
        dashboard.kpis(sales, order_key="order_id"), [(800, 65, 3, 800 / 3, 2)]
    )


def test_margin_is_zero_without_positive_sales(sales):
    margins = dashboard.margin_by_region(sales).select("region", "margin_pct")
    assert_same_rows(margins, [("East", -2.5), ("West", 20.0), ("South", 0.0)])


def test_monthly_sales_are_sorted_chronologically(sales):
    assert to_tuples(dashboard.monthly_sales(sales.orderBy(F.desc("order_date")))) == [
        ("2023-01", 400),
        ("2023-02", 400),
    ]


def test_filter_sales_combines_filters_and_ignores_empty_values(sales):
    assert filter_sales(sales, "", None, "", "").count() == 4
    assert column(filter_sales(sales, month="2023-01"), "row_id") == [2, 1]
    assert column(
        filter_sales(sales, category="Furniture", month="2023-02"), "row_id"
    ) == [3]
    assert filter_sales(sales, region="east").isEmpty()


def test_top_products_uses_first_occurrence_for_tiebreak_and_category(sales):
    ranked_df = products.top_products(
        sales.withColumn("predicted_profit", F.col("row_id") * 10.0), k=2
    )
    actual_df = ranked_df.select(
        "place", "product_name", "category", "mean_predicted_profit"
    )
    assert to_tuples(actual_df) == [
        (1, "Phone", "Technology", 15.0),
        (2, "Chair", "Furniture", 30.0),
    ]


def test_customer_ranking_breaks_ties_by_id(sales):
    ranked_df = customers.rank_customers_by_revenue(customers.customer_summary(sales))
    actual_df = ranked_df.select("customer_id", "purchases", "profit", "days_active")
    assert to_tuples(actual_df) == [("C1", 3, -15, 58), ("C2", 1, 80, 0)]


def test_rejection_breakdown_is_sorted_by_descending_count(spark):
    raw_df = records(
        spark,
        {"segment": "b"},
        {"order_id": ""},
        {"segment": "a"},
        {"order_id": ""},
        {},
    )
    assert to_tuples(quality.rejection_breakdown(validate(clean_sales(raw_df)))) == [
        ("Missing Order ID", 2, 1),
        ("Invalid Segment: a", 1, 2),
        ("Invalid Segment: b", 1, 3),
    ]


def test_freshness_counts_rows_after_as_of_date_as_recent(sales):
    assert to_tuples(dashboard.freshness(sales, as_of=date(2023, 2, 8))) == [
        (4, 2, True)
    ]
