"""Compare plans with hand-calculated results on small synthetic datasets containing nulls and ties."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.operators import duplicates
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.quality import format_findings
from tallyhouse.operators.validation import validate
from tallyhouse.plans.catalog import PLANS
from tests.awkward_data import write_datasets
from tests.builders import feed, lines, records
from tests.compare import assert_same_rows

_COLUMNS = "row_id order_id order_date customer_id region city category product_name sales discount profit".split()
_HISTORY = [
    (1, "A", "2024-01-10", "ann", "East", "Rye", "Tech", "Phone", 100, 0.2, 20),
    (1, "A", "2024-01-10", "ann", "East", "Rye", "Tech", "Phone", 100, 0.2, 20),
    (2, "B", "2024-03-05", "bob", "East", "Avon", "Desk", "Lamp", 200, 0.25, -50),
    (2, "C", "2024-03-20", "ann", "East", None, "Desk", "Phone", None, None, None),
    (None, "D", "2025-01-02", "bob", "East", "Rye", None, None, 1300, -0.05, 130),
    (None, "D", "2025-01-01", "cy", None, "Rye", None, None, -50, -0.05, None),
]
_VIEWS = [
    {"view_id": 1, "region": ""},
    {"view_id": 2, "order_month": "2024-03"},
    {"view_id": 3, "category": "tech"},
]
_PROFILES = [
    {"customer_id": "ann", "tier": "VIP", "age": 39, "newsletter": True},
    {"customer_id": "dee", "tier": "VIP", "age": -1},
]
_BRANCH_LINES = [
    ("a", '\ufeffSALES,Net Profit,"profit",When,Quant'),
    ("a", "007,3000000000,1.5,2025-01-31,"),
    ("a", "-2,1,2e3,2025-02-28,"),
    ("a", "too,few"),
    ("b", "Sales,Margin"),
    ("b", " 1,2025-02-30"),
]
_RECORDS = [
    {"landed_at": "2025-01-02 09:00", "profit": "($4)"},
    {"landed_at": "2025-01-01 09:00", "profit": "($4)"},
    {
        "landed_at": "2025-01-01 23:59",
        "order_id": "",
        "segment": "VIP",
        "discount": "0.2",
    },
    {
        "landed_at": "2025-01-02 00:00",
        "order_id": None,
        "segment": "VIP",
        "discount": "0.2",
    },
    {"landed_at": "2025-01-02 10:00", "segment": None, "sales": "junk"},
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    branch_rows = [
        {"line_id": n, "file_name": name, "line_text": text}
        for n, (name, text) in enumerate(_BRANCH_LINES)
    ]
    extra_tables = {
        "dashboard_views": _VIEWS,
        "customer_profiles": _PROFILES,
        "branch_csv": branch_rows,
    }
    feed_rows = [
        {"sent_at": "2025-01-02 10:00", "region": "East"},
        {"sent_at": "2025-01-02 10:09:59", "region": "East"},
    ]
    dataframes = {
        "sales_history": lines(
            spark,
            *(dict(zip(_COLUMNS, row), ship_date="2025-01-04") for row in _HISTORY),
        ),
        "sales_export": records(spark, *_RECORDS),
        "sales_feed": feed(
            spark,
            *feed_rows,
            {"sent_at": None, "region": ""},
            {"sent_at": None, "region": ""},
        ),
    }
    tables = {name: df.toArrow().to_pylist() for name, df in dataframes.items()}
    data_dir = write_datasets(
        tmp_path_factory.mktemp("by-hand"), **tables, **extra_tables
    )
    return lambda name: PLANS[name](spark, data_dir)


def test_dashboard_refresh(run):
    metrics = run("dashboard_refresh")
    labels = (
        "total_sales",
        "total_profit",
        "total_orders",
        "avg_order_value",
        "total_customers",
    )
    kpis_by_view = {
        1: (1650, 120, 6, 275, 3),
        2: (200, -50, 2, 100, 2),
        3: (0, 0, 0, 0, 0),
    }
    expected = [
        (view, "kpi", *kpi)
        for view, values in kpis_by_view.items()
        for kpi in zip(labels, values)
    ]
    expected += [
        (1, "category_sales", *bar)
        for bar in (("Tech", 200), ("Desk", 200), (None, 1250))
    ]
    expected += [
        (1, "monthly_sales", *bar)
        for bar in (("2024-01", 200), ("2024-03", 200), ("2025-01", 1250))
    ]
    expected += [(1, "region_margin", "East", 120 / 17), (1, "region_margin", None, 0)]
    expected += [(1, "segment_rows", "Consumer", 6)]
    expected += [
        (2, "category_sales", "Desk", 200),
        (2, "monthly_sales", "2024-03", 200),
    ]
    expected += [(2, "region_margin", "East", -25), (2, "segment_rows", "Consumer", 2)]
    assert_same_rows(metrics, [(*row[:3], float(row[3])) for row in expected])


def test_top_products(run):
    """Predictions are exact because the model is fitted on three distinct complete rows with two varying features."""
    expected = [
        (1, 1, None, None, 1250, 130, 10.4, 130.0),
        (1, 2, "Phone", "Tech", 200, 40, 20.0, 20.0),
        (1, 3, "Lamp", "Desk", 200, -50, -25.0, -50.0),
        (2, 1, "Lamp", "Desk", 200, -50, -25.0, -50.0),
        (2, 2, "Phone", "Desk", 0, 0, 0.0, None),
    ]
    assert_same_rows(run("top_products"), expected)


def test_formatted_top_products(run):
    expected = [
        (1, 1, None, None, "$1,250", "$130", "positive", "10.4%", "$130"),
        (1, 2, "Phone", "Tech", "$200", "$40", "positive", "20.0%", "$20"),
        (1, 3, "Lamp", "Desk", "$200", "$-50", "negative", "-25.0%", "$-50"),
        (2, 1, "Lamp", "Desk", "$200", "$-50", "negative", "-25.0%", "$-50"),
        (2, 2, "Phone", "Desk", "$0", "$0", "positive", "0.0%", None),
    ]
    assert_same_rows(run("formatted_top_products"), expected)


def test_kpi_cube(run):
    cube = (
        run("kpi_cube")
        .filter("all_mask IN (7, 15)")
        .drop("region", "segment", "order_month")
    )
    expected = [
        (15, None, 6, 4, 3, 1650, 120, 275.0, 120 / 16.5),
        (7, None, 2, 1, 2, 1250, 130, 625.0, 10.4),
        (7, "Tech", 2, 1, 1, 200, 40, 100.0, 20.0),
        (7, "Desk", 2, 2, 2, 200, -50, 100.0, -25.0),
    ]
    assert_same_rows(cube, expected)


def test_top_products_cube(run):
    cube = (
        run("top_products_cube")
        .filter("all_mask = 11")
        .select("region", "place", "product_name", "sales")
    )
    expected = [
        ("East", 1, None, 1300),
        ("East", 2, "Phone", 200),
        ("East", 3, "Lamp", 200),
        (None, 1, None, -50),
    ]
    assert_same_rows(cube, expected)


def test_category_rollup(run):
    categories = [
        ("Tech", 200, 40, 20.0),
        ("Desk", 200, -50, -25.0),
        (None, 1250, 130, 10.4),
    ]
    expected = [(0, None, None, 6, 1650, 120, 120 / 16.5, None)]
    expected += [
        (1, name, None, 2, sales, *rest, sales / 16.5)
        for name, sales, *rest in categories
    ]
    expected += [(2, name, None, 2, *metrics, 100.0) for name, *metrics in categories]
    assert_same_rows(run("category_rollup"), expected)


def test_monthly_sales_trend(run):
    expected = [
        ("East", "2024-01", 200, None, None, 200),
        ("East", "2024-02", 0, -100.0, None, 200),
        ("East", "2024-03", 200, None, None, 400),
        ("East", "2024-04", 0, -100.0, None, 400),
        *(("East", f"2024-{month:02}", 0, None, None, 400) for month in range(5, 13)),
        ("East", "2025-01", 1300, None, 550.0, 1300),
        (None, "2025-01", -50, None, None, -50),
    ]
    assert_same_rows(run("monthly_sales_trend"), expected)


def test_order_summary(run):
    expected = [
        ("A", date(2024, 1, 10), 2, 1, 1, 2, 200, 40, 20.0, 360),
        ("B", date(2024, 3, 5), 1, 1, 1, 1, 200, -50, -25.0, 305),
        ("C", date(2024, 3, 20), 1, 1, 1, 1, 0, 0, 0.0, 290),
        ("D", date(2025, 1, 1), 2, 1, 2, 2, 1250, 130, 10.4, 3),
    ]
    assert_same_rows(run("order_summary"), expected)


def test_branch_ranking(run):
    expected = [
        (2024, "East", None, "Rye", 2, 1, 200, 40, 20.0, 1),
        (2024, "East", None, "Avon", 1, 1, 200, -50, -25.0, 1),
        (2024, "East", None, None, 1, 1, 0, 0, 0.0, 3),
        (2025, "East", None, "Rye", 1, 1, 1300, 130, 10.0, 1),
        (2025, None, None, "Rye", 1, 1, -50, 0, 0.0, 1),
    ]
    assert_same_rows(run("branch_ranking"), expected)


def test_discount_profit_bands(run):
    expected = [
        ("Tech", 20, 2, 200, 40, 20.0, 0, 0.0),
        ("Desk", 20, 1, 200, -50, -25.0, 1, 100.0),
        ("Desk", None, 1, 0, 0, 0.0, 0, None),
        (None, -10, 2, 1250, 130, 10.4, 0, 0.0),
    ]
    assert_same_rows(run("discount_profit_bands"), expected)


def test_customer_profile_breakdown(run):
    expected = [
        ("tier", "VIP", 2, 1, 3, 200, 40, 200 / 3),
        ("tier", None, 2, 2, 3, 1450, 80, 1450 / 3),
        ("age_decade", "30", 1, 1, 3, 200, 40, 200 / 3),
        ("age_decade", "-10", 1, 0, 0, 0, 0, 0.0),
        ("age_decade", None, 2, 2, 3, 1450, 80, 1450 / 3),
        ("newsletter", "true", 1, 1, 3, 200, 40, 200 / 3),
        ("newsletter", None, 3, 2, 3, 1450, 80, 1450 / 3),
        *(
            (attribute, None, 4, 3, 6, 1650, 120, 275.0)
            for attribute in ("gender", "voucher")
        ),
    ]
    assert_same_rows(run("customer_profile_breakdown"), expected)


def test_new_and_returning_customers(run):
    expected = [
        ("2024-01", 1, 0, 200, 0, 1),
        ("2024-03", 1, 1, 200, 0, 2),
        ("2025-01", 1, 1, -50, 1300, 3),
    ]
    assert_same_rows(run("new_and_returning_customers"), expected)


def test_column_profile(run):
    profile = run("column_profile").filter(
        "column_name IN ('row_id', 'sales', 'order_date', 'city', 'state')"
    )
    expected = [
        ("row_id", 2, 2, *[None] * 6),
        ("sales", 1, 4, -50.0, 1300.0, 330.0, None, None, None),
        (
            "order_date",
            0,
            5,
            None,
            None,
            None,
            date(2024, 1, 10),
            date(2025, 1, 2),
            None,
        ),
        ("city", 1, 2, *[None] * 5, 4),
        ("state", 6, 0, *[None] * 6),
    ]
    assert_same_rows(profile, expected)


@pytest.mark.parametrize("few_repeat", [True, False])
def test_repeated_row_ids(run, monkeypatch, few_repeat):
    monkeypatch.setattr(duplicates, "fits_broadcast", lambda _: few_repeat)
    assert_same_rows(
        run("repeated_row_ids"), [(1, 2, 1, 1, "copies", 100), (2, 2, 2, 2, "clash", 0)]
    )


def test_attribute_conflicts(run):
    expected = [
        ("product_name", "category", "Phone", 2, 3, "Tech", 1),
        ("product_id", "product_name", "P1", 2, 4, "Phone", 1),
    ]
    assert_same_rows(run("attribute_conflicts"), expected)


def test_feed_drift(run):
    drift = run("feed_drift").filter("column_name IN ('region', 'segment')")
    expected = [
        ("region", "East", 5, 2, 5 / 6, 0.5, 0.5),
        ("region", None, 1, 0, 1 / 6, 0.0, 0.5),
        ("region", "", 0, 2, 0.0, 0.5, 0.5),
        ("segment", "Consumer", 6, 4, 1.0, 1.0, 0.0),
    ]
    assert_same_rows(drift, expected)


def test_check_report(run):
    report = run("check_report")
    expected = [
        ("input", "order_id_not_null", 5, 2, "FAIL"),
        ("input", "segment_valid", 5, 2, "FAIL"),
        ("input", "sales_not_null", 5, 1, "WARN"),
        ("accepted", "sales_not_null", 3, 1, "WARN"),
    ]
    assert_same_rows(report.filter("status != 'PASS'"), expected)
    assert report.filter("status = 'PASS' AND n_failed = 0").count() == 10


def test_daily_quality_trend(run):
    expected = [
        (date(2025, 1, 1), 2, 1, 1, 0, 0, 0, 1, 50.0, 50.0),
        (date(2025, 1, 2), 3, 1, 1, 0, 0, 0, 1, 100 / 3, 40.0),
    ]
    assert_same_rows(run("daily_quality_trend"), expected)


def test_cleaning_loss_report(run):
    expected = [(name, 0, 0, 5, 0) for name in ("row_id", "order_date", "quantity")]
    expected += [
        ("ship_date", 5, 0, 0, 0),
        ("sales", 0, 1, 4, 0),
        ("discount", 0, 0, 5, 2),
        ("profit", 0, 0, 5, 2),
    ]
    assert_same_rows(run("cleaning_loss_report"), expected)


def test_dedupe_order_lines(run):
    deduplicated_df = run("dedupe_order_lines").selectExpr(
        "record_no", "day(landed_at)", "order_id", "n_copies"
    )
    assert_same_rows(
        deduplicated_df,
        [(1, 2, "O1", 2), (3, 1, "", 1), (4, 2, None, 1), (5, 2, "O1", 1)],
    )


def test_stream_window_sales(run):
    starts = [
        datetime(2025, 1, 2, *divmod(600 + minutes, 60)) for minutes in range(-8, 20, 2)
    ]
    counts = [1, 1, 1, 1, 2, 1, 1, 1, 1]
    expected = [
        (start, end, "East", n, Decimal(10 * n), n)
        for start, end, n in zip(starts, starts[5:], counts)
    ]
    assert_same_rows(run("stream_window_sales"), expected)


def test_format_findings_does_not_truncate_and_rounds_half_to_even(spark):
    rows = (
        [{}] * 1996 + [{"segment": "", "sales": "x"}] + [{"segment": "Corporate"}] * 3
    )
    rows += [{"order_id": ""}] * 1234 + [{"customer_id": None, "segment": "s" * 99}]
    reasons = f"Missing Customer ID | Invalid Segment: {'s' * 99}"
    expected = [
        ("rejections", "Missing Order ID", 1, "Missing Order ID: 1234 records"),
        ("rejections", reasons, 2, f"{reasons}: 1 records"),
        ("warnings", "Sales", 1, "Sales: 1 nulls (allowed)"),
        ("warnings", "Profit", 2, "Profit: 0 nulls (allowed)"),
        ("segments", "Consumer", 1, "Consumer: 1,996 (99.8%)"),
        ("segments", "Corporate", 2, "Corporate: 3 (0.2%)"),
        ("segments", None, 3, "None: 1 (0.0%)"),
    ]
    assert_same_rows(
        format_findings(validate(clean_sales(records(spark, *rows)))), expected
    )
