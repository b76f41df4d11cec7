from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import (
    LENIENT_PARSE_OPTIONS,
    ParseOptions,
    clean_sales,
)
from tallyhouse.operators.validation import (
    REJECTION_REASONS_COL,
    Rule,
    accepted_rows,
    rejected_rows,
    union_accepted_and_rejected,
    require_in,
    rule_failures,
    validate,
    validate_raw_records,
)
from tallyhouse.plans.maintenance import quarantine_with_raw_text
from tallyhouse.plans.quality import validate_strict
from tallyhouse.schema import SEGMENTS
from tests.builders import column, lines, records
from tests.compare import assert_same_rows, to_tuples


def test_rejection_reasons_are_concatenated_in_rule_order(spark):
    invalid_row = {
        "order_id": "",
        "customer_id": None,
        "order_date": "soon",
        "product_id": "",
        "segment": "VIP",
    }
    rows = [
        {},
        {"order_id": " ", "segment": ""},
        {"order_date": "2025-08-25"},
        {"segment": "consumer"},
        invalid_row,
    ]
    assert column(
        validate(clean_sales(records(spark, *rows))), REJECTION_REASONS_COL
    ) == [
        "",
        "",
        "Missing Order Date",
        "Invalid Segment: consumer",
        "Missing Order ID | Missing Customer ID | Missing Order Date | Missing Product ID | Invalid Segment: VIP",
    ]


def test_every_row_is_either_accepted_or_rejected(spark):
    validated_df = validate(
        clean_sales(records(spark, {}, {}, {"segment": None}, {"order_id": None}))
    )
    assert column(rejected_rows(validated_df), "record_no") == [4]
    assert_same_rows(
        union_accepted_and_rejected(
            accepted_rows(validated_df), rejected_rows(validated_df)
        ),
        validated_df,
    )


def test_parse_options_affect_only_ambiguous_values(spark):
    raw_df = records(
        spark,
        {
            "order_date": "2025-08-25",
            "segment": " home OFFICE",
            "discount": "0.2",
            "profit": "($5)",
        },
    )

    def parse_row(options):
        return to_tuples(
            clean_sales(raw_df, options).select(
                "order_date", "segment", "discount", "profit"
            )
        )[0]

    assert parse_row(ParseOptions()) == (None, " home OFFICE", Decimal("0.002"), 5)
    assert parse_row(LENIENT_PARSE_OPTIONS) == (
        date(2025, 8, 25),
        "Home Office",
        Decimal("0.002"),
        5,
    )
    assert parse_row(ParseOptions(parens="negate", bare_discount="fraction"))[2:] == (
        Decimal("0.2"),
        -5,
    )


def test_validate_raw_records_preserves_raw_values(spark):
    validated_df = validate_raw_records(
        records(spark, {"order_date": "soon", "city": ""}), clean_sales
    )
    assert to_tuples(
        validated_df.select("order_date", "city", REJECTION_REASONS_COL)
    ) == [("soon", "", "Missing Order Date")]


def test_validation_supports_custom_rules(spark):
    rules = [
        require_in("segment", SEGMENTS, "Bad: ", allow_null=False),
        Rule("too_large", F.col("sales") > 100),
    ]
    df = lines(
        spark,
        {"row_id": 1, "segment": None, "sales": 101},
        {"row_id": 2, "sales": None},
    )
    assert column(validate(df, rules), REJECTION_REASONS_COL) == [
        "Bad:  | too_large",
        "",
    ]
    assert to_tuples(rule_failures(df, rules, "row_id")) == [
        (1, "segment_valid"),
        (1, "too_large"),
    ]
    assert column(validate(df, []), REJECTION_REASONS_COL) == ["", ""]
    assert rule_failures(df, [], "row_id").isEmpty()


def test_strict_validation_flags_all_quarantined_records(spark, awkward_dir):
    rejected_ids = set(
        column(quarantine_with_raw_text(spark, awkward_dir), "record_no")
    )
    assert rejected_ids and rejected_ids < set(
        column(validate_strict(spark, awkward_dir), "record_no")
    )
