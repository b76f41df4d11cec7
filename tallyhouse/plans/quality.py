"""Parsing and data quality reports for the sales export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import quality
from tallyhouse.operators.cleaning import (
    clean_sales,
    with_parsed_dates,
    clean_with_alternate_values,
)
from tallyhouse.operators.validation import (
    IS_REJECTED_COL,
    REJECTION_REASONS_COL,
    Rule,
    accepted_rows,
    rule_failures,
    strict_rules,
    validate,
    validate_raw_records,
)
from tallyhouse.schema import MEASURES
from tallyhouse.sources.datasets import read_export, read_feed


def _read_validated_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(clean_sales(read_export(spark, data_dir)))


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts as the load does, adding signed profit and a discount that leaves fractions unscaled."""
    amounts_df = clean_with_alternate_values(read_export(spark, data_dir))
    return amounts_df.select(
        "record_no", *MEASURES, "signed_profit", "discount_fraction"
    )


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates in any supported format and derive the order month and days to ship."""
    parsed_df = with_parsed_dates(read_export(spark, data_dir))
    return parsed_df.select(
        "record_no", "order_date", "ship_date", "order_month", "ship_days"
    )


def validate_strict(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Return one row per record and failed rule. The default rules are stricter than the load's."""
    cleaned_df = clean_sales(read_export(spark, data_dir))
    return rule_failures(
        cleaned_df, strict_rules() if rules is None else rules, "record_no"
    )


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each column that cleaning silently sets to null or likely parses incorrectly."""
    return quality.parse_outcome_counts(read_export(spark, data_dir))


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a load in one row: counts, rates, distinct IDs, date range, null amounts and sales statistics."""
    return quality.quality_summary(_read_validated_export(spark, data_dir))


def formatted_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the load summary as text, with rates and amounts rounded to two decimal places."""
    return quality.format_quality_summary(load_quality_report(spark, data_dir))


def formatted_load_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the load report's detail sections: rejections, null amount warnings and segment shares."""
    return quality.format_findings(_read_validated_export(spark, data_dir))


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank combinations of rejection reasons by record count."""
    return quality.rejection_breakdown(_read_validated_export(spark, data_dir))


def check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load's critical and warning checks on the records before and after validation."""
    return quality.load_checks(_read_validated_export(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of accepted records by customer segment."""
    return quality.segment_distribution(
        accepted_rows(_read_validated_export(spark, data_dir))
    )


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five accepted and the first five rejected records."""
    flagged_df = validate_raw_records(read_export(spark, data_dir), clean_sales).drop(
        REJECTION_REASONS_COL
    )
    preview_df = validate(clean_sales(quality.preview_records(flagged_df, "record_no")))
    id_columns = ("row_id", "order_id", "customer_id", "product_id")
    return preview_df.select(
        "record_no",
        IS_REJECTED_COL,
        *id_columns,
        "segment",
        "sales",
        "profit",
        REJECTION_REASONS_COL
    )


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rejections by landing date and rule to show when and why data quality drops."""
    return quality.daily_quality(_read_validated_export(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly feed latency and the number of rows that miss the two-minute refresh."""
    return quality.feed_lateness(read_feed(spark, data_dir))
