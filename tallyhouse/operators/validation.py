"""Validation rules for order lines, and helpers to split rows into accepted and rejected sets.

Each rule is a pair of column expressions, so validation is a single projection in both batch and streaming queries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schema import SEGMENTS

REJECTION_REASONS_COL = "rejection_reasons"
IS_REJECTED_COL = "is_rejected"


@dataclass(frozen=True, eq=False)
class Rule:
    """A row-level validation rule. A row fails when ``fails`` is true; null counts as passing."""

    name: str
    fails: Column
    message: Column | str | None = None

    @property
    def reason(self) -> Column:
        """The message (defaulting to the rule name) for failing rows; null for passing rows."""
        return F.when(self.fails, self.name if self.message is None else self.message)


def require_not_null(column: str, message: str | None = None) -> Rule:
    return Rule(f"{column}_not_null", F.isnull(column), message)


def require_in(
    column: str,
    allowed_values: Sequence[str],
    prefix: str = "",
    allow_null: bool = True,
) -> Rule:
    """Build an allowed-values rule whose message is ``prefix`` followed by the invalid value."""
    is_invalid = F.coalesce(~F.col(column).isin(*allowed_values), F.lit(not allow_null))
    return Rule(f"{column}_valid", is_invalid, F.concat_ws("", F.lit(prefix), column))


def default_load_rules() -> list[Rule]:
    """Return the rules for loading an order line into the warehouse, with the messages stored for rejected rows."""
    return [
        require_not_null("order_id", "Missing Order ID"),
        require_not_null("customer_id", "Missing Customer ID"),
        require_not_null("order_date", "Missing Order Date"),
        require_not_null("product_id", "Missing Product ID"),
        require_in("segment", SEGMENTS, "Invalid Segment: "),
    ]


def strict_rules() -> list[Rule]:
    """Return rules that also reject the blank IDs, missing amounts and invalid values the load rules allow."""
    id_cols = ("order_id", "customer_id", "product_id")
    required_cols = (
        "order_date",
        "ship_date",
        "sales",
        "quantity",
        "discount",
        "profit",
    )
    return [
        *(
            Rule(f"{name}_blank", F.isnull(name) | (F.trim(name) == ""))
            for name in id_cols
        ),
        *(Rule(f"{name}_missing", F.isnull(name)) for name in required_cols),
        Rule(
            "segment_invalid", require_in("segment", SEGMENTS, allow_null=False).fails
        ),
        Rule("ship_before_order", F.col("ship_date") < F.col("order_date")),
        Rule("discount_out_of_range", ~F.col("discount").between(0, 1)),
    ]


def validate(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``rejection_reasons`` (the messages of failed rules, in rule order) and ``is_rejected``."""
    rules = default_load_rules() if rules is None else rules
    with_reasons_df = df.withColumn(
        REJECTION_REASONS_COL, F.concat_ws(" | ", *(rule.reason for rule in rules))
    )
    return with_reasons_df.withColumn(
        IS_REJECTED_COL, F.col(REJECTION_REASONS_COL) != ""
    )


def validate_raw_records(
    raw_df: DataFrame,
    clean_fn: Callable[[DataFrame], DataFrame],
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Validate records on their cleaned values while preserving the raw value of every column."""
    with_original_df = raw_df.withColumn("_as_sent", F.struct(*raw_df.columns))
    return validate(clean_fn(with_original_df), rules).select(
        "_as_sent.*", REJECTION_REASONS_COL, IS_REJECTED_COL
    )


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the validation columns."""
    return validated_df.filter(~F.col(IS_REJECTED_COL)).drop(
        REJECTION_REASONS_COL, IS_REJECTED_COL
    )


def rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reasons."""
    return validated_df.filter(IS_REJECTED_COL).drop(IS_REJECTED_COL)


def union_accepted_and_rejected(
    accepted_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Union accepted and rejected rows, restoring the validation columns for reports over both stored tables."""
    passed_df = accepted_df.withColumns(
        {REJECTION_REASONS_COL: F.lit(""), IS_REJECTED_COL: F.lit(False)}
    )
    return passed_df.unionByName(
        rejected_df.withColumn(IS_REJECTED_COL, F.lit(True)), allowMissingColumns=True
    )


def rule_failures(df: DataFrame, rules: Sequence[Rule], key_col: str) -> DataFrame:
    """Return one row per rule violation, with the record's ``key_col`` and the ``rule_name``."""
    outcomes = F.array(*(F.when(rule.fails, rule.name) for rule in rules)).cast(
        "array<string>"
    )
    return df.select(key_col, F.explode(outcomes).alias("rule_name")).filter(
        F.isnotnull("rule_name")
    )
