"""Locale-independent formatting of dashboard values. Rounding is half away from zero unless noted."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import null_if_empty


def format_number(number: Column, places: int = 0) -> Column:
    """Format a number with thousands separators, such as ``1,235``."""
    # The cast rounds half up and has no negative zero; format_number alone rounds half to even.
    return F.format_number(number.cast(f"decimal(38,{places})"), places)


def format_dollars(amount: Column, places: int = 0) -> Column:
    """Format a dollar amount with thousands separators, such as ``$1,235`` or ``$-1,234.50``."""
    return F.concat(F.lit("$"), format_number(amount, places))


def format_percent(numerator: Column, denominator: Column, places: int = 1) -> Column:
    """Format the ratio of two decimals as a percentage such as ``-2.5%``; zero unless ``denominator`` is positive.

    The quotient is truncated exactly at one extra decimal place to avoid double rounding.
    """
    factor = 10 ** (places + 1)
    scaled = numerator * (100 * factor)
    truncated = F.when(
        denominator > 0, (scaled - scaled % denominator) / denominator / factor
    ).otherwise(0)
    return F.concat(truncated.cast(f"decimal(38,{places})").cast("string"), F.lit("%"))


def format_count_percent(count: Column, total: Column) -> Column:
    """Format a count ratio as a one-decimal percentage such as ``50.0%``. Rounds half to even, like the load log."""
    # A quotient that is not a tie is at least 1 / (20 * total) from one, so this precision rounds like the exact value.
    return F.concat(
        F.bround(count.cast("decimal(15,0)") * 100 / total.cast("decimal(15,0)"), 1),
        F.lit("%"),
    )


def label(
    value: Column, mapping: Mapping[object, str], default: str | None = None
) -> Column:
    """Map a value to its label, falling back to ``default`` for null or unmapped values."""
    branches = [F.when(value == key, text) for key, text in mapping.items()]
    return F.coalesce(*branches, F.lit(default))


def profit_label(profit: Column) -> Column:
    """Label profit as positive or negative. Zero counts as positive."""
    return F.when(profit >= 0, "positive").otherwise("negative")


def tier_badge(tier: Column) -> Column:
    """Return the badge style for a customer tier."""
    return label(tier, {"VIP": "positive", "Regular": "neutral"}, "negative")


def display_name(name: Column, identifier: Column) -> Column:
    """Return the name, falling back to the identifier if the name is null or empty."""
    return F.coalesce(null_if_empty(name), identifier)
