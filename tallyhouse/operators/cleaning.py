"""Parse raw sales records into typed order lines. Other columns pass through unchanged."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import dates, numbers
from tallyhouse.functions.display import label
from tallyhouse.functions.text import ascii_lower, null_if_empty
from tallyhouse.schema import SEGMENTS, TEXT_FIELDS


@dataclass(frozen=True)
class ParseOptions:
    """Options for parsing ambiguous values. The defaults match the existing warehouse load.

    ``parens``: whether a parenthesized profit has its parentheses stripped or is negated.
    ``bare_discount``: whether a discount without ``%`` is a percentage or already a fraction.
    ``iso_dates``: whether to accept ``yyyy-MM-dd`` in addition to each date column's default format.
    ``loose_segments``: whether to normalize the padding and case of known segments.
    ``only_iso_dates``: whether to accept ``yyyy-MM-dd`` instead of the default formats.
    """

    parens: numbers.ParensMode = "strip"
    bare_discount: numbers.BareDiscountMode = "percent"
    iso_dates: bool = False
    loose_segments: bool = False
    only_iso_dates: bool = False


DEFAULT_PARSE_OPTIONS = ParseOptions()
LENIENT_PARSE_OPTIONS = ParseOptions(iso_dates=True, loose_segments=True)
FEED_PARSE_OPTIONS = ParseOptions(bare_discount="fraction", only_iso_dates=True)


def _text_expressions() -> dict[str, Column]:
    return {name: null_if_empty(F.col(name)) for name in TEXT_FIELDS}


def cleaning_expressions(
    reading: ParseOptions = DEFAULT_PARSE_OPTIONS,
) -> dict[str, Column]:
    """Return the parsing expression for each of the 21 fields."""
    expressions = _text_expressions() | {
        "row_id": numbers.parse_integer(F.col("row_id"), "bigint"),
        "order_date": dates.parse_slashed_date(F.col("order_date")),
        "ship_date": dates.parse_short_year_date(F.col("ship_date")),
        "sales": numbers.parse_money(F.col("sales")),
        "quantity": numbers.parse_integer(F.col("quantity")),
        "discount": numbers.parse_percent(F.col("discount"), reading.bare_discount),
        "profit": numbers.parse_accounting(F.col("profit"), reading.parens),
    }
    if reading.iso_dates or reading.only_iso_dates:
        for name in ("order_date", "ship_date"):
            iso_date = dates.parse_iso_date(F.col(name))
            expressions[name] = (
                iso_date
                if reading.only_iso_dates
                else F.coalesce(expressions[name], iso_date)
            )
    if reading.loose_segments:
        canonical_segment = label(
            ascii_lower(F.trim("segment")),
            {segment.lower(): segment for segment in SEGMENTS},
        )
        expressions["segment"] = F.coalesce(canonical_segment, expressions["segment"])
    return expressions


def clean_sales(
    records: DataFrame, reading: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> DataFrame:
    """Replace all 21 fields with typed values. Empty and unparseable values become null; nothing is trimmed."""
    return records.withColumns(cleaning_expressions(reading))


def clean_feed(feed: DataFrame) -> DataFrame:
    """Parse the feed's ``yyyy-MM-dd`` dates and convert empty strings to null. Numeric columns are already typed."""
    parsed_dates = {
        name: dates.parse_iso_date(F.col(name)) for name in ("order_date", "ship_date")
    }
    return feed.withColumns(_text_expressions() | parsed_dates)


def clean_with_alternate_values(records: DataFrame) -> DataFrame:
    """Clean records with the default options, and add ``signed_profit`` and ``discount_fraction``.

    The extra columns treat parenthesized profits as negative and discounts without ``%`` as fractions.
    """
    raw = records.withColumns(
        {
            "_profit_text": F.col("profit"),
            "discount_fraction": numbers.parse_percent(F.col("discount"), "fraction"),
        }
    )
    signed_profit = numbers.negate_parenthesized(F.col("profit"), F.col("_profit_text"))
    return (
        clean_sales(raw).withColumn("signed_profit", signed_profit).drop("_profit_text")
    )


def with_parsed_dates(records: DataFrame) -> DataFrame:
    """Parse both date columns from any supported format, and add ``order_month`` and ``ship_days``."""
    parsed = records.withColumns(
        {
            name: dates.parse_any_date(F.col(name))
            for name in ("order_date", "ship_date")
        }
    )
    return with_month(parsed).withColumn(
        "ship_days", F.datediff("ship_date", "order_date")
    )


def with_month(lines: DataFrame, date_column: str = "order_date") -> DataFrame:
    """Add ``order_month``, which is ``date_column`` formatted as ``yyyy-MM``."""
    return lines.withColumn(
        "order_month", dates.format_month(dates.month_index(date_column))
    )
