"""Date and month expressions, independent of the session's time zone, locale and parser policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import full_match

_MONTH_NAMES = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
_YEAR = "(?!0000)[0-9]{4}"


def parse_slashed_date(text: Column) -> Column:
    """Parse an ``M/d/yyyy`` date such as ``3/9/2025``, returning null if invalid."""
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    year_month_day = F.concat_ws("-", F.substring_index(text, "/", -1), month_and_day)
    return F.when(
        full_match(text, "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR), year_month_day
    ).try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(full_match(text, _YEAR + "-[0-9]{2}-[0-9]{2}"), text).try_cast("date")


def parse_short_year_date(text: Column, max_year: int = 2068) -> Column:
    """Parse a ``d-MMM-yy`` date such as ``12-Mar-25`` into the 100 years ending at ``max_year``; null if invalid."""
    year = max_year - F.pmod(max_year - F.substring(text, -2, 2).try_cast("int"), 100)
    month = F.find_in_set(F.upper(F.substring(text, -6, 3)), F.lit(_MONTH_NAMES))
    year_month_day = F.concat_ws("-", year, month, F.substring_index(text, "-", 1))
    return F.when(
        full_match(text, "[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}"), year_month_day
    ).try_cast("date")


def parse_any_date(text: Column) -> Column:
    """Parse a date in any of the three source formats."""
    return F.coalesce(
        parse_slashed_date(text), parse_iso_date(text), parse_short_year_date(text)
    )


def month_index(date: Column | str = "order_date") -> Column:
    """Return months since year 0. The index is cheap to compute and group by, and consecutive months differ by one."""
    return (F.year(date) * 12 + F.month(date) - 1).alias("month_no")


def format_month(index: Column | str = "month_no") -> Column:
    """Format a month index as ``yyyy-MM``, preserving nulls."""
    index = F.col(index) if isinstance(index, str) else index
    year = F.floor(index / 12).cast("string")
    month = (F.pmod(index, 12) + 1).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month, 2, "0")).alias(
        "order_month"
    )
