"""Parsers for spreadsheet-formatted and hand-entered numbers. Malformed or overflowing values become null."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import full_match, null_if_empty, without
from tallyhouse.schema import AMOUNT_TYPE, FRACTION_TYPE

ParensMode = Literal["strip", "negate"]
BareDiscountMode = Literal["percent", "fraction"]

# Matches an ASCII decimal, capturing its sign, integer digits, fractional digits and exponent.
DECIMAL_PATTERN = r"([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?"
_PADDED_DECIMAL_PATTERN = rf" *+{DECIMAL_PATTERN} *+"
_PLAIN_DECIMAL_PATTERN = r"-?[0-9]++\.?[0-9]*+"
_PLAIN_INTEGER_PATTERN = r"-?[0-9]++"


def _guard_decimal_range(text: Column, value: Column) -> Column:
    """Return ``value`` if ``text`` is a decimal in the supported range, zero on underflow, otherwise null.

    Exact arithmetic on an input such as ``1e-99999999`` would expand all of its digits.
    """
    abs_value = F.abs(text.try_cast("double"))
    return F.when(
        full_match(text, _PADDED_DECIMAL_PATTERN),
        F.when(abs_value < 1e-9, "0").when(abs_value < 1e20, value),
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional sign, exponent and surrounding spaces, rounding half up to four places."""
    sanitized = F.when(full_match(text, _PLAIN_DECIMAL_PATTERN), text).otherwise(
        _guard_decimal_range(text, text)
    )
    return sanitized.try_cast(AMOUNT_TYPE)


def parse_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse a decimal and truncate toward zero. Truncation is done on the string, so nothing is rounded first."""
    # A higher-order function keeps the rare case out of codegen. Inlining it makes the generated
    # record-cleaning method too large for the JVM to JIT-compile, which doubles the cleaning time.
    truncated = F.transform(F.array(text), _integer_digits)[0]
    return (
        F.when(full_match(text, _PLAIN_INTEGER_PATTERN), text)
        .otherwise(truncated)
        .try_cast(sql_type)
    )


def _integer_digits(text: Column) -> Column:
    sign, integer, fraction, exponent = (
        F.regexp_extract(text, DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    n_digits = F.length(integer) + F.coalesce(
        null_if_empty(exponent).try_cast("int"), F.lit(0)
    )
    return _guard_decimal_range(
        text,
        F.concat(sign, F.lit("0"), F.rpad(F.concat(integer, fraction), n_digits, "0")),
    )


def parse_money(text: Column) -> Column:
    """Parse a currency amount such as ``$1,234.50``."""
    return parse_decimal(without(text, "$,"))


def parse_accounting(text: Column, parens: ParensMode = "strip") -> Column:
    """Parse an accounting-format amount: ``($12.50)`` is 12.5 with ``strip`` and -12.5 with ``negate``."""
    amount = parse_decimal(without(text, "$,()"))
    if parens == "strip":
        return amount
    if parens == "negate":
        return negate_parenthesized(amount, text)
    raise ValueError(f"parens must be 'strip' or 'negate', not {parens!r}")


def negate_parenthesized(amount: Column, text: Column) -> Column:
    """Make ``amount`` negative if its source text contains an opening parenthesis."""
    return F.when(text.contains("("), -F.abs(amount)).otherwise(amount)


def parse_percent(text: Column, bare: BareDiscountMode = "percent") -> Column:
    """Parse a percentage into a fraction. ``bare`` controls how a number without a ``%`` sign is interpreted."""
    if bare not in ("percent", "fraction"):
        raise ValueError(f"bare must be 'percent' or 'fraction', not {bare!r}")
    divisor = (
        F.lit(100)
        if bare == "percent"
        else F.when(text.contains("%"), 100).otherwise(1)
    )
    return (parse_decimal(without(text, "%")) / divisor).try_cast(FRACTION_TYPE)
