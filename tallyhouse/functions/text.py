"""Exact, locale-independent helpers for string columns."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def without(text: Column, characters: str) -> Column:
    """Remove every occurrence of the given characters."""
    # Unlike translate, replace operates on bytes and does not copy the string when there is no match.
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that homoglyphs such as the Kelvin sign stay distinct."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
