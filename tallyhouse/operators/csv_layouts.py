"""Parse CSV files whose column layouts vary from file to file.

The input has one row per physical line: ``line_id``, ``file_name`` and ``line_text``. A file's
lowest ``line_id`` is its header. Only the headers are grouped by file; data lines are parsed in
their existing partitions, so parallelism scales with file size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import column_name, header_names, split_fields
from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.numbers import DECIMAL_PATTERN
from tallyhouse.functions.text import ascii_lower, full_match, null_if_empty
from tallyhouse.operators.joins import join_lookup
from tallyhouse.schema import FIELDS
from tallyhouse.workspace import materialize

# Bit flags for the candidate types in schema inference, narrowest first.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def file_headers(lines: DataFrame) -> DataFrame:
    """Materialize one row per file with ``file_name``, ``header_text`` and the parsed column ``names``."""
    headers = lines.groupBy("file_name").agg(
        F.min_by("line_text", "line_id").alias("header_text")
    )
    return materialize(
        headers.withColumn("names", header_names(F.col("header_text"))), "headers"
    )


def _record_lines(
    lines: DataFrame, headers: DataFrame, *header_columns: Column
) -> DataFrame:
    """Return the data lines split into ``fields``, with their header's column count as ``width``."""
    layouts = headers.select(
        "file_name",
        "header_text",
        F.array_size("names").alias("width"),
        *header_columns,
    )
    return (
        join_lookup(lines.filter(F.col("line_text") != ""), layouts, ["file_name"])
        .filter(~F.col("line_text").eqNullSafe(F.col("header_text")))
        .withColumn("fields", split_fields(F.col("line_text")))
    )


def parse_records(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str] = FIELDS
) -> DataFrame:
    """Extract ``columns`` from each record as strings, matched by header name, and add ``is_malformed``.

    A line is malformed if its quoting is invalid, which yields no values, or if its field count
    differs from its header's. Empty lines and repeated headers are skipped.
    """
    source_names = F.transform("names", column_name)
    positions = F.transform(
        F.lit(list(columns)),
        lambda name: (F.array_position(source_names, name) - 1).cast("int"),
    )
    values = F.transform(
        F.transform("positions", lambda position: F.get("fields", position)),
        null_if_empty,
    )
    records = _record_lines(lines, headers, positions.alias("positions")).select(
        *lines.columns,
        (~F.array_size("fields").eqNullSafe(F.col("width"))).alias("is_malformed"),
        # The generator blocks predicate pushdown, so the optimizer does not inline the split into every filter.
        F.explode(F.array(values)).alias("values"),
    )
    value_columns = [
        F.get("values", index).alias(name) for index, name in enumerate(columns)
    ]
    return records.select(*lines.columns, *value_columns, "is_malformed")


def infer_types(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Infer the narrowest type for each file and column, using only well-formed lines."""
    well_formed = F.when(F.array_size("fields") == F.col("width"), F.col("fields"))
    values = (
        _record_lines(lines, headers)
        .select("file_name", F.posexplode(well_formed).alias("position", "value"))
        .filter(F.col("value") != "")
    )
    column_stats = values.groupBy("file_name", "position").agg(
        F.count("*").alias("n_values"),
        F.bit_and(_compatible_type_mask(F.col("value"))).alias("fitting"),
    )
    candidate_types = [
        F.when(F.col("fitting").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    header_columns = headers.select(
        "file_name", F.posexplode("names").alias("position", "header_name")
    )
    return header_columns.join(column_stats, ["file_name", "position"], "left").select(
        "file_name",
        (F.col("position") + 1).alias("field_no"),
        "header_name",
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
    )


def _compatible_type_mask(value: Column) -> Column:
    def bitmask(*type_names: str) -> int:
        return sum(_TYPE_BITS[name] for name in type_names)

    integer_mask = (
        F.when(value.try_cast("int").isNotNull(), bitmask("int", "bigint", "double"))
        .when(value.try_cast("bigint").isNotNull(), bitmask("bigint", "double"))
        .otherwise(bitmask("double"))
    )
    # Signs, the decimal point and digits sort from "+" to just before ":", so a cheap range check rejects most text.
    return (
        F.when(~value.between("+", ":"), 0)
        .when(full_match(value, "[+-]?[0-9]++"), integer_mask)
        .when(full_match(value, DECIMAL_PATTERN), bitmask("double"))
        .when(parse_iso_date(value).isNotNull(), bitmask("date"))
        .otherwise(0)
    )


def match_columns(headers: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Match features and label to each file's header, ignoring case, and suggest similar names for missing ones.

    ``can_fit`` is true if the file has the label and at least one feature.
    """

    def find_header(expected: Column) -> Column:
        matches = F.filter(
            "names", lambda name: ascii_lower(name) == ascii_lower(expected)
        )
        return F.try_element_at(matches, F.lit(-1))

    def is_substring_match(name: Column) -> Column:
        actual = ascii_lower(name)
        expected = ascii_lower(F.col("wanted"))
        return (name != "") & (actual.contains(expected) | expected.contains(actual))

    can_fit = find_header(F.lit(label)).isNotNull() & F.exists(
        F.lit(list(features)), lambda name: find_header(name).isNotNull()
    )
    suggestions = F.array_join(F.filter("names", is_substring_match), " | ")
    return (
        headers.select(
            "*",
            can_fit.alias("can_fit"),
            F.explode(F.lit([*features, label])).alias("wanted"),
        )
        .withColumn("found_name", find_header(F.col("wanted")))
        .withColumn(
            "suggestions", F.when(F.isnull("found_name"), suggestions).otherwise("")
        )
        .select("file_name", "wanted", "found_name", "suggestions", "can_fit")
    )
