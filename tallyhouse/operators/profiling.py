"""Data profiling: column statistics, value frequencies, attribute conflicts and distribution drift."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType

from tallyhouse.functions.measures import ratio
from tallyhouse.sources.datasets import create_small_dataframe
from tallyhouse.workspace import materialize


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and ``column_value``, including nulls. The columns must share a type."""
    unpivoted = df.select(*columns).unpivot(
        [], list(columns), "column_name", "column_value"
    )
    return unpivoted.groupBy("column_name", "column_value").agg(
        F.count("*").alias("n_rows")
    )


def dimension_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of each column."""
    return value_counts(df, columns).drop("n_rows")


def _with_column_aggregates(counts: DataFrame, *aggregates: Column) -> DataFrame:
    """Join per-column aggregates onto the value counts. The broadcast side has one row per column."""
    return counts.join(
        F.broadcast(counts.groupBy("column_name").agg(*aggregates)), "column_name"
    )


def key_frequencies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each non-null key value's count and its share of the rows where that key is not null."""
    counts = value_counts(df, keys).filter(F.isnotnull("column_value"))
    return _with_column_aggregates(counts, F.sum("n_rows").alias("n_filled")).select(
        F.col("column_name").alias("key_name"),
        F.col("column_value").alias("key_value"),
        "n_rows",
        ratio("n_rows", "n_filled").alias("share"),
    )


def value_drift(
    history: DataFrame, feed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each value's share in both tables, and each column's total variation distance between them."""
    sources = {"history": history, "feed": feed}
    source_counts = [
        value_counts(df, columns).withColumnRenamed("n_rows", f"n_{name}")
        for name, df in sources.items()
    ]
    counts = (
        source_counts[0]
        .unionByName(source_counts[1], allowMissingColumns=True)
        .groupBy("column_name", "column_value")
        .agg(
            *(
                F.coalesce(F.sum(f"n_{name}"), F.lit(0)).alias(f"n_{name}")
                for name in sources
            )
        )
    )
    with_totals = _with_column_aggregates(
        materialize(counts, "drift"),
        *(F.sum(f"n_{name}").alias(name) for name in sources),
    )
    shares = with_totals.select(
        *counts.columns,
        *(ratio(f"n_{name}", name).alias(f"{name}_share") for name in sources),
    )
    return _with_column_aggregates(
        shares,
        (F.sum(F.abs(F.col("history_share") - F.col("feed_share"))) / 2).alias(
            "column_drift"
        ),
    )


def column_profile(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each column's null count, exact distinct count and range. Only ``measures`` are averaged."""
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)
    profiles = (
        value_counts(df, names)
        .groupBy("column_name")
        .agg(*_profile_aggregates(data_type, measures))
        for data_type, names in columns_by_type.items()
    )
    names = create_small_dataframe(
        df.sparkSession,
        [{"column_name": name} for name in df.columns],
        "column_name string",
    )
    return names.join(reduce(DataFrame.union, profiles), "column_name", "left").fillna(
        0, ["n_null", "n_distinct"]
    )


def _profile_aggregates(data_type: DataType, measures: Sequence[str]) -> list[Column]:
    """Return aggregates that profile a column from its value counts, so the table is scanned only once."""

    def value_if_type(expected_type: type, sql_type: str) -> Column:
        return (
            F.col("column_value")
            if isinstance(data_type, expected_type)
            else F.lit(None)
        ).cast(sql_type)

    numeric_value = F.when(
        F.col("column_name").isin(*measures), value_if_type(NumericType, "double")
    )
    date_value = value_if_type(DateType, "date")
    n_null = F.sum(F.when(F.isnull("column_value"), F.col("n_rows")).otherwise(0))
    return [
        n_null.alias("n_null"),
        F.count("column_value").alias("n_distinct"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.try_divide(
            F.sum(numeric_value * F.col("n_rows")), F.sum("n_rows") - n_null
        ).alias("mean_number"),
        F.min(date_value).alias("min_date"),
        F.max(date_value).alias("max_date"),
        F.max(F.length(value_if_type(StringType, "string"))).alias("max_length"),
    ]


def attribute_conflicts(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Find keys with more than one distinct attribute value, for each (key, attribute) column pair."""
    stack_args = [
        arg
        for key, attribute in pairs
        for arg in (F.lit(key), F.lit(attribute), F.col(key), F.col(attribute))
    ]
    group_keys = ["key_name", "attribute", "key_value"]
    unpivoted = df.select(
        F.stack(F.lit(len(pairs)), *stack_args).alias(*group_keys, "value")
    ).dropna()
    return (
        unpivoted.groupBy(*group_keys, "value")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_values"),
            F.sum("count").alias("n_rows"),
            F.min(F.struct(-F.col("count"), "value")).value.alias("usual_value"),
            (F.sum("count") - F.max("count")).alias("n_other"),
        )
        .filter(F.col("n_values") > 1)
    )
