"""Exact percentiles from histograms. Spark's built-in ``percentile`` collects all of a group's values in one task."""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import materialize

_BINS = 16_384
_LOG_BINS_PER_UNIT = 512


def percentile(
    df: DataFrame, value: Column, fraction: Fraction, weight: Column | int = 1
) -> float | None:
    """Return the linearly interpolated percentile of ``value``, using ``weight`` as each row's frequency."""
    return _value_at_rank(df, value, weight, lambda n_values: fraction * (n_values - 1))


def discrete_percentile(
    df: DataFrame, value: Column, fraction: Fraction
) -> float | None:
    """Return the smallest value with at least ``fraction`` of all values at or below it."""
    return _value_at_rank(
        df,
        value,
        1,
        lambda n_values: Fraction(max(math.ceil(fraction * n_values) - 1, 0)),
    )


def _value_at_rank(
    df: DataFrame,
    value: Column,
    weight: Column | int,
    rank_fn: Callable[[int], Fraction],
) -> float | None:
    """Find the value at a given rank by iteratively refining the histogram bin that contains it.

    Each pass is one aggregation with a bounded result size. Two or three passes suffice for billions of values.
    """
    number = F.col("number")
    values_df = df.select(
        value.cast("double").alias("number"), F.lit(weight).alias("weight")
    )
    log_scaled = F.signum(number) * F.log1p(F.abs(number)) * _LOG_BINS_PER_UNIT
    bin_mins, bin_maxes, bin_counts = _histogram(
        values_df.filter(number.isNotNull() & ~F.isnan(number)), log_scaled
    )
    if not len(bin_counts):
        return None
    rank, rank_fraction = divmod(rank_fn(int(bin_counts.sum())), 1)
    while True:
        cumulative_counts = bin_counts.cumsum()
        index = int(np.searchsorted(cumulative_counts, rank, side="right"))
        low = float(bin_mins[index])
        high = float(bin_maxes[index])
        if rank == cumulative_counts[index] - 1:
            return (
                high + float(rank_fraction) * (float(bin_mins[index + 1]) - high)
                if rank_fraction
                else high
            )
        if low == high:
            return low
        rank -= int(cumulative_counts[index] - bin_counts[index])
        bin_mins, bin_maxes, bin_counts = _histogram(
            values_df.filter(number.between(low, high)),
            (number - low) / (high - low) * _BINS,
        )


def _histogram(values_df: DataFrame, scaled_value: Column) -> list[np.ndarray]:
    """Bin by ``floor(scaled_value)`` and return each bin's minimum, maximum and total weight, in ascending order."""
    bins_df = values_df.groupBy(F.floor(scaled_value)).agg(
        F.min("number").alias("low"),
        F.max("number").alias("high"),
        F.sum("weight").alias("size"),
    )
    return [
        column.to_numpy()
        for column in bins_df.select("low", "high", "size")
        .toArrow()
        .sort_by("low")
        .columns
    ]


def group_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    fractions: Mapping[str, float],
    bucket_bits: int = 18,
) -> DataFrame:
    """Compute interpolated percentiles of an integer column per group, with one column per entry in ``fractions``.

    Values are counted in buckets of ``2 ** bucket_bits`` consecutive integers, and only buckets that
    contain a target rank are sorted. Work per task depends on the value range, not the row count.
    """
    bucketed_df = df.select(
        group_col, value_col, F.shiftright(value_col, bucket_bits).alias("bucket")
    )
    positions = {
        name: fraction * (F.col("n_group") - 1) for name, fraction in fractions.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (F.col("n_before") <= rank) & (rank < F.col("n_before") + F.col("n"))

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(F.when(contains_rank(rank), F.col(value_col)))
            for rank in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * (position - F.floor(position))

    group_window = Window.partitionBy(group_col)
    target_buckets_df = (
        bucketed_df.groupBy(group_col, "bucket")
        .agg(F.count("bucket").alias("n"))
        .withColumn("n_group", F.sum("n").over(group_window))
        .withColumn(
            "n_before", F.sum("n").over(group_window.orderBy("bucket")) - F.col("n")
        )
        .filter(
            reduce(
                or_,
                (
                    contains_rank(F.floor(pos)) | contains_rank(F.ceil(pos))
                    for pos in positions.values()
                ),
            )
        )
    )
    offset_in_bucket = F.sum("n").over(
        Window.partitionBy(group_col, "bucket").orderBy(value_col)
    ) - F.col("n")
    return (
        join_lookup(
            bucketed_df,
            materialize(target_buckets_df.drop("n"), "buckets"),
            [group_col, "bucket"],
        )
        .groupBy(group_col, "bucket", "n_group", "n_before", value_col)
        .agg(F.count("*").alias("n"))
        .withColumn("n_before", F.col("n_before") + offset_in_bucket)
        .groupBy(group_col, "n_group")
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
        .drop("n_group")
    )
