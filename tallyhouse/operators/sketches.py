"""Approximate aggregations using fixed-size, mergeable sketches, for tables where exact results are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index, format_month
from tallyhouse.operators.cells import FILTER_SETTING_COLUMNS, FilterSelections
from tallyhouse.session import get_parallelism

# 2**15 registers give a standard error below 0.6%, keeping errors under 5% even across millions of estimates.
_HLL_LG_CONFIG_K = 15


def limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count by cluster size rather than table size, since one task merges all partial sketches."""
    return df.coalesce(4 * get_parallelism(df.sparkSession))


def _distinct_sketch(column: str) -> Column:
    # Hash the values first so that empty strings are counted; the HLL sketch would otherwise skip them.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_LG_CONFIG_K
    )


def estimate_distinct_cube(lines_df: DataFrame) -> DataFrame:
    """Estimate distinct customers, products and orders for every filter combination by merging per-cell sketches."""
    key_cols = {
        "approx_customers": "customer_id",
        "approx_products": "product_id",
        "approx_orders": "order_id",
    }
    sketches = [_distinct_sketch(key).alias(name) for name, key in key_cols.items()]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in key_cols
    ]
    selections = FilterSelections(lines_df)
    cube_df = (
        selections.spread(selections.lines.groupBy("cell_no").agg(*sketches))
        .groupBy("setting_no")
        .agg(*estimates)
    )
    return selections.totals.join(cube_df, "setting_no").select(
        *FILTER_SETTING_COLUMNS, "n_rows", *key_cols
    )


def build_monthly_customer_sketches(lines_df: DataFrame) -> DataFrame:
    """Return the row count and an HLL sketch of customer IDs (at most 32 KiB) per region and month."""
    return lines_df.groupBy("region", month_index()).agg(
        F.count("*").alias("n_rows"), _distinct_sketch("customer_id").alias("customers")
    )


def estimate_active_customers(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly, trailing-year and all-time customers from ``build_monthly_customer_sketches`` output alone."""
    running_window = Window.partitionBy("region").orderBy("month_no")
    merged_sketch = F.hll_union_agg("customers")
    return sketches_df.select(
        "region",
        format_month(),
        "n_rows",
        F.hll_sketch_estimate("customers").alias("active_month"),
        F.hll_sketch_estimate(
            merged_sketch.over(running_window.rangeBetween(-11, 0))
        ).alias("active_year"),
        F.hll_sketch_estimate(merged_sketch.over(running_window)).alias(
            "active_to_date"
        ),
    )


def estimate_quantiles(
    df: DataFrame,
    by: str,
    measures: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate percentiles per group and measure, with a relative rank error of at most ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.count(name).alias("n_values"),
            F.percentile_approx(F.col(name).cast("double"), fractions, accuracy).alias(
                "estimates"
            ),
        ).alias(name)
        for name in measures
    ]
    return (
        limit_partitions(df)
        .groupBy(by)
        .agg(*summaries)
        .unpivot(by, list(measures), "measure", "summary")
        .select(
            by,
            "measure",
            "summary.n_values",
            F.posexplode("summary.estimates").alias("index", "estimate"),
        )
        .select(
            by,
            "measure",
            F.get(F.lit(list(percentiles)), "index").alias("pct"),
            "n_values",
            "estimate",
        )
    )


def find_heavy_hitters(
    df: DataFrame,
    key_cols: Sequence[str],
    min_support: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return all key values with relative frequency at least ``min_support``, and none below ``min_support - tolerance``.

    A single scan builds a frequent-items sketch per key. With n counters, the count error is at most
    3.5 / n of the total row count, so the sketch is sized to stay within half the tolerance.
    """
    max_items = math.ceil(1 / (min_support - tolerance))
    n_counters = math.ceil(8 / tolerance)
    sketches = [
        F.call_function(
            "approx_top_k", F.col(key), F.lit(max_items), F.lit(n_counters)
        ).alias(key)
        for key in key_cols
    ]
    return (
        limit_partitions(df)
        .agg(F.count("*").alias("n_total"), *sketches)
        .unpivot("n_total", list(key_cols), "key_name", "frequent")
        .select(
            "key_name",
            F.inline("frequent").alias("key_value", "approx_rows"),
            "n_total",
        )
        .filter(
            F.col("approx_rows") >= (min_support - tolerance / 2) * F.col("n_total")
        )
    )
