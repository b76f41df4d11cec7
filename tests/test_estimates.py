"""Test that estimates and samples match DuckDB's exact results within their stated error bounds."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.draws import exponential_draw
from tallyhouse.operators.sampling import (
    prefilter_sample_candidates,
    resample_keys,
    stratified_sample,
)
from tallyhouse.operators.sketches import find_heavy_hitters
from tallyhouse.plans import estimates
from tallyhouse.plans.profiling_sql import KEY_FREQUENCIES
from tallyhouse.schema import MEASURES
from tallyhouse.sources.datasets import read_history
from tests.builders import column
from tests.compare import assert_same_rows, run_sql, to_tuples


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, data_root, awkward_dir, empty_dir):
    return {
        "large": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def assert_counts_are_close(estimated, exact):
    """Assert that the last three columns (distinct counts) are within tolerance and the others match exactly."""
    actual, expected = (
        {row[:-3]: row[-3:] for row in to_tuples(rows)} for rows in (estimated, exact)
    )
    assert actual.keys() == expected.keys()
    for key, counts in expected.items():
        assert all(
            estimate >= 1 and abs(estimate - count) <= 0.03 * count + 1
            for estimate, count in zip(actual[key], counts)
        )


def is_within_sampling_error(count, expected):
    return abs(count - expected) <= 5 * math.sqrt(expected) + 5


def test_distinct_cube(spark, folder):
    query = """SELECT grouping(category, region, segment, month), category, region, segment, month, count(*),
                      count(DISTINCT customer_id), count(DISTINCT product_id), count(DISTINCT order_id)
               FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM sales_history)
               GROUP BY CUBE (category, region, segment, month) HAVING count(*) > 0"""
    assert_counts_are_close(
        estimates.approx_distinct_cube(spark, folder), run_sql(query, folder)
    )


def test_active_customers(spark, folder):
    query = """WITH months AS (SELECT region, date_trunc('month', order_date) AS first_day, count(*) AS n_rows
                               FROM sales_history GROUP BY ALL),
               seen AS (SELECT months.*, customer_id, date_diff('month', order_date, first_day) AS age
                        FROM months JOIN sales_history AS line ON line.region IS NOT DISTINCT FROM months.region)
               SELECT region, strftime(first_day, '%Y-%m'), n_rows, count(DISTINCT customer_id) FILTER (age = 0),
                      count(DISTINCT customer_id) FILTER (age < 12), count(DISTINCT customer_id)
               FROM seen WHERE age >= 0 GROUP BY ALL"""
    assert_counts_are_close(
        estimates.approx_active_customers(spark, folder), run_sql(query, folder)
    )


def test_quantiles(spark, folder):
    values = defaultdict(list)
    for measure in MEASURES:
        query = f"SELECT category, {measure} FROM sales_history WHERE {measure} IS NOT NULL ORDER BY 2"
        for category, value in to_tuples(run_sql(query, folder)):
            values[category, measure].append(float(value))
    rows = to_tuples(estimates.approx_quantiles(spark, folder))
    assert Counter(row[:3] for row in rows) == {
        (*key, pct): 1 for key in values for pct in (5, 25, 50, 75, 95)
    }
    for category, measure, pct, n_values, estimate in rows:
        sorted_values = values[category, measure]
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert n_values == len(sorted_values) and lower_rank < upper_rank
        assert (
            lower_rank <= (pct + 0.1) / 100 * n_values + 1
            and upper_rank >= (pct - 0.1) / 100 * n_values - 1
        )


def test_heavy_hitter_keys(spark, folder):
    exact = {
        (name, value): (n_rows, share)
        for name, value, n_rows, share in to_tuples(run_sql(KEY_FREQUENCIES, folder))
    }
    estimated = {
        row[:2]: row[2:]
        for row in to_tuples(estimates.heavy_hitter_keys(spark, folder))
    }
    assert {
        key for key, (_, share) in exact.items() if share >= 0.005
    } <= estimated.keys()
    for key, (approx_rows, n_total) in estimated.items():
        assert (
            exact[key][1] >= 0.004
            and abs(approx_rows - exact[key][0]) <= 0.001 * n_total
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 1000 < 5 THEN 'just in' WHEN id % 1001 BETWEEN 5 AND 8 THEN 'just out' ELSE string(id) END"
    (heavy_hitter,) = find_heavy_hitters(
        spark.range(1_000_000).selectExpr(f"{key_expr} AS key"), ["key"]
    ).collect()
    assert (
        heavy_hitter.key_value == "just in"
        and abs(heavy_hitter.approx_rows - 5000) <= 500
    )


def test_resampled_keys(spark, folder):
    exact = {row[:2]: row[2] for row in to_tuples(run_sql(KEY_FREQUENCIES, folder))}
    draw_counts = {
        row[:3]: row[3] for row in to_tuples(estimates.resample_keys(spark, folder))
    }
    assert all(
        is_within_sampling_error(draw_counts.get((*key, False), 0), 0.95 * n_rows)
        for key, n_rows in exact.items()
    )
    assert {key[:2] for key in draw_counts if not key[2]} <= exact.keys()
    n_rows = sum(exact.values()) / 2
    for key_name, prefix in (("customer_id", "CUST"), ("product_id", "PROD")):
        new_key_counts = {
            value: n
            for (name, value, is_new), n in draw_counts.items()
            if name == key_name and is_new
        }
        assert all(
            re.fullmatch(prefix + "-[0-9a-f]{6}", value) for value in new_key_counts
        )
        assert is_within_sampling_error(sum(new_key_counts.values()), 0.05 * n_rows)
        assert is_within_sampling_error(
            sum(n for key, n in draw_counts.items() if key[0] == key_name), n_rows
        )


def test_hot_key_spanning_multiple_blocks_is_resampled_proportionally(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 100)) AS key"
    )
    resampled_df = resample_keys(df, {"key": "NEW-"})
    assert is_within_sampling_error(
        column(resampled_df.filter("key_value = 'hot'"), "n_draws")[0], 190_000
    )
    assert_same_rows(resample_keys(df.repartition(3), {"key": "NEW-"}), resampled_df)


def test_scatter_sample(spark, folder):
    sample_df = estimates.scatter_sample(spark, folder)
    sampled_rows = to_tuples(sample_df)
    complete_rows = to_tuples(
        read_history(spark, folder)
        .dropna(subset=list(MEASURES))
        .select(*sample_df.columns[:-2])
    )
    assert not Counter(row[:-2] for row in sampled_rows) - Counter(complete_rows)
    for category in {row[0] for row in complete_rows}:
        sample, stratum = (
            [row for row in rows if row[0] == category]
            for rows in (sampled_rows, complete_rows)
        )
        assert len(sample) == min(500, len(stratum))
        assert {row[-2:] for row in sample} == {
            (len(stratum), len(stratum) / len(sample))
        }
        for index in map(
            sample_df.columns.index, ("sales", "discount", "profit", "order_date")
        ):
            sample_values, stratum_values = (
                sorted(row[index] for row in rows) for rows in (sample, stratum)
            )
            cdf_diffs = [
                bisect_right(sample_values, x) / len(sample_values)
                - bisect_right(stratum_values, x) / len(stratum_values)
                for x in set(stratum_values)
            ]
            assert max(map(abs, cdf_diffs)) < 0.1


def test_stratified_sample_preserves_duplicate_proportion(spark):
    df = spark.range(90_000).selectExpr(
        "id % 10 AS shop", "if(id % 3 = 0, -1, id) AS value"
    )
    sample_df = stratified_sample(df, "shop", 300)
    assert is_within_sampling_error(sample_df.filter("value = -1").count(), 1000)
    assert_same_rows(
        stratified_sample(df.orderBy(F.desc("value")).repartition(5), "shop", 300),
        sample_df,
    )


def test_prefilter_reduces_shuffle_without_dropping_selected_rows(spark):
    df = spark.range(600_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -(id % 3000) ELSE id END AS value"
    )
    draw = exponential_draw(42, "value")
    threshold = F.lit(0.002)
    candidates_df = (
        prefilter_sample_candidates(df, 600_000, F.xxhash64("value"), draw, threshold)
        .groupBy("value")
        .count()
    )
    assert candidates_df.filter("value > 0").count() < 0.01 * 400_000
    is_selected = draw / F.col("count") <= threshold
    assert_same_rows(
        candidates_df.filter(is_selected),
        df.groupBy("value").count().filter(is_selected),
    )
