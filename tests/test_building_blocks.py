"""Test joins, rankings, percentiles and connected components against brute-force results.

Skewed inputs put a third of the rows in one group.
"""

import math
import random
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import components, joins
from tallyhouse.operators.components import component_roots
from tallyhouse.operators.joins import join_lookup, join_null_safe, join_sparse
from tallyhouse.operators.quantiles import (
    group_percentiles,
    percentile,
    discrete_percentile,
)
from tallyhouse.operators.ranking import with_row_number, top_k_per_group
from tallyhouse.session import session_settings
from tests.compare import assert_same_rows, physical_plan, to_tuples


def create_dataframe(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_is_broadcast_when_small_and_salted_when_large(spark, how):
    df = spark.range(0, 9000, numPartitions=9).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 4001)
    )
    lookup_df = create_dataframe(
        spark,
        key=pa.array([None, 1, 1, 2], pa.int32()),
        name=["none", "one", "uno", "two"],
    )
    inner_rows = [
        (n, key, name)
        for (n, key), (lookup_key, name) in product(to_tuples(df), to_tuples(lookup_df))
        if key == lookup_key
    ]
    matched = {row[:2] for row in inner_rows}
    unmatched = set(to_tuples(df)) - matched
    null_padded = [(*row, None) for row in unmatched]
    expected = {
        "inner": inner_rows,
        "left": inner_rows + null_padded,
        "left_semi": matched,
        "left_anti": unmatched,
    }[how]

    broadcast_df = join_lookup(df, lookup_df, ["key"], how)
    salted_df = join_lookup(df, lookup_df, ["key"], how, max_bytes=10)
    assert "BroadcastHashJoin" in physical_plan(broadcast_df)
    assert "Broadcast" not in physical_plan(salted_df)
    assert_same_rows(broadcast_df, expected)
    assert_same_rows(salted_df, expected)


@pytest.mark.parametrize("max_blocks", [2, 1000], ids=["overfull", "roomy"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_is_exact(spark, monkeypatch, how, max_blocks):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "_MAX_BLOCKS", max_blocks)
    df = spark.range(0, 9000, numPartitions=9).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 4001)
    )
    keys = [None, 1, 1, *range(0, 5000, 17)]
    lookup_df = create_dataframe(
        spark, key=pa.array(keys, pa.int32()), place=range(len(keys))
    )
    assert_same_rows(
        join_sparse(df, lookup_df, ["key"], how),
        join_null_safe(df, lookup_df, ["key"], how).toArrow(),
    )


def test_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(0, 9000, numPartitions=9).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(
            df, spark.range(9000).toDF("key"), ["key"], max_bytes=10
        )
        partitions = {
            partition
            for key, partition in to_tuples(
                joined_df.select("key", F.spark_partition_id())
            )
            if key == 0
        }
    assert len(partitions) > 1


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(100).withColumn("odd", F.col("id") % 2),
        [F.desc("id")],
        2,
        by=["odd"],
    )
    assert "Partial" in physical_plan(top_df)
    assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            with_row_number(spark.range(5000), [F.desc("id")]),
            [(n, 5000 - n) for n in range(5000)],
        )


@pytest.mark.parametrize(
    "values",
    [
        [7.0],
        [-1e300, 0.0, 1e300],
        [1 + step * 2**-52 for step in range(200)],
        list(np.random.default_rng(1).standard_cauchy(3000)),
        [0.5] * 1000 + list(np.random.default_rng(2).normal(0.5, 1e-9, 2000)),
    ],
    ids=["single", "vast", "adjacent", "heavy-tailed", "hot-value"],
)
def test_percentiles_are_exact(spark, values):
    weights = [1 + index % 3 for index in range(len(values))]
    df = create_dataframe(spark, value=[*values, None], weight=[*weights, 5])
    for quantile in ("0", "0.5", "0.95", "1"):
        actual = percentile(df, F.col("value"), Fraction(quantile), F.col("weight"))
        assert actual == pytest.approx(
            np.quantile(np.repeat(values, weights), float(quantile)), rel=1e-12
        )
    rank = math.ceil(Fraction("0.95") * len(values))
    assert (
        discrete_percentile(df, F.col("value"), Fraction("0.95"))
        == sorted(values)[rank - 1]
    )


def test_percentile_returns_none_for_empty_input(spark):
    assert percentile(spark.range(0), F.col("id"), Fraction(1, 2)) is None


def test_group_percentiles_interpolate_across_buckets(spark):
    rng = np.random.default_rng(3)
    groups = {
        None: rng.integers(-50, 50, 1000),
        "pair": [-100, 100],
        "one": [3],
        "wide": rng.integers(0, 2**40, 2000),
    }
    keys = [key for key, values in groups.items() for _ in values]
    df = create_dataframe(spark, key=keys, value=np.concatenate([*groups.values()]))
    actual_df = group_percentiles(
        df, "key", "value", {"median": 0.5, "high": 0.95}, bucket_bits=3
    )
    assert_same_rows(
        actual_df,
        [
            (key, *np.quantile(values, [0.5, 0.95]).tolist())
            for key, values in groups.items()
        ],
    )


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(10_000), 1200)
    chain = nodes[:300]
    star = nodes[300:700]
    remaining = nodes[700:]
    edges = [
        *zip(chain, chain[1:]),
        *((node, max(star)) for node in star),
        *(rng.sample(remaining, 2) for _ in range(300)),
    ]

    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])

    actual_df = component_roots(
        create_dataframe(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    )
    assert_same_rows(
        actual_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_small_star_spreads_hub_edges_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: False)
    edges_df = spark.range(0, 9000, numPartitions=9).selectExpr(
        "10000L AS high", "id AS low"
    )
    partitions = set()

    def join_lookup_spy(*args):
        joined_df = join_lookup(*args)
        partitions.update(to_tuples(joined_df.select(F.spark_partition_id())))
        return joined_df

    monkeypatch.setattr(components, "join_lookup", join_lookup_spy)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        components._small_star(edges_df)
    assert len(partitions) > 1


@pytest.mark.parametrize("max_bytes", [10, 10**6])
def test_materialized_lookup_selects_join_strategy_by_written_size(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", max_bytes)
    lookup = joins.MaterializedLookup(
        create_dataframe(spark, key=[1, None], name=["one", "none"]), "test"
    )
    joined_df = lookup.add_to(
        create_dataframe(spark, key=[1, 1, 2, None]), ["key"], "name"
    )
    assert ("Broadcast" in physical_plan(joined_df)) == (max_bytes > 10)
    assert_same_rows(joined_df, [(1, "one"), (1, "one"), (None, "none")])
