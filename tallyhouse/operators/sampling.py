"""Seeded sampling that is deterministic regardless of row order and partitioning."""

import math
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.display import label
from tallyhouse.functions.draws import exponential_draw, uniform_draw
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.profiling import value_counts
from tallyhouse.operators.ranking import top_k_per_group
from tallyhouse.operators.sketches import limit_partitions
from tallyhouse.session import get_parallelism
from tallyhouse.workspace import materialize

_ROWS_PER_BLOCK = 65_536
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(17)))

_MAX_COUNTERS = 2**21
_COUNTERS_PER_CHUNK = 2**14


def sampling_threshold(sample_size: int, n_rows: Column) -> Column:
    """Return an upper bound on the ``sample_size`` smallest of ``n_rows`` exponential draws, with a 12-sigma margin."""
    expected_count = (math.sqrt(sample_size + 36) + 6) ** 2
    return F.when(
        expected_count < n_rows, -F.log1p(-expected_count / n_rows)
    ).otherwise(math.inf)


def prefilter_sample_candidates(
    df: DataFrame, n_rows: int, row_hash: Column, wait_time: Column, threshold: Column
) -> DataFrame:
    """Drop rows map-side when ``wait_time`` divided by their duplicate count is guaranteed to exceed ``threshold``.

    Duplicate rows share the same ``row_hash``. A counter array indexed by that hash gives an upper bound
    on the duplicate count without grouping rows: each task shuffles only its counters.
    Duplicates are kept or dropped together, so sampling the candidates is equivalent to sampling the full input.
    """
    n_chunks = math.ceil(min(4 * n_rows + 1, _MAX_COUNTERS) / _COUNTERS_PER_CHUNK)
    chunk_size = _COUNTERS_PER_CHUNK
    n_counters = n_chunks * _COUNTERS_PER_CHUNK
    default_bound = math.ceil(n_rows / n_counters + 3 * math.sqrt(n_rows / n_counters))

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counters, np.int64)
        for batch in batches:
            np.add.at(counts, batch["_counter"].to_numpy(), 1)
        yield pa.record_batch(
            {
                "slice": range(n_chunks),
                "counts": list(map(bytes, np.split(counts, n_chunks))),
            }
        )

    def find_heavy_counters(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            np.frombuffer(chunk.as_py(), np.int64)
            for batch in batches
            for chunk in batch["counts"]
        )
        heavy_indices = np.flatnonzero(counts > default_bound)
        yield pa.record_batch(
            {
                "_counter": key[0].as_py() * chunk_size + heavy_indices,
                "_at_most": counts[heavy_indices],
            }
        )

    indexed_df = df.withColumn("_counter", F.pmod(row_hash, n_counters))
    chunks_df = limit_partitions(indexed_df.select("_counter")).mapInArrow(
        compute_partial_counts, "slice long, counts binary"
    )
    heavy_counters_df = chunks_df.groupBy("slice").applyInArrow(
        find_heavy_counters, "_counter long, _at_most long"
    )
    # Safe to broadcast: there are at most _MAX_COUNTERS counters, and typically under 1% are heavy.
    bounded_df = indexed_df.join(
        F.broadcast(materialize(heavy_counters_df, "counters")), "_counter", "left"
    )
    return bounded_df.filter(
        wait_time <= threshold * F.coalesce("_at_most", F.lit(default_bound))
    ).select(*df.columns)


def stratified_sample(
    df: DataFrame, by: str, sample_size: int, seed: int = 42
) -> DataFrame:
    """Sample ``sample_size`` rows per ``by`` group uniformly without replacement, adding ``n_group`` and ``weight``.

    Each row gets a random arrival time and the earliest are selected. Duplicate rows share a hash,
    so they are counted instead, and the arrival times of their first ``sample_size`` copies are cumulative sums
    of inter-arrival times: with n copies remaining, the next interval is exponential with mean 1 / n.
    Only rows that could be selected are shuffled for counting.
    """
    row_hash = F.xxhash64(
        *(expr for name in df.columns for expr in (F.isnull(name), F.col(name)))
    )

    def draw_wait_time(copy_index: Column) -> Column:
        return exponential_draw(seed, "_id", copy_index.cast("bigint"))

    def draw_interarrival_time(copy_index: Column) -> Column:
        return draw_wait_time(copy_index) / (F.col("_copies") - copy_index)

    strata_df = materialize(df.groupBy(by).agg(F.count("*").alias("n_group")), "strata")
    n_rows = strata_df.agg(F.sum("n_group")).first()[0] or 0
    with_group_size_df = join_lookup(df.withColumn("_id", row_hash), strata_df, [by])
    candidates_df = prefilter_sample_candidates(
        with_group_size_df,
        n_rows,
        F.col("_id"),
        draw_wait_time(F.lit(0)),
        sampling_threshold(sample_size, F.col("n_group")),
    )
    distinct_df = candidates_df.groupBy(*candidates_df.columns).agg(
        F.count("*").alias("_copies")
    )
    top_k_df = top_k_per_group(
        distinct_df.withColumn("_time", draw_interarrival_time(F.lit(0))),
        ["_time", "_id"],
        sample_size,
        [by],
    )
    exploded_df = top_k_df.withColumn(
        "_copy",
        F.explode(F.sequence(F.lit(0), F.least("_copies", F.lit(sample_size)) - 1)),
    )
    arrival_time = F.sum(draw_interarrival_time(F.col("_copy"))).over(
        Window.partitionBy(by, "place").orderBy("_copy")
    )
    sample_df = top_k_per_group(
        exploded_df.withColumn("_time", arrival_time),
        ["_time", "_id"],
        sample_size,
        [by],
    )
    weight = F.col("n_group") / F.least("n_group", F.lit(sample_size))
    return sample_df.select(*df.columns, "n_group", weight.alias("weight"))


def resample_keys(
    df: DataFrame, prefixes: Mapping[str, str], p_new: float = 0.05, seed: int = 42
) -> DataFrame:
    """Resample each key column with a Poisson bootstrap, drawing values in proportion to their frequency.

    ``prefixes`` maps each key column to the prefix for its new IDs. Each row is drawn once on
    average, and with probability ``p_new`` a draw is replaced by a new ID with six hex digits.
    """
    counts_df = (
        value_counts(df, list(prefixes))
        .toDF("key_name", "key_value", "n_rows")
        .dropna()
    )
    # Split hot keys into blocks and distribute them across the cluster to avoid skew.
    blocks_df = counts_df.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "n_rows", F.lit(_ROWS_PER_BLOCK)))
    )
    blocks_df = blocks_df.repartition(
        get_parallelism(df.sparkSession), "key_value", "start"
    )
    id_cols = ("key_name", "key_value", "row_no")
    draws_df = (
        blocks_df.withColumn(
            "end", F.least("n_rows", F.col("start") + (_ROWS_PER_BLOCK - 1))
        )
        .withColumn("row_no", F.explode(F.sequence("start", "end")))
        .select(
            *id_cols,
            F.posexplode(
                F.array_repeat(
                    F.lit(0), _uniform_to_poisson(uniform_draw(seed, *id_cols))
                )
            ),
        )
        .withColumn("is_new", uniform_draw(seed, *id_cols, "pos") < p_new)
    )
    hex_suffix = F.format_string(
        "%06x", F.pmod(F.xxhash64(*id_cols, "pos", F.lit(seed)), 16**6)
    )
    sampled_key = F.when(
        F.col("is_new"), F.concat(label(F.col("key_name"), prefixes), hex_suffix)
    ).otherwise(F.col("key_value"))
    return draws_df.groupBy("key_name", sampled_key.alias("key_value"), "is_new").agg(
        F.count("*").alias("n_draws")
    )


def _uniform_to_poisson(uniform: Column) -> Column:
    """Convert a uniform draw to a Poisson draw with mean 1 using the inverse CDF."""
    cases = [
        F.when(uniform < cumulative_prob, k)
        for k, cumulative_prob in enumerate(_POISSON_CDF)
    ]
    return F.coalesce(*cases, F.lit(len(cases)))
