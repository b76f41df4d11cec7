"""Merge-on-read tables stored as a few Parquet directories (parts), so each change writes only its own rows.

A part is either an append or, if it has ``keys``, an upsert that supersedes matching rows in earlier
parts. Small parts are periodically compacted into larger ones.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import join_sparse

# In a compacted part, this column flags the rows that came from a merge.
REPLACES_COL = "_replaces"


@dataclass(frozen=True)
class Part:
    """A completed Spark write. ``folder`` is relative to the warehouse root; ``schema`` is Spark schema JSON."""

    folder: str
    schema: str
    n_rows: int
    keys: Sequence[str] = ()

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        return spark.read.schema(StructType.fromJson(json.loads(self.schema))).parquet(
            f"{root}/{self.folder}"
        )


def get_merge_keys(parts: Sequence[Part]) -> list[str]:
    """Return the merge keys used in ``parts``, or an empty list if no part is a merge."""
    key_sets = {tuple(part.keys) for part in parts if part.keys}
    if len(key_sets) > 1:
        raise ValueError(
            f"A table can be merged by only one set of keys, not by {sorted(key_sets)}"
        )
    return list(*key_sets)


def read_merged_parts(
    spark: SparkSession,
    root: str,
    parts: Sequence[Part],
    key_filter: Column | None = None,
) -> DataFrame:
    """Read rows not superseded by a later part, with ``REPLACES_COL``. ``key_filter`` is pushed down to every scan."""

    def read_indexed_part(index: int, part: Part) -> DataFrame:
        part_df = (
            part.read(spark, root)
            if key_filter is None
            else part.read(spark, root).filter(key_filter)
        )
        is_upsert = (
            F.col(REPLACES_COL)
            if REPLACES_COL in part_df.columns
            else F.lit(bool(part.keys))
        )
        return part_df.withColumns({REPLACES_COL: is_upsert, "_part": F.lit(index)})

    df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(read_indexed_part, range(len(parts)), parts),
    )
    if keys := get_merge_keys(parts[1:]):
        latest_merge_df = (
            df.filter(F.col(REPLACES_COL) & (F.col("_part") > 0))
            .groupBy(*keys)
            .agg(F.max("_part").alias("_since"))
        )
        # Rows from the last merge onward cannot be superseded, so only earlier rows need the join.
        is_before_last_merge = F.col("_part") < max(
            index for index, part in enumerate(parts) if part.keys
        )
        earlier_df = join_sparse(
            df.filter(is_before_last_merge), latest_merge_df, keys, "left"
        )
        current_df = earlier_df.filter(
            F.col("_part") >= F.coalesce("_since", F.lit(0))
        ).drop("_since")
        df = current_df.unionByName(df.filter(~is_before_last_merge))
    return df.drop("_part")


def find_compaction_start(parts: Sequence[Part], fan_in: int) -> int | None:
    """Return the index of the first part eligible for compaction, or None if there is none.

    A part is eligible if at least ``fan_in - 1`` parts follow it and together hold at least as many rows.
    Compacting from that index rewrites a part only after as many new rows have been written, and limits
    a table of n rows to at most ``fan_in + log2(n)`` parts.
    """
    row_counts = [part.n_rows for part in parts]
    return next(
        (
            i
            for i in range(len(row_counts) - max(fan_in, 2) + 1)
            if row_counts[i] <= sum(row_counts[i + 1 :])
        ),
        None,
    )
