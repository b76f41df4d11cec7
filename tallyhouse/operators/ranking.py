"""Top-k and ranking operators that avoid sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.workspace import materialize


def top_k_per_group(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each ``by`` group, with a 1-based row number in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task keeps only
    its local top ``k`` per group before the shuffle.
    """
    candidates_df = df if by else df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates_df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based row number, ``place``, by numbering each range partition and adding its offset."""
    # Range boundaries are sampled, so materialize to ensure counting and numbering see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    # This unpartitioned window holds only one row per range partition.
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy("_range")
        .count()
        .select("_range", offset.alias("_earlier"))
    )
    row_number = F.col("_earlier") + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return partitioned_df.join(offsets_df, "_range").select(
        *df.columns, row_number.alias("place")
    )
