"""Line-numbered text reader for CSV files whose schemas are not known in advance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.filesystem import require_input
from tallyhouse.workspace import materialize


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per line with ``line_id`` (1-based within each file), ``file_name`` and ``line_text``.

    Large files are read as blocks in parallel. A line's number is its position within its block plus
    the line count of the file's preceding blocks. ``file_name`` is the full path, so it is unique.
    """
    require_input(spark, location)
    lines_df = spark.read.text(location).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    # Materialize because input splits depend on the cluster size, which can change between scans.
    lines_df = materialize(lines_df, "lines")
    block_stats_df = lines_df.groupBy("file_name", "block").agg(
        F.count("*").alias("n_lines"), F.max("position").alias("last_position")
    )
    last_line_number = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = block_stats_df.select(
        "file_name",
        "block",
        (last_line_number - F.col("last_position")).alias("offset"),
    )
    return join_lookup(
        lines_df, materialize(offsets_df, "line-offsets"), ["file_name", "block"]
    ).select(
        (F.col("position") + F.col("offset")).alias("line_id"), "file_name", "line_text"
    )
