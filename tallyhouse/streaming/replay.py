"""Backfill a streaming job by writing a stored table's rows to a landing folder."""

from collections.abc import Iterator
from itertools import pairwise
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.feed import stream_feed
from tallyhouse.sources.sales_csv import NUMBERED_SALES_FILE, append_csv, stream_csv
from tallyhouse.streaming.job import StreamJob
from tallyhouse.workspace import temporary_folder


def deliveries(df: DataFrame, sequence_col: str, n_batches: int) -> Iterator[DataFrame]:
    """Split ``df`` into about ``n_batches`` equal-sized, consecutive ranges of a non-null numeric column."""
    boundaries = (
        df.approxQuantile(
            sequence_col, [i / n_batches for i in range(1, n_batches)], 0.01
        )
        if n_batches > 1
        else []
    )
    for low, high in pairwise([-inf, *boundaries, inf]):
        yield df.filter((F.col(sequence_col) > low) & (F.col(sequence_col) <= high))


def replay_feed(job: StreamJob, feed_df: DataFrame, n_batches: int = 2) -> DataFrame:
    """Replay feed rows as batches of Parquet files, resuming the job and running it to completion after each."""
    with temporary_folder(job.spark, "landing") as landing_dir:
        for batch_df in deliveries(feed_df, "feed_seq", n_batches):
            batch_df.write.parquet(landing_dir, mode="append")
            job.run(stream_feed(job.spark, landing_dir, feed_df.schema))
    return job.result()


def replay_sales_files(
    job: StreamJob, records_df: DataFrame, n_batches: int = 2
) -> DataFrame:
    """Replay numbered sales records as batches of CSV files, running the job after each."""
    with temporary_folder(job.spark, "landing") as landing_dir:
        for batch_df in deliveries(
            records_df.select(*NUMBERED_SALES_FILE.names), "record_no", n_batches
        ):
            append_csv(batch_df, landing_dir)
            job.run(stream_csv(job.spark, landing_dir, NUMBERED_SALES_FILE))
    return job.result()
