"""Streaming ingestion jobs: incremental load, deduplication and upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.jobs.publish import check_records, read_validated, split_by_verdict
from tallyhouse.operators.cleaning import (
    DEFAULT_PARSE_OPTIONS,
    ParseOptions,
    clean_feed,
    clean_sales,
)
from tallyhouse.operators.duplicates import get_latest_versions
from tallyhouse.operators.quality import reason_counts, with_pct
from tallyhouse.operators.validation import (
    accepted_rows,
    rejected_rows,
    validate,
    validate_raw_records,
)
from tallyhouse.schema import FIELDS, LINE_KEY
from tallyhouse.sources.tables import SALES
from tallyhouse.streaming.job import StreamJob, AggregationJob


class IncrementalLoad(StreamJob):
    """Appends records from new sales files to the accepted and rejected tables of a folder warehouse.

    Existing rows are preserved, and each batch is committed to both tables atomically. If a full load
    overwrites the tables, the stream fails because they no longer contain the files it has processed.
    Restart it with a different ``name`` to reprocess all landed files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        reading: ParseOptions = DEFAULT_PARSE_OPTIONS,
        name: str = "load",
    ) -> None:
        super().__init__(spark, folder)
        self.reading = reading
        self.name = name

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            self.name: check_records(stream_df, self.reading).writeStream.foreachBatch(
                self.store
            )
        }

    def store(self, validated_df: DataFrame, batch_id: int) -> None:
        with self.warehouse.changes() as changes:
            if self.is_new_batch(changes, SALES, batch_id):
                changes.append_split(*split_by_verdict(validated_df))

    def result(self) -> DataFrame:
        return read_validated(self.warehouse)


class QualityMonitor(AggregationJob):
    """Counts incoming sales records per combination of rejection reasons."""

    keys = ("rejection_reasons",)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return reason_counts(validate(clean_sales(stream_df)))

    def result(self) -> DataFrame:
        return with_pct(super().result())


class FeedDeduplication(StreamJob):
    """Deduplicates feed rows, no matter how late a duplicate arrives.

    State stores a SHA-256 digest instead of the full row. Streaming deduplication has no partial
    aggregation, so a salted first stage reduces skew before a row's duplicates are shuffled to one task.
    """

    salts = 256

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        dedup_cols = ["sent_at", *FIELDS]
        # JSON distinguishes nulls from empty strings. Cast first, or it truncates timestamps to milliseconds.
        digest = F.unhex(
            F.sha2(
                F.to_json(
                    F.array(*(F.col(name).cast("string") for name in dedup_cols))
                ),
                256,
            )
        )
        salted_df = stream_df.select(
            *dedup_cols,
            digest.alias("digest"),
            F.pmod(F.spark_partition_id(), self.salts).alias("salt")
        )
        deduplicated_df = salted_df.dropDuplicates(["digest", "salt"]).dropDuplicates(
            ["digest"]
        )
        return {
            "lines": self.appending_to("lines", deduplicated_df.select(*dedup_cols))
        }

    def result(self) -> DataFrame:
        return self.appended("lines")


class LatestLinesUpsert(AggregationJob):
    """Upserts the last-sent version of each order line and quarantines invalid rows with their rejection reasons."""

    keys = LINE_KEY

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        accepted_df = accepted_rows(validate_raw_records(stream_df, clean_feed))
        return get_latest_versions(accepted_df.select("feed_seq", "sent_at", *FIELDS))

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        rejected_df = rejected_rows(validate_raw_records(stream_df, clean_feed))
        return {
            **super().writers(stream_df),
            "unusable": self.appending_to("unusable", rejected_df),
        }
