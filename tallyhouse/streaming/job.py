"""Base classes for streaming jobs: storage layout, query lifecycle, and publishing of aggregates and reports.

No job sets a watermark. Data can arrive days late and every row must be counted, so state is kept
indefinitely, on disk in RocksDB rather than on the heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import get_parallelism, session_settings
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.sources.warehouse import FolderChanges, FolderWarehouse

REFRESH_INTERVAL = "2 minutes"

# A running job deletes its own superseded parts after this many refreshes, giving readers a day of retention.
RETAINED_REFRESHES = 720

# Maximum number of changed report partitions to push down as a filter, letting the totals scan skip the rest.
_MAX_FILTER_PARTITIONS = 1000

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in ``folder`` and resumes from them on restart.

    Tables and checkpoints must stay in sync, so use a new folder to start from scratch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.warehouse = FolderWarehouse(
            spark, folder, retain_commits=RETAINED_REFRESHES
        )

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(
        self, stream_df: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> list[StreamingQuery]:
        """Start the queries with a processing-time trigger, or with ``availableNow`` if ``every`` is None."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writers = self.writers(stream_df)
        # State partitions are not coalesced like batch shuffle partitions, so default to the cluster's parallelism.
        defaults = {
            **_STATE_DEFAULTS,
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark)),
        }
        missing_conf = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        queries = []
        with session_settings(self.spark, missing_conf), ExitStack() as on_failure:
            for name, writer in writers.items():
                queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{self.folder}/checkpoints/{name}"
                    )
                )
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries

    def run(self, stream_df: DataFrame, every: str | None = None) -> None:
        """Start the queries and await termination. If one fails, stop the others and raise its error."""
        queries = self.start(stream_df, every)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def is_new_batch(self, changes: FolderChanges, table: str, batch_id: int) -> bool:
        """Record the batch in ``changes``, or return False if it is a replay. Call within ``foreachBatch``."""
        return changes.claim_batch(
            table,
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        )

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}")

    def appending_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends to a Parquet table with exactly-once semantics."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def appended(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


class HistoryJob(StreamJob):
    """A streaming job bootstrapped from the historical order lines in the warehouse."""

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame) -> None:
        super().__init__(spark, folder)
        self.history = history

    def stored_once(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Build and save a table on the job's first run, and reuse it on later runs."""
        return self.table(name).stored_once(build_fn)

    def opening_stream(self, summary_df: DataFrame) -> DataFrame:
        """Return a history summary as a stream that is read once, in the first batch, to initialize state."""
        initial_state_df = self.stored_once("opening", lambda: summary_df)
        return self.spark.readStream.schema(initial_state_df.schema).parquet(
            self.table("opening").folder(0)
        )


class AggregationJob(StreamJob):
    """Materializes a streaming aggregation as a table. Each batch upserts only the updated groups."""

    keys: tuple[str, ...]

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per combination of ``keys``."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "totals": self.aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.publish)
        }

    def publish(self, updates_df: DataFrame, batch_id: int) -> None:
        with self.warehouse.changes() as changes:
            if self.is_new_batch(changes, "totals", batch_id):
                self.store(updates_df, changes)
            else:
                # A replayed batch must still be computed, or its state is not committed.
                updates_df.write.save(format="noop", mode="append")

    def store(self, updates_df: DataFrame, changes: FolderChanges) -> None:
        changes.merge("totals", updates_df, self.keys)

    def result(self) -> DataFrame:
        return self.warehouse.read("totals")


class ReportJob(AggregationJob):
    """Also maintains a report using window functions over the totals, recomputing only changed partitions.

    The report's partition key is the first of ``keys``. It must be non-null, and the stored totals are sorted by it.
    """

    @abstractmethod
    def report(self, totals_df: DataFrame) -> DataFrame:
        """Compute the report rows from complete partitions of the totals."""

    def store(self, updates_df: DataFrame, changes: FolderChanges) -> None:
        partition_key = self.keys[0]
        partitions_df = (
            changes.merge("totals", updates_df, self.keys)
            .select(partition_key)
            .distinct()
        )
        partition_values = [
            row[partition_key] for row in partitions_df.take(_MAX_FILTER_PARTITIONS + 1)
        ]
        if len(partition_values) <= _MAX_FILTER_PARTITIONS:
            affected_df = changes.read(
                "totals", F.col(partition_key).isin(partition_values)
            )
        else:
            affected_df = join_lookup(
                changes.read("totals"), partitions_df, [partition_key], "left_semi"
            )
        changes.merge("report", self.report(affected_df), [partition_key])

    def result(self) -> DataFrame:
        return self.warehouse.read("report")
