"""Streaming aggregations over the feed. Late and duplicate rows are included."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import line_totals, margin_pct, totals
from tallyhouse.operators.cells import FILTER_BITS, cell_totals
from tallyhouse.operators.cleaning import clean_feed
from tallyhouse.operators.customers import (
    customer_activity,
    line_activity,
    merged_activity,
    with_averages,
)
from tallyhouse.operators.profiling import dimension_values
from tallyhouse.operators.ranking import top_k_per_group
from tallyhouse.operators.validation import accepted_rows, validate
from tallyhouse.schema import ENTITY_KEYS
from tallyhouse.streaming.job import (
    REFRESH_INTERVAL,
    HistoryJob,
    ReportJob,
    AggregationJob,
)


class DashboardTotals(AggregationJob):
    """Aggregates valid rows for each combination of dashboard filter values."""

    keys = tuple(FILTER_BITS)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        cells_df = cell_totals(accepted_rows(validate(clean_feed(stream_df))))
        return cells_df.select(*self.keys, "n_rows", "sales", "profit", margin_pct())


class SlidingWindowSales(AggregationJob):
    """Aggregates sales by region over ten-minute event-time windows that slide by the refresh interval."""

    keys = ("window_start", "region")
    length = "10 minutes"

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        windowed_df = stream_df.groupBy(
            F.window("sent_at", self.length, REFRESH_INTERVAL), "region"
        ).agg(*line_totals())
        bounds = [
            F.col(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        ]
        return windowed_df.select(*bounds, "region", "n_rows", "sales", "profit")


class DailyTopProducts(ReportJob):
    """Ranks each day's top products by sales. Keeps totals for all products, since returns can change any ranking."""

    keys = ("sent_day", "product_name")
    k = 10

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        dated_df = stream_df.dropna(subset="sent_at").withColumn(
            "sent_day", F.col("sent_at").cast("date")
        )
        return dated_df.groupBy(*self.keys).agg(
            F.count("*").alias("n_rows"), *totals("sales")
        )

    def report(self, totals_df: DataFrame) -> DataFrame:
        top_k_df = top_k_per_group(
            totals_df,
            [F.desc("sales"), F.asc_nulls_last("product_name")],
            self.k,
            by=["sent_day"],
        )
        return top_k_df.select("sent_day", "place", "product_name", "n_rows", "sales")


class SenderSessions(ReportJob):
    """Sessionizes each sender's events, starting a new session after a gap longer than ``max_gap_seconds``.

    State holds one row per sender and tumbling window of ``max_gap_seconds``, so events in a window
    always share a session. This spreads a high-volume sender over many keys, and only the windows need
    sorting. Spark's session windows would require a watermark or a full rewrite on every batch.
    """

    keys = ("row_id", "slot")
    max_gap_seconds = 120

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        window_start = F.window("sent_at", f"{self.max_gap_seconds} seconds").start
        grouped = (
            stream_df.dropna(subset=["row_id", "sent_at"])
            .withColumn("slot", window_start)
            .groupBy(*self.keys)
        )
        return grouped.agg(
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            F.count("*").alias("n_rows"),
            *totals("sales"),
        )

    def report(self, totals_df: DataFrame) -> DataFrame:
        sender_window = Window.partitionBy("row_id").orderBy("slot")
        gap_seconds = (
            F.col("first_sent") - F.lag("last_sent").over(sender_window)
        ).cast("decimal(18,6)")
        sessionized_df = totals_df.withColumn(
            "stretch",
            F.count_if(gap_seconds > self.max_gap_seconds).over(sender_window),
        )
        sessions_df = sessionized_df.groupBy("row_id", "stretch").agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("n_rows").alias("n_rows"),
            *totals("sales"),
        )
        return sessions_df.drop("stretch")


class CustomerTotals(HistoryJob, AggregationJob):
    """Maintains per-customer totals across the warehouse history and valid feed rows."""

    keys = ("customer_id",)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        new_activity_df = accepted_rows(validate(clean_feed(stream_df))).select(
            "customer_id", *line_activity()
        )
        activity_df = self.opening_stream(customer_activity(self.history)).unionByName(
            new_activity_df
        )
        return with_averages(
            activity_df.groupBy("customer_id").agg(*merged_activity())
        ).select(
            "customer_id",
            "purchases",
            "revenue",
            "profit",
            "avg_purchase",
            "first_order",
            "last_order",
            "days_active",
        )


class NewKeys(HistoryJob, AggregationJob):
    """Tracks customer and product keys that appear in the feed but not in the warehouse history."""

    keys = ("key_name", "key_value")

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        known_keys_df = (
            dimension_values(self.history, ENTITY_KEYS)
            .toDF(*self.keys)
            .withColumn("is_known", F.lit(True))
        )
        feed_keys_df = stream_df.unpivot(
            ["sent_at", "sales"], list(ENTITY_KEYS), *self.keys
        ).filter(F.col("key_value") != "")
        grouped = feed_keys_df.unionByName(
            self.opening_stream(known_keys_df), allowMissingColumns=True
        ).groupBy(*self.keys)
        key_stats_df = grouped.agg(
            F.min("sent_at").alias("first_sent"),
            F.count("*").alias("n_rows"),
            *totals("sales"),
            F.count("is_known").alias("n_known"),
        )
        return key_stats_df.filter(F.col("n_known") == 0).drop("n_known")
