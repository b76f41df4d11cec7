"""Plans that replay a full stored table through each streaming job, stopping and restarting it halfway."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import ENTITY_KEYS, FEATURES, MEASURES
from tallyhouse.sources.datasets import read_export, read_feed, read_history
from tallyhouse.streaming import loading, scoring, totals
from tallyhouse.streaming.replay import replay_feed, replay_sales_files
from tallyhouse.workspace import create_scratch_folder


def stream_load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load incoming sales files into the accepted and rejected tables."""
    job = loading.IncrementalLoad(
        spark, create_scratch_folder(spark, "incremental-load")
    )
    return replay_sales_files(job, read_export(spark, data_dir))


def stream_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the accepted row count and the rejection breakdown as sales files arrive."""
    job = loading.QualityMonitor(spark, create_scratch_folder(spark, "quality"))
    return replay_sales_files(job, read_export(spark, data_dir))


def stream_dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, emitting each row exactly once even if it is redelivered days later."""
    job = loading.FeedDeduplication(
        spark, create_scratch_folder(spark, "deduplication")
    )
    return replay_feed(job, read_feed(spark, data_dir))


def stream_upsert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each order line, handling out-of-order corrections."""
    job = loading.LatestLinesUpsert(spark, create_scratch_folder(spark, "latest-lines"))
    return replay_feed(job, read_feed(spark, data_dir))


def stream_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the dashboard chart aggregates from the feed."""
    job = totals.DashboardTotals(
        spark, create_scratch_folder(spark, "dashboard-totals")
    )
    return replay_feed(job, read_feed(spark, data_dir))


def stream_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by region over a 10-minute window that slides every 2 minutes."""
    job = totals.SlidingWindowSales(
        spark, create_scratch_folder(spark, "sliding-sales")
    )
    return replay_feed(
        job,
        read_feed(spark, data_dir).select(
            "feed_seq", "sent_at", "region", "sales", "profit"
        ),
    )


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 10 products by sales for each day of the feed."""
    job = totals.DailyTopProducts(spark, create_scratch_folder(spark, "top-products"))
    return replay_feed(
        job,
        read_feed(spark, data_dir).select(
            "feed_seq", "sent_at", "product_name", "sales"
        ),
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize feed activity by sender to detect stalls."""
    job = totals.SenderSessions(spark, create_scratch_folder(spark, "stretches"))
    return replay_feed(
        job, read_feed(spark, data_dir).select("feed_seq", "sent_at", "row_id", "sales")
    )


def stream_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the customer summary by adding feed rows to the warehouse totals."""
    job = totals.CustomerTotals(
        spark, create_scratch_folder(spark, "customers"), read_history(spark, data_dir)
    )
    return replay_feed(job, read_feed(spark, data_dir))


def stream_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect customer and product IDs in the feed that are not in the warehouse."""
    job = totals.NewKeys(
        spark, create_scratch_folder(spark, "new-keys"), read_history(spark, data_dir)
    )
    return replay_feed(
        job,
        read_feed(spark, data_dir).select("feed_seq", "sent_at", *ENTITY_KEYS, "sales"),
    )


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on anomalous feed rows, using an isolation forest and threshold fitted on warehouse data."""
    job = scoring.AnomalyAlerts(
        spark, create_scratch_folder(spark, "alerts"), read_history(spark, data_dir)
    )
    return replay_feed(job, read_feed(spark, data_dir).select("feed_seq", *FEATURES))


def stream_predict_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict profit for incoming feed rows, using a saved model trained on warehouse data."""
    job = scoring.ProfitPredictions(
        spark,
        create_scratch_folder(spark, "predictions"),
        read_history(spark, data_dir),
    )
    return replay_feed(job, read_feed(spark, data_dir).select("feed_seq", *MEASURES))


def stream_profit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally fit a profit model on the feed without rereading earlier rows."""
    job = scoring.IncrementalProfitModel(
        spark, create_scratch_folder(spark, "running-model")
    )
    return replay_feed(job, read_feed(spark, data_dir).select("feed_seq", *MEASURES))


def stream_retrain_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain both models on each refresh, and score incoming rows with the latest saved version."""
    job = scoring.Retraining(
        spark, create_scratch_folder(spark, "retraining"), read_history(spark, data_dir)
    )
    return replay_feed(job, read_feed(spark, data_dir))
