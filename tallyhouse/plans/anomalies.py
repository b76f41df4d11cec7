"""Anomaly detection for order lines and trading days. Only lines with all four measures present are included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.scoring import score_and_publish
from tallyhouse.models import anomalies
from tallyhouse.models.anomalies import AnomalyDetector
from tallyhouse.models.isolation_forest import NODE_COLUMNS, IsolationForest
from tallyhouse.models.profit import PROFIT_REGRESSION
from tallyhouse.models.scorer import SalesScorer
from tallyhouse.schema import FEATURES, LABEL, MEASURES
from tallyhouse.sources.datasets import read_history
from tallyhouse.sources.tables import FOREST
from tallyhouse.sources.warehouse import FolderWarehouse
from tallyhouse.workspace import materialize, create_scratch_folder

_LINE_COLUMNS = ("row_id", "order_id", "product_id", *MEASURES)


def _read_complete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return PROFIT_REGRESSION.complete_cases(read_history(spark, data_dir))


def score_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job: flag the most anomalous 5% of lines, fit profit on the rest and publish predictions."""
    warehouse = FolderWarehouse(spark, create_scratch_folder(spark, "warehouse"))
    return score_and_publish(read_history(spark, data_dir), warehouse).scored


def scoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the scoring job in one row: anomaly count, score cutoff and the profit model fitted on inliers."""
    scorer = SalesScorer.fit(read_history(spark, data_dir))
    model_df = scorer.model.to_frame(spark).withColumnRenamed("n_rows", "n_train")
    return model_df.select(
        (F.col("n_train") + scorer.n_anomalies).alias("n_rows"),
        F.lit(scorer.n_anomalies).cast("bigint").alias("n_anomalies"),
        F.lit(scorer.detector.cutoff).cast("double").alias("cutoff"),
        "*",
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's anomaly score from sales, quantity and discount."""
    lines_df = _read_complete_lines(spark, data_dir)
    return lines_df.select(
        *_LINE_COLUMNS, IsolationForest.fit(lines_df, FEATURES).score().alias("score")
    )


def fit_anomaly_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the isolation forest and save it as a table of nodes for scoring new order lines."""
    warehouse = FolderWarehouse(spark, create_scratch_folder(spark, "models"))
    warehouse.replace(
        FOREST,
        IsolationForest.fit(_read_complete_lines(spark, data_dir), FEATURES).to_frame(
            spark
        ),
    )
    return warehouse.read(FOREST).select(*NODE_COLUMNS)


def approx_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag approximately the most anomalous 5% of lines, using a cutoff estimated in a single pass."""
    lines_df = _read_complete_lines(spark, data_dir).select(*_LINE_COLUMNS)
    detector = AnomalyDetector.with_estimated_cutoff(
        IsolationForest.fit(lines_df, FEATURES), lines_df
    )
    return detector.flag(lines_df).select("*", anomalies.anomaly_label())


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous lines per region and month."""
    lines_df = _read_complete_lines(spark, data_dir)
    return anomalies.anomalies_by_region_and_month(
        AnomalyDetector.fit(lines_df).flag(lines_df)
    )


def anomaly_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2D binned counts for the sales-profit and discount-profit anomaly plots."""
    lines_df = _read_complete_lines(spark, data_dir)
    return anomalies.anomaly_grid(
        lines_df, AnomalyDetector.fit(lines_df), ("sales", "discount"), LABEL
    )


def branch_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous trading days by running the anomaly model on daily branch totals."""
    daily_df = materialize(
        anomalies.branch_days(_read_complete_lines(spark, data_dir)), "branch-days"
    )
    return (
        AnomalyDetector.fit(daily_df, ("sales", "quantity", "mean_discount"))
        .flag(daily_df)
        .drop("cutoff")
    )
