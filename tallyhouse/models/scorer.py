"""Warehouse scoring pipeline: flag anomalous order lines, then predict profit from the normal ones."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.anomalies import NORMAL, AnomalyDetector
from tallyhouse.models.isolation_forest import (
    IsolationForest,
    total_weight,
    weighted_points,
)
from tallyhouse.models.least_squares import LeastSquares, LinearModel
from tallyhouse.models.profit import PROFIT_REGRESSION
from tallyhouse.workspace import cached

logger = logging.getLogger(__name__)


def resolve_model_columns(
    columns: Sequence[str], regression: LeastSquares = PROFIT_REGRESSION
) -> LeastSquares:
    """Resolve the regression's columns against ``columns`` case-insensitively, dropping missing features."""
    columns_by_lower = {column.lower(): column for column in columns}
    resolved = {
        name: columns_by_lower[name.lower()]
        for name in regression.columns
        if name.lower() in columns_by_lower
    }
    for name in regression.columns:
        if name not in resolved:
            similar_cols = [
                column
                for key, column in columns_by_lower.items()
                if key in name.lower() or name.lower() in key
            ]
            logger.warning(
                "No column %s; similar columns: %s",
                name,
                ", ".join(similar_cols) or "none",
            )
    features = tuple(resolved[name] for name in regression.features if name in resolved)
    if regression.label not in resolved or not features:
        raise ValueError(
            f"Need {regression.label} and one of {', '.join(regression.features)}; got {', '.join(columns)}"
        )
    return LeastSquares(features, resolved[regression.label])


def training_points(
    lines_df: DataFrame, regression: LeastSquares = PROFIT_REGRESSION
) -> DataFrame:
    """Aggregate complete rows into both models' input: count, label sum and sum of squares per distinct point."""
    label = F.col(regression.label).cast("double")
    sums = [
        F.sum(label).alias("label_sum"),
        F.sum(label * label).alias("label_squares"),
    ]
    return weighted_points(
        regression.complete_cases(lines_df), regression.features, *sums
    )


def merge_points(
    points_df: DataFrame, regression: LeastSquares = PROFIT_REGRESSION
) -> DataFrame:
    """Re-aggregate the ``training_points`` of several tables into the training points of their union."""
    sums = [
        F.sum(name).alias(name) for name in ("weight", "label_sum", "label_squares")
    ]
    return points_df.groupBy(*regression.features).agg(*sums)


@dataclass(frozen=True)
class SalesScorer:
    """An anomaly detector paired with a profit model trained on the order lines it classifies as normal.

    ``n_anomalies`` is the number of training rows excluded as anomalies. It is only set on a freshly fitted scorer.
    """

    detector: AnomalyDetector
    model: LinearModel
    n_anomalies: int | None = None

    @classmethod
    def fit(
        cls, lines_df: DataFrame, regression: LeastSquares = PROFIT_REGRESSION
    ) -> "SalesScorer":
        """Fit both models in a single scan of the complete order lines."""
        return cls.fit_points(training_points(lines_df, regression), regression)

    @classmethod
    def fit_points(
        cls, points_df: DataFrame, regression: LeastSquares = PROFIT_REGRESSION
    ) -> "SalesScorer":
        """Fit both models on the output of ``training_points``. The detector does not use the profit label."""
        label_mean = F.col("label_sum") / F.col("weight")
        label_variance = F.greatest(
            F.col("label_squares") / F.col("weight") - label_mean * label_mean,
            F.lit(0.0),
        )
        with cached(points_df):
            forest = IsolationForest.fit_points(points_df, regression.features)
            with cached(points_df.withColumn("score", forest.score())) as scored_df:
                detector = AnomalyDetector.with_exact_cutoff(forest, scored_df)
                normal_df = scored_df.filter(F.col("score") <= F.lit(detector.cutoff))
                model = regression.fit_points(
                    normal_df.withColumns(
                        {regression.label: label_mean, "spread": label_variance}
                    )
                )
            return cls(detector, model, total_weight(points_df) - model.n_rows)

    def apply(self, lines_df: DataFrame, predict_anomalies: bool = False) -> DataFrame:
        """Add the detector's columns and ``predicted_profit``, which is null for anomalies unless ``predict_anomalies``."""
        prediction = self.model.prediction()
        if not predict_anomalies:
            prediction = F.when(F.col("anomaly") == NORMAL, prediction)
        return self.detector.flag(lines_df).withColumn("predicted_profit", prediction)
