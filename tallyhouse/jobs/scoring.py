"""Scoring job that builds ``sales_with_predictions`` from a table of order lines."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.models.anomalies import inliers
from tallyhouse.models.scorer import SalesScorer, resolve_model_columns
from tallyhouse.sources.tables import PREDICTIONS, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringRun:
    """The fitted models and all complete cases with their anomaly score, anomaly flag and prediction."""

    scorer: SalesScorer
    scored: DataFrame


def score_and_publish(
    lines: DataFrame, warehouse: Warehouse, keep_anomalies: bool = False
) -> ScoringRun:
    """Flag the most anomalous 5% of complete cases, fit the profit model on the rest and publish their predictions.

    Model columns are resolved case-insensitively. With ``keep_anomalies``, anomalies are still excluded
    from training, but also get predictions and are published.
    """
    regression = resolve_model_columns(lines.columns)
    complete_cases = regression.complete_cases(lines)
    scorer = SalesScorer.fit(complete_cases, regression)
    logger.info(
        "Found %d anomalies in %d complete rows",
        scorer.n_anomalies,
        scorer.n_anomalies + scorer.model.n_rows,
    )
    logger.info(
        "Root mean squared error on the training rows: %s", scorer.model.train_rmse
    )

    scored = scorer.apply(complete_cases, keep_anomalies).drop("cutoff")
    warehouse.replace(
        PREDICTIONS, (scored if keep_anomalies else inliers(scored)).drop("score")
    )
    return ScoringRun(scorer, scored)
