"""Isolation forest anomaly detection and reports on the flagged rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index, format_month
from tallyhouse.functions.display import label
from tallyhouse.functions.measures import mean, percent, totals
from tallyhouse.models.isolation_forest import IsolationForest, weighted_points
from tallyhouse.operators.quantiles import percentile
from tallyhouse.operators.sketches import limit_partitions
from tallyhouse.schema import BRANCH_KEY, FEATURES
from tallyhouse.workspace import cached

ANOMALY, NORMAL = -1, 1
CONTAMINATION = 0.05


@dataclass(frozen=True)
class AnomalyDetector:
    """An isolation forest and the cutoff above which a score is anomalous. Both are empty without training data."""

    forest: IsolationForest
    cutoff: float | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = FEATURES,
        contamination: float = CONTAMINATION,
    ) -> "AnomalyDetector":
        """Fit a forest and set the cutoff to the exact ``1 - contamination`` quantile of the training scores."""
        with cached(weighted_points(df, features)) as points:
            forest = IsolationForest.fit_points(points, features)
            with cached(
                points.select(forest.score().alias("score"), "weight")
            ) as scored:
                return cls.with_exact_cutoff(forest, scored, contamination)

    @classmethod
    def with_exact_cutoff(
        cls,
        forest: IsolationForest,
        scored: DataFrame,
        contamination: float = CONTAMINATION,
    ) -> "AnomalyDetector":
        """Interpolate the cutoff from ``weighted_points`` with a ``score`` column. Scans the input several times."""
        return cls(
            forest,
            percentile(
                scored,
                F.col("score"),
                1 - Fraction(str(contamination)),
                F.col("weight"),
            ),
        )

    @classmethod
    def with_estimated_cutoff(
        cls,
        forest: IsolationForest,
        df: DataFrame,
        contamination: float = CONTAMINATION,
    ) -> "AnomalyDetector":
        """Pick an observed score as the cutoff in one pass, without caching scores. Rank error is at most 0.01%."""
        scores = limit_partitions(df).select(forest.score().alias("score"))
        return cls(
            forest,
            scores.agg(F.percentile_approx("score", 1 - contamination, 10_000)).first()[
                0
            ],
        )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``score``, ``cutoff`` and ``anomaly`` (-1 or 1, null without a score). Supports streaming input."""
        scored = df.withColumns(
            {"score": self.forest.score(), "cutoff": F.lit(self.cutoff).cast("double")}
        )
        is_anomaly = F.col("score") > F.col("cutoff")
        return scored.withColumn(
            "anomaly", F.when(is_anomaly, ANOMALY).when(~is_anomaly, NORMAL)
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the forest's nodes with a ``cutoff`` column, so a single write persists both."""
        return self.forest.to_frame(spark).withColumn(
            "cutoff", F.lit(self.cutoff).cast("double")
        )

    @classmethod
    def from_frame(cls, nodes: DataFrame) -> "AnomalyDetector":
        first_row = nodes.select("cutoff").first()
        return cls(
            IsolationForest.from_frame(nodes), first_row.cutoff if first_row else None
        )


def anomaly_label() -> Column:
    return label(F.col("anomaly"), {NORMAL: "Normal", ANOMALY: "Anomaly"}).alias(
        "label"
    )


def inliers(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("anomaly") == NORMAL)


def anomaly_counts() -> list[Column]:
    """Return the ``n_rows`` and ``n_anomalies`` aggregate expressions for flagged rows."""
    return [
        F.count("*").alias("n_rows"),
        F.count_if(F.col("anomaly") == ANOMALY).alias("n_anomalies"),
    ]


def anomalies_by_region_and_month(flagged: DataFrame) -> DataFrame:
    counts = flagged.groupBy("region", month_index()).agg(*anomaly_counts())
    rate = percent("n_anomalies", "n_rows").alias("anomaly_pct")
    return counts.select("region", format_month(), "n_rows", "n_anomalies", rate)


def anomaly_grid(
    df: DataFrame,
    detector: AnomalyDetector,
    x_cols: Sequence[str],
    y_col: str,
    bins: int = 50,
) -> DataFrame:
    """Count normal and anomalous rows on a ``bins`` by ``bins`` grid, for scatter plots of decimal columns."""
    ranges = df.agg(
        *(F.array(F.min(name), F.max(name)).alias(name) for name in (*x_cols, y_col))
    ).first()

    def assign_bin(name: str, low: Decimal | None, high: Decimal | None) -> Column:
        if low == high:
            return F.lit(1)
        return F.least(
            F.call_function("div", (F.col(name) - low) * bins, F.lit(high - low)) + 1,
            F.lit(bins),
        )

    binned = detector.flag(df).select(
        "anomaly",
        *(
            assign_bin(name, *bounds).cast("int").alias(name)
            for name, bounds in ranges.asDict().items()
        ),
    )
    points = binned.unpivot(
        ["anomaly", F.col(y_col).alias("y_bin")], list(x_cols), "x_name", "x_bin"
    )
    counts = points.groupBy("x_name", "x_bin", "y_bin").agg(*anomaly_counts())
    n_normal = (F.col("n_rows") - F.col("n_anomalies")).alias("n_normal")
    return counts.select("x_name", "x_bin", "y_bin", "n_rows", n_normal, "n_anomalies")


def branch_days(order_lines: DataFrame) -> DataFrame:
    """Aggregate order lines by branch and date, as features for daily anomaly detection."""
    return order_lines.groupBy(*BRANCH_KEY, "order_date").agg(
        F.count("*").alias("n_rows"),
        *totals("sales"),
        F.sum("quantity").alias("quantity"),
        mean("discount").alias("mean_discount"),
    )
