"""Linear regression of profit on sales, quantity and discount, with evaluation metrics and robust fitting."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import mean, root_mean_square
from tallyhouse.models.least_squares import LeastSquares, LinearModel
from tallyhouse.operators.quantiles import discrete_percentile
from tallyhouse.schema import FEATURES, LABEL
from tallyhouse.workspace import cached

PROFIT_REGRESSION = LeastSquares(FEATURES, LABEL)

# Residuals up to this many dollars are floating-point noise, so those rows are treated as tied exact fits.
_ROUNDING_NOISE = 1e-8


def with_prediction(lines_df: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``predicted_profit`` column. Supports streaming DataFrames."""
    return lines_df.withColumn("predicted_profit", model.prediction())


def prediction_errors(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute mean profit, mean predicted profit, MAE and RMSE per group."""
    residual = F.col(LABEL) - F.col("predicted_profit")
    grouped = predictions_df.filter(residual.isNotNull()).groupBy(*group_cols)
    return grouped.agg(
        F.count("*").alias("n_rows"),
        mean(LABEL).alias("mean_profit"),
        F.avg("predicted_profit").alias("mean_predicted_profit"),
        F.avg(F.abs(residual)).alias("mae"),
        root_mean_square(residual).alias("rmse"),
    )


def fit_trimmed_models(
    lines_df: DataFrame, n_fits: int = 5, keep_fraction: float = 0.95
) -> list[LinearModel]:
    """Fit on all complete rows, then repeatedly refit on the fraction with the previous model's smallest errors.

    Each refit selects from the full dataset and includes ties. Returns an empty list if there are no complete rows.
    """
    training_df = PROFIT_REGRESSION.complete_cases(lines_df).select(
        *(F.col(name).cast("double") for name in PROFIT_REGRESSION.columns)
    )
    with cached(training_df):
        models = [PROFIT_REGRESSION.fit(training_df)]
        if not models[0].n_rows:
            return []
        while len(models) < n_fits:
            abs_residual = F.abs(F.col(LABEL) - models[-1].prediction())
            threshold = max(
                discrete_percentile(
                    training_df, abs_residual, Fraction(str(keep_fraction))
                ),
                _ROUNDING_NOISE,
            )
            models.append(
                PROFIT_REGRESSION.fit(training_df.filter(abs_residual <= threshold))
            )
        return models
