"""Plans for profit model training, scoring and evaluation, and for branch forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import profit
from tallyhouse.models.forecast import trend_forecast
from tallyhouse.models.grouped_fits import backtest, fit_models_per_group
from tallyhouse.models.least_squares import model_schema
from tallyhouse.models.profit import PROFIT_REGRESSION
from tallyhouse.schema import BRANCH_KEY
from tallyhouse.sources.datasets import AS_OF_DATE, read_history, create_small_dataframe
from tallyhouse.sources.tables import PROFIT_MODEL
from tallyhouse.sources.warehouse import FolderWarehouse
from tallyhouse.workspace import create_scratch_folder


def fit_profit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the profit model on all complete rows, save it, and return its coefficients and training error."""
    warehouse = FolderWarehouse(spark, create_scratch_folder(spark, "models"))
    warehouse.replace(
        PROFIT_MODEL,
        PROFIT_REGRESSION.fit(read_history(spark, data_dir)).to_frame(spark),
    )
    return warehouse.read(PROFIT_MODEL)


def predict_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a predicted profit to every row, including outliers and rows with a null profit."""
    history_df = read_history(spark, data_dir)
    return profit.with_prediction(history_df, PROFIT_REGRESSION.fit(history_df))


def prediction_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean actual and predicted profit, MAE and RMSE by category and sub-category."""
    return profit.prediction_errors(
        predict_profit(spark, data_dir), ("category", "sub_category")
    )


def backtest_profit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-sample error for each month, using a model trained on all earlier months."""
    return backtest(read_history(spark, data_dir), PROFIT_REGRESSION)


def branch_profit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per branch to compare how discount and volume affect profit."""
    return fit_models_per_group(
        read_history(spark, data_dir), PROFIT_REGRESSION, BRANCH_KEY
    )


def trimmed_profit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit four times without the 5% of rows with the largest residuals, for robustness to incorrect amounts."""
    models = profit.fit_trimmed_models(read_history(spark, data_dir))
    rows = [
        {"round_no": round_no, **model.as_row()}
        for round_no, model in enumerate(models, 1)
    ]
    return create_small_dataframe(
        spark, rows, f"round_no int, {model_schema(PROFIT_REGRESSION.features)}"
    )


def branch_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Forecast each branch's sales and profit for the next three months from its monthly trend."""
    return trend_forecast(
        read_history(spark, data_dir), BRANCH_KEY, ("sales", "profit"), as_of
    )
