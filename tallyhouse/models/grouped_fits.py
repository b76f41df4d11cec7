"""Fit many per-group linear regressions at once, solving each from its row of moments with column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index, format_month
from tallyhouse.functions.measures import root_mean_square
from tallyhouse.models.least_squares import (
    MIN_RELIABLE_FRACTION,
    LeastSquares,
    coefficient_names,
)
from tallyhouse.models.moments import cumulative_moments, covariance_of, mean_of, varies
from tallyhouse.operators.joins import join_lookup, join_null_safe
from tallyhouse.workspace import materialize

# Minimum row count and feature correlation matrix determinant required to fit a group.
_MIN_ROWS = 10
_MIN_DETERMINANT = 1e-9


def fit_models_per_group(
    lines_df: DataFrame, regression: LeastSquares, group_cols: Sequence[str]
) -> DataFrame:
    """Fit one model per group from a single aggregation. Groups without a unique solution get null coefficients."""
    models_df = _with_coefficients(
        regression.moments(lines_df, *group_cols), regression, F.col("moments")
    )
    return _with_rmse(models_df, regression, lines_df, group_cols).select(
        *group_cols,
        "moments.n_rows",
        *coefficient_names(regression.features),
        F.col("rmse").alias("train_rmse"),
    )


def backtest(lines_df: DataFrame, regression: LeastSquares) -> DataFrame:
    """Evaluate each order month against a model trained on all earlier months and their mean-label baseline.

    Training and evaluation both use one row of moments per calendar month rather than individual order lines.
    """
    lines_df = lines_df.select(month_index(), *regression.columns)
    train, test = F.col("train"), F.col("moments")
    train_window = Window.orderBy("month_no").rowsBetween(Window.unboundedPreceding, -1)
    monthly_df = regression.moments(lines_df, "month_no").withColumn(
        "train", cumulative_moments(test, regression.columns, train_window)
    )
    baseline_rmse = _derived_rmse(
        test, regression.label, mean_of(train, regression.label), slopes={}
    )
    return _with_rmse(
        _with_coefficients(monthly_df, regression, train),
        regression,
        lines_df,
        ["month_no"],
    ).select(
        format_month(),
        train.n_rows.alias("n_train"),
        test.n_rows.alias("n_test"),
        F.col("rmse").alias("test_rmse"),
        F.when(F.isnotnull("intercept"), baseline_rmse).alias("baseline_rmse"),
    )


def _with_coefficients(
    groups_df: DataFrame, regression: LeastSquares, moments: Column
) -> DataFrame:
    """Add the ``intercept`` and ``coef_`` columns, which are null when there is no unique solution.

    The normal equations are solved by Gauss-Jordan elimination, one projection per feature.
    """
    features = regression.features
    label = regression.label
    matrix_cols = {
        (a, b): f"entry_{a}_{b}" for a in features for b in regression.columns
    }

    def reduce_entry(pivot: str, row: str, column: str) -> Column:
        scaled = F.try_divide(matrix_cols[pivot, column], matrix_cols[pivot, pivot])
        return (
            scaled
            if row == pivot
            else F.col(matrix_cols[row, column])
            - F.col(matrix_cols[row, pivot]) * scaled
        )

    matrix_df = groups_df.withColumns(
        {name: covariance_of(moments, *pair) for pair, name in matrix_cols.items()}
    )
    matrix_df = matrix_df.withColumn("determinant", F.lit(1.0))
    for pivot in features:
        # Fraction of this feature's variance not explained by earlier features.
        unexplained_fraction = F.try_divide(
            matrix_cols[pivot, pivot], covariance_of(moments, pivot, pivot)
        )
        determinant = F.when(
            varies(moments, pivot) & (unexplained_fraction > 0),
            F.col("determinant") * unexplained_fraction,
        )
        reduced_entries = {
            name: reduce_entry(pivot, *pair) for pair, name in matrix_cols.items()
        }
        matrix_df = matrix_df.withColumns(
            {"determinant": determinant, **reduced_entries}
        )

    is_solvable = (moments.n_rows >= _MIN_ROWS) & (
        F.col("determinant") >= _MIN_DETERMINANT
    )
    slopes = [
        F.when(is_solvable, F.col(matrix_cols[name, label])).alias(f"coef_{name}")
        for name in features
    ]
    mean_contribution = sum(
        F.col(f"coef_{name}") * mean_of(moments, name) for name in features
    )
    return matrix_df.select(*groups_df.columns, *slopes).withColumn(
        "intercept", mean_of(moments, label) - mean_contribution
    )


def _with_rmse(
    models_df: DataFrame,
    regression: LeastSquares,
    lines_df: DataFrame,
    group_cols: Sequence[str],
) -> DataFrame:
    """Add each group's ``rmse``, recomputing it from order lines only where ``moments`` lacks the precision."""
    intercept = F.col("intercept")
    slopes = {name: F.col(f"coef_{name}") for name in regression.features}
    moments_rmse = _derived_rmse(F.col("moments"), regression.label, intercept, slopes)
    models_df = materialize(models_df.withColumn("rmse", moments_rmse), "group-models")
    missing_rmse_df = models_df.filter(intercept.isNotNull() & F.isnull("rmse")).select(
        *group_cols, intercept, *slopes.values()
    )
    if missing_rmse_df.isEmpty():
        return models_df
    residual = F.col(regression.label) - sum(
        (slope * F.col(name) for name, slope in slopes.items()), intercept
    )
    recomputed_df = (
        join_lookup(lines_df, missing_rmse_df, group_cols)
        .groupBy(*group_cols)
        .agg(root_mean_square(residual).alias("measured"))
    )
    return join_null_safe(models_df, recomputed_df, group_cols, "left").withColumn(
        "rmse", F.coalesce("rmse", "measured")
    )


def _derived_rmse(
    moments: Column, label: str, intercept: Column, slopes: Mapping[str, Column]
) -> Column:
    """Compute a model's RMSE from ``moments``, or null if it is too small to derive reliably."""
    weights = {name: -slope for name, slope in slopes.items()} | {label: F.lit(1.0)}
    terms = {
        (a, b): weights[a] * weights[b] * covariance_of(moments, a, b)
        for a in weights
        for b in weights
    }
    bias = (
        sum(weight * mean_of(moments, name) for name, weight in weights.items())
        - intercept
    )
    mse = sum(terms.values()) + bias * bias
    return F.when(
        mse >= MIN_RELIABLE_FRACTION * sum(terms[name, name] for name in weights),
        F.sqrt(mse),
    )
