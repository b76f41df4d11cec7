"""Compare regression, forecasting and clustering results with NumPy on the collected rows."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models.clustering import customer_value_groups, k_means
from tallyhouse.models.forecast import trend_forecast
from tallyhouse.models.grouped_fits import backtest, fit_models_per_group
from tallyhouse.models.isolation_forest import weighted_points
from tallyhouse.models.least_squares import LinearModel
from tallyhouse.models.profit import PROFIT_REGRESSION, fit_trimmed_models
from tallyhouse.plans.dashboard_sql import CUSTOMER_SUMMARY
from tallyhouse.plans.profit import trimmed_profit_model
from tallyhouse.plans.reports import customer_clusters
from tallyhouse.schema import FEATURES, MEASURES
from tallyhouse.sources.datasets import read_history
from tests.builders import column, lines
from tests.compare import assert_same_rows, to_matrix, run_sql, to_tuples


def numpy_fit(values):
    """Return the least-squares intercept, minimum-norm slopes and training RMSE."""
    means = values.mean(axis=0)
    centred = values - means
    slopes = np.linalg.lstsq(centred[:, :-1], centred[:, -1], rcond=1e-11)[0]
    return [
        means[-1] - means[:-1] @ slopes,
        *slopes,
        math.sqrt(np.mean((centred @ [*-slopes, 1]) ** 2)),
    ]


def make_linear_profit_lines(n_rows, **overrides):
    """Build order lines where profit = 2 + 3 * sales - quantity + 500 * discount, then apply ``overrides``."""
    rows = [
        {"sales": n * n % 97 + 0.25, "quantity": n % 7, "discount": n % 4 / 8}
        for n in range(n_rows)
    ]
    return [
        row
        | {"profit": 2 + 3 * row["sales"] - row["quantity"] + 500 * row["discount"]}
        | overrides
        for row in rows
    ]


@pytest.mark.parametrize(
    "rows",
    [
        make_linear_profit_lines(500),
        make_linear_profit_lines(1),
        make_linear_profit_lines(2),
        make_linear_profit_lines(3) * 9,
        make_linear_profit_lines(50, discount=0.1),
        make_linear_profit_lines(50, profit=3),
        [
            row | {"sales": 19.99 * row["quantity"] + 5}
            for row in make_linear_profit_lines(50)
        ],
        [
            row | {"sales": row["sales"] + 10**7, "profit": n % 11}
            for n, row in enumerate(make_linear_profit_lines(50))
        ],
    ],
    ids=[
        "exact",
        "one-row",
        "two-rows",
        "three-points",
        "constant",
        "constant-profit",
        "collinear",
        "large-offset",
    ],
)
def test_all_fit_methods_return_minimum_norm_solution(spark, rows):
    df = lines(
        spark, *rows, {"sales": None, "profit": 99}, {"profit": None}
    ).repartition(3)
    expected = pytest.approx(
        [len(rows), *numpy_fit(to_matrix(lines(spark, *rows), *MEASURES))],
        rel=1e-7,
        abs=1e-9,
    )
    label_aggs = [
        F.avg(F.col("profit").cast("double")).alias("profit"),
        F.var_pop("profit").alias("spread"),
    ]
    points = weighted_points(
        PROFIT_REGRESSION.complete_cases(df), FEATURES, *label_aggs
    )
    for model in (
        PROFIT_REGRESSION.fit(df),
        PROFIT_REGRESSION.fit_sums(PROFIT_REGRESSION.exact_sums(df).first()),
        PROFIT_REGRESSION.fit_points(points),
    ):
        assert list(model.as_row().values()) == expected


def test_fit_sums_warns_and_still_fits_on_decimal_overflow(spark, caplog):
    rows = [{"sales": 9 * 10**13 + n * 10**10, "profit": n * 10**9} for n in range(200)]
    assert PROFIT_REGRESSION.fit_sums(
        PROFIT_REGRESSION.exact_sums(lines(spark, *rows)).first()
    ).slopes["sales"] == pytest.approx(0.1)
    assert "passed 38 digits" in caplog.text


def test_model_round_trips_through_warehouse(spark, warehouse):
    for model in (
        PROFIT_REGRESSION.fit(lines(spark, *make_linear_profit_lines(20))),
        PROFIT_REGRESSION.fit(lines(spark)),
    ):
        warehouse.replace("model", model.to_frame(spark))
        assert LinearModel.from_frame(warehouse.read("model")) == model


def test_small_or_rank_deficient_groups_are_not_fitted(spark):
    collinear = [
        row | {"sales": 3 * row["quantity"]}
        for row in make_linear_profit_lines(30, city="collinear")
    ]
    rows = (
        make_linear_profit_lines(10, city=None)
        + make_linear_profit_lines(9, city="few")
        + make_linear_profit_lines(30, city="constant", discount=0.1)
        + collinear
    )
    unfitted = [
        (city, n_rows, *[None] * 5)
        for city, n_rows in (("few", 9), ("constant", 30), ("collinear", 30))
    ]
    fitted = (None, 10, 2.0, 3.0, -1.0, 500.0, 0.0)
    assert_same_rows(
        fit_models_per_group(lines(spark, *rows), PROFIT_REGRESSION, ["city"]),
        [fitted, *unfitted],
    )


def test_nearly_collinear_features_are_still_fitted_accurately(spark):
    rows = [
        {"sales": 20 * n + n % 2 / 2, "quantity": n, "discount": n / 20 + n % 3 / 100}
        for n in range(12)
    ]
    rows = [
        row | {"profit": 2 + 3 * row["sales"] - row["quantity"] + 500 * row["discount"]}
        for row in rows
    ]
    assert_same_rows(
        fit_models_per_group(lines(spark, *rows), PROFIT_REGRESSION, ["city"]),
        [(None, 12, 2.0, 3.0, -1.0, 500.0, 0.0)],
    )


def test_backtest_trains_only_on_prior_months(spark):
    shifted = [
        row | {"profit": row["profit"] + 4}
        for row in make_linear_profit_lines(20, order_date="2025-06-01")
    ]
    rows = (
        make_linear_profit_lines(20, order_date="2025-01-01")
        + make_linear_profit_lines(20, order_date="2025-02-01")
        + shifted
    )
    results = backtest(lines(spark, *rows), PROFIT_REGRESSION).select(
        "order_month", "n_train", "test_rmse"
    )
    assert_same_rows(
        results, [("2025-01", 0, None), ("2025-02", 20, 0.0), ("2025-06", 40, 4.0)]
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir", "empty_dir"])
def test_trimmed_fits_match_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values = inliers = to_matrix(
        read_history(spark, data_dir).dropna(subset=list(MEASURES)), *MEASURES
    )
    expected = []
    while len(values) and len(expected) < 5:
        intercept, *slopes, rmse = map(float, numpy_fit(inliers))
        expected.append((len(expected) + 1, len(inliers), intercept, *slopes, rmse))
        errors = np.abs(
            values[:, -1] - intercept - (values[:, :-1] * slopes).sum(axis=1)
        )
        inliers = values[errors <= np.sort(errors)[-(-95 * len(values) // 100) - 1]]
    assert_same_rows(trimmed_profit_model(spark, data_dir), expected)


def test_trimming_removes_outliers_and_keeps_all_inliers(spark):
    models = fit_trimmed_models(
        lines(
            spark,
            *make_linear_profit_lines(200),
            *make_linear_profit_lines(3, profit=50_000),
        )
    )
    assert models[-1].n_rows == 200
    assert models[-1].slopes == pytest.approx(
        {"sales": 3, "quantity": -1, "discount": 500}
    )


def test_forecast_is_flat_with_one_month_of_history(spark):
    df = lines(
        spark, {"order_date": "2024-12-01"}, {"order_date": "2024-12-16", "sales": 999}
    )
    forecast = trend_forecast(df, [], ["sales"], date(2024, 12, 15), horizon=2)
    assert to_tuples(forecast) == [("2025-01", 10), ("2025-02", 10)]


def numpy_k_means(points, centroids, max_iterations=20):
    centroids = np.array(centroids, dtype=float)
    assignment = None
    for _ in range(max_iterations):
        previous = assignment
        assignment = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        for cluster in set(assignment):
            centroids[cluster] = points[assignment == cluster].mean(axis=0)
        if np.array_equal(previous, assignment):
            break
    return zip(
        (assignment + 1).tolist(),
        np.linalg.norm(points - centroids[assignment], axis=1).tolist(),
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_customer_clusters_match_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    activity_sql = (
        f"SELECT customer_id, revenue, purchases, days_active FROM ({CUSTOMER_SUMMARY})"
    )
    customers = to_tuples(run_sql(activity_sql, data_dir))
    features = np.array(
        [
            (math.asinh(revenue), math.log(purchases), days)
            for _, revenue, purchases, days in customers
        ]
    )
    clusters = numpy_k_means(
        (features - features.mean(axis=0)) / features.std(axis=0),
        [[-1] * 3, [0] * 3, [1] * 3],
    )
    assert_same_rows(
        customer_clusters(spark, data_dir),
        [row + assignment for row, assignment in zip(customers, clusters)],
    )


def test_k_means_stops_at_max_iterations_and_keeps_empty_cluster_centroid(spark):
    points = spark.range(60).selectExpr("double(id * id) AS x")
    initial_centroids = [[0.0], [1.0], [-1e6]]
    clusters = k_means(points, ["x"], initial_centroids, max_iterations=2).select(
        "cluster_no", "distance"
    )
    assert_same_rows(
        clusters,
        numpy_k_means(to_matrix(points, "x"), initial_centroids, max_iterations=2),
    )


def test_identical_customers_are_assigned_to_middle_cluster(spark):
    assert column(
        customer_value_groups(lines(spark, {}, {"customer_id": "C2"})), "cluster_no"
    ) == [2, 2]
    assert customer_value_groups(lines(spark)).isEmpty()
