"""Test the isolation forest against a recursive reference implementation, and the reports against its scores."""

import math
import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tallyhouse.models.anomalies import AnomalyDetector
from tallyhouse.models.isolation_forest import IsolationForest, weighted_points
from tallyhouse.models.isolation_trees import LeafIndex, grow_tree
from tallyhouse.models.profit import PROFIT_REGRESSION
from tallyhouse.plans import anomalies
from tallyhouse.schema import FEATURES, FIELDS, MEASURES
from tallyhouse.sources.datasets import read_history
from tests.builders import column, lines
from tests.compare import assert_same_rows, to_matrix, run_sql, to_tuples


def average_path_length(n_rows):
    return (
        n_rows - 1
        if n_rows <= 2
        else 2 * (math.log(n_rows - 1) + 0.5772156649) - 2 * (n_rows - 1) / n_rows
    )


def reference_scores(points, n_trees=600):
    """Approximate the expected anomaly scores using a large standard isolation forest."""
    rng = np.random.default_rng(0)
    sample_size = min(256, len(points))
    path_lengths = np.zeros(len(points))

    def split(sample, indices, depth):
        splittable_axes = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_axes):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        axis = rng.choice(splittable_axes)
        threshold = rng.uniform(sample[:, axis].min(), sample[:, axis].max())
        for compare in (np.less_equal, np.greater):
            sample_mask = compare(sample[:, axis], threshold)
            point_mask = compare(points[indices, axis], threshold)
            split(sample[sample_mask], indices[point_mask], depth + 1)

    for _ in range(n_trees):
        split(rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0)
    return 2 ** (-path_lengths / n_trees / average_path_length(sample_size))


def assert_near_expected(scored_df, features):
    values = to_matrix(scored_df, *features, "score")
    errors = np.abs(values[:, -1] - reference_scores(values[:, :-1]))
    assert errors.max() < 0.08 and errors.mean() < 0.02


def assert_flags_and_predictions(scored_df):
    values = to_matrix(scored_df, *MEASURES, "score", "anomaly", "predicted_profit")
    profit, score, anomaly, predicted = values[:, 3:].T
    is_normal = score <= np.quantile(score, 0.95)
    assert (anomaly == np.where(is_normal, 1, -1)).all()
    design = np.column_stack([np.ones(len(values)), values[:, :3]])[is_normal]
    np.testing.assert_allclose(
        predicted[is_normal],
        design @ np.linalg.lstsq(design, profit[is_normal])[0],
        1e-6,
        1e-6,
    )
    assert np.isnan(predicted[~is_normal]).all()


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def scored(spark, folder):
    return spark.createDataFrame(anomalies.score_sales(spark, folder).toArrow())


def test_score_sales_scores_flags_and_predicts_complete_rows(spark, folder, scored):
    assert_same_rows(
        scored.select(*FIELDS),
        read_history(spark, folder).dropna(subset=list(MEASURES)),
    )
    assert_near_expected(scored, FEATURES)
    assert_flags_and_predictions(scored)


def test_scores_are_consistent_across_plans(spark, folder, scored):
    scores_df = anomalies.anomaly_scores(spark, folder)
    assert Counter(to_tuples(scores_df)) == Counter(
        to_tuples(scored.select(*scores_df.columns))
    )
    report = anomalies.scoring_report(spark, folder).first()
    assert (report.n_rows, report.n_anomalies) == (
        scored.count(),
        scored.where(F.col("score") > report.cutoff).count(),
    )
    profit, predicted = to_matrix(
        scored.where("anomaly = 1"), "profit", "predicted_profit"
    ).T
    assert report.train_rmse == pytest.approx(
        np.sqrt(np.mean((profit - predicted) ** 2)), rel=1e-8
    )


def test_traversing_stored_trees_reproduces_scores(spark, folder, scored):
    nodes = {
        (node.tree_no, node.node_no): node
        for node in anomalies.fit_anomaly_forest(spark, folder).collect()
    }
    values = to_matrix(scored, *FEATURES, "score")
    path_lengths = np.zeros(len(values))

    def traverse(tree_no, node_no, indices):
        node = nodes.pop((tree_no, node_no))
        assert node.depth == node_no.bit_length() - 1 <= 8 and 1 <= node.n_rows <= len(
            indices
        )
        if node.feature is None:
            assert node.threshold is None
            path_lengths[indices] += node.depth + average_path_length(node.n_rows)
        else:
            is_left = values[indices, FEATURES.index(node.feature)] <= node.threshold
            sizes = traverse(tree_no, 2 * node_no, indices[is_left]), traverse(
                tree_no, 2 * node_no + 1, indices[~is_left]
            )
            assert node.n_rows == sum(sizes)
        return node.n_rows

    assert {
        traverse(tree_no, 1, np.arange(len(values))) for tree_no in range(1, 101)
    } == {256}
    assert not nodes
    np.testing.assert_allclose(
        values[:, -1], 2 ** (-path_lengths / 100 / average_path_length(256)), rtol=1e-9
    )


def test_summary_counts_anomalies_by_region_and_month(spark, folder, scored):
    flagged_rows = to_tuples(scored.select("region", "order_date", "anomaly"))
    rows = [(region, f"{day:%Y-%m}", flag) for region, day, flag in flagged_rows]
    group_counts = Counter(row[:2] for row in rows)
    flag_counts = Counter(rows)
    expected = [
        (*key, n, flag_counts[*key, -1], 100 * flag_counts[*key, -1] / n)
        for key, n in group_counts.items()
    ]
    assert_same_rows(anomalies.anomaly_summary(spark, folder), expected)


def test_scatter_bin_counts_are_exact(spark, folder, scored):
    def assign_bins(name):
        values = column(scored, name)
        low, high = min(values), max(values)
        return [
            min(50, int(50 * (value - low) // (high - low)) + 1) for value in values
        ]

    shared_cols = assign_bins("profit"), column(scored, "anomaly")
    flag_counts = Counter(
        (name, *point)
        for name in ("sales", "discount")
        for point in zip(assign_bins(name), *shared_cols)
    )
    cell_counts = {
        point[:3]: (flag_counts[*point[:3], 1], flag_counts[*point[:3], -1])
        for point in flag_counts
    }
    assert_same_rows(
        anomalies.anomaly_scatter(spark, folder),
        [(*cell, sum(n), *n) for cell, n in cell_counts.items()],
    )


def test_approx_cutoff_is_observed_score_within_rank_tolerance(spark, folder):
    flagged_pdf = anomalies.approx_anomaly_flags(spark, folder).toArrow().to_pandas()
    (cutoff,) = set(flagged_pdf.cutoff)
    assert cutoff in set(flagged_pdf.score)
    assert (flagged_pdf.score < cutoff).sum() <= 0.951 * len(flagged_pdf) + 1
    assert (flagged_pdf.score <= cutoff).sum() >= 0.949 * len(flagged_pdf) - 1
    outcomes = set(
        zip(flagged_pdf.score > cutoff, flagged_pdf.anomaly, flagged_pdf.label)
    )
    assert outcomes == {(True, -1, "Anomaly"), (False, 1, "Normal")}


def test_branch_day_scores_use_daily_aggregates(spark, folder):
    daily_df = anomalies.branch_day_anomalies(spark, folder)
    totals_sql = """SELECT state, city, order_date, count(*) AS n_rows, sum(sales) AS sales,
                       sum(quantity)::BIGINT AS quantity, avg(discount) AS mean_discount
                FROM sales_history WHERE sales + quantity + discount + profit IS NOT NULL GROUP BY ALL"""
    assert_same_rows(daily_df.drop("score", "anomaly"), run_sql(totals_sql, folder))
    assert_near_expected(daily_df, ("sales", "quantity", "mean_discount"))
    score, anomaly = to_matrix(daily_df, "score", "anomaly").T
    assert ((anomaly == -1) == (score > np.quantile(score, 0.95))).all()


def test_fit_is_independent_of_row_order_and_partitioning(spark, awkward_dir):
    df = PROFIT_REGRESSION.complete_cases(read_history(spark, awkward_dir))
    baseline, shuffled = (
        AnomalyDetector.fit(input_df)
        for input_df in (df, df.orderBy(F.desc("sales")).repartition(7))
    )
    assert Counter(to_tuples(baseline.forest.nodes)) == Counter(
        to_tuples(shuffled.forest.nodes)
    )
    assert baseline.cutoff == shuffled.cutoff


def test_sampling_stays_proportional_with_large_weights(spark):
    points_df = spark.range(30_000).selectExpr(
        "double(id) AS x", "if(id = 0, 15000000000, 1000000) AS weight"
    )
    with_outlier_df = points_df.withColumn(
        "x", F.when(F.col("x") == 0, -1e12).otherwise(F.col("x"))
    )
    nodes_df = IsolationForest.fit_points(with_outlier_df, ["x"]).to_frame(spark)
    sample_counts = np.array(column(nodes_df.where("node_no = 2"), "n_rows"))
    assert sample_counts.mean() == pytest.approx(256 / 3, abs=3)
    assert sample_counts.std() == pytest.approx(math.sqrt(256 * 2 / 9), rel=0.25)


def test_detects_injected_outliers(spark):
    rng = np.random.default_rng(5)
    samples = [
        (rng.uniform(10, 500), int(rng.integers(1, 11)), rng.uniform(0, 0.3))
        for _ in range(990)
    ]
    inliers = [dict(zip(FEATURES, sample)) for sample in samples]
    outliers = [
        {"row_id": -1, "sales": 9000 + 500 * n, "quantity": 90 + n, "discount": 0.9}
        for n in range(10)
    ]
    df = lines(spark, *inliers, *outliers)
    flagged_ids = column(
        AnomalyDetector.fit(df).flag(df).where("anomaly = -1"), "row_id"
    )
    assert flagged_ids.count(-1) == 10 and len(flagged_ids) == 50


@pytest.mark.parametrize("n_rows", [1, 300])
def test_identical_rows_have_no_anomalies(spark, n_rows):
    detector = AnomalyDetector.fit(lines(spark, *[{}] * n_rows))
    flagged_df = detector.flag(lines(spark, {}, {"sales": None})).select(
        "score", "anomaly"
    )
    assert to_tuples(flagged_df) == [(0.5, 1), (None, None)]


def test_executor_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['tallyhouse'] = None; pickle.loads(sys.stdin.buffer.read())"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps((LeafIndex, grow_tree)),
        check=True,
    )


def test_weighted_points_excludes_rows_with_null_features(spark):
    assert to_tuples(
        weighted_points(lines(spark, {}, {}, {"quantity": None}), FEATURES)
    ) == [(10.0, 1.0, 0.0, 2)]
