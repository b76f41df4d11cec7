"""Test restarts, batch replays and late-arriving data. Final results on full datasets are compared with SQL elsewhere."""

import re
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from tallyhouse.models.anomalies import AnomalyDetector
from tallyhouse.models.profit import PROFIT_REGRESSION
from tallyhouse.models.scorer import training_points
from tallyhouse.plans import live
from tallyhouse.schema import FEATURES
from tallyhouse.sources.datasets import read_export, read_feed, read_history
from tallyhouse.sources.feed import stream_feed
from tallyhouse.streaming import loading, scoring, totals
from tallyhouse.streaming.replay import deliveries
from tests.builders import column, feed, lines
from tests.compare import (
    assert_same_rows,
    to_matrix,
    physical_plan,
    run_sql,
    get_reference_sql,
    to_tuples,
)


def deliver_and_process(job, df):
    """Append ``df`` to the landing directory and run the job until all available data is processed."""
    landing_dir = f"{job.folder}/landing"
    df.write.parquet(landing_dir, mode="append")
    job.run(stream_feed(job.spark, landing_dir, df.schema))


def delete_first_commit(job):
    """Delete the first batch's checkpoint commits to simulate a crash just after its output was written."""
    commit_dirs = list(Path(job.folder).glob("checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        (commit_dir / "0").unlink()
        (commit_dir / ".0.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("plan", "job_type", "read", "needs_history"),
    [
        ("stream_load_sales", loading.IncrementalLoad, read_export, False),
        ("stream_dedupe_feed", loading.FeedDeduplication, read_feed, False),
        ("stream_upsert_lines", loading.LatestLinesUpsert, read_feed, False),
        ("stream_feed_sessions", totals.SenderSessions, read_feed, False),
        ("stream_customer_summary", totals.CustomerTotals, read_feed, True),
        ("stream_profit_model", scoring.IncrementalProfitModel, read_feed, False),
    ],
)
def test_batch_replay_is_idempotent(
    spark, awkward_dir, tmp_path, plan, job_type, read, needs_history
):
    def make_job():
        return job_type(
            spark, str(tmp_path), *[read_history(spark, awkward_dir)] * needs_history
        )

    first_batch, second_batch = (
        read(spark, awkward_dir).drop("landed_at").randomSplit([1.0, 1.0], seed=1)
    )
    deliver_and_process(make_job(), first_batch)
    delete_first_commit(make_job())
    deliver_and_process(make_job(), second_batch)
    assert_same_rows(make_job().result(), run_sql(get_reference_sql(plan), awkward_dir))


def test_report_scans_only_changed_partitions(spark, tmp_path):
    plans = []

    class PlanRecordingJob(totals.DailyTopProducts):
        def report(self, groups):
            plans.append(physical_plan(groups))
            return super().report(groups)

    job = PlanRecordingJob(spark, str(tmp_path))
    for day in ("2025-01-02", "2025-01-03"):
        deliver_and_process(job, feed(spark, {"sent_at": day}))
    pushed_filters = re.findall(r"PushedFilters: (.*)", plans[-1])
    assert pushed_filters and all(
        "EqualTo(sent_day,2025-01-03)" in filters for filters in pushed_filters
    )
    assert job.result().count() == 2


def test_replay_batches_contain_every_row_exactly_once(spark):
    df = spark.range(-5, 95).union(spark.range(2**62, 2**62 + 3))
    batches = [column(batch_df, "id") for batch_df in deliveries(df, "id", 3)]
    assert len(batches) == 3 and all(batches)
    assert sorted(row_id for batch in batches for row_id in batch) == column(df, "id")


def test_late_event_merges_two_sessions(spark, tmp_path):
    def make_events(*times):
        return feed(spark, *({"sent_at": f"2025-01-02 10:{time}"} for time in times))

    job = totals.SenderSessions(spark, str(tmp_path))
    deliver_and_process(job, make_events("00:30", "04:30", "06:30.000001"))
    assert job.result().count() == 3
    deliver_and_process(job, make_events("02:30"))
    assert sorted(to_tuples(job.result().select("last_sent", "n_rows"))) == [
        (datetime(2025, 1, 2, 10, 4, 30), 3),
        (datetime(2025, 1, 2, 10, 6, 30, 1), 1),
    ]


def test_refund_promotes_next_product_into_top_products(spark, tmp_path):
    job = totals.DailyTopProducts(spark, str(tmp_path))
    deliver_and_process(
        job,
        feed(
            spark,
            *({"product_name": f"P{sales}", "sales": sales} for sales in range(1, 12)),
        ),
    )
    assert "P1" not in column(job.result(), "product_name")
    deliver_and_process(job, feed(spark, {"product_name": "P11", "sales": -11}))
    assert column(job.result().orderBy("place"), "product_name") == [
        f"P{sales}" for sales in range(10, 0, -1)
    ]


def test_upsert_ignores_late_arriving_older_version(spark, tmp_path):
    job = loading.LatestLinesUpsert(spark, str(tmp_path))
    deliver_and_process(job, feed(spark, {"sent_at": "2025-01-03", "sales": None}))
    deliver_and_process(
        job,
        feed(
            spark,
            {"feed_seq": 2},
            {"feed_seq": 3, "sent_at": "2025-01-04", "customer_id": ""},
        ),
    )
    assert to_tuples(job.result().select("feed_seq", "sales")) == [(1, None)]
    assert to_tuples(
        job.appended("unusable").select("feed_seq", "rejection_reasons")
    ) == [(3, "Missing Customer ID")]


def test_restarted_job_reuses_saved_detector_and_alerts_exactly_once(
    spark, awkward_dir, tmp_path
):
    history_df = read_history(spark, awkward_dir)
    feed_df = read_feed(spark, awkward_dir)
    first_batch, second_batch = feed_df.randomSplit([1.0, 1.0], seed=1)
    deliver_and_process(
        scoring.AnomalyAlerts(spark, str(tmp_path), history_df), first_batch
    )
    restarted_job = scoring.AnomalyAlerts(spark, str(tmp_path), history_df.limit(0))
    delete_first_commit(restarted_job)
    deliver_and_process(restarted_job, second_batch)
    expected = AnomalyDetector.fit(PROFIT_REGRESSION.complete_cases(history_df)).flag(
        feed_df.select("feed_seq", *FEATURES)
    )
    assert_same_rows(restarted_job.result(), expected)
    assert_same_rows(
        restarted_job.table("alerts").read_all(), expected.filter("anomaly = -1")
    )
    assert_same_rows(live.stream_anomaly_alerts(spark, awkward_dir), expected)


def test_scores_are_null_without_training_data(spark, tmp_path):
    job = scoring.AnomalyAlerts(spark, str(tmp_path), lines(spark, {"profit": None}))
    deliver_and_process(job, feed(spark, {}))
    assert to_tuples(job.result().select("score", "cutoff", "anomaly")) == [
        (None, None, None)
    ]


def test_retraining_uses_only_valid_rows_from_prior_batches(spark, tmp_path):
    job = scoring.Retraining(spark, str(tmp_path), lines(spark))
    deliver_and_process(
        job,
        feed(
            spark,
            *({"sales": n, "profit": 2 * n} for n in range(40)),
            {"sales": 20, "segment": "VIP"},
        ),
    )
    delete_first_commit(job)
    deliver_and_process(job, feed(spark, {"feed_seq": 99, "sales": 20.5}))
    scored_df = job.result().select("model_version", "predicted_profit")
    assert_same_rows(scored_df, [(0, None)] * 41 + [(1, 41.0)])
    assert (
        job.table("models").versions() == [0, 1, 2]
        and job.table("arrivals").read_all().count() == 41
    )
    deliver_and_process(job, feed(spark, {"feed_seq": 100, "sales": 20.5, "profit": 3}))
    assert_same_rows(
        job.warehouse.read("points"), training_points(job.table("arrivals").read_all())
    )


def test_retrained_models_outperform_mean_baseline_on_unseen_data(spark, data_dir):
    scored_df = live.stream_retrain_and_score(spark, data_dir)
    assert_same_rows(
        scored_df.select("feed_seq"), read_feed(spark, data_dir).select("feed_seq")
    )
    (_, first_n_train), (_, second_n_train) = sorted(
        set(to_tuples(scored_df.select("model_version", "n_train")))
    )
    assert first_n_train < second_n_train
    assert (
        0.02
        < scored_df.agg(F.avg((F.col("anomaly") == -1).cast("int"))).first()[0]
        < 0.1
    )
    profit, predicted = to_matrix(scored_df.dropna(), "profit", "predicted_profit").T
    assert np.sqrt(np.mean((profit - predicted) ** 2)) < 0.9 * profit.std()


def test_job_runs_on_processing_time_trigger_and_preserves_session_conf(
    spark, tmp_path
):
    df = feed(spark, {})
    landing_dir = str(tmp_path / "landing")
    original_conf = spark.conf.getAll
    df.write.parquet(landing_dir)
    job = totals.DashboardTotals(spark, str(tmp_path))
    (query,) = job.start(stream_feed(spark, landing_dir), every="100 milliseconds")
    try:
        query.processAllAvailable()
        df.write.parquet(landing_dir, mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert column(job.result(), "n_rows") == [2]
    assert spark.conf.getAll == original_conf


def test_query_failure_stops_all_queries_in_job(spark, tmp_path):
    class FailingJob(loading.LatestLinesUpsert):
        def publish(self, changed, batch_id):
            raise OSError("disk full")

    with pytest.raises(StreamingQueryException, match="disk full"):
        deliver_and_process(FailingJob(spark, str(tmp_path)), feed(spark, {}))
    assert not spark.streams.active
