import logging
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs.combine import combine
from tallyhouse.jobs.merge import merge_feed
from tallyhouse.jobs.monthly import INITIAL_DELIVERY, MonthlyTable
from tallyhouse.jobs.quarantine import load_with_quarantine, retry_quarantined
from tallyhouse.jobs.refresh import refresh
from tallyhouse.jobs.scoring import score_and_publish
from tallyhouse.operators import joins
from tallyhouse.operators.validation import REJECTION_REASONS_COL
from tallyhouse.schema import FIELDS
from tallyhouse.sources.datasets import read_history
from tallyhouse.sources.filesystem import rename_to_new
from tallyhouse.sources.tables import (
    COMBINED,
    COMBINED_REJECTED,
    PREDICTIONS,
    QUARANTINE,
    REJECTED,
    SALES,
    REJECTED_FEED,
)
from tallyhouse.sources.warehouse import FolderWarehouse
from tests.builders import column, feed, lines, records, write_sales_csv
from tests.compare import (
    assert_same_rows,
    read_data_files,
    count_shuffled_rows,
    to_tuples,
)


def make_failing_warehouse(warehouse, failing_table):
    class FailingWarehouse(FolderWarehouse):
        @contextmanager
        def changes(self):
            with super().changes() as changes:
                yield changes
                if failing_table in changes.tables:
                    raise OSError("disk full")

    return FailingWarehouse(warehouse.spark, warehouse.root)


def test_scoring_publishes_predictions_only_for_normal_rows(
    spark, warehouse, data_root, caplog
):
    with caplog.at_level(logging.INFO, "tallyhouse"):
        run = score_and_publish(
            read_history(spark, str(data_root / "sf0.001")), warehouse
        )
    assert warehouse.read(PREDICTIONS).columns == [
        *FIELDS,
        "anomaly",
        "predicted_profit",
    ]
    assert_same_rows(
        warehouse.read(PREDICTIONS), run.scored.filter("anomaly = 1").drop("score")
    )
    assert (
        f"Found {run.scored.filter('anomaly = -1').count()} anomalies in {run.scored.count()}"
        in caplog.text
    )


def test_scoring_resolves_columns_case_insensitively_and_can_keep_anomalies(
    spark, warehouse, caplog
):
    df = spark.range(100).selectExpr(
        "id * id AS SALES", "3 * id * id AS Profit", "0 AS net_discount"
    )
    run = score_and_publish(df, warehouse, keep_anomalies=True)
    assert "similar columns: net_discount" in caplog.text
    assert run.scorer.model.slopes == pytest.approx({"SALES": 3})
    assert (
        warehouse.read(PREDICTIONS)
        .filter("abs(predicted_profit - Profit) < 1e-6")
        .count()
        == 100
    )
    for missing_col in ("SALES", "Profit"):
        with pytest.raises(ValueError, match="Need profit"):
            score_and_publish(df.drop(missing_col), warehouse)


def test_refresh_stops_on_failure_and_recovers_on_rerun(spark, warehouse, tmp_path):
    rows = [
        {
            "sales": n * n,
            "quantity": n % 5,
            "profit": n,
            "segment": "x" if n == 7 else "",
        }
        for n in range(60)
    ]
    source = write_sales_csv(tmp_path / "sales.csv", *rows)
    archive = str(tmp_path / "raw")
    baseline_warehouse = FolderWarehouse(spark, str(tmp_path / "undisturbed"))
    refresh(spark, source, archive, baseline_warehouse)

    with pytest.raises(OSError, match="disk full"):
        refresh(spark, source, archive, make_failing_warehouse(warehouse, REJECTED))
    assert not Path(warehouse.path(PREDICTIONS)).exists()
    refresh(spark, source, archive, warehouse)
    for table in (SALES, REJECTED, PREDICTIONS):
        assert_same_rows(warehouse.read(table), baseline_warehouse.read(table))
    with pytest.raises(FileNotFoundError):
        refresh(spark, str(tmp_path / "absent.csv"), archive, warehouse)


def test_quarantine_retry_loads_records_exactly_once_after_failure(spark, warehouse):
    raw_df = records(
        spark,
        {},
        {"order_date": "2025-01-02", "sales": "$7"},
        {"segment": "CONSUMER "},
        {"segment": "VIP"},
    )
    load_with_quarantine(raw_df, warehouse)
    with pytest.raises(OSError, match="disk full"):
        retry_quarantined(make_failing_warehouse(warehouse, QUARANTINE))
    assert sorted(column(retry_quarantined(warehouse), "recovered")) == [
        False,
        True,
        True,
    ]
    assert column(retry_quarantined(warehouse), "recovered") == [False]
    assert_same_rows(
        warehouse.read(SALES).select("record_no", "sales"), [(1, 10), (2, 7), (3, 10)]
    )
    quarantined_df = warehouse.read(QUARANTINE).select(
        "record_no", "sales", REJECTION_REASONS_COL
    )
    assert to_tuples(quarantined_df) == [(4, "10", "Invalid Segment: VIP")]


def test_merge_feed_is_idempotent(spark, warehouse):
    warehouse.replace(SALES, lines(spark, {}, {}, {"order_id": "O2"}))
    invalid_record = {"order_id": "O2", "segment": "x"}
    feed_df = feed(
        spark,
        {"sales": 2},
        {"sales": 3, "sent_at": None},
        {"order_id": "O3"},
        invalid_record,
    )
    assert_same_rows(
        merge_feed(warehouse, feed_df).select("order_id", "outcome"),
        [("O1", "updated"), ("O3", "inserted")],
    )
    merged_df = warehouse.read(SALES)
    assert_same_rows(
        merged_df.select("order_id", "sales"), [("O1", 2), ("O2", 10), ("O3", 10)]
    )
    merge_feed(warehouse, feed_df)
    assert_same_rows(warehouse.read(SALES), merged_df)
    assert column(warehouse.read(REJECTED_FEED), REJECTION_REASONS_COL) == [
        "Invalid Segment: x"
    ]


def test_merge_without_broadcast_avoids_shuffling_unchanged_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: False)
    existing_df = lines(spark, *({"order_id": f"O{n // 2}"} for n in range(10_000)))
    warehouse.replace(SALES, existing_df.withColumn("outcome", F.lit("kept")))
    merge_feed(
        warehouse,
        feed(spark, *({"order_id": f"O{n}", "sales": 2} for n in range(4950, 5150))),
    )
    merged_df = warehouse.read(SALES).select("order_id", "sales", "outcome")
    expected_upserts = [
        (f"O{n}", 2, "updated" if n < 5000 else "inserted") for n in range(4950, 5150)
    ]
    assert_same_rows(
        merged_df, [(f"O{n}", 10, "kept") for n in range(4950)] * 2 + expected_upserts
    )
    assert 100 <= count_shuffled_rows(merged_df) < 2000


def test_delivery_writes_only_affected_months_and_is_idempotent(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    table.add(
        INITIAL_DELIVERY,
        lines(spark, {"order_date": "2024-12-31"}, {"order_date": "2025-01-01"}),
    )
    files_before = read_data_files(table.path)
    delivery_df = lines(
        spark, {"order_date": "2025-01-31"}, {"order_date": "2025-03-01", "sales": None}
    )
    for _ in range(2):
        table.add("2025-03-01 evening", delivery_df)
    with pytest.raises(ValueError, match="without an order date"):
        table.add("undated", lines(spark, {}, {"order_date": None}))
    assert files_before.items() < read_data_files(table.path).items()
    assert table.read().count() == 4
    assert_same_rows(
        table.totals().drop("profit"),
        [
            ("2024-12", 1, 0, 1, 10),
            ("2025-01", 1, 1, 2, 20),
            ("2025-03", 0, 1, 1, Decimal(0)),
        ],
    )


def test_interrupted_delivery_resumes_and_rejects_name_reuse(
    spark, tmp_path, monkeypatch
):
    def rename_then_fail(*args):
        rename_to_new(*args)
        raise InterruptedError

    table = MonthlyTable(spark, str(tmp_path))
    delivery_df = lines(
        spark, {"order_date": "2025-01-31"}, {"order_date": "2025-03-01"}
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("tallyhouse.jobs.monthly.rename_to_new", rename_then_fail)
        table.add("3/1 18:00", delivery_df)
    files_before = read_data_files(table.path)
    table.add("3/1 18:00", delivery_df)
    with pytest.raises(RuntimeError, match="already stored with other lines"):
        table.add(
            "3/1 18:00", lines(spark, {"order_date": "2025-01-31", "sales": None})
        )
    assert files_before and files_before.items() < read_data_files(table.path).items()
    assert table.read().count() == 2
    assert_same_rows(
        table.totals().drop("profit"),
        [("2025-01", 0, 1, 1, 10), ("2025-03", 0, 1, 1, 10)],
    )


def test_late_arriving_row_updates_totals_without_reading_partition(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    table.add(INITIAL_DELIVERY, lines(spark, {"order_date": "2025-01-01"}))
    for file in (tmp_path / "lines").rglob("*.parquet"):
        # Deliberately corrupt the files so that any read of the month's partition fails.
        file.write_bytes(b"unreadable")
    table.add("late", lines(spark, {"order_date": "2025-01-02"}))
    assert_same_rows(table.totals().drop("profit"), [("2025-01", 1, 1, 2, 20)])


def test_combine_rejects_invalid_rows_and_records_their_source(spark, warehouse):
    combine(
        lines(spark, {"segment": "legacy"}),
        {"shop": lines(spark, {}, {"order_id": None})},
        warehouse,
    )
    assert sorted(column(warehouse.read(COMBINED), "source_name")) == [
        "history",
        "shop",
    ]
    assert to_tuples(
        warehouse.read(COMBINED_REJECTED).select("source_name", REJECTION_REASONS_COL)
    ) == [("shop", "Missing Order ID")]
