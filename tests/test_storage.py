import gzip
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from tallyhouse.session import get_parallelism, session_settings
from tallyhouse.sources.database import JdbcWarehouse
from tallyhouse.sources.filesystem import glob_paths
from tallyhouse.sources.text_lines import read_lines
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.sources.warehouse import ConflictError, FolderWarehouse, open_warehouse
from tallyhouse.workspace import create_scratch_folder, temporary_folder
from tests.builders import column
from tests.compare import assert_same_rows, to_tuples

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
}


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name, n_lines in (("large.csv", 3000), ("small.csv", 2)):
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, n_lines + 1))
        )
    with session_settings(spark, SMALL_PARTITION_CONF):
        rows = to_tuples(read_lines(spark, str(tmp_path)))
    assert len(rows) == 3002
    assert all(text == f"{Path(name).name} {line_no}" for line_no, name, text in rows)


def test_unsafe_table_names_are_rejected(spark, warehouse):
    for name in ("", "..", "a/b", "a; DROP TABLE b"):
        with pytest.raises(ValueError, match="table name"):
            warehouse.replace(name, spark.range(1))


def test_replace_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "keep.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        FolderWarehouse(spark, str(tmp_path)).replace("notes", spark.range(1))
    assert (tmp_path / "notes" / "keep.txt").exists()


def test_append_to_plain_parquet_directory_preserves_existing_rows(spark, warehouse):
    spark.range(2).write.parquet(warehouse.path("numbers"))
    warehouse.append("numbers", spark.range(2, 3))
    assert sorted(column(warehouse.read("numbers"), "id")) == [0, 1, 2]


def test_task_failure_rolls_back_all_tables_in_transaction(spark, warehouse):
    for table in ("first", "second"):
        warehouse.replace(table, spark.range(3))
    with pytest.raises(
        SparkRuntimeException, match="stopped"
    ), warehouse.changes() as transaction:
        transaction.replace("first", spark.range(9))
        transaction.replace(
            "second",
            spark.range(8).filter(F.assert_true(F.col("id") < 7, "stopped").isNull()),
        )
    assert warehouse.read("first").count() == warehouse.read("second").count() == 3


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    with warehouse.changes() as transaction:
        transaction.replace("slow", spark.range(1))
        warehouse.replace("quick", spark.range(2))
    with pytest.raises(ConflictError), warehouse.changes() as transaction:
        transaction.append("quick", spark.range(5))
        warehouse.append("quick", spark.range(1))
    assert (warehouse.count("slow"), warehouse.count("quick")) == (1, 3)


@pytest.mark.parametrize(
    "row_id", ["n", "if(n % 3 = 0, 7, n)", "if(n % 3 = 0, NULL, n * n)", "NULL::BIGINT"]
)
def test_jdbc_read_queries_bounds_and_balances_partitions(spark, row_id):
    """Run the generated SQL against DuckDB in place of a JDBC database."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE TABLE sales AS SELECT {row_id} AS row_id, n % 1000 AS quantity FROM range(9000) AS t(n)"
    )
    sources, predicates = [], []

    class RecordingJdbcWarehouse(JdbcWarehouse):
        def _load(self, source, conditions=None):
            sources.append(source)
            predicates.extend(conditions or ())
            return spark.createDataFrame(
                pa.table(
                    connection.sql(f"FROM {source} LIMIT {int(source != 'sales')}")
                )
            )

    warehouse = RecordingJdbcWarehouse(
        spark, "jdbc:example:sales", connections=6, min_slice_rows=10
    )
    warehouse.read("sales")
    partition_sizes = [
        connection.sql(f"SELECT count(*) FROM sales WHERE {predicate}").fetchall()[0][0]
        for predicate in predicates
    ]
    assert (
        sum(partition_sizes) == warehouse.count("sales") == 9000
        and max(partition_sizes) <= 1.25 * 9000 / 6
    )
    assert 'MIN("row_id")' in sources[1]


def test_explicit_credentials_override_environment_variables(spark, monkeypatch):
    # These are dummy credentials for the test.
    monkeypatch.setenv("TALLYHOUSE_DB_USER", "from-environment")
    monkeypatch.setenv("TALLYHOUSE_DB_PASSWORD", "not-a-password")
    warehouse = open_warehouse(spark, "jdbc:example:sales", {"user": "from-caller"})
    assert warehouse.options == {"user": "from-caller", "password": "not-a-password"}
    assert "not-a-password" not in repr(warehouse)


def test_table_versions_are_atomic_and_immutable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read_latest()
    table.write(spark.range(1))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.write(
            spark.range(8).filter(F.assert_true(F.col("id") < 7, "stopped").isNull())
        )
    assert table.versions() == [0]
    table.write(spark.range(5, 6))
    table.write(spark.range(100), version=1)
    assert column(table.read_latest(), "id") == [5]
    assert_same_rows(table.read_all(), [(0,), (5,)])


def test_uncommitted_files_are_neither_read_nor_deleted(spark, tmp_path):
    uncommitted_dir = tmp_path / "version=0" / "stopped"
    spark.range(3).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(str(uncommitted_dir))
    files = set(uncommitted_dir.iterdir())
    table = VersionedTable(spark, str(tmp_path))
    assert_same_rows(table.stored_once(lambda: spark.range(7, 8)), [(7,)])
    assert_same_rows(table.stored_once(lambda: pytest.fail("built twice")), [(7,)])
    assert set(uncommitted_dir.iterdir()) == files


def merge(warehouse, df, batch_id):
    with warehouse.changes() as transaction:
        if transaction.claim_batch("table", "stream", batch_id):
            transaction.merge("table", df, ["key"])


@pytest.mark.parametrize("fan_in", [2, 3, 100])
def test_merge_replaces_all_rows_for_key_regardless_of_compaction(
    spark, tmp_path, fan_in
):
    def make_df(*pairs):
        return spark.createDataFrame(pa.table(list(zip(*pairs)), ["key", "value"]))

    warehouse = FolderWarehouse(spark, str(tmp_path), fan_in)
    warehouse.replace(
        "table", make_df(*[("kept", 0)] * 5, ("a", 0), ("a", 0), (None, 0))
    )
    merge(warehouse, make_df(("a", 1), ("b", 1)), 0)
    warehouse.append("table", make_df(("kept", 5), ("b", 5), ("a", 5)))
    merge(warehouse, make_df(("b", 2), ("b", 3), (None, 2)), 1)
    merge(warehouse, make_df(("c", 4)), 2)
    merge(warehouse, make_df(("b", 9)), 1)
    expected = [
        *[("kept", 0)] * 5,
        ("kept", 5),
        ("a", 1),
        ("a", 5),
        ("b", 2),
        ("b", 3),
        (None, 2),
        ("c", 4),
    ]
    assert_same_rows(warehouse.read("table"), expected)
    assert warehouse.count("table") == len(expected)


def test_small_merges_do_not_rewrite_base_table_and_keep_directory_count_bounded(
    spark, tmp_path
):
    FolderWarehouse(spark, str(tmp_path)).replace("table", spark.range(0))
    (other_writer_dir,) = (tmp_path / "table").iterdir()
    warehouse = FolderWarehouse(spark, str(tmp_path), retain_commits=2)
    warehouse.replace(
        "table", spark.range(100_000).selectExpr("id AS key", "-1 AS batch")
    )
    (base_part,) = warehouse.parts("table")
    for batch_id in range(36):
        merge(
            warehouse,
            spark.sql(f"SELECT {batch_id % 30}L AS key, {batch_id} AS batch"),
            batch_id,
        )
        assert (
            warehouse.parts("table")[0] == base_part
            and len(warehouse.parts("table")) <= 12
        )
    merge(warehouse, spark.sql("SELECT 0L AS key, 99 AS batch"), 7)
    assert_same_rows(
        warehouse.read("table").filter("batch >= 0"),
        [(batch % 30, batch) for batch in range(6, 36)],
    )
    assert warehouse.count("table") == 100_000
    assert other_writer_dir.exists() and len(list((tmp_path / "table").iterdir())) <= 20


def test_temporary_folder_cleanup_preserves_sibling_directories(spark):
    sibling_dir = create_scratch_folder(spark, "test")
    with temporary_folder(spark, "test") as temp_dir:
        spark.range(1).write.parquet(f"{temp_dir}/rows")
    assert glob_paths(spark, sibling_dir) and not glob_paths(spark, temp_dir)


def test_parallelism_uses_shuffle_partitions_before_cluster_scales_up():
    context = SimpleNamespace(master="yarn", defaultParallelism=2)
    assert (
        get_parallelism(
            SimpleNamespace(
                conf={"spark.sql.shuffle.partitions": "4000"}, sparkContext=context
            )
        )
        == 4000
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
