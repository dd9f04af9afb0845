"""Tests for the warehouse, scratch tables, exports and the JDBC source."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import DST_GAP_TIMESTAMP
from tests.support import (
    EARLIER,
    NOW,
    bronze_row,
    create_df,
    collect_sorted_rows,
    make_station_row,
    collect_sorted_values,
)
from voltlake.cli import main
from voltlake.sources.export import (
    get_latest_version_path,
    export_edition,
    export_table,
)
from voltlake.sources.jdbc import read_source_snapshot
from voltlake.sources.location import Location
from voltlake.sources.scratch import materialize, get_shared_folder, temporary_table
from voltlake.sources.warehouse import Warehouse


def create_failing_df(spark):
    return spark.range(100, numPartitions=4).where("assert_true(id < 90) IS NULL")


def test_readers_have_snapshot_isolation(spark, warehouse):
    assert warehouse.replace("t", spark.range(2)) == 2
    snapshot_df = warehouse.read("t")
    warehouse.replace("t", snapshot_df.selectExpr("id + 10 AS id"))
    assert collect_sorted_values(snapshot_df, "id") == [0, 1]
    assert collect_sorted_values(
        Warehouse(spark, str(warehouse.root)).read("t"), "id"
    ) == [10, 11]


def test_copied_warehouse_reads_from_its_own_root(spark, warehouse, tmp_path):
    warehouse.replace("t", spark.range(2))
    backup = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "backup"))
    )
    assert all("/backup/" in file for file in backup.read("t").inputFiles())
    assert backup.read("t").count() == 2


def test_multi_table_transaction_is_atomic(spark, warehouse):
    warehouse.replace("a", spark.range(1))
    with pytest.raises(Exception, match="is not true"), warehouse.release() as txn:
        txn.replace("a", spark.range(5))
        txn.note_progress("job", 1)
        assert (txn.read("a").count(), warehouse.read("a").count()) == (5, 1)
        txn.replace("b", create_failing_df(spark))
    assert warehouse.tables() == ["a"]
    assert warehouse.read("a").count() == 1
    assert warehouse.progress("job") is None


def test_concurrent_transactions_on_different_tables_both_commit(spark, warehouse):
    with warehouse.release() as txn:
        txn.replace("a", spark.range(1))
        warehouse.replace("b", spark.range(2))
    assert (warehouse.read("a").count(), warehouse.read("b").count()) == (1, 2)


def test_incremental_read_returns_only_appended_rows(spark, warehouse):
    warehouse.append("t", spark.range(2))
    version = warehouse.version("t")
    assert warehouse.append_new("t", spark.range(2), "id") == 0
    assert warehouse.version("t") == version
    assert warehouse.read("t", after=version).isEmpty()
    warehouse.append_new("t", spark.range(3), "id")
    assert collect_sorted_values(warehouse.read("t", after=version), "id") == [2]


def test_only_declared_tables_are_readable_before_first_write(warehouse):
    assert warehouse.read("dead_letters").isEmpty()
    with pytest.raises(LookupError):
        warehouse.read("registrations_fact")


def test_external_partitioned_data_can_be_registered_and_appended_to(
    spark, warehouse, tmp_path
):
    history_path = str(tmp_path / "history")
    create_df(spark, "raw_registrations", [bronze_row("a")]).write.parquet(
        history_path, partitionBy="source_file_name"
    )
    warehouse.adopt("raw_registrations", history_path)
    warehouse.append(
        "raw_registrations", create_df(spark, "raw_registrations", [bronze_row("b", 1)])
    )
    warehouse.adopt("raw_registrations", history_path)
    assert collect_sorted_rows(
        warehouse.read("raw_registrations"), "source_file_name", "source_file_row"
    ) == [("a", 0), ("b", 1)]
    assert spark.read.parquet(history_path).count() == 1


def test_registering_external_data_rejects_missing_path_or_existing_table(
    spark, warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError):
        warehouse.adopt("raw_registrations", str(tmp_path / "typo"))
    warehouse.append(
        "raw_registrations", create_df(spark, "raw_registrations", [bronze_row()])
    )
    with pytest.raises(ValueError, match="exists already"):
        warehouse.adopt("raw_registrations", str(tmp_path))


def test_read_since_prunes_earlier_date_partitions(spark, warehouse, tmp_path):
    for load_times in ([EARLIER, NOW], [None]):
        rows = [bronze_row(loaded_at=loaded_at) for loaded_at in load_times]
        warehouse.append(
            "raw_registrations", create_df(spark, "raw_registrations", rows)
        )
    assert collect_sorted_values(warehouse.read("raw_registrations"), "loaded_at") == [
        None,
        EARLIER,
        NOW,
    ]
    (old_file,) = tmp_path.glob(
        "warehouse/raw_registrations/*/day=2026-05-01/*.parquet"
    )
    old_file.write_text("made unreadable for the test")
    assert collect_sorted_values(
        warehouse.read("raw_registrations", since=NOW.date()), "loaded_at"
    ) == [NOW]


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.append("t", spark.range(1))
    for table_name in ("t", "dead_letters"):
        with pytest.raises(ValueError, match="cannot take rows"):
            warehouse.append(table_name, spark.range(1).selectExpr("string(id) AS id"))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    with temporary_table(spark.range(3)) as (df, row_count):
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert row_count == 3 and file.exists()
    assert not file.parent.exists() and Path(checkpoint_dir).exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_export_writes_plain_parquet_and_overwrites_previous_export(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    export_table(create_df(spark, "raw_registrations", [bronze_row("old")]), export_dir)
    df = create_df(
        spark, "raw_registrations", [bronze_row("é", loaded_at=DST_GAP_TIMESTAMP)]
    )
    assert export_table(df, export_dir, ["source_file_name", "loaded_at"]) == 1
    assert pq.read_table(export_dir).to_pylist() == [
        {"source_file_name": "é", "loaded_at": DST_GAP_TIMESTAMP}
    ]


def test_failed_export_preserves_previous_export(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    export_table(spark.range(3), export_dir)
    with pytest.raises(Exception, match="is not true"):
        export_table(create_failing_df(spark), export_dir)
    assert spark.read.parquet(export_dir).count() == 3


def test_export_rolls_back_when_move_from_staging_fails(spark, tmp_path, monkeypatch):
    export_dir = str(tmp_path / "export")
    original_move_to = Location.move_to
    export_table(spark.range(3), export_dir)

    def fail_move_from_staging(source: Location, target: Location) -> None:
        if source.parent.name == "_incoming":
            raise OSError("the store is unavailable")
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", fail_move_from_staging)
    with pytest.raises(OSError, match="unavailable"):
        export_table(spark.range(5), export_dir)
    assert spark.read.parquet(export_dir).count() == 3


def test_export_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        export_table(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


@pytest.fixture
def url(spark, tmp_path) -> str:
    """Return the JDBC URL of an in-memory Derby database embedded in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


def test_sync_command_reads_stations_over_jdbc(spark, warehouse, url):
    source_df = create_df(
        spark,
        "station_source",
        [make_station_row(1), make_station_row(2, num_ports=None)],
    )
    source_df.toDF(*map(str.upper, source_df.columns)).coalesce(1).write.jdbc(
        url, "stations"
    )
    assert (
        main(
            [
                "sync",
                "--warehouse",
                str(warehouse.root),
                "--jdbc-url",
                url,
                "--station-source",
                "stations",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        warehouse.read("station_state"), *source_df.columns
    ) == collect_sorted_rows(source_df)


def test_jdbc_snapshot_reads_all_rows_in_parallel_and_applies_schema(spark, url):
    source_df = spark.range(20, numPartitions=1).selectExpr(
        "int(nullif(id, 7)) AS ID", "5 AS KW"
    )
    source_df.write.jdbc(url, "stations")
    source_df.limit(0).write.jdbc(url, "nothing")

    snapshot_df = read_source_snapshot(
        spark, url, "stations", "id", "id bigint, kw bigint", connections=4
    )
    assert snapshot_df.dtypes == [("id", "bigint"), ("kw", "bigint")]
    assert collect_sorted_rows(snapshot_df) == collect_sorted_rows(source_df)
    assert snapshot_df.selectExpr("spark_partition_id()").distinct().count() == 4
    assert read_source_snapshot(spark, url, "nothing", "id", "id bigint").isEmpty()


def test_versioned_exports_are_atomic_and_do_not_affect_open_readers(
    spark, warehouse, tmp_path
):
    export_dir = str(tmp_path / "exports/numbers")
    with pytest.raises(FileNotFoundError):
        get_latest_version_path(spark, export_dir)
    assert export_edition(spark.range(2), export_dir) == 2
    first_version_df = spark.read.parquet(get_latest_version_path(spark, export_dir))
    with pytest.raises(Exception, match="is not true"):
        export_edition(create_failing_df(spark), export_dir)
    assert get_latest_version_path(spark, export_dir).endswith("edition-00000001")

    warehouse.replace("numbers", spark.range(5, 8))
    path_args = ["--warehouse", str(warehouse.root), "--to", str(tmp_path / "exports")]
    assert main(["export", *path_args, "--table", "numbers", "--editions"]) == 0
    assert collect_sorted_values(
        spark.read.parquet(get_latest_version_path(spark, export_dir)), "id"
    ) == [5, 6, 7]
    assert collect_sorted_values(first_version_df, "id") == [0, 1]


@pytest.mark.parametrize(
    ("first", "second"),
    [(export_table, export_edition), (export_edition, export_table)],
)
def test_versioned_and_unversioned_exports_cannot_share_directory(
    spark, tmp_path, first, second
):
    first(spark.range(2), str(tmp_path / "numbers"))
    with pytest.raises(FileExistsError):
        second(spark.range(3), str(tmp_path / "numbers"))
