"""Tests that streaming output matches batch output regardless of arrival order, batch boundaries and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOW,
    assert_matches_sql,
    bronze_row,
    make_change_row,
    write_stream_file,
    make_extract_json,
    create_df,
    write_landing_file,
    collect_sorted_rows,
    make_station_row,
    collect_sorted_values,
)
from voltlake.jobs.refresh import GOLD_TABLES
from voltlake.queries.inputs import table_path, run_clock
from voltlake.sources.tables import stream_table
from voltlake.streaming.batches import TableStream, with_exactly_once
from voltlake.streaming.derived import (
    maintain_all_layers,
    maintain_gold,
    maintain_silver_registrations,
    maintain_silver_stations,
)
from voltlake.streaming.loads import merge_stations
from voltlake.streaming.monitors import (
    DAILY_RESULTS,
    HOURLY_DIGESTS,
    digest_alerts,
    monitor_bronze,
)


def power_cut() -> None:
    raise RuntimeError("power cut")


@pytest.mark.parametrize(
    ("source", "start", "stored", "expected"),
    [
        (
            "raw_registrations",
            maintain_silver_registrations,
            "registrations_silver",
            "registrations_silver",
        ),
        ("raw_registrations", monitor_bronze, DAILY_RESULTS, "dq_daily_monitor_stream"),
        ("dq_history", digest_alerts, HOURLY_DIGESTS, "dq_alerts_stream"),
        (
            "station_changes",
            lambda warehouse, changes_df: maintain_silver_stations(
                warehouse, changes_df, run_clock
            ),
            "stations_silver",
            "stations_silver_on_change",
        ),
    ],
)
def test_out_of_order_input_matches_batch_result_across_restarts(
    spark, warehouse, tmp_path, sample_dir, source, start, stored, expected
):
    warehouse.adopt("station_state", table_path(sample_dir, "station_state"))
    rows = pq.read_table(table_path(sample_dir, source)).to_pylist()
    random.Random(3).shuffle(rows)

    def run_stream(*batches: list[dict]) -> int | None:
        for batch in batches:
            write_stream_file(tmp_path / "feed", source, batch)
        return start(
            warehouse,
            stream_table(spark, str(tmp_path / "feed"), source, files_per_batch=1),
        ).finish()

    run_stream(rows[0::3], rows[1::3])
    run_stream(rows[2::3])
    version = warehouse.version(stored)
    assert run_stream() is None
    assert warehouse.version(stored) == version
    assert_matches_sql(warehouse.read(stored), expected, sample_dir)


def test_batch_replayed_after_failure_is_written_exactly_once(
    spark, warehouse, tmp_path
):
    stream_df = stream_table(
        spark,
        write_stream_file(tmp_path / "feed", "raw_registrations", [bronze_row()]),
        "raw_registrations",
    )
    append_batch = with_exactly_once(
        warehouse, lambda txn, batch_df: txn.append("copy", batch_df)
    )
    with pytest.raises(Exception, match="power cut"):
        TableStream(
            warehouse, "copy", stream_df, append_batch, catch_up=power_cut
        ).finish()
    assert TableStream(warehouse, "copy", stream_df, append_batch).finish() == 0
    assert warehouse.read("copy").count() == 1
    assert (
        TableStream(warehouse, "another checkpoint", stream_df, append_batch).finish()
        == 1
    )


def test_silver_recovers_after_failure_and_skips_no_op_changes(
    spark, warehouse, tmp_path
):
    def stream_changes(*changes: dict):
        return stream_table(
            spark,
            write_stream_file(tmp_path / "feed", "station_changes", list(changes)),
            "station_changes",
        )

    changes_df = stream_changes(make_change_row(1, 1, "INSERT"))
    with pytest.raises(Exception, match="power cut"):
        merge_stations(warehouse, changes_df, catch_up=power_cut).finish()
    assert "station_state" in warehouse and "stations_silver" not in warehouse
    maintain_silver_stations(warehouse, changes_df).finish()
    assert collect_sorted_values(warehouse.read("stations_silver"), "station_id") == [1]

    version = warehouse.version("stations_silver")
    no_op_changes_df = stream_changes(
        make_change_row(1, 1, "INSERT"),
        make_change_row(2, 1, "DELETE", is_update=True),
        make_change_row(3, 9, "DELETE"),
    )
    assert maintain_silver_stations(warehouse, no_op_changes_df).finish() == 0
    assert warehouse.version("stations_silver") == version


def test_running_streams_rebuild_only_stale_gold_tables(spark, warehouse, tmp_path):
    warehouse.replace(
        "station_state",
        create_df(spark, "station_state", [make_station_row(1, city="Old")]),
    )
    bronze_dir = write_stream_file(
        tmp_path / "bronze", "raw_registrations", [bronze_row(city="Old")]
    )
    changes_dir = write_stream_file(tmp_path / "changes", "station_changes", [])
    sources = stream_table(spark, bronze_dir, "raw_registrations"), stream_table(
        spark, changes_dir, "station_changes"
    )
    streams = maintain_gold(warehouse, *sources, interval="100 milliseconds")

    def ingest_row(source_dir: str, table_name: str, row: dict) -> set[str]:
        """Move a fully written, backdated file into the source directory and return the rebuilt gold tables."""
        versions_before = {name: warehouse.version(name) for name in GOLD_TABLES}
        (file,) = Path(
            write_stream_file(tmp_path / "outbox", table_name, [row])
        ).iterdir()
        os.utime(file, (0, 0))
        file.rename(Path(source_dir) / file.name)
        for stream in streams:
            stream.query.processAllAvailable()
        return {
            name
            for name in GOLD_TABLES
            if warehouse.version(name) != versions_before[name]
        }

    def read_coverage() -> list[tuple]:
        return collect_sorted_rows(
            warehouse.read("charging_coverage"), "city", "charging_stations"
        )

    try:
        for stream in streams:
            stream.query.processAllAvailable()
        assert read_coverage() == [("Old", 1)]
        moved_vehicle = bronze_row(loaded_at=NOW, city="New")
        assert ingest_row(bronze_dir, "raw_registrations", moved_vehicle) == set(
            GOLD_TABLES
        ) - {"stations_dimension"}
        assert read_coverage() == [("New", 0)]
        moved_station = make_change_row(1, 1, "INSERT", is_update=True, city="New")
        assert ingest_row(changes_dir, "station_changes", moved_station) == {
            "stations_dimension",
            "charging_coverage",
        }
        assert read_coverage() == [("New", 1)]
    finally:
        for stream in streams:
            stream.query.stop()


def test_landing_files_propagate_through_all_layers(spark, warehouse, tmp_path):
    write_landing_file(
        tmp_path / "landing", "registrations/first.json", make_extract_json("A", "B")
    )
    changes_dir = write_stream_file(
        tmp_path / "changes", "station_changes", [make_change_row(1, 1, "INSERT")]
    )
    changes_df = stream_table(spark, changes_dir, "station_changes")
    for stream in maintain_all_layers(warehouse, str(tmp_path / "landing"), changes_df):
        stream.finish()
    assert collect_sorted_rows(
        warehouse.read("charging_coverage"), "total_evs", "charging_stations"
    ) == [(2, 1)]


def test_silver_is_built_when_change_feed_is_empty(spark, warehouse, tmp_path):
    warehouse.replace(
        "station_state", create_df(spark, "station_state", [make_station_row(1)])
    )
    (tmp_path / "feed").mkdir()
    maintain_silver_stations(
        warehouse, stream_table(spark, str(tmp_path / "feed"), "station_changes")
    ).finish()
    assert collect_sorted_values(warehouse.read("stations_silver"), "station_id") == [1]
