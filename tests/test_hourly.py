"""End-to-end tests for the hourly job and the CLI, from files on disk to gold tables."""

import json
import threading
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    NOW,
    assert_matches_sql,
    make_change_row,
    write_stream_file,
    make_extract_json,
    write_landing_file,
    record,
    collect_sorted_rows,
    make_station_row,
    collect_sorted_values,
    write_file,
)
from voltlake.cli import EXIT_QUALITY_GATE_FAILED, main
from voltlake.jobs.hourly import Inputs, run_hourly
from voltlake.jobs.refresh import GOLD_TABLES, SILVER_TABLES
from voltlake.queries.inputs import create_landing_area, table_path
from voltlake.sources.warehouse import Warehouse


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    write_landing_file(
        tmp_path / "landing",
        "registrations/2026/05/first.json",
        make_extract_json(*"ABCDE"),
    )
    return Inputs(
        landing=str(tmp_path / "landing"),
        station_changes=write_stream_file(
            tmp_path / "changes", "station_changes", [make_change_row(1, 1, "INSERT")]
        ),
        station_source=write_file(
            tmp_path / "source.parquet", "station_source", [make_station_row(1)]
        ),
    )


def test_failed_run_is_logged_and_next_run_resumes(spark, warehouse, inputs, tmp_path):
    def read_log_since(version: str | None) -> dict:
        return {
            row.job_name: row
            for row in warehouse.read("run_log", after=version).collect()
        }

    warehouse_path = str(warehouse.root)
    with pytest.raises(FileNotFoundError):
        run_hourly(
            spark,
            replace(inputs, station_changes=str(tmp_path / "offline")),
            warehouse_path,
            NOW,
            actor="cron",
        )
    log = read_log_since(None)
    assert {
        name: (row.status, row.rows_affected, row.executed_by)
        for name, row in log.items()
    } == {
        "FILE_FLATTEN": ("SUCCESS", 5, "cron"),
        "STATION_MERGE": ("FAILED", None, "cron"),
    }
    assert "offline" in log["STATION_MERGE"].error_message
    assert "dq_history" not in warehouse and "registrations_silver" not in warehouse

    run = run_hourly(spark, inputs, warehouse_path, NOW)
    assert collect_sorted_values(run.results, "status") == ["PASS"] * 12
    assert warehouse.read("raw_registrations").count() == 5
    assert collect_sorted_rows(
        warehouse.read("charging_coverage"), "total_evs", "charging_stations"
    ) == [(5, 1)]

    versions_before = {name: warehouse.version(name) for name in warehouse.tables()}
    run_hourly(spark, inputs, warehouse_path, NOW)
    assert [
        name
        for name in warehouse.tables()
        if warehouse.version(name) != versions_before.get(name)
    ] == ["run_log"]
    executed_jobs = [
        name
        for name, row in read_log_since(versions_before["run_log"]).items()
        if row.status != "SKIPPED"
    ]
    assert sorted(executed_jobs) == ["QUALITY_ALERTS", "QUALITY_SWEEP"]
    assert set(
        collect_sorted_values(
            warehouse.read("run_log").where("layer = 'GOLD'"), "target_table"
        )
    ) == set(GOLD_TABLES)


def test_incremental_checks_cover_all_bronze_rows_without_rescanning(
    spark, warehouse, inputs, tmp_path
):
    def run_and_collect_results(offset_hours: int) -> list[tuple]:
        run = run_hourly(
            spark, inputs, str(warehouse.root), NOW + timedelta(hours=offset_hours)
        )
        return collect_sorted_rows(
            run.results,
            "check_name",
            "rows_checked",
            "rows_failed",
            "status",
            "details",
        )

    run_and_collect_results(0)
    write_landing_file(
        Path(inputs.landing),
        "registrations/more.json",
        make_extract_json("A", "F", make=""),
    )
    incremental_results = run_and_collect_results(1)
    warehouse.note_progress("check metrics", {})
    assert (
        run_and_collect_results(2) == incremental_results
        and len(incremental_results) == 12
    )
    assert {row[:3] for row in incremental_results} >= {
        ("NULL_MAKE_CHECK", 7, 2),
        ("DUPLICATE_VIN_YEAR", 7, 1),
    }

    for file in tmp_path.glob("warehouse/raw_registrations/**/*.parquet"):
        file.write_text("made unreadable for the test")
    assert run_and_collect_results(3) == incremental_results
    assert [
        row[:4] for row in run_and_collect_results(60) if row not in incremental_results
    ] == [("FRESHNESS_CHECK", 1, 1, "WARN")]


def test_corrupt_change_file_is_named_in_first_line_of_logged_error(
    spark, warehouse, inputs
):
    write_landing_file(
        Path(inputs.station_changes), "broken.parquet", "damaged on purpose"
    )
    with pytest.raises(Exception, match="broken.parquet") as exc_info:
        run_hourly(spark, inputs, str(warehouse.root), NOW)
    (message,) = collect_sorted_values(
        warehouse.read("run_log").where("status = 'FAILED'"), "error_message"
    )
    assert "broken.parquet" in message.splitlines()[0] and len(message) >= len(
        str(exc_info.value).strip()
    )


def test_failed_quality_gate_leaves_gold_unchanged(spark, warehouse, inputs):
    warehouse_path = str(warehouse.root)
    assert (
        run_hourly(spark, inputs, warehouse_path, NOW, gated=True).failed_checks == []
    )
    gold_versions = [warehouse.version(name) for name in GOLD_TABLES]
    assert all(gold_versions)

    write_landing_file(
        Path(inputs.landing),
        "registrations/2026/06/no_makes.json",
        make_extract_json("F", "G", make=""),
    )
    assert run_hourly(
        spark, inputs, warehouse_path, NOW + timedelta(hours=1), gated=True
    ).failed_checks == ["NULL_MAKE_CHECK"]
    assert [warehouse.version(name) for name in GOLD_TABLES] == gold_versions
    counts = [
        warehouse.read(name).count()
        for name in ("registrations_silver", "registrations_fact", "dead_letters")
    ]
    assert counts == [7, 5, 2]
    assert collect_sorted_values(warehouse.read("dq_alerts"), "check_name") == [
        "NULL_MAKE_CHECK"
    ]
    assert collect_sorted_rows(
        warehouse.read("run_log").where("operation = 'GATE'"), "status", "error_message"
    ) == [
        ("FAILED", "GateClosed: gold is held back by NULL_MAKE_CHECK"),
        ("SUCCESS", None),
    ]


def test_run_interrupted_after_each_commit_matches_uninterrupted_run(
    spark, warehouse, awkward_dir, monkeypatch
):
    tables = ("station_changes", "station_source", "raw_registrations", "station_state")
    inputs = Inputs(
        create_landing_area(spark, awkward_dir),
        *[table_path(awkward_dir, name) for name in tables]
    )
    original_publish = Warehouse._publish
    crashed = threading.Event()

    def publish_then_crash(self, before: dict, after: dict) -> None:
        if not crashed.is_set():
            original_publish(self, before, after)
            if any(
                table != before["tables"].get(name)
                for name, table in after["tables"].items()
                if name != "run_log"
            ):
                crashed.set()
        if crashed.is_set():
            raise RuntimeError("power cut")

    monkeypatch.setattr(Warehouse, "_publish", publish_then_crash)
    for crash_count in range(20):
        crashed.clear()
        try:
            run_hourly(spark, inputs, str(warehouse.root), NOW)
            break
        except Exception as error:
            assert "power cut" in str(error)

    assert 6 <= crash_count < 19
    assert_matches_sql(
        warehouse.read("raw_registrations"), "bronze_after_ingest", awkward_dir
    )
    assert_matches_sql(warehouse.read("station_state"), "station_merge", awkward_dir)
    assert_matches_sql(
        warehouse.read("registrations_by_make_model"),
        "registration_files_to_marts",
        awkward_dir,
    )
    assert warehouse.read("dq_history").count() == 12
    assert warehouse.read("dq_alert_digests").count() == 1


@pytest.fixture
def command(warehouse, capsys):
    """Return a function that runs a CLI command against the test warehouse and returns its stdout."""

    def run_command(name: str, *args: str) -> str:
        assert (
            main(
                [
                    name,
                    "--warehouse",
                    str(warehouse.root),
                    "--now",
                    "2026-06-01T02:00+02:00",
                    *args,
                ]
            )
            == 0
        )
        return capsys.readouterr().out

    return run_command


def test_cli_runs_end_to_end_from_load_to_export(
    spark, warehouse, command, inputs, tmp_path
):
    command("load", "--landing", inputs.landing)
    command("sync", "--station-source", inputs.station_source)
    command("refresh")
    versions_before = {
        warehouse.version(name) for name in (*SILVER_TABLES, *GOLD_TABLES)
    }
    command("refresh", "--full", "--strict")
    assert versions_before.isdisjoint(
        warehouse.version(name) for name in (*SILVER_TABLES, *GOLD_TABLES)
    )
    assert "2026-06-01 00:00:00" in command(
        "sql", "SELECT max(registered_at) FROM registrations_fact"
    )
    assert "WA: 5 registrations" in command("ask", "How many EVs are in WA?")
    assert "accepted_values" in command("test")
    assert all(
        name in command("status") for name in ("stations_silver", "charging_coverage")
    )
    command("export", "--to", str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out/stations_dimension")).count() == 1


def test_cli_redrives_and_discards_dead_letters(warehouse, command, inputs, tmp_path):
    write_landing_file(
        Path(inputs.landing),
        "registrations/no_makes.json",
        make_extract_json("F", "G", make=""),
    )
    command("load", "--landing", inputs.landing)
    assert "FAIL" in command("check", "--suite", "bronze_registrations")
    assert command("status").count("NULL_MAKE_CHECK") == 2

    fix = {
        "fix_id": 1,
        "dlq_id": warehouse.read("dead_letters").first().dlq_id,
        "fixed_record": json.dumps(record()),
    }
    command(
        "repair",
        "--fixes",
        write_file(tmp_path / "fixes.parquet", "dead_letter_fixes", [fix]),
        "--actor",
        "me",
    )
    command("discard", "--older-than-days", "30", "--now", "2026-08-01")
    assert collect_sorted_values(warehouse.read("dead_letters"), "status") == [
        "DISCARDED",
        "REDRIVEN",
    ]
    assert {"load", "QUALITY_SWEEP", "repair", "discard"} <= set(
        collect_sorted_values(warehouse.read("run_log"), "job_name")
    )


def test_query_command_prints_or_exports_results(spark, awkward_dir, tmp_path, capsys):
    assert main(["query", "dead_letters_open", "--data", awkward_dir]) == 0
    assert "QUARANTINED" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "dead_letters_open",
                "--data",
                awkward_dir,
                "--to",
                str(tmp_path / "open"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "open")).count() == 8


def test_hourly_command_returns_quality_gate_failure_exit_code(warehouse, inputs):
    write_landing_file(
        Path(inputs.landing),
        "registrations/no_makes.json",
        make_extract_json("F", make=None),
    )
    args = ["--warehouse", str(warehouse.root), "--landing", inputs.landing]
    args += [
        "--station-changes",
        inputs.station_changes,
        "--station-source",
        inputs.station_source,
    ]
    assert main(["hourly", "--gated", *args]) == EXIT_QUALITY_GATE_FAILED
