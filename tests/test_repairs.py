"""Tests for dead-letter redrive, clean builds, station inserts and the run log. All records are synthetic."""

import json

import pytest

from tests.support import (
    EARLIER,
    NOW,
    DEFAULT_VEHICLE,
    bronze_row,
    create_df,
    collect_sorted_rows,
    run_reference_sql,
    make_station_row,
    collect_sorted_values,
)
from voltlake.jobs.clean_build import LOAD_RECONCILIATION_TABLE
from voltlake.jobs.standalone import Jobs
from voltlake.plans.registrations import clean_registrations
from voltlake.queries.end_to_end import standalone_jobs_logged
from voltlake.queries.inputs import table
from voltlake.queries.repairs import (
    DEFAULT_CORRECTIONS,
    silver_gold_dead_letters_redrive,
)


@pytest.fixture
def jobs(warehouse) -> Jobs:
    return Jobs(warehouse, NOW, "steward")


def seed_dead_letters(
    spark, warehouse, source_table: str, cases: list[tuple[str, dict, object]]
):
    """Append a quarantined dead letter per case and return a callable that loads the fixes for cases that have one."""
    common_fields = {"source_table": source_table, "status": "QUARANTINED"}
    dead_letters = [
        common_fields
        | {"dlq_id": i, "failed_check": check, "raw_record": json.dumps(record)}
        for i, (check, record, _) in enumerate(cases)
    ]
    warehouse.append("dead_letters", create_df(spark, "dead_letters", dead_letters))
    fixes = [
        {"fix_id": i, "dlq_id": i, "fixed_record": json.dumps(fix)}
        for i, (*_, fix) in enumerate(cases)
        if fix
    ]
    return lambda: create_df(spark, "dead_letter_fixes", fixes)


def get_redriven_ids(warehouse) -> list[int]:
    return collect_sorted_values(
        warehouse.read("dead_letters").where(
            "status = 'REDRIVEN' AND redriven_by = 'steward'"
        ),
        "dlq_id",
    )


def test_power_corrections_update_dimension_idempotently(spark, warehouse, jobs):
    state_rows = [make_station_row(key, power_level_kw=0) for key in (1, 2, 3)] + [
        make_station_row(key, is_deleted=True) for key in (1, 4)
    ]
    warehouse.replace("station_state", create_df(spark, "station_state", state_rows))
    power_fixes = [
        (1, 100),
        (1, 150),
        (1, 501),
        (2, None),
        (3, "50"),
        (3, 50.5),
        (4, 50),
        ("2", 50),
    ]
    cases = [
        ("POWER", {"STATION_ID": key}, power and {"POWER_LEVEL_KW": power})
        for key, power in power_fixes
    ]
    load_fixes = seed_dead_letters(spark, warehouse, "station_state", cases)
    source_df = create_df(
        spark,
        "station_source",
        [make_station_row(2, power_level_kw=22), make_station_row(3)],
    )

    assert [jobs.repair_stations(load_fixes, lambda: source_df) for _ in range(2)] == [
        3,
        0,
    ]
    assert get_redriven_ids(warehouse) == [0, 1, 3]
    dimension_rows = collect_sorted_rows(
        warehouse.read("stations_dimension"),
        "station_id",
        "power_level_kw",
        "last_updated_at",
    )
    assert dimension_rows == [(1, 150, NOW), (2, 22, NOW)]
    assert (
        collect_sorted_values(
            warehouse.read("station_state").where("is_deleted"), "merged_at"
        )
        == [EARLIER] * 2
    )


def test_silver_and_gold_dead_letters_are_redriven_to_bronze_once(
    spark, warehouse, jobs
):
    cases = [
        (
            "RANGE_MODEL_YEAR",
            DEFAULT_VEHICLE | {"vin": "BULK", "model_year": 3000},
            None,
        ),
        (
            "RANGE_MODEL_YEAR",
            {},
            DEFAULT_VEHICLE | {"vin": "BY HAND", "model_year": 2021.0},
        ),
        ("NULL_STATE_SILVER", DEFAULT_VEHICLE, DEFAULT_VEHICLE | {"state": None}),
        (
            "BUSINESS_RULE",
            DEFAULT_VEHICLE | {"ev_type": "?", "electric_range": 5000},
            None,
        ),
        ("BUSINESS_RULE", DEFAULT_VEHICLE, ["no", "object"]),
    ]
    load_fixes = seed_dead_letters(spark, warehouse, "registrations_silver", cases)
    assert [jobs.repair_derived(load_fixes, DEFAULT_CORRECTIONS) for _ in range(2)] == [
        2,
        0,
    ]
    assert get_redriven_ids(warehouse) == [0, 1]
    silver_df = clean_registrations(warehouse.read("raw_registrations"))
    assert collect_sorted_rows(silver_df, "vin", "model_year") == [
        ("BULK", None),
        ("BY HAND", 2021),
    ]


def test_fact_contains_latest_redriven_record_per_vehicle(spark, sample_dir):
    dead_letters = (
        silver_gold_dead_letters_redrive(spark, sample_dir).orderBy("dlq_id").collect()
    )
    latest_id_by_key = {
        (row.returned_record[8], row.returned_record[13]): row.dlq_id
        for row in dead_letters
        if row.returned_record
    }
    assert latest_id_by_key and {
        row.dlq_id for row in dead_letters if row.in_fact
    } == set(latest_id_by_key.values())
    assert all(
        row.status == "REDRIVEN" and len(row.returned_record) == 25
        for row in dead_letters
        if row.returned_record
    )


def test_clean_build_reconciles_all_records_and_quarantines_once(
    spark, warehouse, jobs
):
    rows = [bronze_row(vin=vin) for vin in "AABC"]
    invalid_fields_by_vin = {
        "A": {"make": ""},
        "B": {"state": None},
        "C": {"ev_type": "?"},
    }
    rows += [
        bronze_row("new.json", loaded_at=NOW, vin=vin, **fields)
        for vin, fields in invalid_fields_by_vin.items()
    ]
    warehouse.append("raw_registrations", create_df(spark, "raw_registrations", rows))
    assert [jobs.build_clean(), jobs.build_clean()] == [1, 1]
    reconciliation_rows = collect_sorted_rows(warehouse.read(LOAD_RECONCILIATION_TABLE))
    assert reconciliation_rows == [
        ("new.json", NOW, 3, 1, 0, 1, 1, 0),
        ("old.json", EARLIER, 4, 0, 3, 0, 0, 1),
    ]
    assert collect_sorted_values(warehouse.read("dead_letters"), "layer") == [
        "BRONZE",
        "GOLD",
        "SILVER",
    ]
    assert collect_sorted_values(warehouse.read("registrations_silver"), "vin") == [
        "A",
        "C",
    ]
    assert collect_sorted_values(
        warehouse.read("registrations_by_region"), "total_evs"
    ) == [1]
    assert jobs.refresh()["registrations_fact"] == 3


def test_station_insert_requests_are_processed_once(spark, warehouse, jobs):
    warehouse.append(
        "station_source", create_df(spark, "station_source", [make_station_row(1)])
    )
    warehouse.replace(
        "station_state",
        create_df(
            spark,
            "station_state",
            [make_station_row(1), make_station_row(2, is_deleted=True)],
        ),
    )
    string_fields = dict.fromkeys(
        ("station_name", "city", "county", "state", "zip_code", "connector_type"), "ab"
    )
    requests = [(None, 50), (1, 50), (2, 50), (3, 0), (4, 50), (4, 60)]
    payloads = [
        json.dumps(string_fields | {"station_id": key, "power_level_kw": power})
        for key, power in requests
    ]
    payloads[4] = payloads[4][:-1] + ', "note": 1, "note": 2, "power_level_kw": 7}'
    rows = [
        {"insert_id": i, "received_at": EARLIER, "payload": payload}
        for i, payload in enumerate(payloads)
    ]

    assert [
        jobs.admit(lambda: create_df(spark, "station_inserts", rows)) for _ in range(2)
    ] == [2, 0]
    expected_outcomes = [
        "REFUSED",
        "DUPLICATE",
        "IGNORED",
        "FILTERED",
        "PUBLISHED",
        "DUPLICATE",
    ]
    assert collect_sorted_rows(
        warehouse.read("station_requests"), "insert_id", "outcome"
    ) == list(enumerate(expected_outcomes))
    assert collect_sorted_values(warehouse.read("station_source"), "station_id") == [
        1,
        2,
        3,
        4,
    ]
    assert collect_sorted_rows(
        warehouse.read("stations_dimension"), "station_id", "power_level_kw"
    ) == [(1, 50), (4, 50)]


def test_failed_job_is_logged_with_error_message(spark, warehouse, jobs, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.merge(lambda: table(spark, str(tmp_path / "offline"), "station_changes"))
    (entry,) = warehouse.read("run_log").collect()
    assert (entry.job_name, entry.target_table, entry.status) == (
        "merge",
        "station_state",
        "FAILED",
    )
    assert "offline" in entry.error_message and entry.duration_seconds >= 0


def test_all_standalone_jobs_are_logged(spark, awkward_dir):
    run_log = {
        (row.job_name, row.target_table): row
        for row in standalone_jobs_logged(spark, awkward_dir).collect()
    }
    assert len(run_log) == 13 and [
        key for key, row in run_log.items() if row.failed
    ] == [("test", "stations_silver")]
    loaded_count = len(
        run_reference_sql("registration_files_auto_ingest", awkward_dir)[1]
    )
    # The merge updates stations 2, 12 (three rows) and 13, and inserts stations 21 and 22.
    expected = {"repair": 2, "load": loaded_count, "merge": 7, "sync": 21, "test": 1}
    assert {
        job: row.rows_affected for (job, _), row in run_log.items() if job != "refresh"
    } == expected
    assert run_log["refresh", "stations_dimension"][2:] == (
        "GOLD",
        8,
        False,
        "etl_service",
    )
