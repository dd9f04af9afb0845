"""Test data quality checks, alerts and the dead-letter queue lifecycle."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    EARLIER,
    NOW,
    bronze_row,
    create_df,
    record,
    collect_sorted_rows,
    make_station_row,
    collect_sorted_values,
)
from voltlake.jobs.quality import raise_alerts, run_suites
from voltlake.jobs.quarantine import discard_dead_letters, queue_failures, redrive
from voltlake.jobs.refresh import refresh_silver_registrations
from voltlake.operators import quality
from voltlake.operators.audit import table_freshness
from voltlake.operators.rules import business_rule
from voltlake.plans import checks
from voltlake.plans.monitoring import alert_digest, recent_results
from voltlake.plans.registrations import clean_registrations
from voltlake.queries.inputs import table_path, table


def versions(warehouse) -> dict:
    return {name: warehouse.version(name) for name in warehouse.tables()}


def test_rounded_pass_rate_determines_status(spark):
    target_table = quality.Table("t", "BRONZE", spark.range(100_000))
    expected = {
        5005: ("95.00", "PASS"),
        5006: ("94.99", "WARN"),
        10_005: ("90.00", "WARN"),
        10_006: ("89.99", "FAIL"),
    }
    rules = [
        business_rule(f"at least {failed_count}", "id", F.col("id") >= failed_count)
        for failed_count in expected
    ]
    results_df = quality.run_checks(
        [quality.check_pass_rate(target_table, rule, 95, 90) for rule in rules], NOW
    )
    assert {
        row.rows_failed: (str(row.pass_rate), row.status)
        for row in results_df.collect()
    } == expected


@pytest.mark.parametrize(
    ("age", "status"),
    [
        (timedelta(hours=48), "PASS"),
        (timedelta(hours=48, microseconds=1), "WARN"),
        (None, "WARN"),
    ],
)
def test_freshness_allows_exactly_48_hours(spark, age, status):
    bronze_df = create_df(
        spark, "raw_registrations", [bronze_row(loaded_at=age and NOW - age)]
    )
    check = quality.fresh_within(
        "FRESH", quality.Table("t", "BRONZE", bronze_df), "loaded_at", NOW, 48
    )
    assert collect_sorted_values(quality.run_checks([check], NOW), "status") == [status]


def test_schema_check_fails_on_column_count_mismatch(spark):
    df = spark.range(1)
    schema_rule = business_rule("SCHEMA", "id", F.lit(True))
    check = quality.schema_matches(
        quality.Table("t", "BRONZE", df),
        schema_rule,
        {"fine": (df, 1), "narrow": (df, 2)},
    )
    result = quality.run_checks([check], NOW).first()
    assert (result.status, json.loads(result.details)["drifted_tables"]) == (
        "FAIL",
        ["narrow"],
    )


def test_reconciliation_fails_when_silver_has_more_rows_than_bronze(spark):
    check = checks.reconcile_layers(
        quality.Table("silver", "SILVER", spark.range(5)), spark.range(3)
    )
    assert collect_sorted_rows(
        quality.run_checks([check], NOW), "rows_failed", "status"
    ) == [(2, "FAIL")]


def test_empty_warehouse_passes_all_checks(spark, warehouse):
    refresh_silver_registrations(warehouse)
    results_df = run_suites(
        warehouse, NOW, station_source=create_df(spark, "station_source", [])
    )
    assert collect_sorted_values(results_df, "status") == ["PASS"] * 13
    assert set(collect_sorted_values(results_df, "pass_rate")) == {None, Decimal(100)}


def test_run_suites_rejects_unknown_suites_and_missing_inputs(warehouse):
    with pytest.raises(ValueError, match="unknown suite"):
        run_suites(warehouse, NOW, ["platinum"])
    with pytest.raises(ValueError, match="station source"):
        run_suites(warehouse, NOW, ["bronze_stations"])


def test_run_suites_records_details_and_dead_letters_idempotently(spark, warehouse):
    bronze_rows = [
        bronze_row(vin="", make=None),
        bronze_row(vin="A", state=None),
        bronze_row(vin="A", state=None),
    ]
    warehouse.append(
        "raw_registrations", create_df(spark, "raw_registrations", bronze_rows)
    )
    station_rows = [
        make_station_row(1, power_level_kw=501),
        make_station_row(2, power_level_kw=0, is_deleted=True),
    ]
    warehouse.replace("station_state", create_df(spark, "station_state", station_rows))
    refresh_silver_registrations(warehouse)
    source_df = create_df(
        spark, "station_source", [make_station_row(key) for key in range(4)]
    )

    run_suites(warehouse, NOW, station_source=source_df)
    results = {
        row.check_name: (row.status, json.loads(row.details))
        for row in warehouse.read("dq_history").collect()
    }
    assert results["NULL_MAKE_CHECK"] == (
        "FAIL",
        {"column": "MAKE", "null_count": 1, "total_rows": 3},
    )
    assert results["DUPLICATE_VIN_YEAR"] == ("WARN", {"duplicate_groups": 1})
    assert results["ROW_COUNT_STAGING_VS_BRONZE"] == (
        "PASS",
        {"staging_expected": 0, "bronze_actual": 3, "difference": -3},
    )
    assert results["RANGE_POWER_LEVEL_KW"][1] == {
        "column": "POWER_LEVEL_KW",
        "valid_range": "1-500",
        "out_of_range": 1,
    }
    assert results["ROW_COUNT_RAW_VS_BRONZE_PG"] == (
        "WARN",
        {"raw_count": 4, "bronze_active": 1, "soft_deleted": 1, "difference": 3},
    )
    assert collect_sorted_rows(
        warehouse.read("dead_letters"), "layer", "failed_check"
    ) == [
        ("BRONZE", "NULL_MAKE_CHECK"),
        ("BRONZE", "NULL_VIN_CHECK"),
        ("BRONZE", "RANGE_POWER_LEVEL_KW"),
        ("SILVER", "NULL_STATE_SILVER"),
    ]

    versions_before = versions(warehouse)
    run_suites(warehouse, NOW, station_source=source_df)
    assert versions(warehouse) == versions_before
    run_suites(warehouse, NOW + timedelta(hours=1), ["bronze_registrations"])
    assert (
        len(set(collect_sorted_values(warehouse.read("dq_history"), "dq_id"))) == 13 + 4
    )
    assert warehouse.version("dead_letters") == versions_before["dead_letters"]


def test_new_dead_letters_get_unique_ids_and_are_not_requeued(
    spark, warehouse, awkward_dir
):
    warehouse.adopt("dead_letters", table_path(awkward_dir, "dead_letters"))
    bronze_df = table(spark, awkward_dir, "raw_registrations")
    failures = [
        checks.bronze_failures(bronze_df),
        checks.silver_failures(clean_registrations(bronze_df)),
        checks.station_failures(table(spark, awkward_dir, "station_state")),
        checks.cast_failures(checks.uncastable_records(bronze_df)),
    ]
    existing_count = warehouse.read("dead_letters").count()
    added_count = queue_failures(warehouse, NOW, *failures)
    assert added_count > 0
    assert collect_sorted_values(warehouse.read("dead_letters"), "dlq_id") == list(
        range(existing_count + added_count)
    )
    assert queue_failures(warehouse, NOW, *failures) == 0


def test_redrive_to_silver_and_discard_are_idempotent(spark, warehouse):
    bronze_df = create_df(
        spark, "raw_registrations", [bronze_row(vin="A", make=""), bronze_row(vin=None)]
    )
    warehouse.append("raw_registrations", bronze_df)
    queue_failures(warehouse, EARLIER, checks.bronze_failures(bronze_df))
    dead_letter = (
        warehouse.read("dead_letters").where("failed_check = 'NULL_MAKE_CHECK'").first()
    )
    fix = {
        "fix_id": 1,
        "dlq_id": dead_letter.dlq_id,
        "fixed_record": json.dumps(record(vin="A", make="Fixed")),
    }
    fixes_df = create_df(spark, "dead_letter_fixes", [fix])

    assert redrive(warehouse, fixes_df, NOW, "steward").count() == 1
    refresh_silver_registrations(warehouse)
    discard_dead_letters(warehouse, F.lit(True))
    assert collect_sorted_rows(
        warehouse.read("registrations_silver"), "make", "source_file_name"
    ) == [("FIXED", "redrive")]
    resolved_rows = collect_sorted_rows(
        warehouse.read("dead_letters"), "status", "redriven_at", "redriven_by"
    )
    assert resolved_rows == [("DISCARDED", None, None), ("REDRIVEN", NOW, "steward")]

    versions_before = versions(warehouse)
    assert redrive(warehouse, fixes_df, NOW, "steward").isEmpty()
    discard_dead_letters(warehouse, F.lit(True))
    queue_failures(warehouse, NOW, checks.bronze_failures(bronze_df))
    assert versions(warehouse) == versions_before


def test_alerts_are_raised_once_and_digest_is_skipped_without_new_alerts(
    warehouse, awkward_dir
):
    warehouse.adopt("dq_history", table_path(awkward_dir, "dq_history"))
    alert_count = raise_alerts(warehouse, NOW)
    assert raise_alerts(warehouse, NOW) == 0
    assert warehouse.read("dq_alerts").count() == alert_count > 0
    (digest,) = warehouse.read("dq_alert_digests").collect()
    assert digest.body.startswith("FAIL: ")


def test_recent_results_filters_by_layer_and_table(spark, sample_dir):
    recent_df = recent_results(
        table(spark, sample_dir, "dq_history"),
        k=3,
        layer="BRONZE",
        table_like="station%",
    )
    assert collect_sorted_rows(recent_df, "rank_no", "layer", "table_name") == [
        (n, "BRONZE", "station_state") for n in (1, 2, 3)
    ]


def test_digest_has_one_line_per_failing_check(spark):
    alerts = [
        {"check_name": f"CHECK_{n:03}", "table_name": "t", "status": "FAIL"}
        for n in [*range(150), 149]
    ]
    lines = (
        alert_digest(create_df(spark, "dq_alerts", alerts), NOW)
        .first()
        .body.splitlines()
    )
    assert len(lines) == 150 and lines[:2] == [
        "FAIL: CHECK_149 on t (2 times)",
        "FAIL: CHECK_000 on t (1 times)",
    ]


def test_freshness_flags_hung_runs_and_failures_without_completion_time(spark):
    minute = timedelta(minutes=1)
    events = [
        {"target_table": "hung", "status": "RUNNING", "started_at": EARLIER},
        {
            "target_table": "crashed",
            "status": "SUCCESS",
            "started_at": EARLIER,
            "completed_at": NOW - 9 * minute,
        },
        {"target_table": "crashed", "status": "FAILED", "started_at": NOW - minute},
    ]
    freshness_df = table_freshness(create_df(spark, "run_events", events), NOW).select(
        "target_table", "is_stale", "is_failing"
    )
    assert collect_sorted_rows(freshness_df) == [
        ("crashed", False, True),
        ("hung", True, False),
    ]
