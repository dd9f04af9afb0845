"""Run data quality suites against the warehouse and raise alerts for checks that do not pass."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.times import timestamp
from voltlake.jobs.quarantine import queue_failures
from voltlake.operators.quality import Check, Metric, compute_metrics, run_checks
from voltlake.plans import checks, monitoring
from voltlake.session import run_concurrently
from voltlake.sources.warehouse import Warehouse

SUITES = (
    "bronze_registrations",
    "bronze_stations",
    "silver_registrations",
    "cross_layer",
)
LAYER_SUITES = ("bronze_registrations", "bronze_stations", "silver_registrations")

APPEND_ONLY_TABLES = ("raw_registrations", "registration_staging")

# Maps each suite that quarantines rows to its table and the function that finds failing rows.
QUARANTINED = {
    "bronze_registrations": ("raw_registrations", checks.bronze_failures),
    "bronze_stations": ("station_state", checks.station_failures),
    "silver_registrations": ("registrations_silver", checks.silver_failures),
}


def _build_suite_checks(
    suite: str,
    read_table: Callable[[str], DataFrame],
    station_source: DataFrame | None,
    now: datetime,
) -> list[Check]:
    match suite:
        case "bronze_registrations":
            return checks.bronze_registration_checks(
                read_table("raw_registrations"), read_table("registration_staging")
            )
        case "bronze_stations" if station_source is None:
            raise ValueError("the bronze_stations suite needs the station source")
        case "bronze_stations":
            return checks.bronze_station_checks(
                read_table("station_state"), station_source
            )
        case "silver_registrations":
            return checks.silver_registration_checks(
                read_table("registrations_silver"), read_table("raw_registrations")
            )
        case "cross_layer":
            table_names = (
                "raw_registrations",
                "registrations_silver",
                "registrations_fact",
                "stations_dimension",
            )
            return checks.cross_layer_checks(*map(read_table, table_names), now)
    raise ValueError(f"unknown suite {suite}; choose from {list(SUITES)}")


def _compute_incremental_metrics(
    txn: Warehouse,
    selected_checks: Sequence[Check],
    read_table: Callable[[str], DataFrame],
) -> list:
    """Return the checks' full-table metric values, computed incrementally from the last checkpoint.

    A metric reuses its cached value if its table versions are unchanged. A metric that reads an append-only
    table directly is computed over the appended rows and merged with its cached value.
    """
    metric_cache = dict(txn.progress("check metrics") or {})
    keys = []
    pending: dict[str, tuple[Metric, list, object]] = {}
    for check in selected_checks:
        for index, metric in enumerate(check.metrics):
            append_only_names = [
                name for name in APPEND_ONLY_TABLES if metric.rows is read_table(name)
            ]
            table_names = append_only_names or [check.table.name, *check.also_reads]
            versions = [txn.version(name) for name in table_names]
            keys.append(
                key := f"{append_only_names[0] if append_only_names else (check.name, index)} {metric.aggregate}"
            )
            cached_versions, cached_value = metric_cache.get(key, ([None], None))
            if all(versions) and versions == cached_versions:
                continue
            if append_only_names and cached_versions[0] in txn.versions(table_names[0]):
                pending[key] = (
                    replace(
                        metric, rows=txn.read(table_names[0], after=cached_versions[0])
                    ),
                    versions,
                    cached_value,
                )
            else:
                pending[key] = metric, versions, None
    if pending:
        values = compute_metrics([metric for metric, _, _ in pending.values()]).first()
        for (key, (metric, versions, cached_value)), value in zip(
            pending.items(), values
        ):
            metric_cache[key] = [
                versions,
                value if cached_value is None else metric.merge(cached_value, value),
            ]
        txn.note_progress("check metrics", metric_cache)
    return [metric_cache[key][1] for key in keys]


def _quarantine_new_failures(
    txn: Warehouse, suites: Sequence[str], now: datetime
) -> int:
    """Quarantine failing rows written since the last checkpoint, without rescanning older bronze data."""
    failures = []
    for name, find_failures in (
        QUARANTINED[suite] for suite in suites if suite in QUARANTINED
    ):
        checkpoint_key = f"quarantine {name}"
        if txn.progress(checkpoint_key) != txn.version(name):
            failures.append(
                find_failures(txn.read(name, after=txn.progress(checkpoint_key)))
            )
            txn.note_progress(checkpoint_key, txn.version(name))
    return queue_failures(txn, now, *failures)


def run_suites(
    warehouse: Warehouse,
    now: datetime,
    suites: Sequence[str] = LAYER_SUITES,
    station_source: DataFrame | None = None,
) -> DataFrame:
    """Run the suites, copy failing rows to the dead-letter queue, and record and return the results.

    Failed checks are non-blocking. Rerunning with the same ``now`` adds no results or dead letters.
    ``station_source`` is the source snapshot that the station suite compares with the station state.
    """
    with warehouse.release() as txn:
        # Memoise reads, since checks on the same DataFrame object share a single scan.
        read_table = cache(txn.read)
        selected_checks = [
            check
            for suite in dict.fromkeys(suites)
            for check in _build_suite_checks(suite, read_table, station_source, now)
        ]
        metric_values, _ = run_concurrently(
            txn.spark,
            lambda: _compute_incremental_metrics(txn, selected_checks, read_table),
            lambda: _quarantine_new_failures(txn, suites, now),
        )
        results_df = run_checks(selected_checks, now, metric_values)
        record_results(txn, results_df, now)
    return results_df


def record_results(warehouse: Warehouse, results_df: DataFrame, now: datetime) -> int:
    """Append a run's results to the check history, skipping those already recorded for this run time."""
    with warehouse.release() as txn:
        recorded_df = txn.read("dq_history", since=now.date()).where(
            F.col("checked_at") == timestamp(now)
        )
        return txn.append(
            "dq_history", results_df.join(recorded_df, "dq_id", "left_anti").coalesce(1)
        )


def raise_alerts(warehouse: Warehouse, now: datetime, hours: int = 1) -> int:
    """Append alerts for recent non-passing results not yet alerted on, plus one digest; return the alert count.

    Delivering the digests in ``dq_alert_digests`` is left to an external notification service.
    """
    with warehouse.release() as txn:
        previous_version = txn.version("dq_alerts")
        history_df = txn.read("dq_history", since=(now - timedelta(hours=hours)).date())
        alert_count = txn.append_new(
            "dq_alerts", monitoring.pending_alerts(history_df, now, hours), "dq_id"
        )
        if alert_count:
            txn.append(
                "dq_alert_digests",
                monitoring.alert_digest(
                    txn.read("dq_alerts", after=previous_version), now
                ),
            )
    return alert_count
