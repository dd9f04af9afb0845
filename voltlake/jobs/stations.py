"""Jobs that keep the replicated station table in sync with its source."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.times import timestamp
from voltlake.jobs.refresh import (
    refresh_dimension,
    refresh_silver_stations,
    refresh_table,
)
from voltlake.operators import cdc
from voltlake.operators.cleanse import active_rows, require_keys
from voltlake.operators.column_tests import summarize_tests
from voltlake.operators.ordering import with_next_ids
from voltlake.plans.stations import (
    KEY,
    SILVER_TESTS,
    SOURCE_COLUMNS,
    classify_insert_requests,
    conform_inserts,
)
from voltlake.session import run_concurrently
from voltlake.sources.scratch import materialize, scratch_scope, temporary_table
from voltlake.sources.warehouse import Warehouse

SOURCE, STATE = "station_source", "station_state"
MERGE_LEDGER_TABLE = "station_merge_ledger"
CAPTURED_CHANGES_TABLE = "station_captured_changes"
REQUESTS_TABLE = "station_requests"
SNAPSHOT_PROGRESS_KEY = "station snapshot"


def _apply_net_changes(txn: Warehouse, effects: DataFrame, now: datetime) -> int:
    """Apply materialized merge effects to the state table and return the number of rows inserted or updated."""
    state = txn.read(STATE)
    rows_affected = (
        effects.where("alters_state").join(state.select(KEY), KEY, "left").count()
    )
    if rows_affected:
        txn.replace(STATE, cdc.apply_effects(state, effects, KEY, now))
    return rows_affected


def _filter_changes_after_snapshot(txn: Warehouse, changes: DataFrame) -> DataFrame:
    """Filter out changes already included in the last snapshot, since replaying them would restore stale values."""
    match txn.progress(SNAPSHOT_PROGRESS_KEY):
        case {"feed_position": int(position)}:
            return changes.where(F.col("change_seq") > position)
        case {"taken_at": taken_at}:
            return changes.where(
                F.col("captured_at") > timestamp(datetime.fromisoformat(taken_at))
            )
    return changes


def merge_station_changes(
    warehouse: Warehouse, changes: DataFrame, now: datetime, revive: bool = False
) -> int:
    """Merge CDC events into the state table and return the number of rows inserted or updated.

    Events may be duplicated or out of order, within or across calls. The state table and ledger are
    published atomically, and nothing is published if there are no new events.
    """
    with warehouse.release() as txn:
        ledger = txn.read(MERGE_LEDGER_TABLE)
        new_effects = cdc.compute_merge_effects(
            txn.read(STATE),
            _filter_changes_after_snapshot(txn, changes),
            KEY,
            ledger,
            revive,
        )
        with temporary_table(new_effects) as (effects, effect_count):
            if not effect_count:
                return 0
            return run_concurrently(
                txn.spark,
                lambda: _apply_net_changes(txn, effects, now),
                lambda: txn.replace(
                    MERGE_LEDGER_TABLE, cdc.update_ledger(ledger, effects, KEY)
                ),
            )[0]


def _log_and_merge(
    txn: Warehouse, changes: DataFrame, now: datetime, revive: bool
) -> int:
    """Log and merge locally generated changes. They use a separate sequence and bypass the CDC feed's ledger."""
    with scratch_scope():
        sequenced = with_next_ids(
            changes, txn.read(CAPTURED_CHANGES_TABLE), "change_seq"
        )
        cdc_columns = (
            "change_seq",
            "cdc_action",
            "is_update",
            timestamp(now).alias("captured_at"),
        )
        previous_version = txn.version(CAPTURED_CHANGES_TABLE)
        if not txn.append(
            CAPTURED_CHANGES_TABLE, sequenced.select(*cdc_columns, *SOURCE_COLUMNS)
        ):
            return 0
        logged = txn.read(CAPTURED_CHANGES_TABLE, after=previous_version)
        return _apply_net_changes(
            txn,
            materialize(
                cdc.compute_merge_effects(txn.read(STATE), logged, KEY, None, revive)
            ),
            now,
        )


def sync_from_snapshot(
    warehouse: Warehouse,
    snapshot: DataFrame,
    now: datetime,
    feed_position: int | None = None,
) -> int:
    """Sync active rows that have an id to a source snapshot and return the number of rows inserted or updated.

    Differences are logged as CDC events and merged. Rows with duplicate ids are all updated and retained so the
    duplicate check can report them. Later merges skip events up to ``feed_position``, the last ``change_seq``
    included in the snapshot. If no position is given, they skip events captured at or before ``now``.
    """
    with warehouse.release() as txn:
        txn.note_progress(
            SNAPSHOT_PROGRESS_KEY,
            {"feed_position": feed_position, "taken_at": now.isoformat()},
        )
        if STATE in txn:
            changes = cdc.capture_sync_changes(
                require_keys(active_rows(txn.read(STATE)), KEY), snapshot, KEY
            )
        else:
            changes = cdc.initial_changes(snapshot)
        return _log_and_merge(txn, changes, now, revive=True)


def process_station_requests(
    warehouse: Warehouse, requests: DataFrame, now: datetime
) -> int:
    """Append accepted requests to the source table, merge them as CDC events and refresh the dimension.

    Each request is processed once and recorded in ``station_requests`` with its payload, ``bad_columns`` and
    ``outcome``. Returns the number of rows inserted into the state table.
    """
    with warehouse.release() as txn:
        previous_version = txn.version(REQUESTS_TABLE)
        pending = (
            requests.join(txn.read(REQUESTS_TABLE), "insert_id", "left_anti")
            if previous_version
            else requests
        )
        with temporary_table(conform_inserts(pending)) as (conformed, _):
            write = txn.append if previous_version else txn.replace
            write(
                REQUESTS_TABLE,
                classify_insert_requests(conformed, txn.read(SOURCE), txn.read(STATE)),
            )
        classified = txn.read(REQUESTS_TABLE, after=previous_version)
        accepted = classified.where("outcome NOT IN ('REFUSED', 'DUPLICATE')").select(
            *SOURCE_COLUMNS
        )
        txn.append(SOURCE, accepted)
        rows_inserted = _log_and_merge(
            txn, cdc.initial_changes(accepted), now, revive=False
        )
        refresh_dimension(txn)
    return rows_inserted


def add_stations(
    warehouse: Warehouse, requests: DataFrame, strict: bool = False
) -> DataFrame:
    """Append requests that satisfy the station table's constraints and store rejected ones with the reason.

    Returns each request's validation result. With ``strict``, any rejection fails the job before rows are appended.
    """
    validated = materialize(conform_inserts(requests, strict))
    accepted = validated.where("accepted").select("insert_id", *SOURCE_COLUMNS)
    rejected = validated.where("NOT accepted").select(*requests.columns, "bad_columns")
    with warehouse.release() as txn:
        run_concurrently(
            warehouse.spark,
            lambda: txn.append_new("stations_added", accepted, "insert_id"),
            lambda: txn.append_new("stations_refused", rejected, "insert_id"),
        )
    return validated


def run_station_tests(warehouse: Warehouse) -> DataFrame:
    """Run the model tests on the silver stations table, then publish and return one result row per test."""
    warehouse.replace(
        "station_test_results",
        summarize_tests(warehouse.read("stations_silver"), SILVER_TESTS),
    )
    return warehouse.read("station_test_results")


def build_station_models(warehouse: Warehouse) -> DataFrame:
    """Rebuild silver stations, test the stored table, and rebuild the dimension only if every test passes."""
    refresh_silver_stations(warehouse)
    results = run_station_tests(warehouse)
    passed = results.where("should_error").isEmpty()
    if passed:
        refresh_table(warehouse, "stations_dimension")
    return results.withColumn("dimension_built", F.lit(passed))
