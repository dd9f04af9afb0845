"""Queries for the station pipeline: change data capture (CDC), merge, silver and the dimension."""

import logging

from pyspark.sql import DataFrame, SparkSession

from voltlake.jobs.refresh import (
    refresh_dimension,
    refresh_silver_stations,
    refresh_table,
)
from voltlake.jobs.stations import (
    REQUESTS_TABLE,
    add_stations,
    build_station_models,
    merge_station_changes,
    process_station_requests,
    sync_from_snapshot,
)
from voltlake.jobs.views import AnalystViews
from voltlake.operators import cdc
from voltlake.operators.column_tests import failing_rows, failing_values
from voltlake.operators.joins import lookup_join
from voltlake.plans.stations import (
    KEY,
    SILVER_TESTS,
    SOURCE_COLUMNS,
    clean_stations,
    active_snapshot,
)
from voltlake.queries.inputs import (
    RUN_TIME,
    build_station_dimension,
    build_fact,
    create_warehouse,
    publish_and_read,
    run_clock,
    read_input_stream,
    table,
)
from voltlake.session import run_concurrently
from voltlake.sources.export import export_table
from voltlake.sources.scratch import materialize, new_scratch_path
from voltlake.sources.warehouse import Warehouse
from voltlake.streaming.derived import maintain_silver_stations
from voltlake.streaming.loads import merge_stations

log = logging.getLogger(__name__)

STATIONS_BY_TIER_SQL = """
    SELECT state, charging_tier, count(*) AS stations, sum(num_ports) AS ports
    FROM stations_dimension
    GROUP BY state, charging_tier"""


def _merge_into_dimension(warehouse: Warehouse, data_dir: str) -> None:
    merge_station_changes(
        warehouse, table(warehouse.spark, data_dir, "station_changes"), RUN_TIME
    )
    refresh_dimension(warehouse)


def station_initial_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the station state by merging the source snapshot as a feed of inserts."""
    warehouse = create_warehouse(spark, data_dir)
    sync_from_snapshot(warehouse, table(spark, data_dir, "station_source"), RUN_TIME)
    return warehouse.read("station_state")


def station_source_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the station state with the current source snapshot to recover from gaps in the change feed."""
    warehouse = create_warehouse(spark, data_dir, "station_state")
    sync_from_snapshot(warehouse, table(spark, data_dir, "station_source"), RUN_TIME)
    return warehouse.read("station_state")


def station_inserts_conform(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each station insert request with defaults applied, or the columns that failed validation."""
    results_df = add_stations(
        create_warehouse(spark, data_dir),
        table(spark, data_dir, "station_inserts"),
        strict,
    )
    return results_df.select("insert_id", "accepted", "bad_columns", *SOURCE_COLUMNS)


def station_inserts_to_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process station insert requests and return each outcome, with the dimension row if published."""
    warehouse = create_warehouse(spark, data_dir, "station_source", "station_state")
    process_station_requests(
        warehouse, table(spark, data_dir, "station_inserts"), RUN_TIME
    )
    dimension_columns = (
        "city",
        "state",
        "power_level_kw",
        "num_ports",
        "station_status",
        "charging_tier",
    )
    stations_df = warehouse.read("stations_dimension").selectExpr(
        KEY, "'PUBLISHED' AS outcome", *dimension_columns
    )
    return lookup_join(
        warehouse.read(REQUESTS_TABLE).select("insert_id", KEY, "outcome"),
        stations_df,
        [KEY, "outcome"],
    )


def station_capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a change feed by diffing the replicated stations against the current source snapshot."""
    replica_df = active_snapshot(table(spark, data_dir, "station_state"))
    return publish_and_read(
        "captured_changes",
        cdc.capture_changes(replica_df, table(spark, data_dir, "station_source"), KEY),
    )


def station_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change per station in the change feed."""
    return cdc.net_changes(table(spark, data_dir, "station_changes"), KEY)


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history from the change feed: every station version with its validity interval."""
    changes_df = table(spark, data_dir, "station_changes")
    return publish_and_read(
        "station_history", cdc.version_history(changes_df, KEY, SOURCE_COLUMNS)
    )


def station_merge(
    spark: SparkSession, data_dir: str, revive: bool = False
) -> DataFrame:
    """Merge the change feed into the station state. Soft deletes persist after a reinsert unless ``revive`` is set."""
    warehouse = create_warehouse(spark, data_dir, "station_state")
    merge_station_changes(
        warehouse, table(spark, data_dir, "station_changes"), RUN_TIME, revive
    )
    return warehouse.read("station_state")


def station_merge_revive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed, restoring soft-deleted stations that are reinserted."""
    return station_merge(spark, data_dir, revive=True)


def station_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of changes into the station state."""
    warehouse = create_warehouse(spark, data_dir, "station_state")
    merge_stations(
        warehouse, read_input_stream(spark, data_dir, "station_changes"), run_clock
    ).finish()
    return warehouse.read("station_state")


def station_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations that differ between the merged state and the source, to diagnose the row count check."""
    state_df = table(spark, data_dir, "station_state")
    changes_df = table(spark, data_dir, "station_changes")
    merged_df = cdc.merge_changes(state_df, changes_df, KEY, RUN_TIME)
    return cdc.reconcile(merged_df, table(spark, data_dir, "station_source"), KEY)


def stations_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from non-deleted stations with a valid power level, standardizing their text fields."""
    warehouse = create_warehouse(spark, data_dir, "station_state")
    log.info("rebuilt silver stations with %d rows", refresh_silver_stations(warehouse))
    return warehouse.read("stations_silver")


def stations_silver_on_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver stations whenever streamed changes modify the station state."""
    warehouse = create_warehouse(spark, data_dir, "station_state")
    maintain_silver_stations(
        warehouse, read_input_stream(spark, data_dir, "station_changes"), run_clock
    ).finish()
    return warehouse.read("stations_silver")


def stations_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold station dimension from silver, adding a charging tier."""
    return publish_and_read(
        "stations_dimension", build_station_dimension(spark, data_dir)
    )


def station_models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station models. Return the eight silver test results and whether they allowed the dimension build."""
    return build_station_models(create_warehouse(spark, data_dir, "station_state"))


def station_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail the silver station tests."""
    return failing_values(
        clean_stations(table(spark, data_dir, "station_state")), SILVER_TESTS
    )


def station_test_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver station rows that block the dimension build, once per failed test."""
    return failing_rows(
        clean_stations(table(spark, data_dir, "station_state")), SILVER_TESTS
    )


def station_changes_to_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge station changes, propagate them through silver and the dimension, and return the coverage mart."""
    warehouse = create_warehouse(spark, data_dir, "station_state")
    run_concurrently(
        spark,
        lambda: _merge_into_dimension(warehouse, data_dir),
        lambda: warehouse.replace("registrations_fact", build_fact(spark, data_dir)),
    )
    refresh_table(warehouse, "charging_coverage")
    return warehouse.read("charging_coverage")


def dimension_export_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dimension, merge the changes, re-export it and read back the result."""
    warehouse = create_warehouse(spark, data_dir, "station_state")
    export_dir = f"{new_scratch_path(spark, 'exports')}/stations_dimension"
    export_table(build_station_dimension(spark, data_dir), export_dir)
    _merge_into_dimension(warehouse, data_dir)
    export_table(warehouse.read("stations_dimension"), export_dir)
    return spark.read.parquet(export_dir)


def sql_views_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations per state and tier through the analyst views, before and after a merge and view refresh."""
    warehouse = create_warehouse(spark, data_dir, "station_state")
    refresh_dimension(warehouse)
    with AnalystViews(warehouse) as views:
        before_df = materialize(views.sql(STATIONS_BY_TIER_SQL))
        _merge_into_dimension(warehouse, data_dir)
        views.refresh()
        after_df = materialize(views.sql(STATIONS_BY_TIER_SQL))
    return before_df.selectExpr("'before' AS phase", "*").union(
        after_df.selectExpr("'after' AS phase", "*")
    )
