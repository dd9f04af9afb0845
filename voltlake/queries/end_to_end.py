"""Queries that run the pipeline end to end, in hourly batch or streaming mode."""

import logging
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.jobs.hourly import Inputs, run_hourly
from voltlake.jobs.refresh import GOLD_TABLES, SILVER_TABLES
from voltlake.jobs.standalone import Jobs
from voltlake.operators.joins import lookup_join
from voltlake.plans.marts import PLACE_KEY
from voltlake.queries.inputs import (
    RUN_TIME,
    create_landing_area,
    create_warehouse,
    table_path,
    run_clock,
    read_input_stream,
    table,
)
from voltlake.session import run_concurrently
from voltlake.sources.scratch import new_scratch_path
from voltlake.sources.tables import create_literal_table
from voltlake.sources.warehouse import Warehouse
from voltlake.streaming.derived import maintain_gold

log = logging.getLogger(__name__)

DATA_TABLES = ("raw_registrations", "station_state", *SILVER_TABLES, *GOLD_TABLES)


def _build_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    tables = ("station_changes", "station_source", "raw_registrations", "station_state")
    return Inputs(
        landing=create_landing_area(spark, data_dir),
        **{name: table_path(data_dir, name) for name in tables}
    )


def _stored_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return each data table's row count as visible to readers, or null if the table has not been published."""
    with warehouse.release() as snapshot:
        row_markers = [
            snapshot.read(name).select(F.lit(name), F.lit(1))
            for name in DATA_TABLES
            if name in snapshot
        ]
        defaults = [
            {"table_name": name, "rows": 0 if name in snapshot else None}
            for name in DATA_TABLES
        ]
    rows = reduce(
        DataFrame.union,
        row_markers,
        create_literal_table(warehouse.spark, defaults, "table_name string, rows int"),
    )
    return rows.groupBy("table_name").agg(F.sum("rows").alias("row_count"))


def hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly pipeline from files and changes to gold, and return its twelve check results with alert flags."""
    warehouse = run_hourly(
        spark,
        _build_inputs(spark, data_dir),
        new_scratch_path(spark, "warehouse"),
        RUN_TIME,
    ).warehouse
    alerts = warehouse.read("dq_alerts").select("dq_id", "message")
    return (
        warehouse.read("dq_history")
        .join(alerts, "dq_id", "left")
        .selectExpr(
            "check_name",
            "rows_checked",
            "rows_failed",
            "status",
            "message IS NOT NULL AS alerted",
        )
    )


def hourly_run_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run with a quality gate that blocks gold if a check fails, and return each table's publication status."""
    run = run_hourly(
        spark,
        _build_inputs(spark, data_dir),
        new_scratch_path(spark, "warehouse"),
        RUN_TIME,
        gated=True,
    )
    return _stored_row_counts(run.warehouse).select(
        "table_name",
        F.isnotnull("row_count").alias("published"),
        "row_count",
        F.lit(run.failed_checks).cast("array<string>").alias("failed_checks"),
    )


def hourly_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure and restart, and return the table row counts, which match those of an uninterrupted run.

    The first attempt cannot reach the change feed, so it fails with bronze loaded and the stations not merged.
    The second completes the run, and the third finds no new data.
    """
    inputs = _build_inputs(spark, data_dir)
    warehouse_path = new_scratch_path(spark, "warehouse")
    try:
        run_hourly(
            spark,
            replace(inputs, station_changes=new_scratch_path(spark, "unreachable")),
            warehouse_path,
            RUN_TIME,
        )
    except FileNotFoundError as exc:
        log.info("the first attempt stopped as planned: %s", exc)
    run_hourly(spark, inputs, warehouse_path, RUN_TIME)
    return _stored_row_counts(
        run_hourly(spark, inputs, warehouse_path, RUN_TIME).warehouse
    )


def standalone_jobs_logged(
    spark: SparkSession, data_dir: str, actor: str = "etl_service"
) -> DataFrame:
    """Run the repair, load, merge, sync, refresh and test jobs on one warehouse, and return the audit log."""
    warehouse = create_warehouse(
        spark, data_dir, "raw_registrations", "station_state", "dead_letters"
    )
    runner = Jobs(warehouse, RUN_TIME, actor)
    runner.repair(partial(table, spark, data_dir, "dead_letter_fixes"))
    runner.load(create_landing_area(spark, data_dir))
    runner.merge(partial(table, spark, data_dir, "station_changes"))
    runner.sync(partial(table, spark, data_dir, "station_source"))
    runner.refresh()
    runner.test()
    return warehouse.read("run_log").selectExpr(
        "job_name",
        "target_table",
        "layer",
        "rows_affected",
        "status = 'FAILED' AS failed",
        "executed_by",
    )


def gold_marts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all gold tables from both streams, and return the region mart joined with charging coverage."""
    warehouse = create_warehouse(spark, data_dir, "station_state")
    bronze = read_input_stream(spark, data_dir, "raw_registrations")
    changes = read_input_stream(spark, data_dir, "station_changes")
    run_concurrently(
        spark,
        *[
            stream.finish
            for stream in maintain_gold(warehouse, bronze, changes, run_clock)
        ]
    )
    regions = warehouse.read("registrations_by_region")
    coverage = warehouse.read("charging_coverage")
    charging = coverage.select(
        *PLACE_KEY, "charging_stations", "max_power_kw", "coverage_status"
    )
    return lookup_join(regions, charging, PLACE_KEY, nulls_match=True)
