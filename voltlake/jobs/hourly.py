"""The scheduled job: load, merge, refresh, check and alert."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voltlake.jobs.quality import LAYER_SUITES, raise_alerts, run_suites
from voltlake.jobs.refresh import (
    GOLD_TABLES,
    refresh_gold,
    refresh_silver_registrations,
    refresh_silver_stations,
)
from voltlake.jobs.run_log import Step, run_logged
from voltlake.session import run_concurrently
from voltlake.sources.tables import read_table, stream_table
from voltlake.sources.warehouse import Warehouse
from voltlake.streaming.loads import ingest_files, merge_stations

REPORTING_SUITES = ("bronze_registrations", "bronze_stations", "cross_layer")

LOAD_STEP = Step(
    "FILE_FLATTEN", "INSERT_FLATTEN", "registration_files", ("raw_registrations",)
)
MERGE = Step("STATION_MERGE", "MERGE", "station_changes", ("station_state",))
CLEAN_REGISTRATIONS_STEP = Step(
    "REGISTRATION_CLEAN", "REFRESH", None, ("registrations_silver",)
)
CLEAN_STATIONS_STEP = Step("STATION_CLEAN", "REBUILD", None, ("stations_silver",))
GOLD = Step("GOLD_REFRESH", "REFRESH", None, GOLD_TABLES)
CHECK = Step("QUALITY_SWEEP", "CHECK", None, ("dq_history",))
GATE = Step("QUALITY_GATE", "GATE", "dq_history", (None,))
QUALITY_ALERT_STEP = Step("QUALITY_ALERTS", "INSERT", "dq_history", ("dq_alerts",))


@dataclass(frozen=True)
class Inputs:
    """Input paths, optional seed tables for a new warehouse, and whether to map fields by header or position."""

    landing: str
    station_changes: str
    station_source: str
    raw_registrations: str | None = None
    station_state: str | None = None
    by_header: bool = False


class GateClosed(Exception):
    """Raised when a failed quality check blocks the gold refresh."""


class HourlyRun:
    """The steps of one run. Afterwards, ``results`` holds the check results and ``failed_checks`` names the FAILs."""

    def __init__(
        self, warehouse: Warehouse, inputs: Inputs, now: datetime, actor: str | None
    ):
        self.warehouse = warehouse
        self.inputs = inputs
        self.now = now
        self.actor = actor
        self.results: DataFrame | None = None
        self.failed_checks: list[str] = []

    def steps(self, tasks: dict[Step, Callable[[], object]]) -> None:
        """Run independent steps concurrently and log each one."""
        logged_tasks = [
            partial(run_logged, self.warehouse, step, task, self.actor)
            for step, task in tasks.items()
        ]
        run_concurrently(self.warehouse.spark, *logged_tasks)

    def load(self) -> int | None:
        landing = self.inputs.landing
        by_header = self.inputs.by_header
        return ingest_files(
            self.warehouse, landing, lambda: self.now, by_header=by_header, logged=False
        ).finish()

    def merge(self) -> int | None:
        changes_df = stream_table(
            self.warehouse.spark, self.inputs.station_changes, "station_changes"
        )
        return merge_stations(
            self.warehouse, changes_df, lambda: self.now, logged=False
        ).finish()

    def check(self, suites: tuple[str, ...]) -> int:
        source_df = read_table(
            self.warehouse.spark, self.inputs.station_source, "station_source"
        )
        self.results = run_suites(self.warehouse, self.now, suites, source_df)
        statuses = dict(self.results.select("check_name", "status").collect())
        self.failed_checks = sorted(
            name for name, status in statuses.items() if status == "FAIL"
        )
        return len(statuses)

    def gate(self) -> int:
        if self.failed_checks:
            raise GateClosed(f"gold is held back by {', '.join(self.failed_checks)}")
        return 0


def run_hourly(
    spark: SparkSession,
    inputs: Inputs,
    warehouse_path: str,
    now: datetime,
    gated: bool = False,
    actor: str | None = None,
) -> HourlyRun:
    """Update the warehouse at ``warehouse_path`` with all available input data.

    Each step commits its tables atomically with its checkpoint. A failed step is logged and stops downstream
    steps, and the next run resumes from the committed state.

    By default, quality checks run last and are non-blocking. With ``gated``, the bronze and silver checks run
    before the gold refresh, and any FAIL leaves the existing gold tables unchanged.
    """
    warehouse = Warehouse(spark, warehouse_path)
    for name in ("raw_registrations", "station_state"):
        if path := getattr(inputs, name):
            warehouse.adopt(name, path)

    run = HourlyRun(warehouse, inputs, now, actor)
    run.steps({LOAD_STEP: run.load, MERGE: run.merge})
    run.steps(
        {
            CLEAN_REGISTRATIONS_STEP: partial(refresh_silver_registrations, warehouse),
            CLEAN_STATIONS_STEP: partial(refresh_silver_stations, warehouse),
        }
    )
    if gated:
        run.steps({CHECK: partial(run.check, LAYER_SUITES)})
        with suppress(GateClosed):
            run.steps({GATE: run.gate})
            run.steps({GOLD: partial(refresh_gold, warehouse)})
    else:
        run.steps({GOLD: partial(refresh_gold, warehouse)})
        run.steps({CHECK: partial(run.check, REPORTING_SUITES)})
    run.steps({QUALITY_ALERT_STEP: partial(raise_alerts, warehouse, now)})
    return run
