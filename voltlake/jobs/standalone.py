"""Entry points for running individual jobs. Every run, including failures, is recorded in the audit log."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.jobs import load, quarantine, refresh, stations
from voltlake.jobs.clean_build import build_from_clean_rows
from voltlake.jobs.refresh import (
    BRONZE,
    FACT,
    GOLD_TABLES,
    SILVER,
    SILVER_TABLES,
    RowCountsByTable,
)
from voltlake.jobs.run_log import Rows, Step, run_logged
from voltlake.jobs.stations import STATE
from voltlake.plans.repairs import Corrections
from voltlake.sources.landing import read_landing_files
from voltlake.sources.warehouse import Warehouse

REPAIR_STEP = Step("repair", "REDRIVE", "dead_letters", (BRONZE,))
REPAIR_STATIONS_STEP = Step("repair", "REDRIVE", "dead_letters", (STATE,))
LOAD_STEP = Step("load", "INSERT_FLATTEN", "registration_files", (BRONZE,))
MERGE = Step("merge", "MERGE", "station_changes", (STATE,))
SYNC_STEP = Step("sync", "MERGE", "station_source", (STATE,))
INSERT_STATIONS_STEP = Step("admit", "INSERT", "station_inserts", (STATE,))
REFRESH = Step("refresh", "REFRESH", None, (*SILVER_TABLES, *GOLD_TABLES))
CLEAN_BUILD_STEP = Step("refresh", "REBUILD", BRONZE, (FACT,))
COMPACT_STEP = Step("compact", "REBUILD", SILVER, (SILVER,))
TEST_STEP = Step("test", "TEST", "stations_silver", ("stations_silver",))

# Inputs are read lazily so that a missing input is logged as a job failure.
InputReader = Callable[[], DataFrame]


class ModelTestsFailed(Exception):
    def __init__(self, failures: int, failed_tests: list[str]):
        super().__init__(f"{failures} failures in {', '.join(failed_tests)}")
        self.rows_affected = failures


@dataclass(frozen=True)
class Jobs:
    """Runs jobs on a warehouse with a shared run timestamp and actor. Each returns its logged affected row count."""

    warehouse: Warehouse
    now: datetime
    actor: str | None = None

    def run(self, step: Step, job: Callable[[], Rows]) -> Rows:
        return run_logged(self.warehouse, step, job, self.actor)

    def repair(self, read_fixes: InputReader) -> int:
        return self.run(
            REPAIR_STEP,
            lambda: quarantine.redrive(
                self.warehouse, read_fixes(), self.now, self.actor
            ).count(),
        )

    def repair_derived(
        self, read_fixes: InputReader, corrections: Corrections | None = None
    ) -> int:
        args = self.now, self.actor, corrections
        return self.run(
            REPAIR_STEP,
            lambda: quarantine.redrive_derived(
                self.warehouse, read_fixes(), *args
            ).count(),
        )

    def repair_stations(self, read_fixes: InputReader, read_source: InputReader) -> int:
        def job() -> int:
            return quarantine.redrive_stations(
                self.warehouse, read_fixes(), read_source(), self.now, self.actor
            )

        return self.run(REPAIR_STATIONS_STEP, job)

    def load(
        self,
        landing: str,
        folder: str = load.REGISTRATIONS_FOLDER,
        by_header: bool = False,
        again: bool = False,
    ) -> int:
        def job() -> int:
            if again:
                files = read_landing_files(self.warehouse.spark, landing, folder)
                return load.load_files(self.warehouse, files, self.now, by_header)
            return load.load_landing_folder(
                self.warehouse, landing, self.now, folder, by_header
            )

        return self.run(LOAD_STEP, job)

    def merge(self, read_changes: InputReader, revive: bool = False) -> int:
        return self.run(
            MERGE,
            lambda: stations.merge_station_changes(
                self.warehouse, read_changes(), self.now, revive
            ),
        )

    def sync(self, read_snapshot: InputReader, feed_position: int | None = None) -> int:
        return self.run(
            SYNC_STEP,
            lambda: stations.sync_from_snapshot(
                self.warehouse, read_snapshot(), self.now, feed_position
            ),
        )

    def admit(self, read_requests: InputReader) -> int:
        return self.run(
            INSERT_STATIONS_STEP,
            lambda: stations.process_station_requests(
                self.warehouse, read_requests(), self.now
            ),
        )

    def refresh(self, strict: bool = False, full: bool = False) -> RowCountsByTable:
        return self.run(
            REFRESH, lambda: refresh.refresh_all(self.warehouse, strict, full)
        )

    def build_clean(self) -> int:
        return self.run(
            CLEAN_BUILD_STEP, lambda: build_from_clean_rows(self.warehouse, self.now)
        )

    def compact(self) -> int | None:
        return self.run(COMPACT_STEP, lambda: refresh.compact_silver(self.warehouse))

    def test(self) -> int:
        """Test the silver stations table and return the failure count. Any failure logs the run as FAILED."""

        def job() -> int:
            failed_tests = stations.run_station_tests(self.warehouse).where(
                "failures > 0"
            )
            failures = dict(
                failed_tests.select(
                    F.concat_ws(" ", "test_name", "column_name"), "failures"
                ).collect()
            )
            if failures:
                raise ModelTestsFailed(sum(failures.values()), sorted(failures))
            return 0

        try:
            return self.run(TEST_STEP, job)
        except ModelTestsFailed as error:
            return error.rows_affected
