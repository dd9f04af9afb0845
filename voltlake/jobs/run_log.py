"""Audit logging for job runs."""

import re
import traceback
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame

from voltlake.functions.times import utc_now
from voltlake.jobs.refresh import (
    BRONZE,
    DERIVED_TABLES,
    GOLD_TABLES,
    SILVER,
    SILVER_TABLES,
)
from voltlake.operators.audit import build_log_entries
from voltlake.schemas import SCHEMAS
from voltlake.sources.tables import create_literal_table
from voltlake.sources.warehouse import Warehouse

# A job's result: a row count for a single target, or row counts by table. ``None`` means there was nothing to do.
Rows = TypeVar("Rows", bound=int | Mapping[str, int | None] | None)

LAYER_BY_TABLE = {
    **dict.fromkeys((BRONZE, "station_state"), "BRONZE"),
    **dict.fromkeys(SILVER_TABLES, "SILVER"),
    **dict.fromkeys(GOLD_TABLES, "GOLD"),
}
SOURCES_BY_TABLE = {SILVER: BRONZE} | {
    name: ", ".join(inputs) for name, (_, inputs) in DERIVED_TABLES.items()
}


@dataclass(frozen=True)
class Step:
    """Audit log metadata for a job. Without a ``source_table``, each target is logged with its own input tables."""

    job_name: str
    operation: str
    source_table: str | None
    target_tables: Sequence[str | None]


def append_run_log(
    warehouse: Warehouse, events: DataFrame, actor: str | None = None
) -> int:
    return warehouse.append("run_log", build_log_entries(events, actor))


def describe_error(error: BaseException) -> str:
    """Format the full error with its causes prepended, since Spark puts the root cause last in a long trace."""
    message = (
        "".join(traceback.format_exception_only(error))
        .strip()
        .removeprefix(f"{type(error).__module__}.")
    )
    causes = reversed(re.findall(r"(?m)^(?:Caused by)?: (.+)$", message))
    chained_cause = [describe_error(error.__cause__)] if error.__cause__ else []
    return "\n".join([*chained_cause, *dict.fromkeys(causes), message])


def run_logged(
    warehouse: Warehouse, step: Step, job: Callable[[], Rows], actor: str | None = None
) -> Rows:
    """Run a job and log the row count, status and timestamps for each target. Errors are logged and re-raised."""
    started_at = utc_now()

    def log_events(get_outcome: Callable[[str | None], dict]) -> None:
        common_fields = {
            "job_name": step.job_name,
            "operation": step.operation,
            "started_at": started_at,
        }
        events = [
            common_fields
            | {
                "layer": LAYER_BY_TABLE.get(table, "AUDIT"),
                "source_table": step.source_table or SOURCES_BY_TABLE.get(table),
            }
            | {"target_table": table, "completed_at": utc_now(), **get_outcome(table)}
            for table in step.target_tables
        ]
        append_run_log(
            warehouse,
            create_literal_table(
                warehouse.spark, events, SCHEMAS["run_events"]
            ).coalesce(1),
            actor,
        )

    try:
        result = job()
    except Exception as error:
        failure_fields = {"status": "FAILED", "error_message": describe_error(error)}
        log_events(
            lambda _: failure_fields
            | {"rows_affected": getattr(error, "rows_affected", None)}
        )
        raise
    counts = (
        result
        if isinstance(result, Mapping)
        else dict.fromkeys(step.target_tables, result)
    )
    log_events(
        lambda table: {
            "rows_affected": counts[table] or 0,
            "status": "SKIPPED" if counts[table] is None else "SUCCESS",
        }
    )
    return result
