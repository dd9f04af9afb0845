"""Quarantine failing records in the dead-letter queue and redrive repaired records to bronze."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.times import timestamp
from voltlake.jobs.refresh import refresh_dimension
from voltlake.operators import dead_letters
from voltlake.operators.dead_letters import Failures
from voltlake.operators.rules import split_valid
from voltlake.plans import repairs
from voltlake.plans.checks import bronze_rules
from voltlake.session import run_concurrently
from voltlake.sources.scratch import materialize, scratch_scope, temporary_table
from voltlake.sources.warehouse import Warehouse

REDRIVE_FILE_NAME = "redrive"
FAILURE_COLUMNS = (
    "layer",
    "source_table",
    "failed_check",
    "raw_record",
    "failure_reason",
    "already_queued",
)


def _describe_failures(txn: Warehouse, failures: Failures) -> DataFrame:
    return failures.described(
        txn.read("dead_letters") if "dead_letters" in txn else None
    )


@scratch_scope()
def _append_dead_letters(txn: Warehouse, failures_df: DataFrame, now: datetime) -> int:
    new_failures_df = failures_df.where("NOT already_queued")
    return txn.append(
        "dead_letters",
        dead_letters.create_dead_letters(
            new_failures_df, txn.read("dead_letters"), now
        ),
    )


def queue_failures(warehouse: Warehouse, now: datetime, *failures: Failures) -> int:
    """Append a dead letter for each failure whose record is not already queued, and return the number added.

    Records are copied, leaving their source tables unchanged.
    """
    with warehouse.release() as txn:
        failure_dfs = [
            _describe_failures(txn, table_failures).select(*FAILURE_COLUMNS)
            for table_failures in failures
        ]
        return (
            _append_dead_letters(txn, reduce(DataFrame.union, failure_dfs), now)
            if failure_dfs
            else 0
        )


def queue_and_report(
    warehouse: Warehouse, now: datetime, failures: Failures
) -> DataFrame:
    """Like :func:`queue_failures`, but return every failing row with its ``already_queued`` flag."""
    with warehouse.release() as txn:
        report_df = materialize(_describe_failures(txn, failures))
        _append_dead_letters(txn, report_df, now)
    return report_df


def split_bronze(warehouse: Warehouse) -> None:
    """Split bronze into tables of valid records (VIN and make present) and rejected records with their failed checks."""
    with warehouse.release() as txn:
        valid_df, rejected_df = split_valid(
            txn.read("raw_registrations"), bronze_rules()
        )
        run_concurrently(
            warehouse.spark,
            lambda: txn.replace("registrations_clean", valid_df),
            lambda: txn.replace("registrations_rejected", rejected_df),
        )


def _return_to_bronze(
    txn: Warehouse, repaired_df: DataFrame, now: datetime, actor: str
) -> DataFrame:
    bronze_df = repaired_df.select(
        F.lit(REDRIVE_FILE_NAME).alias("source_file_name"),
        F.col("dlq_id").alias("source_file_row"),
        timestamp(now).alias("loaded_at"),
        "raw_data",
    )
    previous_version = txn.version("raw_registrations")
    row_count = txn.append("raw_registrations", bronze_df)
    redriven_df = txn.read("raw_registrations", after=previous_version)
    if row_count:
        dlq_ids_df = redriven_df.selectExpr("source_file_row AS dlq_id")
        txn.replace(
            "dead_letters",
            dead_letters.mark_redriven(
                txn.read("dead_letters"), dlq_ids_df, now, actor
            ),
        )
    return redriven_df


def redrive(
    warehouse: Warehouse, fixes_df: DataFrame, now: datetime, actor: str
) -> DataFrame:
    """Redrive repaired bronze records that now pass the bronze rules, and return the appended rows.

    Each row's ``source_file_row`` is its dead letter ID. The bronze append and dead letter status updates are
    committed atomically, so no record is redriven twice, even if the job is interrupted.
    """
    with warehouse.release() as txn:
        return _return_to_bronze(
            txn,
            repairs.repaired_bronze_records(txn.read("dead_letters"), fixes_df),
            now,
            actor,
        )


def redrive_derived(
    warehouse: Warehouse,
    fixes_df: DataFrame,
    now: datetime,
    actor: str,
    corrections: repairs.Corrections | None = None,
) -> DataFrame:
    """Like :func:`redrive`, for silver and gold dead letters. Those without a fix use their check's bulk correction."""
    with warehouse.release() as txn, scratch_scope():
        repaired_df = repairs.repaired_derived_records(
            txn.read("dead_letters"), fixes_df, corrections or {}
        )
        return _return_to_bronze(txn, repaired_df, now, actor)


def redrive_stations(
    warehouse: Warehouse,
    fixes_df: DataFrame,
    source_df: DataFrame,
    now: datetime,
    actor: str,
) -> int:
    """Apply corrected power levels to the station state and dimension; return the number of dead letters resolved.

    All tables are committed atomically, so no correction is applied twice.
    """
    with warehouse.release() as txn:
        dead_letters_df = txn.read("dead_letters")
        state_df = txn.read("station_state")
        with temporary_table(
            repairs.repaired_power_levels(
                dead_letters_df, fixes_df, state_df, source_df
            )
        ) as (repaired_df, repaired_count):
            if repaired_count:
                txn.replace(
                    "station_state",
                    repairs.with_repaired_power_levels(state_df, repaired_df, now),
                )
                txn.replace(
                    "dead_letters",
                    dead_letters.mark_redriven(
                        dead_letters_df, repaired_df, now, actor
                    ),
                )
        refresh_dimension(txn)
    return repaired_count


def discard_dead_letters(warehouse: Warehouse, condition: Column) -> DataFrame:
    """Mark open dead letters matching the condition as discarded; return all rows with a ``discarded_now`` flag."""
    with warehouse.release() as txn:
        flagged_df = dead_letters.discard(txn.read("dead_letters"), condition)
        if not flagged_df.where("discarded_now").isEmpty():
            txn.replace("dead_letters", flagged_df.drop("discarded_now"))
    return flagged_df
