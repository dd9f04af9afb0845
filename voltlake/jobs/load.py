"""Load registration files, given as ``(source_file_name, text)`` rows, into staging and bronze."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.jobs.quarantine import queue_failures
from voltlake.plans.checks import corrupt_file_failures
from voltlake.plans.registrations import POSITIONS, usual_record
from voltlake.session import run_concurrently
from voltlake.sources.documents import (
    flatten_records_by_header,
    flatten_records,
    header_drift,
    stage_documents,
)
from voltlake.sources.landing import list_landed_paths, open_files
from voltlake.sources.warehouse import Warehouse

# The landing folder for this source. Files from other sources are not loaded.
REGISTRATIONS_FOLDER = "registrations"


def _append_staging(txn: Warehouse, files_df: DataFrame, now: datetime) -> DataFrame:
    """Parse the JSON once and append it to staging. Downstream steps read the returned Parquet rows.

    The rebalance hint prevents many small uploads from producing many small Parquet files.
    """
    previous_version = txn.version("registration_staging")
    txn.append("registration_staging", stage_documents(files_df.hint("rebalance"), now))
    return txn.read("registration_staging", after=previous_version)


def stage_files(warehouse: Warehouse, files_df: DataFrame, now: datetime) -> DataFrame:
    """Append the files' documents to staging, quarantine corrupt files, and return the staged rows."""
    with warehouse.release() as txn:
        staged_df = _append_staging(txn, files_df, now)
        queue_failures(txn, now, corrupt_file_failures(staged_df))
    return staged_df


def _flatten_records(staged_df: DataFrame, by_header: bool) -> DataFrame:
    if not by_header:
        return flatten_records(staged_df)
    mapped_df = flatten_records_by_header(staged_df, POSITIONS, "loaded_at")
    return mapped_df.select(
        "source_file_name",
        "source_file_row",
        "loaded_at",
        usual_record(F.col).alias("raw_data"),
    )


def load_files(
    warehouse: Warehouse, files_df: DataFrame, now: datetime, by_header: bool = False
) -> int:
    """Stage the files and append their records to bronze, even if already loaded; return the appended row count.

    Documents with moved or missing header fields are reported in ``header_drift``. With ``by_header``, records
    are normalised to the standard field order for bronze, and only staging retains the original layout.
    """
    with warehouse.release() as txn:
        staged_df = _append_staging(txn, files_df, now)
        row_count, *_ = run_concurrently(
            warehouse.spark,
            lambda: txn.append(
                "raw_registrations", _flatten_records(staged_df, by_header)
            ),
            lambda: txn.append("header_drift", header_drift(staged_df, POSITIONS)),
            lambda: txn.append(
                "loaded_files",
                staged_df.where("doc_index = 0").select("source_file_name"),
            ),
            lambda: queue_failures(txn, now, corrupt_file_failures(staged_df)),
        )
    return row_count


def load_new_files(
    warehouse: Warehouse,
    files_df: DataFrame,
    now: datetime,
    by_header: bool = False,
    read_contents: Callable[[DataFrame], DataFrame] | None = None,
) -> int:
    """Load new files, skipping previously loaded file names even if their content has changed.

    Names are checked against the small ``loaded_files`` table. Bronze is scanned only to backfill file names
    for rows added another way, such as the warehouse's seed data. If ``files_df`` has no file contents,
    ``read_contents`` fetches them for the new files.
    """
    with warehouse.release() as txn:
        checkpoint_version = txn.progress("loaded_files")
        if checkpoint_version != txn.version("raw_registrations"):
            untracked_df = txn.read("raw_registrations", after=checkpoint_version)
            txn.append(
                "loaded_files", untracked_df.select("source_file_name").distinct()
            )
        new_files_df = files_df.join(
            txn.read("loaded_files"), "source_file_name", "left_anti"
        )
        row_count = load_files(
            txn,
            read_contents(new_files_df) if read_contents else new_files_df,
            now,
            by_header,
        )
        txn.note_progress("loaded_files", txn.version("raw_registrations"))
    return row_count


def load_landing_folder(
    warehouse: Warehouse,
    landing: str,
    now: datetime,
    folder: str = REGISTRATIONS_FOLDER,
    by_header: bool = False,
) -> int:
    """Load a folder's new files. Previously loaded files are skipped by name without being opened."""
    files_df = list_landed_paths(warehouse.spark, landing, folder)
    return load_new_files(
        warehouse, files_df, now, by_header, partial(open_files, root=landing)
    )
