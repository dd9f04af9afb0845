"""Streaming ingestion of landed files and station changes into bronze."""

from functools import partial

from pyspark.sql import DataFrame

from voltlake.functions.times import utc_now
from voltlake.jobs.load import REGISTRATIONS_FOLDER, load_new_files
from voltlake.jobs.standalone import LOAD_STEP, MERGE
from voltlake.jobs.stations import merge_station_changes
from voltlake.sources.landing import open_files, stream_landed_paths
from voltlake.sources.warehouse import Warehouse
from voltlake.streaming.batches import (
    CatchUpCallback,
    Clock,
    TableStream,
    with_exactly_once,
    with_batch_logging,
)


def ingest_files(
    warehouse: Warehouse,
    landing_root: str,
    clock: Clock = utc_now,
    interval: str | None = None,
    catch_up: CatchUpCallback | None = None,
    files_per_batch: int = 100_000,
    by_header: bool = False,
    logged: bool = True,
) -> TableStream:
    """Watch the landing area, stage each new registration file once and append its records to bronze."""
    paths_df = stream_landed_paths(
        warehouse.spark, landing_root, REGISTRATIONS_FOLDER, files_per_batch
    )
    reader = partial(open_files, root=landing_root)
    handler = with_exactly_once(
        warehouse, lambda txn, df: load_new_files(txn, df, clock(), by_header, reader)
    )
    handler = with_batch_logging(warehouse, LOAD_STEP, handler) if logged else handler
    return TableStream(warehouse, "ingest_files", paths_df, handler, interval, catch_up)


def merge_stations(
    warehouse: Warehouse,
    changes_df: DataFrame,
    clock: Clock = utc_now,
    interval: str | None = None,
    catch_up: CatchUpCallback | None = None,
    restore_deleted: bool = False,
    logged: bool = True,
) -> TableStream:
    """Merge a stream of station changes into the stored state in sequence order, regardless of arrival order."""
    handler = with_exactly_once(
        warehouse,
        lambda txn, df: merge_station_changes(txn, df, clock(), restore_deleted),
    )
    handler = with_batch_logging(warehouse, MERGE, handler) if logged else handler
    return TableStream(
        warehouse, "merge_stations", changes_df, handler, interval, catch_up
    )
