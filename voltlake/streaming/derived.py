"""Streams that keep the silver and gold tables up to date.

The marts are rebuilt from silver rather than maintained as streaming aggregates: they need exact distinct counts,
and a superseded registration must be retracted from its previous group.
"""

import threading
from dataclasses import replace

from pyspark.sql import DataFrame

from voltlake.functions.times import utc_now
from voltlake.jobs import refresh
from voltlake.jobs.refresh import GOLD_TABLES, SILVER, SILVER_TABLES, RowCountsByTable
from voltlake.jobs.run_log import run_logged
from voltlake.jobs.standalone import REFRESH
from voltlake.sources.warehouse import Warehouse
from voltlake.streaming.batches import (
    CatchUpCallback,
    Clock,
    TableStream,
    with_exactly_once,
    with_batch_logging,
)
from voltlake.streaming.loads import ingest_files, merge_stations


def _build_locked_refresh(warehouse: Warehouse, *tables: str) -> CatchUpCallback:
    """Build a callback that runs a logged refresh under a lock, since all streams write to the same tables."""
    refresh_lock = threading.Lock()

    def refresh_in_order() -> RowCountsByTable:
        row_counts = (
            {SILVER: refresh.refresh_silver_registrations(warehouse)}
            if SILVER in tables
            else {}
        )
        row_counts["stations_silver"] = refresh.refresh_silver_stations(warehouse)
        return row_counts | (
            refresh.refresh_gold(warehouse) if refresh.FACT in tables else {}
        )

    def catch_up() -> None:
        with refresh_lock:
            run_logged(
                warehouse, replace(REFRESH, target_tables=tables), refresh_in_order
            )

    return catch_up


def maintain_silver_registrations(
    warehouse: Warehouse,
    bronze: DataFrame,
    interval: str | None = None,
    catch_up: CatchUpCallback | None = None,
) -> TableStream:
    """Merge a stream of bronze rows into silver.

    The silver table is the only state and duplicates are resolved by load order, so no row is dropped as late data.
    """
    step = replace(REFRESH, target_tables=(SILVER,))
    handler = with_batch_logging(
        warehouse, step, with_exactly_once(warehouse, refresh.fold_into_silver)
    )
    return TableStream(
        warehouse, "silver_registrations", bronze, handler, interval, catch_up
    )


def maintain_silver_stations(
    warehouse: Warehouse,
    changes_df: DataFrame,
    clock: Clock = utc_now,
    interval: str | None = None,
) -> TableStream:
    """Merge a stream of station changes, and rebuild silver stations whenever they lag behind the stored state."""
    return merge_stations(
        warehouse,
        changes_df,
        clock,
        interval,
        _build_locked_refresh(warehouse, "stations_silver"),
    )


def maintain_gold(
    warehouse: Warehouse,
    bronze: DataFrame,
    changes_df: DataFrame,
    clock: Clock = utc_now,
    interval: str | None = None,
) -> list[TableStream]:
    """Consume bronze rows and station changes, and rebuild stale downstream tables after each micro-batch."""
    catch_up = _build_locked_refresh(warehouse, "stations_silver", *GOLD_TABLES)
    return [
        maintain_silver_registrations(warehouse, bronze, interval, catch_up),
        merge_stations(warehouse, changes_df, clock, interval, catch_up),
    ]


def maintain_all_layers(
    warehouse: Warehouse,
    landing_root: str,
    changes_df: DataFrame,
    clock: Clock = utc_now,
    interval: str | None = None,
) -> list[TableStream]:
    """Like :func:`maintain_gold`, but starting from the landing area. Progress is shared with the hourly job."""
    catch_up = _build_locked_refresh(warehouse, *SILVER_TABLES, *GOLD_TABLES)
    return [
        ingest_files(warehouse, landing_root, clock, interval, catch_up),
        merge_stations(warehouse, changes_df, clock, interval, catch_up),
    ]
