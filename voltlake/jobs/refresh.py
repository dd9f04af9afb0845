"""Silver and gold refresh jobs. Each reports the rows written, or ``None`` if the table is already up to date."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from voltlake.plans import coverage, marts, registrations, stations
from voltlake.plans.stored_silver import (
    KEY,
    MAX_BROADCAST_KEYS,
    upsert_batch,
    key_hashes,
    upsert_recent_rows,
    stored_silver,
)
from voltlake.schemas import SCHEMAS
from voltlake.session import run_concurrently
from voltlake.sources.scratch import temporary_table
from voltlake.sources.warehouse import Warehouse

BRONZE = "raw_registrations"
SILVER = "registrations_silver"
FACT = "registrations_fact"

# Maps each derived table to its plan and the plan's input tables.
DERIVED_TABLES = {
    "stations_silver": (stations.clean_stations, ["station_state"]),
    "stations_dimension": (stations.dim_stations, ["stations_silver"]),
    FACT: (
        lambda silver: registrations.fact_registrations(
            silver, *_metadata_key_columns(silver)
        ),
        [SILVER],
    ),
    "registrations_by_region": (marts.by_region, ["registrations_fact"]),
    "registrations_by_make_model": (marts.by_make_model, ["registrations_fact"]),
    "registrations_yearly_growth": (marts.yearly_growth, ["registrations_fact"]),
    "charging_coverage": (
        coverage.charging_coverage,
        ["registrations_fact", "stations_dimension"],
    ),
}
STAR_SCHEMA_TABLES = ("registrations_fact", "stations_dimension")
MART_TABLES = (
    "registrations_by_region",
    "registrations_by_make_model",
    "registrations_yearly_growth",
    "charging_coverage",
)
SILVER_TABLES = (SILVER, "stations_silver")
GOLD_TABLES = (*STAR_SCHEMA_TABLES, *MART_TABLES)

# Sentinel progress value that forces a full rebuild of the table on the next refresh.
OUTDATED = "outdated"

RowCountsByTable = dict[str, int | None]


def _metadata_key_columns(silver: DataFrame) -> list[str]:
    return [
        column for column in KEY if column.startswith("_") and column in silver.columns
    ]


def _read_silver_deltas(txn: Warehouse) -> DataFrame:
    return txn.read(SILVER, after=txn.versions(SILVER)[0], bookkeeping=True)


def fold_into_silver(
    warehouse: Warehouse, batch: DataFrame, strict: bool = False
) -> int | None:
    """Upsert a bronze batch into silver without rereading earlier bronze data. The result matches a full rebuild.

    A typical batch rewrites only the delta overlay, which holds the rows upserted since the last full write.
    A larger batch is merged with all of silver in a single shuffle.
    """
    with warehouse.release() as txn:
        if SILVER not in txn:
            return txn.replace(SILVER, stored_silver(batch, strict))
        existing = txn.read(SILVER, bookkeeping=True)
        with temporary_table(key_hashes(batch)) as (hashes, key_count):
            if key_count > MAX_BROADCAST_KEYS:
                return txn.replace(SILVER, upsert_batch(existing, batch, strict))
            deltas = upsert_recent_rows(
                existing, _read_silver_deltas(txn), batch, hashes, strict
            )
            return txn.overlay(SILVER, deltas, KEY) if key_count else None


def refresh_silver_registrations(
    warehouse: Warehouse, strict: bool = False
) -> int | None:
    """Upsert the bronze rows added since the last refresh. The first run builds silver in full."""
    with warehouse.release() as txn:
        processed_version = txn.progress(SILVER)
        if SILVER in txn and processed_version == txn.version(BRONZE):
            return None
        txn.note_progress(SILVER, txn.version(BRONZE))
        if processed_version in txn.versions(BRONZE):
            return fold_into_silver(
                txn, txn.read(BRONZE, after=processed_version), strict
            )
        return txn.replace(SILVER, stored_silver(txn.read(BRONZE), strict))


def refresh_table(warehouse: Warehouse, name: str) -> int | None:
    """Rebuild a derived table if its inputs exist and have changed since the last build.

    The fact table is one-to-one with silver, so it is updated with an overlay unless silver was fully rewritten.
    """
    plan, inputs = DERIVED_TABLES[name]
    with warehouse.release() as txn:
        input_versions = [txn.version(table) for table in inputs]
        processed_versions = txn.progress(name)
        if processed_versions == input_versions or not all(
            table in txn or table in SCHEMAS for table in inputs
        ):
            return None
        txn.note_progress(name, input_versions)
        if (
            name == FACT
            and processed_versions
            and processed_versions[0].startswith(txn.versions(SILVER)[0])
        ):
            return txn.overlay(FACT, plan(_read_silver_deltas(txn)), KEY)
        return txn.replace(
            name, plan(*[txn.read(table, bookkeeping=True) for table in inputs])
        )


def refresh_silver_stations(warehouse: Warehouse) -> int | None:
    return refresh_table(warehouse, "stations_silver")


def refresh_dimension(warehouse: Warehouse) -> None:
    with warehouse.release() as txn:
        refresh_silver_stations(txn)
        refresh_table(txn, "stations_dimension")


def refresh_tables(warehouse: Warehouse, names: Sequence[str]) -> RowCountsByTable:
    """Refresh derived tables concurrently. The tables must not depend on each other."""
    tasks = [partial(refresh_table, warehouse, name) for name in names]
    return dict(zip(names, run_concurrently(warehouse.spark, *tasks)))


def refresh_gold(warehouse: Warehouse) -> RowCountsByTable:
    """Rebuild stale gold tables and publish them atomically to keep the marts consistent with the fact table."""
    with warehouse.release() as txn:
        return refresh_tables(txn, STAR_SCHEMA_TABLES) | refresh_tables(
            txn, MART_TABLES
        )


def refresh_all(
    warehouse: Warehouse, strict: bool = False, full: bool = False
) -> RowCountsByTable:
    """Refresh silver and gold atomically. ``full`` also rebuilds up-to-date tables; use it after changing a plan."""
    with warehouse.release() as txn:
        if full:
            for name in (*SILVER_TABLES, *GOLD_TABLES):
                txn.note_progress(name, OUTDATED)
        silver_counts = refresh_silver_registrations(
            txn, strict
        ), refresh_silver_stations(txn)
        return dict(zip(SILVER_TABLES, silver_counts)) | refresh_gold(txn)


def compact_silver(warehouse: Warehouse) -> int | None:
    """Compact silver's deltas into the base table for cheaper reads. The next refresh rebuilds the fact table."""
    with warehouse.release() as txn:
        has_deltas = len(txn.versions(SILVER)) > 1
        return (
            txn.replace(SILVER, txn.read(SILVER, bookkeeping=True))
            if has_deltas
            else None
        )
