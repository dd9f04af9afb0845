"""Export tables as plain Parquet for engines that cannot read the warehouse manifest."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from voltlake.sources.location import Location
from voltlake.sources.tables import write_table

EXPORT_MARKER = "_EXPORT"
VERSION_PREFIX = "edition-"


def _replace_folder(target: Location, staging: Location, backup: Location) -> None:
    """Replace the target with the staging folder, restoring the previous export on failure."""
    backup.parent.make_folder()
    target.move_to(backup)
    try:
        staging.move_to(target)
    finally:
        if not target.exists():
            backup.move_to(target)


def export_table(
    rows: DataFrame, path: str, columns: Sequence[str] | None = None
) -> int:
    """Export the rows to ``path``, replacing any previous export, and return the row count.

    Data is written to a staging folder and then moved into place, so a failure leaves the previous export
    readable. Replaced exports are backed up under ``_replaced``. A folder without an export marker is never replaced.
    """
    target = Location(rows.sparkSession, path)
    if target.exists() and not (target / EXPORT_MARKER).exists():
        raise FileExistsError(f"{target} exists and is not an earlier export")
    export_id = f"{target.name}-{uuid4().hex}"
    staging = target.parent / "_incoming" / export_id
    row_count = write_table(rows.select(*columns) if columns else rows, str(staging))
    (staging / EXPORT_MARKER).create_text("")
    if target.exists():
        _replace_folder(target, staging, target.parent / "_replaced" / export_id)
    else:
        staging.move_to(target)
    return row_count


def export_edition(rows: DataFrame, path: str) -> int:
    """Export the rows to the next numbered version folder under ``path`` and return the row count.

    Use this for object stores and concurrent readers: no folder is renamed and previous versions are left
    unchanged. A version is committed by its marker file, which is written last.
    """
    export_root = Location(rows.sparkSession, path)
    if (export_root / EXPORT_MARKER).exists():
        raise FileExistsError(f"{export_root} is an export without editions")
    latest = export_root.last_match(f"{VERSION_PREFIX}*")
    target = (
        export_root
        / f"{VERSION_PREFIX}{int(latest.name.removeprefix(VERSION_PREFIX)) + 1 if latest else 1:08d}"
    )
    row_count = write_table(rows, str(target))
    (target / EXPORT_MARKER).create_text("")
    return row_count


def get_latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest version committed by :func:`export_edition`."""
    marker = Location(spark, path).last_match(f"{VERSION_PREFIX}*/{EXPORT_MARKER}")
    if marker is None:
        raise FileNotFoundError(f"{path} holds no complete edition")
    return str(marker.parent)
