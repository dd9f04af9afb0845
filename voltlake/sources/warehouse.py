"""Named Parquet tables with atomic, manifest-based commits.

Every write goes to a new folder. A small JSON manifest lists the folders that make up each table, and a write
becomes visible when the next manifest is committed. Readers therefore never see partial writes, a job can read
the table it overwrites, and a failed job needs no rollback. Table folders are never deleted.

The manifest stores a schema and a list of parts for each table. A part has a ``version`` and either an external
(``adopted``) path or a ``folder`` under the root with its row count (``rows``). If the last part has ``keys``,
it is a merge-on-read overlay whose rows replace earlier rows with the same keys.
"""

from __future__ import annotations

import copy
import json
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce
from itertools import takewhile
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltlake.schemas import SCHEMAS
from voltlake.sources.location import Location
from voltlake.sources.tables import create_literal_table, write_table

# Tables partitioned by day, mapped to the timestamp column that the partition value is derived from.
TIMESTAMP_COLUMN_BY_TABLE = {
    "raw_registrations": "loaded_at",
    "dq_history": "checked_at",
}

MAX_BROADCAST_OVERLAY_ROWS = 2_000_000


class Warehouse:
    """The tables under one root folder. Supports concurrent readers, but only one writer per table at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._publishing = threading.RLock()
        self._draft: dict | None = None
        latest_manifest = self.root.last_match("_manifests/*.json")
        self._last_seen = (
            int(latest_manifest.name.removesuffix(".json")) if latest_manifest else 0
        )

    def __contains__(self, name: str) -> bool:
        return name in self.tables()

    def tables(self) -> list[str]:
        return sorted(self._manifest()["tables"])

    def folders(self, name: str) -> list[str]:
        """Return the folders in the table's current version. Its other folders belong to earlier versions."""
        return [self._folder(part) for part in self._parts(name)]

    def versions(self, name: str) -> list[str]:
        """Return the versions since which the table has only received appends or upserts, oldest first."""
        return [part["version"] for part in self._parts(name)]

    def version(self, name: str) -> str | None:
        """Return the current version, which changes whenever the data does, or ``None`` before the first write."""
        return next(reversed(self.versions(name)), None)

    def read(
        self,
        name: str,
        after: str | None = None,
        bookkeeping: bool = False,
        since: date | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table, or only the rows written after a version. Later writes do not affect it.

        A table with a declared schema is empty before its first write. Columns prefixed with an underscore are
        internal to the job that maintains the table and are dropped unless ``bookkeeping`` is set. For tables
        partitioned by day, ``since`` prunes partitions before that date.
        """
        with self.release() as snapshot:
            schema, parts = snapshot._schema(name), snapshot._parts(name)
        if schema is None:
            raise LookupError(f"{name} has not been published in {self.root}")
        seen_versions = (after, after and after.split("+")[0])
        parts = list(
            takewhile(
                lambda part: part["version"] not in seen_versions, reversed(parts)
            )
        )
        if len(parts) > 1 and "keys" in parts[0]:
            overlay_df = self._scan(name, schema, parts[:1])
            base_df = self._scan(name, schema, parts[1:])
            lookup_df = (
                F.broadcast(overlay_df)
                if parts[0]["rows"] <= MAX_BROADCAST_OVERLAY_ROWS
                else overlay_df
            )
            join_conditions = [
                base_df[key].eqNullSafe(overlay_df[key]) for key in parts[0]["keys"]
            ]
            df = base_df.join(lookup_df, join_conditions, "left_anti").union(overlay_df)
        else:
            df = self._scan(name, schema, parts, since)
        return (
            df
            if bookkeeping
            else df.drop(*[column for column in df.columns if column.startswith("_")])
        )

    def adopt(self, name: str, path: str) -> None:
        """Register existing Parquet data as a new table without copying or modifying it.

        Registering the same path again is a no-op. Raises ``ValueError`` if the table was created any other way.
        """
        location = Location(self.spark, path)
        folder = str(location)
        with self._editing() as manifest:
            if name not in manifest["tables"]:
                if not location.exists():
                    raise FileNotFoundError(f"{name} is not at {folder}")
                part = {"version": uuid4().hex, "adopted": folder}
                manifest["tables"][name] = {"schema": SCHEMAS[name], "parts": [part]}
                manifest["progress"][f"adopt {name}"] = folder
            elif manifest["progress"].get(f"adopt {name}") != folder:
                raise ValueError(
                    f"{name} exists already and did not start from {folder}"
                )

    def replace(self, name: str, rows: DataFrame) -> int:
        """Overwrite the table and return the number of rows written."""
        part = self._write(name, rows)
        with self._editing() as manifest:
            manifest["tables"][name] = {
                "schema": rows.schema.toNullable().toDDL(),
                "parts": [part],
            }
        return part["rows"]

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows and return the number written. An empty append leaves the table version unchanged."""
        schema = self._schema(name) or rows.schema.toNullable().toDDL()
        if StructType.fromDDL(schema).simpleString() != rows.schema.simpleString():
            raise ValueError(f"{name} cannot take rows of {rows.schema.simpleString()}")
        part = self._write(name, rows)
        if part["rows"]:
            with self._editing() as manifest:
                manifest["tables"].setdefault(name, {"schema": schema, "parts": []})[
                    "parts"
                ].append(part)
        return part["rows"]

    def overlay(self, name: str, rows: DataFrame, keys: Sequence[str]) -> int:
        """Upsert rows by key as an overlay, replacing any previous overlay. The base data is not rewritten."""
        part = self._write(name, rows)
        with self._editing() as manifest:
            base_parts = [
                existing
                for existing in manifest["tables"][name]["parts"]
                if "keys" not in existing
            ]
            version = f"{base_parts[-1]['version']}+{part['version']}"
            manifest["tables"][name]["parts"] = [
                *base_parts,
                part | {"version": version, "keys": list(keys)},
            ]
        return part["rows"]

    def append_new(self, name: str, rows: DataFrame, key: str) -> int:
        """Append only rows whose key is not already in the table, making reruns idempotent."""
        with self.release() as txn:
            return txn.append(
                name,
                rows.join(txn.read(name), key, "left_anti") if name in txn else rows,
            )

    def progress(self, job: str) -> Any:
        """Return the last progress value recorded for a job."""
        return self._manifest()["progress"].get(job)

    def note_progress(self, job: str, value: Any) -> None:
        with self._editing() as manifest:
            manifest["progress"][job] = value

    @contextmanager
    def release(self) -> Iterator[Warehouse]:
        """Open a transaction whose changes are committed atomically on exit, or discarded on error.

        The transaction sees a snapshot taken when it began, plus its own changes. Nested transactions join
        the outer one, so jobs can be composed into larger atomic jobs.
        """
        if self._draft is not None:
            yield self
            return
        before = self._manifest()
        txn = copy.copy(self)
        txn._draft = copy.deepcopy(before)
        yield txn
        if txn._draft != before:
            self._publish(before, txn._draft)

    @contextmanager
    def _editing(self) -> Iterator[dict]:
        with self._publishing, self.release() as txn:
            yield txn._manifest()

    def _folder(self, part: dict) -> str:
        return part.get("adopted") or f"{self.root}/{part['folder']}"

    def _write(self, name: str, rows: DataFrame) -> dict:
        version = uuid4().hex
        part = {
            "version": version,
            "folder": f"{name}/{'part=' * (name in TIMESTAMP_COLUMN_BY_TABLE)}{version}",
        }
        partition_columns = (
            {"day": F.col(TIMESTAMP_COLUMN_BY_TABLE[name]).cast("date")}
            if name in TIMESTAMP_COLUMN_BY_TABLE
            else {}
        )
        return part | {
            "rows": write_table(
                rows.withColumns(partition_columns),
                self._folder(part),
                *partition_columns,
            )
        }

    def _scan(
        self, name: str, schema: str, parts: list[dict], since: date | None = None
    ) -> DataFrame:
        # Scan external data separately because its partition layout may differ.
        external_paths = [self._folder(part) for part in parts if "adopted" in part]
        managed_paths = [self._folder(part) for part in parts if "adopted" not in part]
        scans = (
            [self.spark.read.schema(schema).parquet(*external_paths)]
            if external_paths
            else []
        )
        if managed_paths and name in TIMESTAMP_COLUMN_BY_TABLE:
            reader = self.spark.read.schema(f"{schema}, part string, day date")
            partitioned_df = reader.option("basePath", f"{self.root}/{name}").parquet(
                *managed_paths
            )
            scans.append(
                (
                    partitioned_df.where(F.col("day") >= since)
                    if since
                    else partitioned_df
                ).drop("part", "day")
            )
        elif managed_paths:
            scans.append(self.spark.read.schema(schema).parquet(*managed_paths))
        return reduce(
            DataFrame.unionByName,
            scans or [create_literal_table(self.spark, [], schema)],
        ).select(*StructType.fromDDL(schema).names)

    def _schema(self, name: str) -> str | None:
        return self._manifest()["tables"].get(name, {}).get("schema") or SCHEMAS.get(
            name
        )

    def _parts(self, name: str) -> list[dict]:
        return self._manifest()["tables"].get(name, {}).get("parts", [])

    def _manifest_file(self, sequence_number: int) -> Location:
        return self.root / f"_manifests/{sequence_number:012d}.json"

    def _manifest(self) -> dict:
        if self._draft is not None:
            return self._draft
        sequence_number = self._last_seen
        while self._manifest_file(sequence_number + 1).exists():
            sequence_number += 1
        self._last_seen = sequence_number
        if sequence_number == 0:
            return {"number": 0, "tables": {}, "progress": {}}
        return json.loads(self._manifest_file(sequence_number).read_text())

    def _publish(self, before: dict, after: dict) -> None:
        with self._publishing:
            manifest = self._manifest()
            for section in ("tables", "progress"):
                original = before[section]
                manifest[section] |= {
                    name: entry
                    for name, entry in after[section].items()
                    if entry != original.get(name)
                }
            manifest["number"] += 1
            self._manifest_file(manifest["number"]).create_text(
                json.dumps(manifest, indent=1)
            )
