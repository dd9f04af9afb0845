"""Test data builders and result comparison helpers. All sample values are synthetic."""

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltlake.plans.registrations import BATTERY_ELECTRIC, POSITIONS, RECORD_WIDTH
from voltlake.queries.expected import expected_sql
from voltlake.schemas import SCHEMAS
from voltlake.sources.tables import create_literal_table

NOW = datetime(2026, 6, 1)
EARLIER = datetime(2026, 5, 1)

DEFAULT_VEHICLE = {
    "vin": "VIN0000001",
    "county": "Alder",
    "city": "Brook",
    "state": "WA",
    "zip_code": "98001",
    "model_year": "2020",
    "make": "Arc",
    "model": "One",
    "ev_type": BATTERY_ELECTRIC,
    "cafv_eligibility": "Eligible",
    "electric_range": "200",
    "base_msrp": "0",
    "dol_vehicle_id": "1",
    "vehicle_location": "POINT (-122.0 47.0)",
}
DEFAULT_STATION = {
    "station_name": "Depot",
    "city": "Brook",
    "county": "Alder",
    "state": "WA",
    "zip_code": "98001",
    "connector_type": "Plug",
    "power_level_kw": 50,
    "network": "Grid",
    "num_ports": 2,
    "status": "Active",
    "latitude": Decimal("47"),
    "longitude": Decimal("-122"),
    "last_updated": EARLIER,
}


def record(**overrides: str | None) -> list[str | None]:
    values = [None] * RECORD_WIDTH
    for name, value in (DEFAULT_VEHICLE | overrides).items():
        values[POSITIONS[name]] = value
    return values


def bronze_row(
    file: str = "old.json",
    row: int = 0,
    loaded_at: datetime | None = EARLIER,
    **overrides,
) -> dict:
    return {
        "source_file_name": file,
        "source_file_row": row,
        "loaded_at": loaded_at,
        "raw_data": record(**overrides),
    }


def make_vehicle_rows(count: int, **overrides) -> list[dict]:
    """Build bronze rows with random VINs, so rows are unique within and across calls."""
    return [bronze_row(vin=uuid4().hex[:10], **overrides) for _ in range(count)]


def make_extract_json(*vins: str, **overrides) -> str:
    return json.dumps({"data": [record(vin=vin, **overrides) for vin in vins]})


def make_station_row(station_id: int | None, **overrides) -> dict:
    return (
        DEFAULT_STATION
        | {"station_id": station_id, "merged_at": EARLIER, "is_deleted": False}
        | overrides
    )


def make_change_row(
    seq: int, station_id: int, action: str, is_update: bool = False, **overrides
) -> dict:
    cdc_metadata = {
        "change_seq": seq,
        "cdc_action": action,
        "is_update": is_update,
        "captured_at": EARLIER,
    }
    return make_station_row(station_id) | cdc_metadata | overrides


def create_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return create_literal_table(spark, rows, SCHEMAS[table])


def write_file(path: Path, table: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        path,
    )
    return str(path)


def write_stream_file(source_dir: Path, table: str, rows: list[dict]) -> str:
    """Add one Parquet file to a streaming source directory."""
    write_file(source_dir / f"{uuid4().hex}.parquet", table, rows)
    return str(source_dir)


def write_landing_file(root: Path, name: str, content: str | bytes) -> None:
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


@contextmanager
def started_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the Spark stages run during the block, on any thread."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []

    def next_stage_id() -> int:
        job_group = uuid4().hex
        spark.sparkContext.setJobGroup(job_group, "marker")
        spark.range(1).collect()
        jvm_context.clearJobGroup()
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(job_group)[0]).stageIds[0]

    first_stage_id = next_stage_id() + 1
    yield stages
    stages.extend(
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in range(first_stage_id, next_stage_id())
    )


def _sort_key(row: Sequence) -> list:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return [non_float_values, [value for value in row if isinstance(value, float)]]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        rows,
        key=lambda row: [
            (v is not None, repr(v) if isinstance(v, list) else v) for v in row
        ],
    )


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row)
        for a, b in zip(actual_row, expected_row):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_equal = (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if both_floats
                else (type(a), a) == (type(b), b)
            )
            assert is_equal, f"{tuple(actual_row)} != {tuple(expected_row)}"


def run_reference_sql(
    query_name: str, data_dir: Path | str
) -> tuple[list[str], list[tuple]]:
    """Run a reference query in DuckDB over a directory of Parquet tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(expected_sql(query_name))
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(
    actual_df: DataFrame, query_name: str, data_dir: Path | str
) -> None:
    columns, expected = run_reference_sql(query_name, data_dir)
    assert actual_df.columns == columns
    assert_same_rows(actual_df.collect(), expected)


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
