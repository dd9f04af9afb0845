"""Charging station transformations from the replicated source table to silver and the gold dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.text import title_case, upper_trim
from voltlake.operators.cleanse import (
    active_rows,
    normalize_text,
    require_keys,
    within_range,
)
from voltlake.operators.column_tests import ColumnTests
from voltlake.operators.conform import conform
from voltlake.operators.dedupe import latest_per_key
from voltlake.operators.joins import lookup_join
from voltlake.schemas import STATION_SCHEMA

KEY = "station_id"
SOURCE_COLUMNS = (
    "station_id",
    "station_name",
    "city",
    "county",
    "state",
    "zip_code",
    "connector_type",
    "power_level_kw",
    "network",
    "num_ports",
    "status",
    "latitude",
    "longitude",
    "last_updated",
)

# The source table's constraints.
REQUIRED_COLUMNS = (
    "station_id",
    "station_name",
    "city",
    "county",
    "state",
    "zip_code",
    "connector_type",
    "power_level_kw",
)
MAX_LENGTHS = {
    "station_name": 200,
    "city": 100,
    "county": 100,
    "state": 2,
    "zip_code": 10,
    "connector_type": 50,
    "network": 100,
    "status": 20,
}

VALID_KW_RANGE = (1, 500)
FAST_CHARGING = "DC Fast Charging"

# The US states in which stations are expected.
ACCEPTED_STATES = (
    "WA",
    "CA",
    "OR",
    "KS",
    "TX",
    "NY",
    "FL",
    "CO",
    "AZ",
    "NV",
    "IL",
    "MA",
)

SILVER_TESTS = ColumnTests(
    not_null=(
        "station_id",
        "station_name",
        "city",
        "state",
        "power_level_kw",
        "zip_code",
    ),
    unique=("station_id",),
    accepted_values={"state": ACCEPTED_STATES},
)

TEXT_RULES = {
    "station_name": F.trim,
    "city": title_case,
    "county": upper_trim,
    "state": F.upper,
    "zip_code": F.trim,
    "connector_type": F.upper,
    "network": F.trim,
    "status": F.upper,
}


def conform_inserts(requests: DataFrame, strict: bool = False) -> DataFrame:
    """Apply the source table's defaults and then its constraints to station insert requests."""
    defaults = {
        "num_ports": F.lit(1),
        "status": F.lit("Active"),
        "last_updated": F.col("received_at"),
    }
    return conform(
        requests,
        "payload",
        STATION_SCHEMA,
        REQUIRED_COLUMNS,
        defaults,
        MAX_LENGTHS,
        strict,
    )


def classify_insert_requests(
    conformed: DataFrame, source: DataFrame, state: DataFrame
) -> DataFrame:
    """Add an ``outcome`` to each conformed request, using the first case that matches.

    - REFUSED: the request violates a constraint.
    - DUPLICATE: the id exists in the source or in an earlier accepted request.
    - IGNORED: the merge skips it because the id is already in the state table.
    - FILTERED: the power level is out of range, so it is excluded from silver.
    - PUBLISHED: the station is included in the dimension.
    """
    first_requests = (
        conformed.where("accepted")
        .groupBy(KEY)
        .agg(F.min(F.struct("received_at", "insert_id")).alias("first"))
    )
    for name, table in (("in_source", source), ("in_state", state)):
        first_requests = first_requests.join(
            table.select(KEY, F.lit(True).alias(name)).distinct(), KEY, "left"
        )
    outcome = (
        F.when(~F.col("accepted"), "REFUSED")
        .when(F.expr("in_source OR first.insert_id <> insert_id"), "DUPLICATE")
        .when(F.col("in_state"), "IGNORED")
        .when(~F.col("power_level_kw").between(*VALID_KW_RANGE), "FILTERED")
        .otherwise("PUBLISHED")
    )
    return lookup_join(conformed, first_requests, [KEY]).select(
        *conformed.columns, outcome.alias("outcome")
    )


def active_snapshot(state: DataFrame) -> DataFrame:
    """Reconstruct the source snapshot from the state table, using the most recently merged active row per id."""
    active = require_keys(active_rows(state), KEY)
    return latest_per_key(active, [KEY], ["merged_at", *SOURCE_COLUMNS]).select(
        *SOURCE_COLUMNS
    )


def clean_stations(state: DataFrame) -> DataFrame:
    """Build silver from active stations with an id and a valid power level, normalizing the text columns."""
    valid = within_range(
        require_keys(active_rows(state), KEY), "power_level_kw", *VALID_KW_RANGE
    )
    cleaned = normalize_text(valid.selectExpr(*SOURCE_COLUMNS, "merged_at"), TEXT_RULES)
    return cleaned.withColumnRenamed("status", "station_status")


def charging_tier(kilowatts: Column) -> Column:
    return (
        F.when(kilowatts >= 150, FAST_CHARGING)
        .when(kilowatts >= 20, "Level 2 Fast")
        .otherwise("Level 2 Standard")
    )


def dim_stations(silver: DataFrame) -> DataFrame:
    """Build the gold station dimension with charging tiers. ``last_updated_at`` is merge time, not source time."""
    new_columns = {
        "charging_tier": charging_tier(F.col("power_level_kw")),
        "last_updated_at": F.col("merged_at"),
    }
    return silver.withColumns(new_columns).drop("last_updated", "merged_at")
