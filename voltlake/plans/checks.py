"""Data quality rules, the four check suites and the failed records routed to the dead-letter queue."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.operators import quality
from voltlake.operators.cleanse import active_rows, with_cast_problems
from voltlake.operators.dead_letters import Failures
from voltlake.operators.quality import (
    FAIL,
    PASS,
    WARN,
    Check,
    Metric,
    Outcome,
    Table,
    row_count,
)
from voltlake.operators.rules import (
    Rule,
    business_rule,
    in_range,
    not_blank,
    not_null,
    violations,
)
from voltlake.plans import registrations, stations
from voltlake.plans.coverage import CITY, with_city_key
from voltlake.plans.registrations import raw_field

# Minimum percentage of bronze records with a make for the check to pass, or to warn instead of fail.
MAKE_PASS_THRESHOLD = 95
MAKE_WARN_THRESHOLD = 90
MAX_AGE_HOURS = 48


def bronze_rules() -> list[Rule]:
    return [
        not_blank("NULL_VIN_CHECK", "VIN", raw_field("vin")),
        not_blank("NULL_MAKE_CHECK", "Make", raw_field("make")),
    ]


def silver_rules() -> list[Rule]:
    return [
        not_null("NULL_VIN_SILVER", "VIN", F.col("vin")),
        in_range("RANGE_MODEL_YEAR", "MODEL_YEAR", F.col("model_year"), 1900, 2030),
        not_null("NULL_STATE_SILVER", "STATE", F.col("state")),
        in_range(
            "RANGE_ELECTRIC_RANGE", "ELECTRIC_RANGE", F.col("electric_range"), 0, 1000
        ),
    ]


def power_rule() -> Rule:
    return in_range(
        "RANGE_POWER_LEVEL_KW",
        "POWER_LEVEL_KW",
        F.col("power_level_kw"),
        *stations.VALID_KW_RANGE
    )


def reconcile_flatten(bronze: Table, staging: DataFrame) -> Check:
    """Check that the bronze row count matches the staged record count. Passes if no valid documents are staged."""

    def evaluate(actual: int, document_count: int, expected: int) -> Outcome:
        difference = expected - actual
        details = {
            "staging_expected": expected,
            "bronze_actual": actual,
            "difference": difference,
        }
        return Outcome(
            actual,
            abs(difference),
            WARN if difference and document_count else PASS,
            details,
        )

    metrics = [
        row_count(bronze.rows),
        Metric(staging, F.expr("count_if(NOT is_corrupt)")),
        Metric(staging, F.expr("coalesce(sum(record_count), 0)")),
    ]
    return Check(
        "ROW_COUNT_STAGING_VS_BRONZE",
        "ROW_COUNT_MATCH",
        bronze,
        metrics,
        evaluate,
        ["registration_staging"],
    )


def reconcile_station_state(
    active: Table, state: DataFrame, source: DataFrame
) -> Check:
    """Check that the station state's active row count matches the source row count."""

    def evaluate(actual: int, deleted: int, expected: int) -> Outcome:
        difference = expected - actual
        details = {
            "raw_count": expected,
            "bronze_active": actual,
            "soft_deleted": deleted,
            "difference": difference,
        }
        return Outcome(actual, abs(difference), WARN if difference else PASS, details)

    metrics = [
        row_count(active.rows),
        Metric(state, F.count_if("is_deleted")),
        row_count(source),
    ]
    return Check(
        "ROW_COUNT_RAW_VS_BRONZE_PG",
        "ROW_COUNT_MATCH",
        active,
        metrics,
        evaluate,
        ["station_source"],
    )


def reconcile_layers(silver: Table, bronze: DataFrame) -> Check:
    """Check that silver has no more rows than bronze, since cleansing only removes rows."""

    def evaluate(silver_rows: int, bronze_rows: int) -> Outcome:
        excess = max(silver_rows - bronze_rows, 0)
        details = {
            "bronze_rows": bronze_rows,
            "silver_rows": silver_rows,
            "difference": silver_rows - bronze_rows,
        }
        return Outcome(silver_rows, excess, FAIL if excess else PASS, details)

    metrics = [row_count(silver.rows), row_count(bronze)]
    return Check(
        "ROW_COUNT_BRONZE_VS_SILVER",
        "ROW_COUNT_MATCH",
        silver,
        metrics,
        evaluate,
        ["raw_registrations"],
    )


def bronze_registration_checks(bronze: DataFrame, staging: DataFrame) -> list[Check]:
    table = Table("raw_registrations", "BRONZE", bronze)
    has_vin, has_make = bronze_rules()
    keys = registrations.registration_key()
    return [
        quality.check_all_rows(table, has_vin),
        quality.check_pass_rate(
            table, has_make, MAKE_PASS_THRESHOLD, MAKE_WARN_THRESHOLD
        ),
        quality.no_duplicates(
            "DUPLICATE_VIN_YEAR", table, keys, among=F.isnotnull(raw_field("vin"))
        ),
        reconcile_flatten(table, staging),
    ]


def _format_id_check_outcome(outcome: Outcome) -> Outcome:
    """Match the check history format, where the station ID check always has a pass rate of 100 and no row total."""
    details = {key: outcome.details[key] for key in ("column", "null_count")}
    return replace(outcome, pass_rate=Decimal(100), details=details)


def bronze_station_checks(state: DataFrame, source: DataFrame) -> list[Check]:
    """Build the bronze station checks, which cover active rows only."""
    table = Table("station_state", "BRONZE", active_rows(state))
    has_id = not_null("NULL_STATION_ID", "STATION_ID", F.col(stations.KEY))
    return [
        quality.check_all_rows(table, has_id, FAIL).adjusted(_format_id_check_outcome),
        quality.no_duplicates("DUPLICATE_STATION_ID", table, [stations.KEY], FAIL),
        quality.check_all_rows(table, power_rule()),
        reconcile_station_state(table, state, source),
    ]


def silver_registration_checks(silver: DataFrame, bronze: DataFrame) -> list[Check]:
    """Build the silver checks. A null VIN indicates a cleansing bug and fails; other invalid values only warn."""
    table = Table("registrations_silver", "SILVER", silver)
    has_vin, *value_rules = silver_rules()
    return [
        quality.check_all_rows(table, has_vin, FAIL),
        *[quality.check_all_rows(table, rule) for rule in value_rules],
        reconcile_layers(table, bronze),
    ]


def known_type_rule() -> Rule:
    """Build a rule on the full ``ev_type``, because the fact's short type maps unknown values to PHEV."""
    is_known_type = F.col("ev_type").isin(
        registrations.BATTERY_ELECTRIC, registrations.PLUG_IN_HYBRID
    )
    return business_rule("BUSINESS_RULE", "EV_TYPE", is_known_type)


def cross_layer_checks(
    bronze: DataFrame,
    silver: DataFrame,
    fact: DataFrame,
    station_dim: DataFrame,
    now: datetime,
) -> list[Check]:
    raw = Table("raw_registrations", "BRONZE", bronze)
    has_expected_width = F.array_size("raw_data") == registrations.RECORD_WIDTH
    expected_widths = {
        "registrations_silver": (silver, 19),
        "registrations_fact": (fact, 20),
        "stations_dimension": (station_dim, 15),
    }
    fact_table = Table("registrations_fact", "GOLD", with_city_key(fact))
    station_table = Table("stations_dimension", "GOLD", with_city_key(station_dim))
    return [
        quality.schema_matches(
            raw,
            business_rule(
                "SCHEMA_CHECK", "RAW_DATA", has_expected_width, "SCHEMA_CHECK"
            ),
            expected_widths,
        ),
        quality.check_all_rows(
            Table("registrations_silver", "SILVER", silver), known_type_rule()
        ),
        quality.keys_exist("REFERENTIAL_INTEGRITY", fact_table, station_table, CITY),
        quality.fresh_within("FRESHNESS_CHECK", raw, "loaded_at", now, MAX_AGE_HOURS),
    ]


def bronze_failures(bronze: DataFrame) -> Failures:
    """Return bronze records with a missing VIN or make."""
    return Failures(
        violations(bronze, bronze_rules()),
        "BRONZE",
        "raw_registrations",
        F.col("raw_data"),
    )


def station_failures(state: DataFrame) -> Failures:
    """Return active stations with an out-of-range power level."""
    record = F.struct(
        *[
            F.col(name).alias(name.upper())
            for name in ("station_id", "station_name", "power_level_kw")
        ]
    )
    return Failures(
        violations(active_rows(state), [power_rule()]),
        "BRONZE",
        "station_state",
        record,
    )


def silver_failures(silver: DataFrame) -> Failures:
    """Silver registrations that break a null or range rule."""
    record = F.struct(*silver.columns)
    return Failures(
        violations(silver, silver_rules()), "SILVER", "registrations_silver", record
    )


def fact_failures(fact: DataFrame) -> Failures:
    """Return fact rows that default to PHEV because their type is unknown."""
    return Failures(
        violations(fact, [known_type_rule()]),
        "GOLD",
        "registrations_fact",
        F.struct(*fact.columns),
    )


def corrupt_file_failures(staged: DataFrame) -> Failures:
    """Return landed files that could not be read, with their raw text where available."""
    corrupt = staged.where("is_corrupt").selectExpr(
        "source_file_name",
        "corrupt_text",
        "'CORRUPT_FILE' AS failed_check",
        "if(corrupt_text IS NULL, 'Damaged gzip stream', 'Not a valid JSON extract') AS failure_reason",
    )
    return Failures(
        corrupt,
        "BRONZE",
        "registration_files",
        F.struct("source_file_name", "corrupt_text"),
    )


def uncastable_records(bronze: DataFrame) -> DataFrame:
    """Return bronze records with an invalid number or oversized string, listing the errors in ``problems``."""
    return with_cast_problems(bronze, "raw_data", registrations.FIELDS)


def cast_failures(uncastable: DataFrame) -> Failures:
    failed_rows = uncastable.selectExpr(
        "raw_data",
        "'STRICT_TYPING' AS failed_check",
        "array_join(transform(problems, p -> concat(p.field, ': ', p.problem)), ', ') AS failure_reason",
    )
    return Failures(failed_rows, "BRONZE", "raw_registrations", F.col("raw_data"))
