"""Repair and revalidation of each layer's dead-letter records for replay."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.json_text import (
    integer_field,
    object_fields,
    parse_strict_json,
    string_array,
)
from voltlake.functions.times import timestamp
from voltlake.operators.cleanse import active_rows
from voltlake.operators.dead_letters import with_latest_fix
from voltlake.operators.joins import lookup_join
from voltlake.operators.rules import split_valid
from voltlake.plans.checks import bronze_rules, known_type_rule, silver_rules
from voltlake.plans.registrations import usual_record, with_clean_fields
from voltlake.plans.stations import KEY, VALID_KW_RANGE
from voltlake.sources.scratch import materialize

# Maps each failed check to field overrides, applied to dead letters that have no manual fix.
Corrections = Mapping[str, Mapping[str, str | None]]

DERIVED_TABLES = ("registrations_silver", "registrations_fact")


def repaired_bronze_records(dead_letters: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return ``dlq_id`` and ``raw_data`` for bronze dead letters whose fix is an array that passes the bronze rules."""
    fixed = with_latest_fix(dead_letters, fixes, "raw_registrations").where("has_fix")
    records = fixed.select(
        "dlq_id", string_array(parse_strict_json("fixed_record")).alias("raw_data")
    )
    return split_valid(records, bronze_rules())[0]


def repaired_derived_records(
    dead_letters: DataFrame, fixes: DataFrame, corrections: Corrections
) -> DataFrame:
    """Return ``dlq_id`` and ``raw_data`` for silver and gold dead letters that pass every rule once corrected."""
    pending = with_latest_fix(dead_letters, fixes, *DERIVED_TABLES)
    parsed = pending.withColumn(
        "fields", object_fields(F.expr("if(has_fix, fixed_record, raw_record)"))
    )

    def get_corrected_value(field: str) -> Column:
        value = F.col("fields")[field]
        for check, overrides in corrections.items():
            if field in overrides:
                value = F.when(
                    ~F.col("has_fix") & (F.col("failed_check") == check),
                    overrides[field],
                ).otherwise(value)
        return value

    # Materialize first, or Spark would reparse the JSON for every field that a rule reads.
    records = materialize(
        parsed.select("dlq_id", usual_record(get_corrected_value).alias("raw_data"))
    )
    rules = [*bronze_rules(), *silver_rules(), known_type_rule()]
    return split_valid(with_clean_fields(records), rules)[0].select(
        "dlq_id", "raw_data"
    )


def dead_letter_station_id() -> Column:
    return integer_field("raw_record", "STATION_ID").alias(KEY)


def repaired_power_levels(
    dead_letters: DataFrame, fixes: DataFrame, state: DataFrame, source: DataFrame
) -> DataFrame:
    """Return ``dlq_id``, station id and a valid ``power`` for the dead letters of active stations.

    The power level comes from the manual fix if there is one, and from the source table otherwise.
    """
    pending = with_latest_fix(dead_letters, fixes, "station_state").select(
        "*", dead_letter_station_id()
    )
    corrected = F.when(
        F.col("has_fix"), integer_field("fixed_record", "POWER_LEVEL_KW")
    ).otherwise(F.col("at_source"))
    with_source = lookup_join(
        pending, source.selectExpr(KEY, "power_level_kw AS at_source"), [KEY]
    )
    valid = with_source.select("dlq_id", KEY, corrected.alias("power")).where(
        F.col("power").between(*VALID_KW_RANGE)
    )
    return lookup_join(
        valid, active_rows(state).select(KEY).distinct(), [KEY], "left_semi"
    )


def with_repaired_power_levels(
    state: DataFrame, repaired: DataFrame, now: datetime
) -> DataFrame:
    """Update each station's active state rows with the power level from its latest repaired dead letter."""
    latest_power = repaired.groupBy(KEY).agg(F.max_by("power", "dlq_id").alias("power"))
    should_update = F.expr("power IS NOT NULL AND is_deleted = false")
    new_values = {"power_level_kw": F.col("power"), "merged_at": timestamp(now)}
    updates = {
        name: F.when(should_update, value).otherwise(F.col(name))
        for name, value in new_values.items()
    }
    return (
        lookup_join(state, latest_power, [KEY])
        .withColumns(updates)
        .select(*state.columns)
    )
