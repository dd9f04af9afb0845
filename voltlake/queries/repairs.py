"""Queries that quarantine invalid records and process the dead-letter queue (DLQ)."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.times import timestamp
from voltlake.jobs.clean_build import LOAD_RECONCILIATION_TABLE, build_from_clean_rows
from voltlake.jobs.quarantine import (
    discard_dead_letters,
    queue_and_report,
    queue_failures,
    redrive,
    redrive_derived,
    redrive_stations,
    split_bronze,
)
from voltlake.jobs.refresh import (
    FACT,
    SILVER,
    refresh_silver_registrations,
    refresh_table,
)
from voltlake.operators import dead_letters
from voltlake.operators.joins import lookup_join
from voltlake.plans import checks
from voltlake.plans.registrations import BATTERY_ELECTRIC
from voltlake.plans.repairs import DERIVED_TABLES, Corrections, dead_letter_station_id
from voltlake.plans.stored_silver import restore_bronze
from voltlake.queries.inputs import (
    RUN_TIME,
    build_fact,
    create_warehouse,
    build_silver,
    table,
)
from voltlake.sources.scratch import materialize

DEFAULT_ACTOR = "data_steward"
LINEAGE_COLUMNS = ("source_file_name", "source_file_row", "loaded_at")
DEAD_LETTER_COLUMNS = ("raw_record", "failure_reason", "quarantined_at", "status")
RESOLUTION_COLUMNS = ("status", "redriven_at", "redriven_by")
DEFAULT_CORRECTIONS = {
    "RANGE_MODEL_YEAR": {"model_year": None},
    "RANGE_ELECTRIC_RANGE": {"electric_range": None},
    "NULL_STATE_SILVER": {"state": "WA"},
    "BUSINESS_RULE": {"ev_type": BATTERY_ELECTRIC},
}


def _queued(
    spark: SparkSession,
    data_dir: str,
    failures: dead_letters.Failures,
    record_schema: str,
) -> DataFrame:
    """Write the failures to the DLQ and return its entries, with ``raw_record`` parsed into a ``record`` struct."""
    warehouse = create_warehouse(spark, data_dir)
    queue_failures(warehouse, RUN_TIME, failures)
    return warehouse.read("dead_letters").withColumn(
        "record", F.from_json("raw_record", record_schema)
    )


def quarantine_bronze_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze records missing a VIN or make. Return all failures, flagging those already in the DLQ."""
    warehouse = create_warehouse(spark, data_dir, "dead_letters")
    report_df = queue_and_report(
        warehouse,
        RUN_TIME,
        checks.bronze_failures(table(spark, data_dir, "raw_registrations")),
    )
    return report_df.select(
        "failed_check", "failure_reason", *LINEAGE_COLUMNS, "raw_data", "already_queued"
    )


def quarantine_station_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine active stations with an invalid power level and return their DLQ entries."""
    failures = checks.station_failures(table(spark, data_dir, "station_state"))
    dlq_df = _queued(spark, data_dir, failures, "STATION_ID bigint")
    return dlq_df.selectExpr(
        "record.STATION_ID AS station_id",
        "source_table",
        "failed_check",
        *DEAD_LETTER_COLUMNS
    )


def quarantine_silver_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The letters queued for silver registrations that break a null or range rule."""
    failures = checks.silver_failures(build_silver(spark, data_dir))
    dlq_df = _queued(
        spark,
        data_dir,
        failures,
        "vin string, model_year bigint, state string, electric_range bigint",
    )
    return dlq_df.select("failed_check", "record.*", *DEAD_LETTER_COLUMNS)


def quarantine_gold_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return fact rows with an unknown vehicle type, which the marts count as hybrids."""
    failures = checks.fact_failures(build_fact(spark, data_dir))
    dlq_df = _queued(
        spark, data_dir, failures, "vin string, model_year bigint, ev_type string"
    )
    return dlq_df.select(
        "layer",
        "failed_check",
        "record.*",
        "failure_reason",
        "quarantined_at",
        "status",
    )


def registrations_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze records that would fail strict casting and return one row per invalid value."""
    uncastable_df = materialize(
        checks.uncastable_records(table(spark, data_dir, "raw_registrations"))
    )
    queue_failures(
        create_warehouse(spark, data_dir), RUN_TIME, checks.cast_failures(uncastable_df)
    )
    return uncastable_df.select(*LINEAGE_COLUMNS, F.inline("problems"))


def registrations_split_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into clean and rejected tables, and return every row with its route and failed checks."""
    warehouse = create_warehouse(spark, data_dir, "raw_registrations")
    split_bronze(warehouse)
    clean_df = warehouse.read("registrations_clean")
    rejected_df = warehouse.read("registrations_rejected")
    return rejected_df.selectExpr(
        *clean_df.columns, "'rejected' AS route", "failed_checks"
    ).union(clean_df.selectExpr("*", "'clean'", "array()"))


def clean_rows_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from clean rows only and return the rejected, superseded and published record counts per load."""
    warehouse = create_warehouse(spark, data_dir, "raw_registrations")
    build_from_clean_rows(warehouse, RUN_TIME)
    return warehouse.read(LOAD_RECONCILIATION_TABLE)


def dead_letters_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unresolved bronze and silver DLQ entries."""
    return dead_letters.get_open_dead_letters(
        table(spark, data_dir, "dead_letters"), ("BRONZE", "SILVER")
    )


def dead_letters_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize DLQ backlog size and time to repair per check."""
    return dead_letters.summarize_backlog(
        table(spark, data_dir, "dead_letters"),
        table(spark, data_dir, "dead_letter_fixes"),
    )


def dead_letters_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive records with valid fixes to bronze. Return every DLQ entry with its status and any redriven record."""
    warehouse = create_warehouse(spark, data_dir, "dead_letters")
    redriven_df = redrive(
        warehouse, table(spark, data_dir, "dead_letter_fixes"), RUN_TIME, DEFAULT_ACTOR
    )
    dlq_df = warehouse.read("dead_letters").select("dlq_id", *RESOLUTION_COLUMNS)
    records_df = redriven_df.selectExpr(
        "source_file_row AS dlq_id", "raw_data AS returned_record"
    )
    return dlq_df.join(records_df, "dlq_id", "left")


def redriven_rows_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive fixed records to bronze and refresh silver, where they supersede older versions."""
    warehouse = create_warehouse(spark, data_dir, "raw_registrations", "dead_letters")
    redrive(
        warehouse, table(spark, data_dir, "dead_letter_fixes"), RUN_TIME, DEFAULT_ACTOR
    )
    refresh_silver_registrations(warehouse)
    return warehouse.read("registrations_silver")


def station_dead_letters_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate power fixes to the dimension. Return each station DLQ entry with its status and dimension power."""
    warehouse = create_warehouse(spark, data_dir, "station_state", "dead_letters")
    fixes_df = table(spark, data_dir, "dead_letter_fixes")
    source_df = table(spark, data_dir, "station_source")
    redrive_stations(warehouse, fixes_df, source_df, RUN_TIME, DEFAULT_ACTOR)
    dlq_df = warehouse.read("dead_letters").where("source_table = 'station_state'")
    max_power = F.max("power_level_kw").alias("dimension_power_kw")
    station_power_df = (
        warehouse.read("stations_dimension").groupBy("station_id").agg(max_power)
    )
    return lookup_join(
        dlq_df.select("dlq_id", dead_letter_station_id(), *RESOLUTION_COLUMNS),
        station_power_df,
        ["station_id"],
    )


def silver_gold_dead_letters_redrive(
    spark: SparkSession,
    data_dir: str,
    corrections: Corrections = DEFAULT_CORRECTIONS,
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Redrive corrected silver and gold DLQ entries through bronze.

    Return each entry with its redriven record and whether that record reached the fact table.
    """
    warehouse = create_warehouse(spark, data_dir, "raw_registrations", "dead_letters")
    redriven_df = redrive_derived(
        warehouse,
        table(spark, data_dir, "dead_letter_fixes"),
        RUN_TIME,
        actor,
        corrections,
    )
    refresh_silver_registrations(warehouse)
    refresh_table(warehouse, FACT)
    new_silver_df = warehouse.read(SILVER, bookkeeping=True).where(
        F.col("loaded_at") == timestamp(RUN_TIME)
    )
    records_df = redriven_df.join(
        restore_bronze(new_silver_df).selectExpr("*", "true AS wins"),
        redriven_df.columns,
        "left",
    )
    dlq_df = warehouse.read("dead_letters").where(
        F.col("source_table").isin(*DERIVED_TABLES)
    )
    return dlq_df.join(
        records_df, F.expr("dlq_id = source_file_row"), "left"
    ).selectExpr(
        "dlq_id",
        "layer",
        *RESOLUTION_COLUMNS,
        "raw_data AS returned_record",
        "wins IS TRUE AS in_fact"
    )


def dead_letters_discard(
    spark: SparkSession, data_dir: str, older_than_days: int = 180
) -> DataFrame:
    """Discard open DLQ entries past the age limit. Return all entries, flagging those discarded in this run."""
    is_expired = F.col("quarantined_at") < timestamp(
        RUN_TIME - timedelta(days=older_than_days)
    )
    flagged_df = discard_dead_letters(
        create_warehouse(spark, data_dir, "dead_letters"), is_expired
    )
    return flagged_df.drop("raw_record", "failure_reason")
