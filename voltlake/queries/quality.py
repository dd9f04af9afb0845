"""Queries that run data quality checks or report on check history and the audit log."""

from pyspark.sql import DataFrame, SparkSession

from voltlake.jobs.load import stage_files
from voltlake.jobs.quality import raise_alerts, record_results, run_suites
from voltlake.jobs.run_log import append_run_log
from voltlake.operators.audit import daily_summary, table_freshness
from voltlake.operators.quality import run_checks
from voltlake.plans import monitoring
from voltlake.plans.checks import cross_layer_checks
from voltlake.plans.registrations import fact_registrations
from voltlake.queries.inputs import (
    RUN_TIME,
    build_station_dimension,
    create_warehouse,
    run_clock,
    build_silver,
    read_input_stream,
    table,
    uploaded_registration_files,
)
from voltlake.session import run_concurrently
from voltlake.streaming.monitors import (
    DAILY_RESULTS,
    HOURLY_DIGESTS,
    digest_alerts,
    monitor_bronze,
)


def _drop_result_metadata(results_df: DataFrame) -> DataFrame:
    return results_df.drop("dq_id", "checked_at", "details")


def dq_bronze_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check bronze for missing VINs and makes, duplicate keys and a row count mismatch with staging."""
    warehouse = create_warehouse(spark, data_dir, "raw_registrations")
    stage_files(warehouse, uploaded_registration_files(spark, data_dir), RUN_TIME)
    run_suites(warehouse, RUN_TIME, ["bronze_registrations"])
    return _drop_result_metadata(warehouse.read("dq_history"))


def dq_bronze_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check active stations for missing or duplicate IDs, invalid power and a row count mismatch with the source."""
    warehouse = create_warehouse(spark, data_dir, "station_state")
    run_suites(
        warehouse,
        RUN_TIME,
        ["bronze_stations"],
        table(spark, data_dir, "station_source"),
    )
    return _drop_result_metadata(warehouse.read("dq_history"))


def dq_silver_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check silver for missing VINs and states, invalid model years and electric ranges, and more rows than bronze."""
    warehouse = create_warehouse(spark, data_dir, "raw_registrations")
    warehouse.replace("registrations_silver", build_silver(spark, data_dir))
    run_suites(warehouse, RUN_TIME, ["silver_registrations"])
    return _drop_result_metadata(warehouse.read("dq_history"))


def dq_comprehensive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cross-layer checks on record layout, vehicle types, cities without stations and freshness."""
    bronze_df = table(spark, data_dir, "raw_registrations")
    silver_df = build_silver(spark, data_dir)
    checks = cross_layer_checks(
        bronze_df,
        silver_df,
        fact_registrations(silver_df),
        build_station_dimension(spark, data_dir),
        RUN_TIME,
    )
    warehouse = create_warehouse(spark, data_dir)
    record_results(warehouse, run_checks(checks, RUN_TIME), RUN_TIME)
    return warehouse.read("dq_history").select(
        "check_name", "rows_checked", "rows_failed", "status"
    )


def dq_full_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze and silver suites together and return the 30 latest results from the updated history."""
    warehouse = create_warehouse(
        spark, data_dir, "raw_registrations", "station_state", "dq_history"
    )
    run_concurrently(
        spark,
        lambda: stage_files(
            warehouse, uploaded_registration_files(spark, data_dir), RUN_TIME
        ),
        lambda: warehouse.replace(
            "registrations_silver", build_silver(spark, data_dir)
        ),
    )
    run_suites(
        warehouse, RUN_TIME, station_source=table(spark, data_dir, "station_source")
    )
    return monitoring.latest_results(warehouse.read("dq_history"))


def dq_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create one alert for each warning or failure in the last hour."""
    warehouse = create_warehouse(spark, data_dir, "dq_history")
    raise_alerts(warehouse, RUN_TIME)
    return warehouse.read("dq_alerts")


def dq_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the last hour's alerts in one message. The result is empty if there are no alerts."""
    return monitoring.alert_digest(
        monitoring.pending_alerts(table(spark, data_dir, "dq_history"), RUN_TIME),
        RUN_TIME,
    )


def dq_recent_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 latest check results per layer."""
    return monitoring.recent_results(table(spark, data_dir, "dq_history"))


def dq_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's streaks of consecutive non-passing results, with their recovery times."""
    return monitoring.failure_streaks(table(spark, data_dir, "dq_history"))


def dq_daily_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing VINs and makes per load date from a stream of bronze rows."""
    warehouse = create_warehouse(spark, data_dir)
    monitor_bronze(
        warehouse, read_input_stream(spark, data_dir, "raw_registrations"), run_clock
    ).finish()
    return warehouse.read(DAILY_RESULTS)


def dq_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of check results into hourly alert digests per layer."""
    warehouse = create_warehouse(spark, data_dir)
    digest_alerts(warehouse, read_input_stream(spark, data_dir, "dq_history")).finish()
    return warehouse.read(HOURLY_DIGESTS)


def run_log_append(
    spark: SparkSession, data_dir: str, actor: str = "etl_service"
) -> DataFrame:
    """Append run events to the audit log with their duration and actor, and return the log."""
    warehouse = create_warehouse(spark, data_dir)
    append_run_log(warehouse, table(spark, data_dir, "run_events"), actor)
    return warehouse.read("run_log")


def run_log_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs, failures, row counts and durations per job and day."""
    return daily_summary(table(spark, data_dir, "run_events"))


def run_log_table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each table was last known to be fresh, flagging one-hour SLA misses and repeated failures."""
    return table_freshness(table(spark, data_dir, "run_events"), RUN_TIME)
