"""Reports and alerts built from the data quality check history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.numbers import percent
from voltlake.functions.times import start_of_hour, timestamp
from voltlake.operators.ordering import (
    ranking_order,
    running_total,
    top_k,
    top_k_per_group,
)
from voltlake.operators.quality import FAIL, PASS, WARN
from voltlake.plans.checks import MAKE_PASS_THRESHOLD, MAKE_WARN_THRESHOLD, bronze_rules

IS_WARN_OR_FAIL = "status IN ('WARN', 'FAIL')"
DAILY_COUNT_COLUMNS = ("rows_checked", "blank_vins", "blank_makes")


def latest_results(history: DataFrame, k: int = 30) -> DataFrame:
    """Return the ``k`` most recent check results across all layers."""
    report_columns = (
        "check_name",
        "table_name",
        "layer",
        "check_type",
        "rows_failed",
        "status",
    )
    return top_k(
        history.select(*report_columns, "checked_at"),
        ranking_order("checked_at", *report_columns),
        k,
    )


def recent_results(
    history: DataFrame,
    k: int = 30,
    layer: str | None = None,
    table_like: str | None = None,
) -> DataFrame:
    """Return the ``k`` most recent results per layer, optionally filtered by layer or table name LIKE pattern."""
    if layer is not None:
        history = history.where(F.col("layer") == layer)
    if table_like is not None:
        history = history.where(F.col("table_name").like(table_like))
    latest = top_k_per_group(
        history, ["layer"], [F.desc_nulls_last("checked_at"), F.desc("dq_id")], k
    )
    return latest.select(
        "dq_id",
        "layer",
        "rank_no",
        "check_name",
        "table_name",
        "check_type",
        "rows_failed",
        "status",
        "checked_at",
    )


def pending_alerts(history: DataFrame, now: datetime, hours: int = 1) -> DataFrame:
    """Return one alert per warning or failure in the last ``hours``, even if the check has since passed."""
    is_recent = F.col("checked_at").between(
        timestamp(now - timedelta(hours=hours)), timestamp(now)
    )
    return history.where(F.expr(IS_WARN_OR_FAIL) & is_recent).selectExpr(
        "dq_id",
        "check_name",
        "table_name",
        "layer",
        "status",
        "rows_failed",
        "checked_at",
        "concat_ws(' ', status || ':', check_name, 'on', table_name, '(' || rows_failed || ' failed)') AS message",
    )


def alert_digest(alerts: DataFrame, now: datetime) -> DataFrame:
    """Summarize a run's alerts in a single message, or return no rows if there are no alerts.

    The subject counts all alerts. The body has one line per check and status, most severe first.
    """
    check_counts = alerts.groupBy("status", "check_name", "table_name").agg(
        F.expr("count(*) AS times")
    )
    lines = check_counts.selectExpr(
        "struct(status, -times, check_name, table_name) AS place",
        "format_string('%s: %s on %s (%d times)', status, check_name, table_name, times) AS line",
    )
    body = lines.agg(
        F.expr(r"array_join(sort_array(collect_list(struct(place, line))).line, '\n')")
    ).scalar()
    totals = alerts.selectExpr(
        "count_if(status = 'FAIL') AS failures", "count_if(status = 'WARN') AS warnings"
    )
    return totals.where("failures + warnings > 0").select(
        timestamp(now).alias("run_time"),
        F.format_string(
            "Data quality: %d failures, %d warnings", "failures", "warnings"
        ).alias("subject"),
        body.alias("body"),
    )


def hourly_digests(results: DataFrame) -> DataFrame:
    """Aggregate warnings and failures by layer and clock hour. Supports batch and streaming input."""
    return (
        results.where(f"{IS_WARN_OR_FAIL} AND checked_at IS NOT NULL")
        .groupBy(start_of_hour("checked_at").alias("hour_start"), "layer")
        .agg(
            F.expr("count_if(status = 'WARN') AS warnings"),
            F.expr("count_if(status = 'FAIL') AS failures"),
            F.expr("sort_array(collect_set(check_name)) AS check_names"),
            F.expr("max(checked_at) AS last_checked_at"),
        )
    )


def failure_streaks(history: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive warnings or failures of a check, with its recovery time.

    Uses gaps-and-islands grouping: a streak and the passing result that ends it have the same number of
    preceding passes, so that count serves as the group key.
    """
    check_key = ("table_name", "check_name")
    results = history.where("checked_at IS NOT NULL").selectExpr(
        *check_key, "checked_at", "dq_id", "status"
    )
    pass_flag = F.expr(f"if({IS_WARN_OR_FAIL}, 0, 1)")
    with_pass_count = running_total(
        results, [*check_key, "checked_at", "dq_id"], pass_flag, "good_so_far"
    )
    streaks = with_pass_count.groupBy(*check_key, F.col("good_so_far") - pass_flag).agg(
        F.expr("min(struct(checked_at, dq_id)) AS first"),
        F.expr(f"max(checked_at) FILTER (WHERE {IS_WARN_OR_FAIL}) AS last_bad_at"),
        F.expr(f"count_if({IS_WARN_OR_FAIL}) AS bad_results"),
        F.expr("if(bool_or(status = 'FAIL'), 'FAIL', 'WARN') AS worst_status"),
        F.expr(f"max(checked_at) FILTER (WHERE NOT {IS_WARN_OR_FAIL}) AS recovered_at"),
    )
    return streaks.where("bad_results > 0").selectExpr(
        "first.dq_id AS first_dq_id",
        *check_key,
        "first.checked_at AS started_at",
        "last_bad_at",
        "bad_results",
        "worst_status",
        "recovered_at",
    )


def daily_blank_counts(bronze: DataFrame) -> DataFrame:
    """Count records, blank VINs and blank makes per load date. The counts are additive across batches."""
    vin_rule, make_rule = bronze_rules()
    return bronze.groupBy(F.expr("CAST(loaded_at AS date) AS load_date")).agg(
        F.expr("count(*) AS rows_checked"),
        F.count_if(vin_rule.violated).alias("blank_vins"),
        F.count_if(make_rule.violated).alias("blank_makes"),
    )


def evaluate_daily_counts(counts: DataFrame) -> DataFrame:
    """Sum the counts per load date and evaluate them against the bronze check thresholds."""
    daily_totals = counts.groupBy("load_date").agg(
        *[F.sum(name).alias(name) for name in DAILY_COUNT_COLUMNS]
    )
    rate = percent(F.expr("rows_checked - blank_makes"), F.col("rows_checked"), 2).cast(
        "decimal(5,2)"
    )
    return daily_totals.withColumns(
        {
            "make_pass_rate": rate,
            "make_status": F.when(rate >= MAKE_PASS_THRESHOLD, PASS)
            .when(rate >= MAKE_WARN_THRESHOLD, WARN)
            .otherwise(FAIL),
            "vin_status": F.when(F.col("blank_vins") > 0, WARN).otherwise(PASS),
        }
    )
