"""Audit logging and reporting for job runs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.times import count_second_boundaries, timestamp
from voltlake.operators.statistics import with_middle_values


def _duration() -> Column:
    return count_second_boundaries(F.col("started_at"), F.col("completed_at"))


def build_log_entries(events: DataFrame, actor: str | None = None) -> DataFrame:
    """Add a log ID, duration and actor to each run event. The actor defaults to the session user."""
    return events.select(
        F.expr("uuid() AS log_id"),
        "*",
        _duration().alias("duration_seconds"),
        (F.lit(actor) if actor else F.current_user()).alias("executed_by"),
    )


def daily_summary(events: DataFrame) -> DataFrame:
    """Summarize runs, failures, affected rows and durations per job and day, ignoring duplicate events.

    Runs are pre-aggregated into a histogram of whole-second durations, which keeps the exact median cheap for
    frequent jobs. The duration is null for runs that are unfinished or end before they start.
    """
    group_keys = ["job_name", "run_date"]
    seconds = _duration()
    histogram = (
        events.distinct()
        .withColumns(
            {
                "run_date": F.expr("CAST(started_at AS date)"),
                "seconds": F.when(seconds >= 0, seconds),
            }
        )
        .groupBy(*group_keys, "seconds")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count_if(status = 'FAILED') AS failed"),
            F.expr("count_if(completed_at IS NULL) AS unfinished"),
            F.expr("sum(rows_affected) AS affected"),
        )
    )
    return (
        with_middle_values(histogram, group_keys, "seconds", "events")
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(events) AS runs"),
            F.expr("sum(failed) AS failed_runs"),
            F.expr("sum(unfinished) AS unfinished_runs"),
            F.expr("coalesce(sum(affected), 0) AS rows_affected"),
            F.expr(
                "sum(seconds * events) / sum(if(seconds IS NULL, NULL, events)) AS avg_seconds"
            ),
            F.expr("avg(middle) AS median_seconds"),
            F.expr("max(seconds) AS max_seconds"),
        )
    )


def table_freshness(
    events: DataFrame, now: datetime, max_age: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Report when each target table was last up to date, whether it is stale, and whether a run has failed since.

    A run skipped for lack of new data also confirms that the table was up to date. A failed run with no end time
    uses its start time, and a table with no completed runs is stale.
    """
    is_completed = F.col("completed_at") <= timestamp(now)
    runs = events.where(
        F.isnotnull("target_table")
        & (is_completed | (F.col("started_at") <= timestamp(now)))
    )
    runs = runs.withColumn("completed_at", F.when(is_completed, F.col("completed_at")))
    table_stats = runs.groupBy("target_table").agg(
        F.expr(
            "max(completed_at) FILTER (WHERE status IN ('SUCCESS', 'SKIPPED')) AS current_at"
        ),
        F.expr(
            "max(coalesce(completed_at, started_at)) FILTER (WHERE status = 'FAILED') AS last_failed_at"
        ),
    )
    return table_stats.withColumns(
        {
            "is_stale": ~(F.col("current_at") >= timestamp(now - max_age)).eqNullSafe(
                True
            ),
            "is_failing": F.expr(
                "last_failed_at IS NOT NULL AND (current_at > last_failed_at) IS NOT TRUE"
            ),
        }
    )
