"""Streaming data quality monitors.

Neither stream uses a watermark, because late rows must count toward their own day or hour. State size still grows
only with the number of days or hours, not with data volume.
"""

from pyspark.sql import DataFrame

from voltlake.functions.times import utc_now
from voltlake.jobs.quarantine import queue_failures
from voltlake.operators.dedupe import latest_per_key
from voltlake.plans.checks import bronze_failures
from voltlake.plans.monitoring import (
    daily_blank_counts,
    evaluate_daily_counts,
    hourly_digests,
)
from voltlake.session import run_concurrently
from voltlake.sources.warehouse import Warehouse
from voltlake.streaming.batches import Clock, TableStream, with_exactly_once

DAILY_RESULTS = "dq_daily_results"
HOURLY_DIGESTS = "dq_hourly_digests"


def monitor_bronze(
    warehouse: Warehouse,
    bronze: DataFrame,
    clock: Clock = utc_now,
    interval: str | None = None,
) -> TableStream:
    """Evaluate VIN and make completeness per load date, and quarantine rows missing either as they arrive."""

    def process_batch(txn: Warehouse, batch_df: DataFrame) -> int:
        counts_df = daily_blank_counts(batch_df)
        daily_results_df = evaluate_daily_counts(
            txn.read(DAILY_RESULTS).select(*counts_df.columns).union(counts_df)
        )
        return run_concurrently(
            warehouse.spark,
            lambda: queue_failures(txn, clock(), bronze_failures(batch_df)),
            lambda: txn.replace(DAILY_RESULTS, daily_results_df),
        )[0]

    return TableStream(
        warehouse,
        "monitor_bronze",
        bronze,
        with_exactly_once(warehouse, process_batch),
        interval,
    )


def digest_alerts(
    warehouse: Warehouse, results_df: DataFrame, interval: str | None = None
) -> TableStream:
    """Maintain one digest per layer and hour from a stream of check results.

    Spark's state store holds the running counts and emits the digests updated by each micro-batch. These are
    upserted into the digest table, so replaying a batch is idempotent.
    """

    def upsert(updates_df: DataFrame, _batch_id: int) -> int:
        existing_df = warehouse.read(HOURLY_DIGESTS).selectExpr(
            "*", "false AS is_newer"
        )
        combined_df = updates_df.selectExpr("*", "true AS is_newer").unionByName(
            existing_df
        )
        latest_df = latest_per_key(
            combined_df, ["hour_start", "layer"], ["is_newer"]
        ).drop("is_newer")
        return warehouse.replace(HOURLY_DIGESTS, latest_df)

    return TableStream(
        warehouse,
        "digest_alerts",
        hourly_digests(results_df),
        upsert,
        interval,
        output_mode="update",
    )
