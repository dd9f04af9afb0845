"""Dead-letter queue (DLQ) that quarantines failed records until they are redriven or discarded."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.json_text import canonical_json
from voltlake.functions.times import seconds_between, timestamp
from voltlake.operators.dedupe import latest_per_key
from voltlake.operators.joins import lookup_join
from voltlake.operators.ordering import with_next_ids

IS_OPEN = "status = 'QUARANTINED'"


@dataclass(frozen=True)
class Failures:
    """One table's failed rows, with ``failed_check`` and ``failure_reason``. ``record`` is the payload to store."""

    rows: DataFrame
    layer: str
    source_table: str
    record: Column

    def described(self, dlq: DataFrame | None = None) -> DataFrame:
        """Return the rows with source metadata, a JSON ``raw_record`` and an ``already_queued`` flag.

        A row is already queued if a DLQ entry in any status has the same record for the same check.
        """
        df = self.rows.withColumns(
            {
                "layer": F.lit(self.layer),
                "source_table": F.lit(self.source_table),
                "raw_record": F.to_json(self.record, {"ignoreNullFields": "true"}),
            }
        )
        if dlq is None:
            return df.withColumn("already_queued", F.lit(False))
        digest = F.unhex(
            F.sha2(F.coalesce(canonical_json("raw_record"), "raw_record"), 256)
        ).alias("_digest")
        queued = dlq.where(F.col("source_table") == self.source_table).select(
            "failed_check", digest
        )
        queued = queued.distinct().withColumn("_queued", F.lit(True))
        flagged = lookup_join(
            df.select("*", digest),
            queued,
            ["failed_check", "_digest"],
            nulls_match=True,
        )
        return flagged.selectExpr(
            "* EXCEPT (_digest, _queued)", "_queued IS NOT NULL AS already_queued"
        )


def create_dead_letters(
    failures: DataFrame, dlq: DataFrame, now: datetime
) -> DataFrame:
    """Create one open DLQ entry per failure, with an ID not already used in ``dlq``."""
    entries = failures.select(
        "layer", "source_table", "failed_check", "raw_record", "failure_reason"
    )
    return with_next_ids(entries, dlq, "dlq_id").select(
        "dlq_id",
        *entries.columns,
        timestamp(now).alias("quarantined_at"),
        F.expr("CAST(NULL AS timestamp_ntz) AS redriven_at"),
        F.expr("CAST(NULL AS string) AS redriven_by"),
        F.expr("'QUARANTINED' AS status"),
    )


def get_open_dead_letters(dlq: DataFrame, layers: Sequence[str] = ()) -> DataFrame:
    """Return the DLQ entries that are still quarantined, optionally filtered by layer."""
    open_entries = dlq.where(IS_OPEN)
    return open_entries.where(F.col("layer").isin(*layers)) if layers else open_entries


def with_latest_fix(dlq: DataFrame, fixes: DataFrame, *source_tables: str) -> DataFrame:
    """Return the open DLQ entries for the given tables, each with ``has_fix`` and its latest ``fixed_record``."""
    latest = latest_per_key(fixes, ["dlq_id"], ["submitted_at", "fix_id"]).select(
        "dlq_id", "fix_id", "fixed_record"
    )
    open_entries = (
        get_open_dead_letters(dlq)
        .where(F.col("source_table").isin(*source_tables))
        .join(latest, "dlq_id", "left")
    )
    return open_entries.withColumn("has_fix", F.isnotnull("fix_id")).drop("fix_id")


def mark_redriven(
    dlq: DataFrame, redriven: DataFrame, now: datetime, actor: str
) -> DataFrame:
    """Close the DLQ entries whose ``dlq_id`` is in ``redriven``, recording the redrive time and actor."""
    updates = {
        "status": F.lit("REDRIVEN"),
        "redriven_at": timestamp(now),
        "redriven_by": F.lit(actor),
    }
    flagged = dlq.join(
        redriven.selectExpr("dlq_id", "true AS _closes"), "dlq_id", "left"
    )
    updated_dlq = flagged.withColumns(
        {name: F.nvl2("_closes", value, name) for name, value in updates.items()}
    )
    return updated_dlq.select(*dlq.columns)


def discard(dlq: DataFrame, condition: Column) -> DataFrame:
    """Mark the open DLQ entries that match ``condition`` as discarded, and flag them with ``discarded_now``."""
    flagged = dlq.withColumn(
        "discarded_now", (F.expr(IS_OPEN) & condition).eqNullSafe(True)
    )
    return flagged.withColumn(
        "status", F.expr("if(discarded_now, 'DISCARDED', status)")
    )


def summarize_backlog(dlq: DataFrame, fixes: DataFrame) -> DataFrame:
    """Summarize the DLQ per check: counts by status, open entries with a fix, and mean time to redrive."""
    fixed_ids = fixes.selectExpr("dlq_id", "true AS has_fix").distinct()
    redrive_seconds = seconds_between(F.col("quarantined_at"), F.col("redriven_at"))
    mean_redrive_seconds = F.avg(F.when(F.expr("status = 'REDRIVEN'"), redrive_seconds))
    return (
        dlq.join(fixed_ids, "dlq_id", "left")
        .groupBy("layer", "source_table", "failed_check")
        .agg(
            F.expr("count(*) AS letters"),
            F.expr(f"count_if({IS_OPEN}) AS open_letters"),
            F.expr("count_if(status = 'REDRIVEN') AS redriven_letters"),
            F.expr("count_if(status = 'DISCARDED') AS discarded_letters"),
            F.expr(f"count(DISTINCT if({IS_OPEN}, raw_record, NULL)) AS open_records"),
            F.expr(f"count_if({IS_OPEN} AND has_fix) AS open_with_fix"),
            F.expr(f"min(if({IS_OPEN}, quarantined_at, NULL)) AS oldest_open_at"),
            (mean_redrive_seconds.cast("double") / 3600).alias("avg_hours_to_redrive"),
        )
    )
