"""Build silver and gold from valid rows only. A regular refresh copies failures to the dead-letter queue and continues."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.jobs.quarantine import queue_failures
from voltlake.jobs.refresh import (
    BRONZE,
    FACT,
    MART_TABLES,
    OUTDATED,
    SILVER,
    refresh_tables,
)
from voltlake.operators.rules import violates_any, split_valid
from voltlake.plans import checks
from voltlake.plans.registrations import clean_registrations, fact_registrations
from voltlake.session import run_concurrently
from voltlake.sources.scratch import temporary_table
from voltlake.sources.warehouse import Warehouse

LOAD_RECONCILIATION_TABLE = "load_accounts"
LOAD_KEY = ("source_file_name", "loaded_at")


def _reconcile_load_counts(
    bronze_df: DataFrame, deduplicated_df: DataFrame
) -> DataFrame:
    """Count records by outcome for each load. Records neither rejected nor published count as superseded."""
    bronze_outcomes_df = bronze_df.select(
        *LOAD_KEY,
        F.when(violates_any(checks.bronze_rules()), "rejected_bronze").otherwise(
            "clean"
        ),
    )
    counts_df = (
        deduplicated_df.select(*LOAD_KEY, "fate")
        .union(bronze_outcomes_df)
        .groupBy(*LOAD_KEY)
        .pivot(
            "fate",
            [
                "clean",
                "rejected_bronze",
                "rejected_silver",
                "rejected_gold",
                "published",
            ],
        )
        .count()
        .fillna(0)
    )
    return counts_df.selectExpr(
        *LOAD_KEY,
        "clean + rejected_bronze AS records",
        "rejected_bronze",
        "clean - rejected_silver - rejected_gold - published AS superseded",
        "rejected_silver",
        "rejected_gold",
        "published",
    )


def build_from_clean_rows(warehouse: Warehouse, now: datetime) -> int:
    """Rebuild silver, the fact table and the marts without each layer's invalid rows; return the fact row count.

    Records that fail bronze rules are excluded before deduplication by VIN and year. If the surviving record
    is rejected downstream, no duplicate replaces it. Rejected rows are added to the dead-letter queue once,
    and ``load_accounts`` counts every loaded record by outcome. Bronze is unchanged, so a later regular
    refresh reintroduces the invalid rows.
    """
    outcome = (
        F.when(violates_any(checks.silver_rules()), "rejected_silver")
        .when(checks.known_type_rule().violated, "rejected_gold")
        .otherwise("published")
    )
    with warehouse.release() as txn:
        bronze_df = txn.read(BRONZE)
        cleaned_df = clean_registrations(
            split_valid(bronze_df, checks.bronze_rules())[0]
        )
        with temporary_table(cleaned_df) as (deduplicated_df, _):
            silver_df = deduplicated_df.where(outcome != "rejected_silver")
            failures = (
                checks.bronze_failures(bronze_df),
                checks.silver_failures(deduplicated_df),
                checks.fact_failures(fact_registrations(silver_df)),
            )
            fact_row_count, *_ = run_concurrently(
                txn.spark,
                lambda: txn.replace(
                    FACT,
                    fact_registrations(deduplicated_df.where(outcome == "published")),
                ),
                lambda: txn.replace(SILVER, silver_df),
                lambda: txn.replace(
                    LOAD_RECONCILIATION_TABLE,
                    _reconcile_load_counts(
                        bronze_df, deduplicated_df.withColumn("fate", outcome)
                    ),
                ),
                lambda: queue_failures(txn, now, *failures),
            )
        for name in (SILVER, FACT):
            txn.note_progress(name, OUTDATED)
        refresh_tables(txn, MART_TABLES)
    return fact_row_count
