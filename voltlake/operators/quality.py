"""Table-level data quality checks.

A check declares aggregate metrics and evaluates their values. All aggregates over the same DataFrame are computed
in a single pass shared across checks, so adding a row-level rule to a suite requires no extra scan.
"""

import hashlib
import json
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.operators.cleanse import require_keys
from voltlake.operators.dedupe import duplicate_groups
from voltlake.operators.rules import Rule
from voltlake.schemas import SCHEMAS
from voltlake.sources.tables import create_literal_table

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"


@dataclass(frozen=True)
class Metric:
    """An aggregate over a DataFrame. ``merge`` combines partial results from two disjoint sets of rows."""

    rows: DataFrame
    aggregate: Column
    merge: Callable[[Any, Any], Any] = operator.add


@dataclass(frozen=True)
class Table:
    name: str
    layer: str
    rows: DataFrame


@dataclass(frozen=True)
class Outcome:
    rows_checked: int
    rows_failed: int
    status: str
    details: dict
    pass_rate: Decimal | None = None
    threshold: int = 0


@dataclass(frozen=True)
class Check:
    """A data quality check whose ``metrics`` read ``table`` and the tables in ``also_reads``.

    ``grade`` receives the metric values in order.
    """

    name: str
    kind: str
    table: Table
    metrics: Sequence[Metric]
    grade: Callable[..., Outcome]
    also_reads: Sequence[str] = ()

    def adjusted(self, transform: Callable[[Outcome], Outcome]) -> "Check":
        return replace(self, grade=lambda *values: transform(self.grade(*values)))


def row_count(df: DataFrame) -> Metric:
    return Metric(df, F.expr("count(*)"))


def pass_rate(checked: int, failed: int) -> Decimal:
    """Return the pass percentage rounded to two decimal places, or 100 if nothing was checked."""
    rate = Decimal(100 * (checked - failed)) / checked if checked else Decimal(100)
    return rate.quantize(Decimal("0.01"), ROUND_HALF_UP)


def _format_rule_details(rule: Rule, checked: int, failed: int) -> dict:
    column = rule.subject.upper()
    if rule.kind == "NULL_CHECK":
        return {"column": column, "null_count": failed, "total_rows": checked}
    if rule.kind == "RANGE_CHECK":
        return {
            "column": column,
            "valid_range": rule.valid_range,
            "out_of_range": failed,
        }
    return {"column": column, "violations": failed, "total_rows": checked}


def check_all_rows(table: Table, rule: Rule, severity: str = WARN) -> Check:
    """Build a check that reports ``severity`` if any row violates the rule."""

    def evaluate(checked: int, failed: int) -> Outcome:
        details = _format_rule_details(rule, checked, failed)
        return Outcome(
            checked,
            failed,
            severity if failed else PASS,
            details,
            pass_rate(checked, failed),
            100,
        )

    metrics = [row_count(table.rows), Metric(table.rows, F.count_if(rule.violated))]
    return Check(rule.name, rule.kind, table, metrics, evaluate)


def check_pass_rate(
    table: Table, rule: Rule, pass_threshold: int, warn_threshold: int
) -> Check:
    """Build a check on the rounded pass percentage.

    The status is PASS at or above ``pass_threshold``, WARN at or above ``warn_threshold``, and FAIL otherwise.
    """

    def apply_thresholds(outcome: Outcome) -> Outcome:
        rate = outcome.pass_rate
        status = (
            PASS if rate >= pass_threshold else WARN if rate >= warn_threshold else FAIL
        )
        return replace(outcome, status=status, threshold=pass_threshold)

    return check_all_rows(table, rule).adjusted(apply_thresholds)


def schema_matches(
    table: Table,
    schema_rule: Rule,
    expected_counts: Mapping[str, tuple[DataFrame, int]],
) -> Check:
    """Build a check that every row satisfies ``schema_rule`` and each named table has its expected column count."""
    column_counts = {name: len(df.columns) for name, (df, _) in expected_counts.items()}
    drifted = [
        name
        for name, (_, expected) in expected_counts.items()
        if column_counts[name] != expected
    ]

    def report_schema_drift(outcome: Outcome) -> Outcome:
        details = outcome.details | {
            "column_counts": column_counts,
            "drifted_tables": drifted,
        }
        return replace(
            outcome, status=FAIL if drifted else outcome.status, details=details
        )

    return check_all_rows(table, schema_rule, FAIL).adjusted(report_schema_drift)


def no_duplicates(
    name: str,
    table: Table,
    keys: Sequence[Column | str],
    severity: str = WARN,
    among: Column | None = None,
) -> Check:
    """Build a check that counts duplicate keys, optionally only in rows matching the ``among`` filter."""

    def evaluate(checked: int, group_count: int) -> Outcome:
        return Outcome(
            checked,
            group_count,
            severity if group_count else PASS,
            {"duplicate_groups": group_count},
        )

    duplicates = duplicate_groups(
        table.rows if among is None else table.rows.where(among), keys
    )
    return Check(
        name,
        "DUPLICATE_CHECK",
        table,
        [row_count(table.rows), row_count(duplicates)],
        evaluate,
    )


def keys_exist(name: str, child: Table, parent: Table, keys: Sequence[str]) -> Check:
    """Build a referential integrity check: each distinct non-null child key must exist in the parent."""

    def evaluate(checked: int, orphan_count: int) -> Outcome:
        details = {
            "keys": list(keys),
            "distinct_keys": checked,
            "without_match": orphan_count,
        }
        return Outcome(checked, orphan_count, WARN if orphan_count else PASS, details)

    parent_keys = parent.rows.select(*keys).distinct().withColumn("known", F.lit(True))
    joined = (
        require_keys(child.rows, *keys)
        .select(*keys)
        .distinct()
        .join(parent_keys, list(keys), "left")
    )
    metrics = [row_count(joined), Metric(joined, F.expr("count_if(known IS NULL)"))]
    return Check(name, "REFERENTIAL_INTEGRITY", child, metrics, evaluate, [parent.name])


def fresh_within(
    name: str, table: Table, timestamp_col: str, now: datetime, max_age_hours: int
) -> Check:
    """Build a freshness check: the latest timestamp must exist and be at most ``max_age_hours`` old."""

    def evaluate(latest_str: str) -> Outcome:
        latest = datetime.fromisoformat(latest_str) if latest_str else None
        is_stale = latest is None or now - latest > timedelta(hours=max_age_hours)
        details = {
            "newest": latest and latest.isoformat(),
            "max_age_hours": max_age_hours,
        }
        return Outcome(1, int(is_stale), WARN if is_stale else PASS, details)

    max_timestamp = Metric(
        table.rows,
        F.coalesce(F.max(timestamp_col).cast("string"), F.lit("")),
        merge=max,
    )
    return Check(name, "FRESHNESS_CHECK", table, [max_timestamp], evaluate)


def compute_metrics(metrics: Sequence[Metric]) -> DataFrame:
    """Return a single-row DataFrame with the metric values in order.

    Each DataFrame becomes a scalar subquery of the same query, so they run concurrently and reuse shuffles.
    """
    aggs_by_df: dict[DataFrame, list[Column]] = {}
    for index, metric in enumerate(metrics):
        aggs_by_df.setdefault(metric.rows, []).append(
            metric.aggregate.alias(f"metric_{index}")
        )
    subqueries = {
        f"pass_{n}": df.agg(F.struct(*aggs_by_df[df])).scalar()
        for n, df in enumerate(aggs_by_df)
    }
    result = (
        metrics[0].rows.sparkSession.range(1, numPartitions=1).withColumns(subqueries)
    )
    return result.select(*[f"{name}.*" for name in subqueries]).select(
        *[f"metric_{i}" for i in range(len(metrics))]
    )


def _result_id(check: Check, now: datetime) -> int:
    """Return a deterministic id for the check and run time, so that reruns can be detected."""
    digest = hashlib.sha256(
        json.dumps([check.table.name, check.name, now.isoformat()]).encode()
    ).digest()
    return int.from_bytes(digest[:8]) >> 2


def run_checks(
    checks: Sequence[Check], now: datetime, metric_values: Sequence | None = None
) -> DataFrame:
    """Evaluate the checks and return one row per check in the ``dq_history`` schema.

    Metrics are computed here unless ``metric_values`` supplies them, in order.
    """
    values = iter(
        metric_values
        or compute_metrics(
            [metric for check in checks for metric in check.metrics]
        ).first()
    )
    results = []
    for check in checks:
        outcome = check.grade(*[next(values) for _ in check.metrics])
        results.append(
            {
                "dq_id": _result_id(check, now),
                "check_name": check.name,
                "table_name": check.table.name,
                "layer": check.table.layer,
                "check_type": check.kind,
                "rows_checked": outcome.rows_checked,
                "rows_failed": outcome.rows_failed,
                "pass_rate": outcome.pass_rate,
                "status": outcome.status,
                "threshold": Decimal(outcome.threshold),
                "checked_at": now,
                "details": json.dumps(outcome.details, separators=(",", ":")),
            }
        )
    return create_literal_table(
        checks[0].table.rows.sparkSession, results, SCHEMAS["dq_history"]
    )
