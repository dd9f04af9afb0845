"""Row-level validation rules, shared by quality checks, quarantining and valid/rejected splits."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.text import is_null_or_empty


@dataclass(frozen=True)
class Rule:
    """A row fails when ``violated`` is true; null passes. ``subject`` labels the validated field in reports."""

    name: str
    kind: str
    subject: str
    violated: Column
    reason: Column
    valid_range: str | None = None


def not_null(name: str, subject: str, value: Column) -> Rule:
    return Rule(
        name, "NULL_CHECK", subject, F.isnull(value), F.lit(f"{subject} is NULL")
    )


def not_blank(name: str, subject: str, value: Column) -> Rule:
    return Rule(
        name,
        "NULL_CHECK",
        subject,
        is_null_or_empty(value),
        F.lit(f"{subject} is NULL or empty"),
    )


def in_range(name: str, subject: str, value: Column, low: int, high: int) -> Rule:
    valid_range = f"{low}-{high}"
    reason = F.concat(
        F.lit(f"{subject} out of range ({valid_range}): "), value.cast("string")
    )
    return Rule(
        name, "RANGE_CHECK", subject, ~value.between(low, high), reason, valid_range
    )


def business_rule(
    name: str, subject: str, condition: Column, kind: str = "BUSINESS_RULE"
) -> Rule:
    """Build a rule that requires ``condition`` to be true. A null result counts as a violation."""
    return Rule(
        name,
        kind,
        subject,
        ~condition.eqNullSafe(True),
        F.lit(f"{subject} is not valid"),
    )


def violates_any(rules: Sequence[Rule]) -> Column:
    return reduce(or_, [rule.violated for rule in rules])


def violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each failing row once per violated rule, with ``failed_check`` and ``failure_reason``."""
    failure_structs = [
        F.when(
            r.violated,
            F.struct(
                F.lit(r.name).alias("failed_check"), r.reason.alias("failure_reason")
            ),
        )
        for r in rules
    ]
    return df.where(violates_any(rules)).select(
        F.inline(F.array_compact(F.array(*failure_structs))), "*"
    )


def split_valid(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows and rejected rows with their ``failed_checks``. No rows are dropped."""
    is_rejected = violates_any(rules).eqNullSafe(True)
    failed_checks = F.array_compact(
        F.array(*[F.when(rule.violated, rule.name) for rule in rules])
    )
    return df.where(~is_rejected), df.where(is_rejected).withColumn(
        "failed_checks", failed_checks
    )
