"""Declarative data quality tests for table columns: not null, unique and accepted values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.operators.joins import lookup_join
from voltlake.sources.tables import create_literal_table

FAILURE_COLUMNS = ("test_name", "column_name", "failing_value")


@dataclass(frozen=True)
class ColumnTests:
    """The column tests for a table. All tests except ``not_null`` ignore nulls."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def suspects(self) -> dict[tuple[str, str], Column]:
        """Map each (test, column) pair to a predicate that selects the rows that could fail it."""
        return {
            **{("not_null", name): F.isnull(name) for name in self.not_null},
            **{("unique", name): F.isnotnull(name) for name in self.unique},
            **{
                ("accepted_values", name): ~F.col(name).isin(*values)
                for name, values in self.accepted_values.items()
            },
        }


def _explode_failure_candidates(tests: ColumnTests) -> Column:
    """Explode each row into one row per test that it could fail."""
    candidates = [
        F.when(
            predicate,
            F.expr(f"struct('{test}', '{column}', string(`{column}`) AS value)"),
        )
        for (test, column), predicate in tests.suspects().items()
    ]
    return F.inline(F.array_compact(F.array(*candidates))).alias(*FAILURE_COLUMNS)


def failing_values(df: DataFrame, tests: ColumnTests) -> DataFrame:
    """Return one row per test, column and failing value, with its ``n_records``. All tests share one scan."""
    counts = (
        df.select(_explode_failure_candidates(tests))
        .groupBy(*FAILURE_COLUMNS)
        .agg(F.expr("count(*) AS n_records"))
    )
    return counts.where("test_name <> 'unique' OR n_records > 1")


def failing_rows(df: DataFrame, tests: ColumnTests) -> DataFrame:
    """Return the full rows that match :func:`failing_values`, once per failed test."""
    return lookup_join(
        df.select(_explode_failure_candidates(tests), "*"),
        failing_values(df, tests),
        FAILURE_COLUMNS,
        "left_semi",
    )


def summarize_tests(df: DataFrame, tests: ColumnTests) -> DataFrame:
    """Summarize every test, even passing ones. ``failures`` counts rows for ``not_null``, otherwise distinct values."""
    zero_counts = [
        {"test_name": test, "column_name": column, "failures": 0}
        for test, column in tests.suspects()
    ]
    failures = failing_values(df, tests)
    return (
        create_literal_table(
            df.sparkSession,
            zero_counts,
            "test_name string, column_name string, failures bigint",
        )
        .union(
            failures.selectExpr(
                "test_name", "column_name", "if(test_name = 'not_null', n_records, 1)"
            )
        )
        .groupBy("test_name", "column_name")
        .agg(F.sum("failures").alias("failures"))
        .selectExpr("*", "failures > 0 AS should_warn", "failures > 0 AS should_error")
    )
