"""Test each catalog query's result, or its deterministic part, against reference SQL."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, run_reference_sql
from voltlake.queries.catalog import QUERIES
from voltlake.queries.expected import has_expected_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if has_expected_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


def test_listing_includes_all_landing_files(spark, data_dir):
    listing_df = QUERIES["landing_file_listing"](spark, data_dir)
    normalized_df = listing_df.withColumn(
        "size_bytes", F.expr("if(is_gzip, NULL, size_bytes)")
    )
    assert_matches_sql(normalized_df, "landed_file_details", data_dir)
    assert listing_df.where("is_gzip AND size_bytes <= 0").isEmpty()


def test_run_log_includes_all_events_with_unique_ids(spark, data_dir):
    log_df = QUERIES["run_log_append"](spark, data_dir)
    assert_matches_sql(log_df.drop("log_id"), "timed_run_events", data_dir)
    assert log_df.agg(F.count_distinct("log_id")).first()[0] == log_df.count()


def test_silver_dead_letters_contain_failing_rows(spark, data_dir):
    dead_letters_df = QUERIES["quarantine_silver_registrations"](spark, data_dir)
    assert_matches_sql(
        dead_letters_df.drop("raw_record", "failure_reason"),
        "silver_rule_violations",
        data_dir,
    )
    for dead_letter in dead_letters_df.collect():
        payload = json.loads(dead_letter.raw_record)
        assert dead_letter.failure_reason
        assert "source_file_name" in payload and None not in payload.values()


@pytest.mark.parametrize(
    ("name", "exact_sql"),
    [
        ("distinct_vins_approx", "exact_vins_per_place"),
        ("distinct_vins_to_date_approx", "exact_vins_to_date"),
        ("bronze_profile_approx", "exact_position_profile"),
    ],
)
def test_distinct_estimates_are_within_five_percent(spark, data_dir, name, exact_sql):
    estimates_df = QUERIES[name](spark, data_dir)
    columns, exact_rows = run_reference_sql(exact_sql, data_dir)
    num_exact_cols = sum(not column.startswith("approx_") for column in columns)
    estimates = {
        row[:num_exact_cols]: row[num_exact_cols:] for row in estimates_df.collect()
    }
    assert estimates_df.columns == columns
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        assert estimates[row[:num_exact_cols]] == pytest.approx(
            row[num_exact_cols:], rel=0.05
        )


def test_range_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    estimates = {
        row[:2]: row
        for row in QUERIES["range_quantiles_approx"](spark, data_dir).collect()
    }
    groups = run_reference_sql("sorted_ranges", data_dir)[1]
    assert len(estimates) == len(groups)
    for year, ev_type, ranges in groups:
        row, n = estimates[year, ev_type], len(ranges)
        assert row.known_ranges == n
        for q, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert estimate in [
                value
                for rank, value in enumerate(ranges, 1)
                if abs(rank - q * n) <= 0.01 * n + 1
            ]


def test_growth_trend_is_sorted_by_model_year(spark, sample_dir):
    years = [
        row.model_year
        for row in QUERIES["dashboard_growth_trend"](spark, sample_dir).collect()
    ]
    assert len(years) > 1 and years == sorted(years)
