"""Tests for the physical plan properties that jobs need in order to scale to 1000x the data volume."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import executed_plan, collect_sorted_rows, session_settings
from voltlake.operators import quality
from voltlake.operators.joins import lookup_join
from voltlake.operators.ordering import with_rank, running_total, with_next
from voltlake.operators.rules import in_range
from voltlake.plans import coverage, marts
from voltlake.plans.stored_silver import key_hashes, upsert_recent_rows, stored_silver
from voltlake.queries import inputs
from voltlake.queries.catalog import QUERIES
from voltlake.sources.scratch import materialize

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


def create_skewed_df(spark, num_rows: int):
    """Create a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key", "xxhash64(id) AS seq"
    )


@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_optimization_applies_when_joining_to_own_aggregate(
    spark, nulls_match
):
    df = create_skewed_df(spark, 30_000)
    with session_settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        joined_df = lookup_join(
            df, df.groupBy("key").count(), ["key"], nulls_match=nulls_match
        )
        assert "skew=true" in executed_plan(joined_df)


def test_distributed_windows_match_native_windows_and_split_skewed_key(spark):
    df = create_skewed_df(spark, 6000)
    global_window = Window.orderBy("key", "seq")
    with session_settings(spark, NO_COALESCE_CONF):
        lead_df = with_next(df, "key", "seq").withColumn("task", F.spark_partition_id())
        expected_df = df.select(
            "*", F.lead("seq").over(Window.partitionBy("key").orderBy("seq"))
        )
        assert collect_sorted_rows(
            lead_df, "key", "seq", "next.seq"
        ) == collect_sorted_rows(expected_df)
        assert len({row.task for row in lead_df.collect() if row.key == 0}) > 1

        totals_df = running_total(df, ["key", "seq"], F.col("key"), "total")
        assert collect_sorted_rows(totals_df) == collect_sorted_rows(
            df.select("*", F.sum("key").over(global_window))
        )
        assert collect_sorted_rows(
            with_rank(df, ["key", "seq"])
        ) == collect_sorted_rows(df.select(F.row_number().over(global_window), "*"))


def test_silver_uses_single_shuffle_with_partial_aggregation_and_no_python_udfs(
    spark, sample_dir
):
    plan = executed_plan(inputs.build_silver(spark, sample_dir))
    assert plan.count("Exchange") == 1 and "partial_max" in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_upsert_deserializes_only_matched_stored_rows(spark, sample_dir):
    bronze_df = inputs.table(spark, sample_dir, "raw_registrations")
    stored_df = materialize(stored_silver(bronze_df))
    hashes_df = materialize(key_hashes(bronze_df))
    plan = executed_plan(upsert_recent_rows(stored_df, stored_df, bronze_df, hashes_df))
    above_join, below_join = plan.split("LeftSemi")
    assert "from_json" in above_join and "from_json" not in below_join
    assert plan.count("Exchange hashpartitioning") == 1


def test_marts_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    fact_df = inputs.publish_and_read(
        "registrations_fact", inputs.build_fact(spark, sample_dir)
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        growth_plan = executed_plan(marts.yearly_growth(fact_df))
        stations_plan = executed_plan(inputs.build_station_dimension(spark, sample_dir))
    assert "GreaterThanOrEqual(model_year,2010)" in growth_plan
    assert "vin:string" not in growth_plan and "make:string" in growth_plan
    assert (
        "Not(EqualTo(is_deleted,true))" in stations_plan
        and "LessThanOrEqual(power_level_kw,500)" in stations_plan
    )


def test_coverage_aggregates_before_joining(spark, sample_dir):
    coverage_df = coverage.charging_coverage(
        inputs.build_fact(spark, sample_dir),
        inputs.build_station_dimension(spark, sample_dir),
    )
    operators = re.findall(
        r"(?m)^[ :+-]*(\w+)",
        coverage_df._jdf.queryExecution().optimizedPlan().toString(),
    )
    first_aggregate = operators.index("Aggregate")
    assert "Join" in operators[:first_aggregate]
    assert "Join" not in operators[first_aggregate : operators.index("Relation")]


@pytest.mark.parametrize(
    "name", ["dashboard_kpis", "dashboard_top_models", "metrics_make_versus_rest"]
)
def test_totals_reuse_bronze_exchange_and_avoid_cross_join(spark, sample_dir, name):
    report_df = QUERIES[name](spark, sample_dir)
    report_df.collect()
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_n_per_layer_applies_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        executed_plan(QUERIES["dq_recent_results"](spark, sample_dir)),
    )


def test_row_level_rules_share_single_scan(spark, sample_dir):
    table = quality.Table(
        "station_state", "BRONZE", inputs.table(spark, sample_dir, "station_state")
    )
    rules = [
        in_range(f"up to {n}", "ports", F.col("num_ports"), 0, n) for n in range(10)
    ]
    metrics_df = quality.compute_metrics(
        [
            metric
            for rule in rules
            for metric in quality.check_all_rows(table, rule).metrics
        ]
    )
    assert (
        len(
            set(
                re.findall(
                    r"Relation .*",
                    metrics_df._jdf.queryExecution().optimizedPlan().toString(),
                )
            )
        )
        == 1
    )
