"""Profiling of raw bronze data: previews, schema drift, duplicates and sketch-based estimates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.operators.cleanse import require_keys
from voltlake.operators.components import with_component_totals
from voltlake.operators.dedupe import duplicate_groups
from voltlake.operators.joins import lookup_join
from voltlake.operators.ordering import top_k
from voltlake.plans.marts import PLACE_KEY, in_reported_years
from voltlake.plans.registrations import (
    RECORD_WIDTH,
    raw_field,
    with_clean_fields,
    filter_non_null_vin,
)
from voltlake.sources.scratch import materialize, materialized

# 2**15 HyperLogLog buckets: a standard error of 0.6% in at most 32 KB, and far less for small groups.
DISTINCT_SKETCH_BITS = 15
# KLL quantile sketch size, giving a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 4096


def _raw_columns(*names: str) -> list[Column]:
    return [raw_field(name).alias(name) for name in names]


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column, hashing values first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), DISTINCT_SKETCH_BITS
    )


def preview(bronze: DataFrame, k: int = 5) -> DataFrame:
    """Return the first ``k`` records ordered by source file and row, with the table's total row count."""
    projected = bronze.select(
        "source_file_name",
        "source_file_row",
        *_raw_columns("make", "model", "model_year"),
    )
    first_rows = top_k(
        projected, [F.asc_nulls_last(column) for column in projected.columns], k
    )
    return first_rows.withColumn("rows_loaded", bronze.agg(F.expr("count(*)")).scalar())


def width_drift(bronze: DataFrame) -> DataFrame:
    """Summarize record widths per load, flagging drift when the most common width is not the expected one."""
    load_key = ("source_file_name", "loaded_at")
    width_counts = bronze.groupBy(
        *load_key, F.array_size("raw_data").alias("width")
    ).agg(F.expr("count(*) AS n"))
    load_stats = width_counts.groupBy(*load_key).agg(
        F.expr("sum(n) AS records"),
        F.expr(f"sum(if(width < {RECORD_WIDTH}, n, 0)) AS short_records"),
        F.expr(f"sum(if(width > {RECORD_WIDTH}, n, 0)) AS wide_records"),
        F.expr("min(width) AS min_width"),
        F.expr("max(width) AS max_width"),
        F.expr("min(struct(-n, width)).width AS usual_width"),
    )
    return load_stats.withColumn("has_drifted", F.col("usual_width") != RECORD_WIDTH)


def repeated_vin_years(bronze: DataFrame) -> DataFrame:
    """Find the raw VIN and year pairs that silver deduplicates. Multiple vehicle ids indicate distinct vehicles."""
    records = bronze.select(
        "source_file_name", *_raw_columns("vin", "model_year", "dol_vehicle_id")
    )
    return duplicate_groups(
        require_keys(records, "vin"),
        ["vin", "model_year"],
        F.count_distinct("source_file_name").alias("n_files"),
        F.count_distinct("dol_vehicle_id").alias("n_vehicle_ids"),
    )


def position_profile(bronze: DataFrame) -> DataFrame:
    """Profile completeness, length and approximate cardinality per position to reveal shifted or degraded columns."""
    values = bronze.select(F.posexplode("raw_data").alias("position", "value"))
    return values.groupBy("position").agg(
        F.expr("count(*) AS present_rows"),
        F.expr("count_if(value IS NULL) AS null_values"),
        F.expr("count_if(value = '') AS empty_values"),
        F.expr("max(length(value)) AS max_length"),
        F.hll_sketch_estimate(_distinct_sketch("value")).alias("approx_distinct"),
    )


def vins_per_place(bronze: DataFrame) -> DataFrame:
    """Estimate distinct VINs per location. A vehicle that has moved is counted in each of its locations."""
    by_location = with_clean_fields(filter_non_null_vin(bronze)).groupBy(*PLACE_KEY)
    approx_vins = F.hll_sketch_estimate(_distinct_sketch("vin"))
    return by_location.agg(
        F.expr("count(*) AS records"), approx_vins.alias("approx_vins")
    )


def vins_to_date(bronze: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct VINs per state and load date.

    Bronze is aggregated to one sketch per state and day. The cumulative estimate is the union of a state's daily
    sketches, so each window partition holds at most one row per day.
    """
    records = bronze.select(
        raw_field("vin").alias("vin"),
        F.upper(raw_field("state")).alias("state"),
        F.expr("CAST(loaded_at AS date) AS load_date"),
    )
    daily_sketches = (
        require_keys(records, "vin", "load_date")
        .groupBy("state", "load_date")
        .agg(F.expr("count(*) AS records"), _distinct_sketch("vin").alias("vins"))
    )
    cumulative_window = (
        Window.partitionBy("state")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    estimates = {
        "approx_vins_day": F.hll_sketch_estimate("vins"),
        "approx_vins_to_date": F.hll_sketch_estimate(
            F.hll_union_agg("vins").over(cumulative_window)
        ),
    }
    return daily_sketches.withColumns(estimates).drop("vins")


def range_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of electric range per model year and vehicle type.

    The sketch stores exact integers, so every estimate is a value that occurs in the data.
    """
    group_columns = ("model_year", "ev_type_short")
    sketch = F.kll_sketch_agg_bigint("electric_range", QUANTILE_SKETCH_SIZE)
    return (
        require_keys(in_reported_years(fact), "electric_range")
        .groupBy(*group_columns)
        .agg(
            F.expr("count(*) AS known_ranges"),
            F.kll_sketch_get_quantile_bigint(sketch, F.lit([0.1, 0.5, 0.9])).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            *group_columns,
            "known_ranges",
            "quantiles[0] AS p10",
            "quantiles[1] AS p50",
            "quantiles[2] AS p90",
        )
    )


@materialized
def identity_groups(bronze: DataFrame) -> DataFrame:
    """Group registry ids into connected components, linked transitively by shared VINs.

    Each VIN is represented by its anchor (its smallest registry id), and each id by the smallest anchor among
    its VINs. Only ids with multiple anchors add edges, so a hot VIN shared by millions of ids adds none.
    """
    pairs = bronze.select(*_raw_columns("vin", "dol_vehicle_id")).where(
        "vin <> '' AND dol_vehicle_id <> ''"
    )
    pairs = pairs.distinct()
    anchors = pairs.groupBy("vin").agg(F.min("dol_vehicle_id").alias("anchor"))
    id_anchors = materialize(
        lookup_join(pairs, anchors, ["vin"]).select("dol_vehicle_id", "anchor")
    )
    id_stats = id_anchors.groupBy("dol_vehicle_id").agg(
        F.expr("min(anchor) AS home"),
        F.expr("count(*) AS vins"),
        F.expr("count_if(dol_vehicle_id = anchor) AS anchored_vins"),
    )
    edges = lookup_join(
        id_anchors, id_stats.where("vins > 1"), ["dol_vehicle_id"], "inner"
    ).selectExpr("home AS a", "anchor AS b")
    return with_component_totals(
        id_stats.drop("vins"),
        "home",
        edges,
        F.expr("min(dol_vehicle_id) AS group_id"),
        F.expr("count(*) AS ids_in_group"),
        F.expr("sum(anchored_vins) AS vins_in_group"),
    ).drop("home", "anchored_vins")
