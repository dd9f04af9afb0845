"""Dashboard metrics derived from the gold marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.numbers import percent
from voltlake.operators.ordering import ranking_order, with_rank, top_k
from voltlake.plans.marts import PLACE_KEY, VEHICLE_MODEL_KEY


def headline_kpis(regions: DataFrame, growth: DataFrame) -> DataFrame:
    """Return one row of headline KPIs. The total covers all model years; the rest cover only the reported years.

    The range is the unweighted mean of the yearly means. Rounding is half-even, to match number formatting.
    """
    kpis = growth.agg(
        percent(F.sum("bev_count"), F.sum("registrations"), 1, ties_to_even=True).alias(
            "bev_share_pct"
        ),
        F.bround(F.max("yoy_growth_pct")).alias("peak_growth_pct"),
        F.bround(F.round(F.avg("avg_range"), 10)).alias("avg_range_miles"),
    )
    total = regions.agg(F.expr("coalesce(sum(total_evs), 0)")).scalar()
    return kpis.withColumn("total_evs", total).select(
        "total_evs",
        F.format_number("total_evs", 0).alias("total_evs_text"),
        *kpis.columns
    )


def growth_trend(growth: DataFrame) -> DataFrame:
    columns = (
        "model_year",
        "registrations",
        "bev_count",
        "phev_count",
        "yoy_growth_pct",
        "avg_range",
    )
    return growth.select(*columns).orderBy("model_year")


def top_regions(regions: DataFrame, k: int = 20) -> DataFrame:
    metrics = regions.select(
        *PLACE_KEY,
        "total_evs",
        "bev_count",
        "phev_count",
        "bev_percentage",
        "cafv_eligible_pct"
    )
    return top_k(metrics, ranking_order("total_evs", *PLACE_KEY), k)


def top_models(models: DataFrame, k: int = 15) -> DataFrame:
    metrics = models.select(
        *VEHICLE_MODEL_KEY, "total_registrations", "market_share_pct", "avg_range"
    )
    return top_k(metrics, ranking_order("total_registrations", *VEHICLE_MODEL_KEY), k)


def registrations_by_make(models: DataFrame) -> DataFrame:
    """Sum the make-and-model mart's registrations per non-null make."""
    models_with_make = models.where("make IS NOT NULL")
    return models_with_make.groupBy("make").agg(
        F.sum("total_registrations").alias("total_registrations")
    )


def top_makes(models: DataFrame, k: int = 10) -> DataFrame:
    return top_k(
        registrations_by_make(models), ranking_order("total_registrations", "make"), k
    )


def coverage_ranking(coverage: DataFrame) -> DataFrame:
    """Rank all places that have a station by EVs per station, highest first."""
    order = ranking_order("evs_per_station", "state", "city", "county")
    columns = (
        "city",
        "state",
        "total_evs",
        "charging_stations",
        "evs_per_station",
        "coverage_status",
    )
    return with_rank(
        coverage.where("charging_stations > 0").select(*columns, "county"), order
    ).drop("county")
