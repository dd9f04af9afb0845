"""Gold aggregates of the registration fact table: by region, by model and by year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.numbers import percent
from voltlake.operators.cleanse import within_range
from voltlake.operators.ordering import ranking_order
from voltlake.operators.statistics import period_growth
from voltlake.plans.measures import metrics_with_subtotals, query_metrics

PLACE_KEY = ("state", "county", "city")
VEHICLE_MODEL_KEY = ("make", "model", "ev_type_short")
REPORTED_YEARS = (2010, 2025)

REGION_MEASURES = {
    "total_evs": "registrations",
    "bev_count": "bev_count",
    "phev_count": "phev_count",
    "bev_percentage": "bev_percentage",
    "cafv_eligible_count": "cafv_eligible_count",
    "cafv_eligible_pct": "cafv_eligible_pct",
    "avg_electric_range": "avg_range",
    "unique_manufacturers": "unique_makes",
    "unique_models": "unique_models",
}


def in_reported_years(fact: DataFrame) -> DataFrame:
    return within_range(fact, "model_year", *REPORTED_YEARS)


def by_region(fact: DataFrame) -> DataFrame:
    """Aggregate adoption metrics per state, county and city, over all model years."""
    return query_metrics(fact, REGION_MEASURES, PLACE_KEY)


def region_subtotals(fact: DataFrame) -> DataFrame:
    """Compute the :func:`by_region` metrics with county and state subtotals and a grand total."""
    return metrics_with_subtotals(fact, REGION_MEASURES, PLACE_KEY)


def by_make_model(fact: DataFrame) -> DataFrame:
    """Aggregate market share, geographic reach, range and price per make, model and vehicle type."""
    measures = (
        "registrations",
        "states_present",
        "counties_present",
        "avg_range",
        "avg_msrp",
        "earliest_year",
        "latest_year",
        "market_share_pct",
    )
    return query_metrics(fact, measures, VEHICLE_MODEL_KEY).withColumnRenamed(
        "registrations", "total_registrations"
    )


def yearly_growth(
    fact: DataFrame, years: tuple[int, int] = REPORTED_YEARS
) -> DataFrame:
    """Compute registrations per model year and growth over the most recent earlier year with data."""
    count_measures = ("registrations", "bev_count", "phev_count")
    fleet_measures = (
        "unique_makes",
        "unique_models",
        "avg_range",
        "cafv_eligible_count",
    )
    growth_columns = ("prev_year_registrations", "yoy_growth_pct")
    per_year = query_metrics(
        within_range(fact, "model_year", *years),
        (*count_measures, *fleet_measures),
        ["model_year"],
    )
    return (
        period_growth(per_year, "model_year", "registrations", *growth_columns)
        .select("model_year", *count_measures, *growth_columns, *fleet_measures)
        .withColumnRenamed("cafv_eligible_count", "cafv_eligible")
    )


def make_versus_rest(fact: DataFrame, make: str | None = None) -> DataFrame:
    """One make against all others, year by year. By default it is the make with the most registrations."""
    makes = query_metrics(fact, ["registrations"], ["make"], where="make IS NOT NULL")
    top_make = (
        makes.orderBy(ranking_order("registrations", "make"))
        .limit(1)
        .select("make")
        .scalar()
    )
    is_leader = (
        F.col("make") == (top_make if make is None else F.lit(make))
    ).eqNullSafe(True)
    comparison = query_metrics(
        in_reported_years(fact).withColumn("is_leader", is_leader),
        ("registrations", "bev_count", "unique_models", "avg_range"),
        ("model_year", "is_leader"),
    )
    year_total = F.sum("registrations").over(Window.partitionBy("model_year"))
    return comparison.withColumn(
        "year_share_pct", percent(F.col("registrations"), year_total, 2)
    )
