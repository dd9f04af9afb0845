"""Queries for gold marts, dashboard KPIs and ad-hoc metrics."""

from pyspark.sql import DataFrame, SparkSession

from voltlake.plans import answers, coverage, dashboard, marts
from voltlake.plans.measures import query_metrics
from voltlake.queries.inputs import (
    build_station_dimension,
    build_fact,
    publish_and_read,
    table,
)


def registrations_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the adoption mart by state, county and city."""
    return publish_and_read(
        "registrations_by_region", marts.by_region(build_fact(spark, data_dir))
    )


def registrations_by_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of market share, reach, range and price by make, model and vehicle type."""
    return publish_and_read(
        "registrations_by_make_model", marts.by_make_model(build_fact(spark, data_dir))
    )


def registrations_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registrations of every known make, over all its models and types."""
    return dashboard.registrations_by_make(
        marts.by_make_model(build_fact(spark, data_dir))
    )


def registrations_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart of registrations and their growth per model year from 2010 to 2025."""
    return publish_and_read(
        "registrations_yearly_growth", marts.yearly_growth(build_fact(spark, data_dir))
    )


def charging_coverage(
    spark: SparkSession, data_dir: str, ports_once: bool = False
) -> DataFrame:
    """Build the coverage mart, comparing each region's vehicle count with the stations in its city."""
    coverage_df = coverage.charging_coverage(
        build_fact(spark, data_dir),
        build_station_dimension(spark, data_dir),
        ports_once,
    )
    return publish_and_read("charging_coverage", coverage_df)


def charging_coverage_ports_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coverage mart counting each station's ports only once, which reveals underserved regions."""
    return charging_coverage(spark, data_dir, ports_once=True)


def charging_coverage_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vehicle and charging port counts per postal code."""
    return coverage.coverage_by_postal_code(
        build_fact(spark, data_dir), build_station_dimension(spark, data_dir)
    )


def registration_station_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each registration with charging availability in its city."""
    return coverage.station_access(
        build_fact(spark, data_dir), build_station_dimension(spark, data_dir)
    )


def cities_without_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that have registered vehicles but no station."""
    return coverage.cities_without_stations(
        build_fact(spark, data_dir), build_station_dimension(spark, data_dir)
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs: total vehicles, BEV share, peak growth and average range."""
    fact_df = build_fact(spark, data_dir)
    return dashboard.headline_kpis(
        marts.by_region(fact_df), marts.yearly_growth(fact_df)
    )


def dashboard_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations, vehicle types, growth and range, ordered by model year."""
    return dashboard.growth_trend(marts.yearly_growth(build_fact(spark, data_dir)))


def dashboard_top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 regions by vehicle count."""
    return dashboard.top_regions(marts.by_region(build_fact(spark, data_dir)))


def dashboard_top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 models by registration count, with their overall market share."""
    return dashboard.top_models(marts.by_make_model(build_fact(spark, data_dir)))


def dashboard_top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten makes with the most registrations."""
    return dashboard.top_makes(marts.by_make_model(build_fact(spark, data_dir)))


def dashboard_coverage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions that have at least one station by vehicles per station."""
    return dashboard.coverage_ranking(
        coverage.charging_coverage(
            build_fact(spark, data_dir), build_station_dimension(spark, data_dir)
        )
    )


def metrics_make_versus_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the leading make with all other makes by year."""
    return marts.make_versus_rest(build_fact(spark, data_dir))


def metrics_by_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate BEV metrics by utility area and legislative district for grid planning."""
    return query_metrics(
        build_fact(spark, data_dir),
        (
            "registrations",
            "cafv_eligible_count",
            "unique_makes",
            "avg_range",
            "avg_msrp",
            "market_share_pct",
        ),
        by=("state", "electric_utility", "legislative_district"),
        where="ev_type_short = 'BEV'",
    )


def metrics_region_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up regional adoption with county and state subtotals and a grand total."""
    return marts.region_subtotals(build_fact(spark, data_dir))


def analyst_questions(
    spark: SparkSession, data_dir: str, questions: tuple[str, ...] = ()
) -> DataFrame:
    """Answer ``questions`` (default: the ``asked_questions`` table) from gold. Unclear questions are declined."""
    questions_df = (
        answers.numbered_questions(spark, questions)
        if questions
        else table(spark, data_dir, "asked_questions")
    )
    return answers.answer_questions(
        questions_df,
        build_fact(spark, data_dir),
        build_station_dimension(spark, data_dir),
    )
