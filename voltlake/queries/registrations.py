"""Queries that build the silver and gold registration tables or profile bronze."""

from pyspark.sql import DataFrame, SparkSession

from voltlake.plans import profiling
from voltlake.plans.registrations import (
    clean_registrations,
    clean_registrations_by_vehicle,
    dim_models,
)
from voltlake.queries.inputs import (
    build_fact,
    create_warehouse,
    publish_and_read,
    read_input_stream,
    table,
)
from voltlake.sources.export import export_table
from voltlake.sources.scratch import new_scratch_path
from voltlake.streaming.derived import maintain_silver_registrations


def registrations_silver(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the latest record per VIN and model year, cast and cleaned. ``strict`` fails on invalid values."""
    return publish_and_read(
        "registrations_silver",
        clean_registrations(table(spark, data_dir, "raw_registrations"), strict),
    )


def registrations_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update silver registrations from a stream of bronze rows."""
    warehouse = create_warehouse(spark, data_dir)
    maintain_silver_registrations(
        warehouse, read_input_stream(spark, data_dir, "raw_registrations")
    ).finish()
    return warehouse.read("registrations_silver")


def registrations_by_vehicle_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver deduplicated by registry ID, so vehicles that share a VIN prefix remain distinct."""
    return clean_registrations_by_vehicle(table(spark, data_dir, "raw_registrations"))


def registrations_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold fact table from silver, adding an abbreviated vehicle type and a clean-fuel flag."""
    return publish_and_read("registrations_fact", build_fact(spark, data_dir))


def fact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table as plain Parquet and read it back as an external engine would."""
    export_dir = f"{new_scratch_path(spark, 'exports')}/registrations_fact"
    export_table(build_fact(spark, data_dir), export_dir)
    return spark.read.parquet(export_dir)


def vehicle_model_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model dimension: one row per make, model and vehicle type, with a deterministic surrogate key."""
    return publish_and_read(
        "vehicle_model_dimension", dim_models(build_fact(spark, data_dir))
    )


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five raw records and the row count for spot-checking a load."""
    return profiling.preview(table(spark, data_dir, "raw_registrations"))


def bronze_width_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column counts per load, flagging schema drift from the expected 25 columns."""
    return profiling.width_drift(table(spark, data_dir, "raw_registrations"))


def bronze_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness, length and approximate cardinality for each field position in the raw records."""
    return profiling.position_profile(table(spark, data_dir, "raw_registrations"))


def duplicate_vin_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (VIN, model year) pairs in bronze."""
    return profiling.repeated_vin_years(table(spark, data_dir, "raw_registrations"))


def distinct_vins_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct vehicle count per region directly from bronze."""
    return profiling.vins_per_place(table(spark, data_dir, "raw_registrations"))


def distinct_vins_to_date_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distinct vehicle count per state and load date."""
    return profiling.vins_to_date(table(spark, data_dir, "raw_registrations"))


def range_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of electric range per model year and vehicle type."""
    return profiling.range_quantiles(build_fact(spark, data_dir))


def vehicle_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registry IDs linked by shared VINs, where neither key uniquely identifies a vehicle."""
    return profiling.identity_groups(table(spark, data_dir, "raw_registrations"))
