"""Shared query helpers: the run timestamp, input table readers and scratch warehouse setup."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from voltlake.jobs.load import REGISTRATIONS_FOLDER
from voltlake.plans.registrations import clean_registrations, fact_registrations
from voltlake.plans.stations import clean_stations, dim_stations
from voltlake.sources.landing import land_uploads, read_landing_files, read_uploads
from voltlake.sources.scratch import new_scratch_path
from voltlake.sources.tables import read_table, stream_table
from voltlake.sources.warehouse import Warehouse

# As-of timestamp for all queries. Fixed so that results are reproducible.
RUN_TIME = datetime(2026, 6, 1)


def run_clock() -> datetime:
    return RUN_TIME


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name), name)


def read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), name)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_registrations(table(spark, data_dir, "raw_registrations"))


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_registrations(build_silver(spark, data_dir))


def build_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_stations(clean_stations(table(spark, data_dir, "station_state")))


def create_landing_area(spark: SparkSession, data_dir: str) -> str:
    """Write pending uploads to a new landing area and return its root path."""
    root = new_scratch_path(spark, "landing")
    land_uploads(table(spark, data_dir, "registration_files"), root)
    return root


def landed_registration_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_files(
        spark, create_landing_area(spark, data_dir), REGISTRATIONS_FOLDER
    )


def uploaded_registration_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read registration files directly from the uploads table, for queries that do not need a landing area."""
    return read_uploads(
        table(spark, data_dir, "registration_files"), REGISTRATIONS_FOLDER
    )


def create_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: str
) -> Warehouse:
    """Create a warehouse seeded with the named input tables, without copying their data."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    with warehouse.release() as draft:
        for name in seed_tables:
            draft.adopt(name, table_path(data_dir, name))
    return warehouse


def publish_and_read(name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as a table in a new warehouse and read it back."""
    warehouse = Warehouse(
        df.sparkSession, new_scratch_path(df.sparkSession, "warehouse")
    )
    warehouse.replace(name, df)
    return warehouse.read(name)
