"""Queries that load the uploaded registration files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from voltlake.jobs.load import (
    load_files,
    load_landing_folder,
    load_new_files,
    stage_files,
)
from voltlake.jobs.refresh import refresh_gold, refresh_silver_registrations
from voltlake.plans.registrations import POSITIONS
from voltlake.queries.inputs import (
    RUN_TIME,
    landed_registration_files,
    create_landing_area,
    create_warehouse,
    run_clock,
    uploaded_registration_files,
)
from voltlake.sources.documents import (
    flatten_records_by_header,
    header_drift,
    stage_documents,
)
from voltlake.sources.landing import list_landing_files
from voltlake.sources.scratch import materialize
from voltlake.streaming.loads import ingest_files

log = logging.getLogger(__name__)


def landing_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the landing area with their source, month and size, to help choose which to load."""
    return list_landing_files(spark, create_landing_area(spark, data_dir))


def registration_files_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all uploaded documents and quarantine corrupt files. Return one row per document or corrupt file."""
    staged = stage_files(
        create_warehouse(spark, data_dir),
        landed_registration_files(spark, data_dir),
        RUN_TIME,
    )
    return staged.select(
        "source_file_name", "doc_index", "record_count", "is_corrupt", "loaded_at"
    )


def registration_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploaded files into an empty bronze table, and return each record with its source file and row."""
    warehouse = create_warehouse(spark, data_dir)
    row_count = load_files(
        warehouse, landed_registration_files(spark, data_dir), RUN_TIME
    )
    log.info("loaded %d rows into bronze", row_count)
    return warehouse.read("raw_registrations")


def registration_files_bind_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each record by its file's column names, so that reordered columns map to the correct fields.

    Documents with moved or missing header fields are published to the ``header_drift`` table.
    """
    warehouse = create_warehouse(spark, data_dir)
    staged = stage_files(
        warehouse, landed_registration_files(spark, data_dir), RUN_TIME
    )
    drift_count = warehouse.replace("header_drift", header_drift(staged, POSITIONS))
    log.info("%d documents have a header that moves or lacks a field", drift_count)
    return flatten_records_by_header(staged, POSITIONS)


def registration_files_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded documents with moved or missing header fields, which a positional load would misread."""
    staged = stage_documents(uploaded_registration_files(spark, data_dir), RUN_TIME)
    return header_drift(materialize(staged.drop("data", "corrupt_text")), POSITIONS)


def registration_files_auto_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing area into bronze, skipping file names already loaded, and return the appended rows."""
    warehouse = create_warehouse(spark, data_dir, "raw_registrations")
    initial_version = warehouse.version("raw_registrations")
    ingest_files(warehouse, create_landing_area(spark, data_dir), run_clock).finish()
    return warehouse.read("raw_registrations", after=initial_version)


def registrations_silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, load the new files and upsert only their rows. Return the full silver table."""
    warehouse = create_warehouse(spark, data_dir, "raw_registrations")
    refresh_silver_registrations(warehouse)
    load_new_files(warehouse, uploaded_registration_files(spark, data_dir), RUN_TIME)
    refresh_silver_registrations(warehouse)
    return warehouse.read("registrations_silver")


def registration_files_header_to_silver(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return silver after loading the new files by column name, so that shifted columns do not corrupt it."""
    warehouse = create_warehouse(spark, data_dir, "raw_registrations")
    load_landing_folder(
        warehouse, create_landing_area(spark, data_dir), RUN_TIME, by_header=True
    )
    refresh_silver_registrations(warehouse)
    return warehouse.read("registrations_silver")


def registration_files_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the new files through bronze, silver, the fact table and the marts. Return the market-share mart."""
    warehouse = create_warehouse(spark, data_dir, "raw_registrations")
    load_landing_folder(warehouse, create_landing_area(spark, data_dir), RUN_TIME)
    refresh_silver_registrations(warehouse)
    refresh_gold(warehouse)
    return warehouse.read("registrations_by_make_model")
