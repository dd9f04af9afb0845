"""Parquet tables with declared schemas, read as a batch or as a stream."""

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from voltlake.schemas import SCHEMAS
from voltlake.sources.location import Location


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader that picks up new files of any age. Spark's default ``maxFileAge`` is one week."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder. A path to a single file produces one micro-batch."""
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"{name} is not at {location}")
    # The file source only accepts folders and globs, so pass a single file as a glob that matches only that file.
    source_path = (
        f"{location.parent}/{{{location.name}}}"
        if location.is_file()
        else str(location)
    )
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(source_path)
    )


def write_table(df: DataFrame, path: str, *partition_by: str) -> int:
    """Write Parquet to a new folder and return the row count, computed in the same pass."""
    observation = Observation()
    df.observe(observation, F.expr("count(*) AS row_count")).write.parquet(
        path, partitionBy=partition_by or None
    )
    return observation.get["row_count"]


def create_literal_table(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )
