"""Snapshots of a relational source table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_source_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    schema: str,
    connections: int = 16,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a full table over JDBC, range-partitioned on its numeric key and cast to the given schema.

    The key's bounds are computed in the database. They only set the partition stride and do not filter rows.
    Pass credentials and other JDBC settings in ``options``.
    """
    # Without preferTimestampNTZ, timezone-naive source timestamps would be shifted to the session time zone.
    jdbc_options = {
        "url": url,
        "fetchsize": "10000",
        "preferTimestampNTZ": "true",
        **(options or {}),
    }
    bounds_query = f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}"
    lower_bound, upper_bound = (
        spark.read.format("jdbc").load(query=bounds_query, **jdbc_options).first()
    )
    if lower_bound is not None:
        jdbc_options |= {
            "partitionColumn": key,
            "lowerBound": int(lower_bound),
            "upperBound": int(upper_bound),
            "numPartitions": connections,
        }
    df = spark.read.format("jdbc").load(dbtable=table, **jdbc_options)
    fields = StructType.fromDDL(schema)
    return df.select(
        *[df[field.name].cast(field.dataType).alias(field.name) for field in fields]
    )
