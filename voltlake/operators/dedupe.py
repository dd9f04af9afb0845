"""Duplicate detection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with nulls sorting lowest. Null keys are grouped together.

    The remaining columns break ties, so the result does not depend on input order. With partial aggregation,
    each task shuffles at most one row per key, even for skewed keys.
    """
    sort_key = F.struct(
        *order_by, *[column for column in df.columns if column not in order_by]
    )
    latest = df.groupBy(*keys).agg(F.max(sort_key).alias("winner"))
    return latest.selectExpr(*[f"winner.`{column}`" for column in df.columns])


def duplicate_groups(
    df: DataFrame, keys: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Return the duplicate keys, with their ``n_records`` and any additional aggregates."""
    return (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS n_records"), *aggs)
        .where("n_records > 1")
    )
