"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def _common_types(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> dict[str, DataType]:
    """Return the type Spark coerces each join key to, since equal values of different types hash differently."""
    if any(df.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        df = df.select(*keys).union(lookup.select(*keys))
    return {key: df.schema[key].dataType for key in keys}


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a large DataFrame to a lookup table that has one or a few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small. Otherwise it splits skewed
    partitions across tasks, but only if both sides come directly from a shuffle, which is not the case for a
    table just aggregated by the same keys. Adding the key hash to the join condition forces that shuffle.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    key_types = _common_types(df, lookup, keys)
    left_hash = F.xxhash64(*[F.col(key).cast(key_types[key]) for key in keys])
    hash_matches = left_hash == F.xxhash64(
        *[F.col(right_keys[key]).cast(key_types[key]) for key in keys]
    )
    key_matches = [
        F.expr(f"`{key}` {'<=>' if nulls_match else '='} `{right_keys[key]}`")
        for key in keys
    ]
    return df.join(
        lookup.withColumnsRenamed(right_keys), [hash_matches, *key_matches], how
    ).drop(*right_keys.values())
