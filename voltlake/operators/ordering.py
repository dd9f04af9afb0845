"""Ranks, running totals and lead values, computed without sending a whole table or key to a single task.

A window sends all rows of a partition key to one task. Instead, the table is range-partitioned into partitions
of similar size, so a skewed key can span several. Windows run per partition, and a summary with one row per
partition propagates values across boundaries. There are at most ``spark.sql.shuffle.partitions`` partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.operators.joins import lookup_join
from voltlake.sources.scratch import materialize

Order = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
ROWS_PER_TASK = 2**33


def ranking_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return the standard ranking order: measure descending, then tie-breakers ascending, with nulls last."""
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tie_breakers)]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank_no``. Each task emits only its local top ``k``."""
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank_no"), "*")


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group. For ``k`` up to 1000, Spark applies the limit before the shuffle."""
    ranked = df.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    )
    return ranked.where(f"rank_no <= {k}").withColumn(
        "rank_no", F.expr("CAST(rank_no AS bigint)")
    )


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition the rows. Boundaries are sampled, so materialize to keep ``_slice`` stable across reads."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )


def _with_partition_offsets(
    partitioned: DataFrame, value: Column, groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``_carried``, the group's sum over preceding partitions. At most one group spans each boundary."""
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy("_slice", *groups).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_slice", *groups, F.sum("_total").over(preceding_window).alias("_carried")
    )
    broadcast_offsets = F.broadcast(offsets.where("_carried IS NOT NULL"))
    joined = lookup_join(
        partitioned, broadcast_offsets, ["_slice", *groups], nulls_match=True
    )
    return joined.withColumn("_carried", F.coalesce("_carried", F.lit(0)))


def running_total(
    df: DataFrame,
    order_by: Order,
    value: Column,
    output_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value`` per group, including the current row. ``value`` must be non-null."""
    running_window = (
        Window.partitionBy("_slice", *groups)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _with_partition_offsets(
            _range_partition(df, [*groups, *order_by]), value, groups
        )
        .withColumn(output_col, F.sum(value).over(running_window) + F.col("_carried"))
        .drop("_slice", "_carried")
    )


def with_row_number(df: DataFrame, output_col: str, order_by: Order = ()) -> DataFrame:
    """Add consecutive 0-based row numbers, sorted by ``order_by`` (one shuffle) or in input order (no shuffle)."""
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_index = F.monotonically_increasing_id() % ROWS_PER_TASK
    partitioned = materialize(
        df.withColumns({"_slice": F.spark_partition_id(), output_col: local_index})
    )
    return (
        _with_partition_offsets(partitioned, F.lit(1))
        .withColumn(output_col, F.col(output_col) + F.col("_carried"))
        .drop("_slice", "_carried")
    )


def with_rank(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a consecutive 1-based ``rank_no`` to every row."""
    return with_row_number(df, "rank_no", order_by).select(
        F.expr("rank_no + 1 AS rank_no"), *df.columns
    )


def with_next_ids(df: DataFrame, existing: DataFrame, id_col: str) -> DataFrame:
    """Assign consecutive ids, starting after the maximum ``id_col`` in ``existing``."""
    max_id = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    return with_row_number(df, id_col).withColumn(id_col, max_id + 1 + F.col(id_col))


def with_next(
    df: DataFrame, key_col: str, order_col: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a ``next`` struct with ``order_col`` and ``extra_cols`` of the key's next row, or null for its last row."""
    partitioned = _range_partition(df, [key_col, order_col])
    row_struct = F.struct(key_col, order_col, *extra_cols)
    first_rows = partitioned.groupBy("_slice").agg(F.min(row_struct).alias("head"))
    boundary_rows = first_rows.select(
        "_slice", F.lead("head").over(Window.orderBy("_slice")).alias("_beyond")
    )
    next_row = F.coalesce(
        F.lead(row_struct).over(
            Window.partitionBy("_slice").orderBy(key_col, order_col)
        ),
        "_beyond",
    )
    return (
        partitioned.join(F.broadcast(boundary_rows), "_slice")
        .withColumn("next", next_row)
        .withColumn(
            "next", F.when(F.equal_null(f"next.{key_col}", key_col), F.col("next"))
        )
        .drop("_slice", "_beyond")
    )
