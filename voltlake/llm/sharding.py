"""Deterministic shuffling into shards, using a Feistel permutation of the row numbers.

The network's domain size is the row count rounded up to a perfect square. Out-of-range values are permuted again
until they fall in range, a technique known as cycle walking (Black and Rogaway, CT-RSA 2002). The permutation and
its inverse are native Spark expressions, so a row number can be mapped to its shard and slot, or back, using
only the row count and the seed.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.operators.ordering import with_row_number

FEISTEL_ROUNDS = 8

# A cycle walk is bounded by the number of out-of-range values. Once there are this many, each extra step has a
# probability below 1/15, so this limit is practically never reached. Exhausting it raises an error.
MAX_CYCLE_WALK_STEPS = 64


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers in ``[0, size)``."""

    size: int
    seed: int = 0

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _network(self, index: Column, direction: int) -> Column:
        radix = F.lit(self._side).cast("bigint")

        def apply_round(state: Column, round_key: Column) -> Column:
            left = F.call_function("div", state, radix)
            right = state % radix
            source, target = (right, left) if direction > 0 else (left, right)
            target = F.pmod(
                target
                + direction
                * F.pmod(F.xxhash64(source, round_key, F.lit(self.seed)), radix),
                radix,
            )
            return source * radix + target if direction > 0 else target * radix + source

        return F.aggregate(
            F.lit(list(range(FEISTEL_ROUNDS))[::direction]), index, apply_round
        )

    def _walk(self, index: Column, direction: int) -> Column:
        max_extra_steps = min(self._side**2 - self.size, MAX_CYCLE_WALK_STEPS)
        return F.aggregate(
            F.array_repeat(F.lit(0), max_extra_steps),
            self._network(index.cast("bigint"), direction),
            lambda acc, _: F.when(acc < self.size, acc).otherwise(
                self._network(acc, direction)
            ),
            lambda acc: F.when(
                acc >= self.size, F.raise_error("the cycle walk did not end")
            ).otherwise(acc),
        )

    def apply(self, index: Column) -> Column:
        return self._walk(index, 1)

    def invert(self, index: Column) -> Column:
        return self._walk(index, -1)


def _content_hash(docs: DataFrame) -> Column:
    """Hash the ``row`` struct, via JSON if it contains maps or variants, which Spark cannot hash directly."""
    needs_json = any(
        type_name in docs.schema.simpleString() for type_name in ("map<", "variant")
    )
    return F.xxhash64(F.to_json("row") if needs_json else "row")


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns. Shard sizes differ by at most one row.

    Rows are numbered by ``doc_id`` (nulls first), then by content hash, so the result is independent of input
    partitioning. Duplicate rows each get their own slot. Slots are consecutive and start at 0.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    # The last sort key, the partition ID, spreads heavily duplicated rows across tasks to reduce skew.
    df = docs.select(F.struct("*").alias("row"), F.spark_partition_id().alias("task"))
    df = with_row_number(
        df, "number", [F.col("row.doc_id"), _content_hash(docs), "task"]
    )
    position = Permutation(df.count(), seed).apply(F.col("number"))
    sharded_row = (
        F.col("row")
        .withField("row_number", F.col("number"))
        .withField("shard", F.expr(f"CAST(position % {n_shards} AS int)"))
        .withField("slot", F.expr(f"position DIV {n_shards}"))
    )
    return (
        df.withColumn("position", position)
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def row_number_at(
    shard: Column, slot: Column, n_rows: int, n_shards: int, seed: int = 0
) -> Column:
    """Return the row number that :func:`assign_shards` maps to a shard and slot, for resuming or auditing a run."""
    return Permutation(n_rows, seed).invert(slot * n_shards + shard)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Reading a shard's files by name gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
