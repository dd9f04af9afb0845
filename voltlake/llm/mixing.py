"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, SIGCOMM 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its source's
cumulative token count, including that document, divided by the source's target. When sorted by finish time,
every prefix contains the sources in their target proportions. The mix is the prefix that fits the token budget.

Only ids and sizes are sorted, and running totals are computed over range partitions, so source sizes can be
arbitrarily skewed. The implementation uses only DataFrame expressions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.tasks import unused_column_name
from voltlake.operators.joins import lookup_join
from voltlake.operators.ordering import with_row_number, running_total
from voltlake.sources.scratch import materialize, materialized


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` by cycling through ``weight_cycle``, with sources in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), "place", [F.asc_nulls_last("source")]
    )
    weight = F.get(
        F.lit([float(value) for value in weight_cycle]),
        (F.col("place") % len(weight_cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def _size() -> Column:
    return F.greatest(F.col("size").cast("bigint"), F.lit(0))


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, token_budget: float, max_epochs: float
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target``, its weighted share of the token budget.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by water-filling.
    Sources saturate in order of capacity per unit weight. Treating each prefix of that order as saturated gives
    a candidate allocation per unit weight for the remaining sources, and the correct value is the maximum.
    """
    totals = doc_sizes.groupBy("source").agg(F.sum(_size()).alias("source_size"))
    weighted = lookup_join(
        totals,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
        "left",
        True,
    )
    sources = weighted.withColumns(
        {
            "weight": F.greatest("weight", F.lit(0.0)),
            "room": F.col("source_size") * float(max_epochs),
        }
    ).withColumn("room", F.expr("if(weight > 0, room, 0)"))
    saturation_order = [F.try_divide("room", "weight"), F.col("source")]
    sources = running_total(sources, saturation_order, F.col("room"), "room_so_far")
    sources = running_total(
        sources,
        [key.desc() for key in saturation_order],
        F.col("weight"),
        "weight_left",
    )
    tokens_per_weight = sources.agg(
        F.max(
            F.try_divide(
                F.lit(token_budget) - F.col("room_so_far") + F.col("room"),
                "weight_left",
            )
        )
    )
    return sources.select(
        "source",
        "source_size",
        F.least("room", tokens_per_weight.scalar() * F.col("weight")).alias("target"),
    )


def _sampling_order_key(epoch: Column, seed: Column | int) -> Column:
    """Build the sort key for documents within a source: epoch, seeded hash, then document id."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        epoch.alias("epoch"),
        F.xxhash64(doc_id, epoch, F.lit(seed)).alias("lot"),
        doc_id.alias("doc_id"),
    )


def build_mix_schedule(
    doc_sizes: DataFrame, targets: DataFrame, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Build the mix schedule: ``source``, ``doc_id``, ``size``, ``turn``, ``finish_time`` and ``tokens_so_far``.

    Sorting by ``tokens_so_far`` gives the training order. The schedule ends at the last complete document that
    fits within the sum of the targets.
    """
    entries = (
        doc_sizes.groupBy("source", "doc_id")
        .agg(F.sum(_size()).alias("size"))
        .where("size > 0")
    )
    entries = lookup_join(
        entries, targets.where("target > 0"), ["source"], "inner", nulls_match=True
    )
    # Queue one epoch beyond the target to fill any budget that other sources leave unused.
    last_epoch = F.least(
        F.lit(math.ceil(max_epochs) - 1),
        F.expr("CAST(ceil(target / source_size) AS int)"),
    )
    queued = entries.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
    queued = queued.withColumn("turn", _sampling_order_key(F.col("epoch"), seed))
    finish_times = (
        running_total(queued, ["turn"], F.col("size"), "served", groups=["source"])
        .where(F.col("served") <= F.col("source_size") * max_epochs)
        .selectExpr(
            "source", "doc_id", "size", "turn", "served / target AS finish_time"
        )
    )
    schedule = running_total(
        finish_times, ["finish_time", "source", "turn"], F.col("size"), "tokens_so_far"
    )
    return schedule.where(
        F.col("tokens_so_far") <= targets.agg(F.round(F.sum("target"), 3)).scalar()
    )


@materialized
def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    token_budget: float,
    max_epochs: float = 1,
    seed: int = 0,
) -> DataFrame:
    """Plan a mix of ``(doc_id, source, size)`` rows within a token budget, using ``(source, weight)`` weights.

    Returns one row per source with ``source_size``, ``target``, ``seed`` and ``last_turn``, the sort key of its
    last scheduled document. Null is treated as a regular source. Sources without a positive weight and documents
    without a positive size are not sampled. Rows with the same source and id are sampled together.
    """
    targets = materialize(
        compute_source_targets(doc_sizes, weights, token_budget, max_epochs)
    )
    cutoffs = (
        build_mix_schedule(doc_sizes, targets, max_epochs, seed)
        .groupBy("source")
        .agg(F.max("turn").alias("last_turn"))
    )
    return lookup_join(targets, cutoffs, ["source"], nulls_match=True).withColumn(
        "seed", F.lit(seed)
    )


def _join_mix_plan(docs: DataFrame, plan: DataFrame) -> tuple[DataFrame, str, Column]:
    """Join the plan by source as a struct column. Return the result, that column's name and a copy count expression."""
    plan_col_name = unused_column_name(docs, "plan")
    source_plan = F.col(plan_col_name)
    joined = docs.join(
        plan.select(F.struct("*").alias(plan_col_name)),
        source_plan["source"].eqNullSafe(F.col("source")),
        "left",
    )
    cutoff = source_plan["last_turn"]
    copies = cutoff["epoch"] + (
        _sampling_order_key(cutoff["epoch"], source_plan["seed"]) <= cutoff
    ).cast("int")
    return joined, plan_col_name, F.coalesce(copies, F.lit(0))


def with_copy_counts(doc_sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times each row is sampled."""
    joined, plan_col_name, copies = _join_mix_plan(doc_sizes, plan)
    plan_columns = {
        column: F.col(plan_col_name)[column] for column in ("source_size", "target")
    }
    return joined.withColumns(
        plan_columns | {"copies": F.when(_size() > 0, copies).otherwise(0)}
    ).drop(plan_col_name)


def sample_mix(docs: DataFrame, plan: DataFrame, has_tokens: Column) -> DataFrame:
    """Emit each row that has tokens, unchanged, once per sampled copy. Texts are joined only to the small plan table."""
    joined, plan_col_name, copies = _join_mix_plan(docs.where(has_tokens), plan)
    return joined.withColumn(
        plan_col_name, F.explode(F.array_repeat(F.lit(True), copies))
    ).drop(plan_col_name)
