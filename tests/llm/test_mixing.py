import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import read_rows, create_partitioned_df
from tests.support import executed_plan, collect_sorted_rows, session_settings
from voltlake.llm.mixing import (
    sample_mix,
    build_mix_schedule,
    plan_mix,
    compute_source_targets,
    with_copy_counts,
)
from voltlake.llm.queries import source_mix

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_source_targets(
    totals: Counter, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: (budget - sum(capped.values()))
            * uncapped[source]
            / sum(uncapped.values())
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * totals[source]
            for source in uncapped
            if shares[source] > max_epochs * totals[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_default_mix_meets_redistributed_targets(spark, corpus_dir):
    input_rows = read_rows(corpus_dir, "documents")
    sizes = {
        row["doc_id"]: len(re.findall(r"[^ \t-\r]+", row["text"] or ""))
        for row in input_rows
    }
    totals, sampled_tokens = Counter(), Counter()
    for row in input_rows:
        totals[row["source"]] += sizes[row["doc_id"]]
    sources = sorted(totals, key=lambda source: (source is None, source))
    budget = 1.5 * totals.total()
    targets = reference_source_targets(
        totals,
        {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)},
        budget,
        2,
    )

    mix = source_mix(spark, corpus_dir)
    assert not re.search("Python|Arrow", executed_plan(mix))
    assert sorted(row.doc_id for row in mix.collect()) == sorted(sizes)
    for row in mix.collect():
        assert (row.size, row.source_size) == (sizes[row.doc_id], totals[row.source])
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_tokens[row.source] += row.taken
    assert budget - max(sizes.values()) < sampled_tokens.total() <= budget
    assert all(
        abs(sampled_tokens[source] - targets[source]) <= max(sizes.values())
        for source in sources
    )


def test_every_schedule_prefix_respects_weights_when_a_source_spans_partitions(spark):
    sizes = create_partitioned_df(
        spark,
        [(n, "hot" if n % 3 else None, 1 + n % 7) for n in range(900)],
        SIZES_SCHEMA,
    )
    weights = create_partitioned_df(spark, [("hot", 3.0), (None, 1.0)], WEIGHTS_SCHEMA)
    with session_settings(spark, NO_COALESCE_CONF):
        targets = compute_source_targets(sizes, weights, 4000, 2)
        schedule = (
            build_mix_schedule(sizes, targets, 2).orderBy("tokens_so_far").collect()
        )
    scheduled_tokens = Counter()
    for entry in schedule:
        scheduled_tokens[entry.source] += entry.size
        assert entry.tokens_so_far == scheduled_tokens.total()
        assert entry.finish_time == pytest.approx(
            scheduled_tokens[entry.source] / (3000 if entry.source else 1000)
        )
        assert abs(scheduled_tokens["hot"] - 0.75 * scheduled_tokens.total()) <= 7
    assert 4000 - 7 < scheduled_tokens.total() <= 4000

    plan = plan_mix(sizes.repartition(5), weights, 4000, 2)
    assert collect_sorted_rows(
        sample_mix(sizes, plan, F.col("size") > 0), "doc_id"
    ) == sorted((entry.doc_id,) for entry in schedule)


def test_handles_edge_case_rows_and_budget_exceeding_corpus_size(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 3),
        (2, "a", None),
        (3, "a", 0),
        (4, "unlisted", 9),
        (5, "empty", 0),
    ]
    sizes = create_partitioned_df(spark, rows, SIZES_SCHEMA).withColumns(
        {"plan": F.lit("mine"), "target": F.lit("old")}
    )
    plan = plan_mix(
        sizes,
        create_partitioned_df(
            spark, [("a", 1.0), ("a", None), ("empty", 1.0)], WEIGHTS_SCHEMA
        ),
        1000,
        2,
    )
    result_df = with_copy_counts(sizes, plan)
    assert collect_sorted_rows(result_df, "doc_id", "copies") == [
        (None, 2),
        (1, 2),
        (1, 2),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 0),
    ]
    assert set(collect_sorted_rows(result_df, "plan", "target")) == {
        ("mine", 26.0),
        ("mine", 0.0),
    }
