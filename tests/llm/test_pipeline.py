"""End-to-end pipeline tests, plus operator contracts for empty tables and conflicting column names."""

import inspect
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    read_rows,
    create_partitioned_df,
)
from tests.support import collect_sorted_rows, collect_sorted_values
from voltlake.llm import queries
from voltlake.llm.licenses import scan_licenses
from voltlake.llm.main_text import extract_main_text
from voltlake.llm.quality_classifier import with_statistics
from voltlake.llm.quality_rules import judge_quality, filter_by_quality
from voltlake.llm.recipe import read_corpus_table
from voltlake.llm.repeated_passages import remove_repeats
from voltlake.llm.token_counts import count_tokens
from voltlake.llm.vocabularies import tokenizer_path
from voltlake.sources.scratch import materialize, get_shared_folder

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]
CONFLICTING_COLUMNS = "row result chosen plan size kept n_words script block start label task number position _slice Text_Hash"


def with_conflicting_columns(docs):
    return docs.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS.split(), "a.b"]}
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_empty_result(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize(
    "operator",
    [
        judge_quality,
        with_statistics,
        scan_licenses,
        remove_repeats,
        lambda docs: extract_main_text(docs.withColumn("html", F.col("text"))),
        lambda docs: count_tokens(docs, tokenizer_path(queries.COUNTING_TOKENIZER)),
    ],
)
def test_operators_preserve_row_count_on_edge_cases(spark, operator):
    docs = create_partitioned_df(
        spark, [(doc_id, text) for text in EDGE_CASE_TEXTS for doc_id in (None, 1, 1)]
    )
    invalid_utf8_df = docs.limit(1).withColumn(
        "text", F.expr("CAST(X'61FF80E2' AS string)")
    )
    result_df = operator(with_conflicting_columns(docs.union(invalid_utf8_df)))
    assert len(result_df.drop("text", "html").collect()) == docs.count() + 1
    assert len(operator(docs.where("text IS NULL")).collect()) == 3


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    sample_df = filter_by_quality(
        read_corpus_table(spark, sample_dir, "documents")
    ).where("n_chars > 2000 AND lang = 'en'")
    words = " ".join(
        collect_sorted_values(sample_df.select("text").distinct(), "text")[::10]
    ).split()[::-1]
    clean_texts = [" ".join(words[n::12][:200]) for n in range(12)]
    rows = [
        (n, text, "en", (None, "a", "b")[n % 3])
        for n, text in enumerate(clean_texts[:11])
    ]
    contaminated_text = (
        f"{clean_texts[11]} {read_rows(sample_dir, 'benchmark')[0]['text']}"
    )
    rows += [
        rows[0],
        (20, clean_texts[1]),
        (21, replace_random_words(clean_texts[2], 1, 1)),
        (22, contaminated_text),
        *((30, text) for text in EDGE_CASE_TEXTS),
    ]

    outputs = [with_conflicting_columns(create_partitioned_df(spark, rows))]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], sample_dir)))
    input_df, filtered_df, deduplicated_df, decontaminated_df, mixed_df, sharded_df = (
        outputs
    )
    assert collect_sorted_values(filtered_df, "doc_id") == [0, *range(11), 20, 21, 22]
    assert collect_sorted_values(deduplicated_df, "doc_id") == [*range(11), 22]
    assert collect_sorted_values(decontaminated_df, "doc_id") == [*range(11)]
    assert mixed_df.count() == 16 and mixed_df.subtract(decontaminated_df).isEmpty()
    assert all(output.columns == input_df.columns for output in outputs[:-1])
    assert collect_sorted_rows(
        sharded_df.drop("row_number", "shard", "slot")
    ) == collect_sorted_rows(mixed_df)
    assert collect_sorted_rows(sharded_df, "slot", "shard") == [
        divmod(position, 8) for position in range(16)
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_edge_cases(spark, sample_dir, name, stage):
    docs = with_conflicting_columns(
        create_partitioned_df(
            spark,
            [(doc_id, text) for text in EDGE_CASE_TEXTS for doc_id in (None, 1, 1, 2)],
        )
    )
    result_df = materialize(stage(spark, docs, sample_dir)).drop(
        "row_number", "shard", "slot"
    )
    assert not result_df.isEmpty() and result_df.subtract(docs).isEmpty()


def test_run_cleans_up_intermediate_tables(spark, sample_dir):
    scratch_dir = Path(get_shared_folder(spark)) / "voltlake"
    existing_tables = set(scratch_dir.glob("scratch-*"))
    sharded_df = corpus_pipeline.run(spark, sample_dir)
    assert len(set(scratch_dir.glob("scratch-*")) - existing_tables) == 1
    assert max(collect_sorted_values(sharded_df.groupBy("text").count(), "count")) == 2
    assert sharded_df.join(
        queries.benchmark_contamination(spark, sample_dir).where("contaminated"),
        "doc_id",
    ).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, warehouse, sample_dir, monkeypatch
):
    def failing_stage(*_):
        raise OSError("made up for the test")

    stages = corpus_pipeline.STAGES
    expected = collect_sorted_rows(
        corpus_pipeline.run(spark, sample_dir), "doc_id", "shard", "slot"
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*stages[:2], *((name, failing_stage) for name, _ in stages[2:])],
    )
    with pytest.raises(OSError, match="made up"):
        corpus_pipeline.run_resumable(warehouse, sample_dir)
    assert warehouse.tables() == ["near_dedup", "quality_rules"]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:2]), *stages[2:]],
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.run_resumable(warehouse, sample_dir),
            "doc_id",
            "shard",
            "slot",
        )
        == expected
    )
    assert warehouse.progress("sharding") == len(expected)
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_resumable(warehouse, f"{sample_dir}/elsewhere")
