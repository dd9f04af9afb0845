import random

import pytest
from pyspark import Broadcast, SparkContext

from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    generate_text,
    create_partitioned_df,
)
from tests.support import collect_sorted_rows
from voltlake.llm.decontamination import decontaminate, find_contamination
from voltlake.llm.identity import filter_documents, select_keyed_texts
from voltlake.llm.inverted_index import build_index, find_phrases
from voltlake.llm.queries import benchmark_contamination
from voltlake.sources.scratch import materialize


def minimal_spans(
    words: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    def contains_phrase(start: int, end: int) -> bool:
        remaining = iter(words[start:end])
        return all(word in remaining for word in phrase)

    spans = [
        (a, b)
        for a in range(len(words))
        for b in range(a + 1, min(a + len(phrase) + slop, len(words)) + 1)
    ]
    return [
        (a, b)
        for a, b in spans
        if contains_phrase(a, b)
        and not contains_phrase(a + 1, b)
        and not contains_phrase(a, b - 1)
    ]


def test_contamination_matches_reference_sql(spark, corpus_dir):
    result_df = benchmark_contamination(spark, corpus_dir)
    assert_matches_corpus_sql(result_df, "benchmark_contamination", corpus_dir)
    assert 0 < result_df.where("contaminated").count() < result_df.count() / 4


@pytest.mark.parametrize("slop", [0, 3])
def test_phrase_search_across_segments_and_blocks_matches_brute_force(spark, slop):
    rng = random.Random(1)
    texts = [
        rng.choices("abcdef", [8, 4, 2, 1, 1, 0.2], k=rng.randrange(40))
        for _ in range(60)
    ]
    phrases = [rng.choices("abcdefg", k=rng.randrange(5)) for _ in range(60)] + [
        list("aaaa"),
        list("abab"),
    ]
    index = materialize(
        build_index(
            documents(spark, [" ".join(words) for words in texts]), segment_bytes=500
        )
    )
    phrase_rows = [(str(phrase_id), words) for phrase_id, words in enumerate(phrases)]
    phrases_df = create_partitioned_df(
        spark, phrase_rows, "phrase_id string, words array<string>"
    )
    expected = [
        (doc_id, str(phrase_id), *span)
        for doc_id, words in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for span in minimal_spans(words, phrase, slop)
    ]
    assert index.select("segment").distinct().count() > 5
    matches_df = find_phrases(index, phrases_df, slop, block_words=50)
    assert collect_sorted_rows(
        matches_df, "doc_id", "phrase_id", "start", "end"
    ) == sorted(expected)


def test_passage_with_inserted_word_matches_only_with_slop(spark):
    words = generate_text(1, 12).split()
    benchmark = create_partitioned_df(
        spark, [(5, " ".join(words))], "item_id bigint, text string"
    )
    docs = documents(
        spark,
        [
            " ".join([*words[:6], "padding", *words[6:]]),
            " ".join(words[:6]),
            " ".join(words[6:]),
        ],
    )
    assert collect_sorted_rows(
        find_contamination(docs, benchmark), "doc_id", "n_hit"
    ) == [(0, 0), (1, 0), (2, 0)]
    assert collect_sorted_rows(
        find_contamination(docs, benchmark, slop=1), "doc_id", "n_hit"
    ) == [(0, 13), (1, 0), (2, 0)]


def test_decontaminate_filters_by_text_with_duplicate_and_null_ids(spark):
    leaked_text = generate_text(1, 20)
    clean_text = generate_text(2, 20)
    benchmark = create_partitioned_df(
        spark, [(None, leaked_text)], "item_id bigint, text string"
    )
    docs = create_partitioned_df(
        spark,
        [
            (1, leaked_text),
            (1, clean_text),
            (1, clean_text),
            (None, leaked_text),
            (None, clean_text),
            (2, None),
        ],
    )
    actual = collect_sorted_rows(decontaminate(docs, benchmark), "doc_id", "text")
    assert actual == [(None, clean_text), (1, clean_text), (1, clean_text), (2, None)]
    assert decontaminate(docs, benchmark.limit(0)).count() == 6


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_filter_documents_is_consistent_with_and_without_broadcast(
    spark, max_broadcast
):
    docs = create_partitioned_df(spark, [(1, "a"), (1, "b"), (None, "a"), (2, None)])
    selected_df = select_keyed_texts(docs).where("text <> 'b'")
    assert collect_sorted_rows(
        filter_documents(docs, selected_df, False, max_broadcast), "doc_id", "text"
    ) == [(1, "b")]
    assert filter_documents(docs, selected_df, True, max_broadcast).count() == 3


def test_each_phrase_broadcast_is_destroyed_before_the_next_is_created(
    spark, monkeypatch
):
    def spy_on(cls: type, method_name: str) -> None:
        method = getattr(cls, method_name)
        monkeypatch.setattr(
            cls, method_name, lambda *args: calls.append(method_name) or method(*args)
        )

    calls = []
    index = materialize(
        build_index(documents(spark, [" ".join(f"w{n}" for n in range(12))]))
    )
    phrases_df = spark.range(12).selectExpr(
        "id AS phrase_id", "array('w' || id) AS words"
    )
    spy_on(SparkContext, "broadcast")
    spy_on(Broadcast, "destroy")
    assert collect_sorted_rows(
        find_phrases(index, phrases_df, block_words=5), "phrase_id", "start"
    ) == [(n, n) for n in range(12)]
    assert calls == ["broadcast", "destroy"] * 3
