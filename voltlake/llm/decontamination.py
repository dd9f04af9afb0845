"""Detect and remove training documents that overlap with benchmark items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.identity import filter_documents
from voltlake.llm.inverted_index import build_index, find_phrases, indexed_documents
from voltlake.llm.words import normalized_words
from voltlake.sources.scratch import materialize, materialized

WINDOW_WORDS = 10

# Count the words covered by sorted spans. `reach` tracks the largest end offset so overlaps are counted only once.
COVERED_WORDS_SQL = """
    aggregate(spans, named_struct('words', 0L, 'reach', 0L),
        (seen, span) -> named_struct(
            'words', seen.words + greatest(span.end - greatest(span.start, seen.reach), 0L),
            'reach', greatest(seen.reach, span.end))).words"""


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Explode ``(item_id, text)`` rows into word n-grams. An item shorter than ``ngram_size`` yields one phrase."""
    items = benchmark.select(
        F.col("item_id").alias("phrase_id"), normalized_words("text").alias("words")
    )
    ngrams_sql = f"transform(sequence(1, greatest(size(words) - {ngram_size - 1}, 1)), at -> slice(words, at, {ngram_size}))"
    return items.selectExpr("phrase_id", f"explode({ngrams_sql}) AS words")


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure benchmark n-gram overlap for each document in a materialized index.

    Returns the document key, ``n_words``, the ``spans`` of all n-gram matches, ``n_hit`` (the number of words they
    cover), the matched ``item_ids`` and a ``contaminated`` flag. A match may contain up to ``slop`` extra words.
    Null texts have no words and duplicate items count once. Items with a null id contribute to ``n_hit`` but are
    omitted from ``item_ids``.
    """
    matches = find_phrases(index, build_benchmark_ngrams(benchmark, ngram_size), slop)
    matches_by_doc = matches.groupBy("segment", "slot").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("phrase_id")).alias("item_ids"),
    )
    return (
        indexed_documents(index)
        .join(matches_by_doc, ["segment", "slot"], "left")
        .selectExpr(
            "doc_id",
            "text_hash",
            "CAST(n_words AS bigint) AS n_words",
            f"coalesce({COVERED_WORDS_SQL}, 0L) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
            "spans IS NOT NULL AS contaminated",
        )
    )


@materialized
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Build a temporary index of ``docs`` and run :func:`measure_contamination` on it."""
    return measure_contamination(
        materialize(build_index(docs)), benchmark, ngram_size, slop
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram and return the remaining rows unchanged."""
    return filter_documents(
        docs,
        find_contamination(docs, benchmark, ngram_size, slop).where("contaminated"),
        keep=False,
    )
