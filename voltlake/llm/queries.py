"""Predefined queries that run the corpus operators on a directory of tables. Each returns one row per input row."""

from pyspark.sql import DataFrame, SparkSession

from voltlake.llm.decontamination import find_contamination
from voltlake.llm.licenses import scan_licenses
from voltlake.llm.main_text import extract_main_text
from voltlake.llm.mixing import with_copy_counts
from voltlake.llm.near_duplicates import duplicate_classes
from voltlake.llm.quality_classifier import (
    score_quality,
    train_classifier,
    with_statistics,
)
from voltlake.llm.quality_rules import judge_quality
from voltlake.llm.recipe import (
    NUM_SHARDS,
    read_corpus_table,
    plan_default_mix,
    compute_document_sizes,
)
from voltlake.llm.repeated_passages import remove_repeats
from voltlake.llm.sharding import assign_shards
from voltlake.llm.token_counts import count_tokens
from voltlake.llm.vocabularies import tokenizer_path
from voltlake.sources.scratch import materialize

COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_LIMIT = 2048


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and hash the matched item IDs."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the default mix samples from each document, with its source's size and target."""
    sizes = compute_document_sizes(_read_documents(spark, data_dir))
    return with_copy_counts(sizes, plan_default_mix(sizes)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, tokeniser fertility, filter result and rejection reasons."""
    return judge_quality(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "script",
            "n_tokens",
            "chars_per_token",
            "byte_fallback_share",
            "token_entropy",
            "collision_entropy",
        ),
        "reasons",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a similarity threshold of 0.8 on five-word shingles."""
    return duplicate_classes(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "class_size", "is_kept"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes and return removal counts and a hash of each remaining text."""
    return remove_repeats(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "CAST(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality. A third of the IDs are held out from training to measure accuracy."""
    held_out_expr = "coalesce(crc32(CAST(doc_id AS string)) % 3 = 1, false) AS held_out"
    features = materialize(
        with_statistics(_read_documents(spark, data_dir)).selectExpr(
            "doc_id", held_out_expr, "statistics"
        )
    )
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = train_classifier(
        features.where("NOT held_out").join(labels, "doc_id"), "quality"
    )
    return score_quality(features, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, permissiveness category and match locations."""
    scanned_df = scan_licenses(_read_documents(spark, data_dir))
    return scanned_df.select(
        "doc_id", "licenses", "license_category", "license_matches"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count."""
    metadata_df = _read_documents(spark, data_dir).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(metadata_df, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context limit."""
    return count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS bigint) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_LIMIT} AS over_limit",
    )
