"""Classify document quality using boosted trees on features derived only from the document's text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrays import RaggedArray, lengths_to_offsets
from voltlake.llm.boosted_trees import BoostingParams, TreeEnsemble, fit_boosted_trees
from voltlake.llm.tasks import Columns, with_fields, with_text_fields
from voltlake.llm.text_statistics import basic_counts, character_counts, count_bytes
from voltlake.llm.words import RAW_BYTE_TABLE, split_words
from voltlake.sources.scratch import temporary_table

MAX_TRAINING_ROWS = 100_000

BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": string.punctuation.encode(),
    "full_stop_share": b".",
    "comma_share": b",",
    "exclamation_share": b"!?",
    "non_ascii_share": bytes(range(128, 256)),
}
FEATURE_NAMES = (
    "log_words",
    "log_mean_word_length",
    "log_longest_word",
    "log_words_per_line",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "word_entropy",
    "repeat_word_share",
    "duplicate_line_share",
    "symbol_share",
    *BYTE_CLASSES,
)
SHORT_WORD_CHARS = 3


def _compute_features(column: pa.Array) -> Columns:
    texts = RaggedArray.from_bytes(column)
    words, vocabulary = split_words(texts, RAW_BYTE_TABLE).encode()
    counts = basic_counts(texts, words, vocabulary)
    word_lengths = character_counts(vocabulary)[words.values]
    n_bytes = np.maximum(texts.lengths, 1)
    n_words = np.maximum(words.lengths, 1)
    n_lines = count_bytes(texts, b"\n") + 1
    doc_word_keys, term_freq = np.unique(
        words.owners * len(vocabulary) + words.values, return_counts=True
    )
    word_counts = RaggedArray(
        term_freq,
        np.searchsorted(doc_word_keys, np.arange(len(texts) + 1) * len(vocabulary)),
    )
    word_probs = term_freq / n_words[word_counts.owners]
    features = {
        name: count_bytes(texts, byte_values) / n_bytes
        for name, byte_values in BYTE_CLASSES.items()
    } | {
        "log_words": np.log1p(words.lengths),
        "log_mean_word_length": np.log1p(counts["word_chars"] / n_words),
        "log_longest_word": np.log1p(words.reduce(np.maximum, word_lengths)),
        "log_words_per_line": np.log1p(words.lengths / n_lines),
        "short_word_share": words.sum(word_lengths <= SHORT_WORD_CHARS) / n_words,
        "distinct_word_share": word_counts.lengths / n_words,
        "top_word_share": word_counts.reduce(np.maximum, word_probs),
        "word_entropy": word_counts.sum(-word_probs * np.log2(word_probs)),
        "repeat_word_share": counts["n_repeat_words"] / n_words,
        "duplicate_line_share": counts["n_dup_lines"] / n_lines,
        "symbol_share": counts["n_symbols"] / n_bytes,
    }
    matrix = np.column_stack([features[name] for name in FEATURE_NAMES])
    return {
        "statistics": RaggedArray(
            matrix.ravel(), lengths_to_offsets(np.full(len(texts), len(FEATURE_NAMES)))
        ).to_lists()
    }


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return RaggedArray.from_lists(features).values.reshape(-1, len(FEATURE_NAMES))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, a feature vector in ``FEATURE_NAMES`` order. All values are 0 for empty or null text."""
    return with_text_fields(docs, "text", _compute_features, "statistics array<double>")


def train_classifier(
    labelled_docs: DataFrame,
    label_col: str,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit boosted trees on rows with ``doc_id``, ``statistics`` and a label of 0 or 1. Other labels are excluded.

    At most ``max_rows`` rows are sampled by a hash of their id, so the model does not depend on partitioning.
    """
    valid_docs = labelled_docs.where(F.col(label_col).isin(0, 1))
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53
    with temporary_table(
        valid_docs.select(
            sample_key.alias("lot"), F.col(label_col).alias("label"), "statistics"
        )
    ) as (df, n_rows):
        sample = (
            df.where(F.col("lot") * n_rows < 2 * max_rows)
            .orderBy(*df.columns)
            .limit(max_rows)
            .toArrow()
        )
    return fit_boosted_trees(
        _to_feature_matrix(sample["statistics"]),
        sample["label"].to_numpy().astype(np.float64),
        params,
    )


def score_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= 0.5``) to rows with ``statistics``."""

    def score_batch(features: pa.Array) -> pa.Table:
        return pa.table({"score": model.predict(_to_feature_matrix(features))})

    scored = with_fields(docs, score_batch, "score double", F.col("statistics"))
    return scored.withColumn("predicted", F.expr("CAST(score >= 0.5 AS int)"))
