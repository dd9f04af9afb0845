"""Quality filtering rules based on tokeniser fertility.

A public tokeniser vocabulary is trained on ordinary prose, so its output shows how closely a text resembles prose.
Noise, all-caps text and markup have few characters per token, broken encodings trigger byte fallback, and lists
and spam have low token entropy. Normal ranges vary by language and script, so each can have its own thresholds.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrays import RaggedArray
from voltlake.llm.tasks import Columns, with_text_fields
from voltlake.llm.text_statistics import COUNTS_SCHEMA, basic_counts, character_counts
from voltlake.llm.vocabularies import tokenizer_path, word_encoder
from voltlake.llm.words import RAW_BYTE_TABLE, split_words

METRICS_SCHEMA = f"""{COUNTS_SCHEMA}, script string, n_tokens bigint,
    chars_per_token double, byte_fallback_share double, token_entropy double, collision_entropy double"""

# Detectable scripts, mapped to the regex character class that matches their letters.
SCRIPTS = {
    "Latin": r"\p{Latin}",
    "Cyrillic": r"\p{Cyrillic}",
    "Greek": r"\p{Greek}",
    "Arabic": r"\p{Arabic}",
    "Hebrew": r"\p{Hebrew}",
    "Devanagari": r"\p{Devanagari}",
    "Thai": r"\p{Thai}",
    "Hangul": r"\p{Hangul}",
    "Han": r"[\p{Han}\p{Hiragana}\p{Katakana}]",
    "Other": r"\pL",
}
NO_SCRIPT = "None"


@dataclass(frozen=True)
class QualityThresholds:
    """Accepted metric ranges for prose. Only characters in words are counted, and entropy is in bits per token.

    The entropy threshold applies to collision entropy, derived from the probability that two tokens in a text are
    equal. Unlike Shannon entropy, it does not grow with text length, so one threshold works for all lengths.
    """

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_fallback_share: float
    min_token_entropy: float


# Default thresholds, keyed by script or script/language, and the tokeniser they are calibrated for.
DEFAULT_TOKENIZER = "piece_bpe_32k.model"
DEFAULT_THRESHOLDS = {
    "Latin": QualityThresholds(1.2, 6.5, 0.15, 5.0),
    "Latin/de": QualityThresholds(1.5, 5.5, 0.05, 5.4),
    "Latin/en": QualityThresholds(1.5, 6.5, 0.05, 5.45),
    "Latin/es": QualityThresholds(1.4, 5.5, 0.05, 5.0),
    "Latin/fr": QualityThresholds(1.4, 5.5, 0.05, 5.3),
    "Cyrillic": QualityThresholds(1.2, 5.0, 0.1, 5.0),
    "Greek": QualityThresholds(0.6, 2.0, 0.15, 3.5),
    "Arabic": QualityThresholds(0.6, 2.0, 0.15, 3.5),
    "Hebrew": QualityThresholds(0.6, 2.0, 0.15, 3.5),
    "Devanagari": QualityThresholds(0.5, 2.0, 0.35, 3.5),
    "Thai": QualityThresholds(0.6, 2.0, 0.25, 3.5),
    "Hangul": QualityThresholds(0.4, 2.0, 0.5, 4.0),
    "Han": QualityThresholds(0.4, 2.5, 0.6, 4.5),
    "Other": QualityThresholds(0.2, 3.0, 1.0, 2.5),
}


def _compute_token_metrics(
    words: RaggedArray, word_tokens: RaggedArray, is_byte: np.ndarray
) -> Columns:
    """Compute token metrics for texts encoded as word IDs. ``word_tokens`` maps each word ID to its tokens."""
    tokens = word_tokens.take(words.values)
    n_texts = len(words)
    n_tokens = words.sum(tokens.lengths)
    pair_keys, counts = np.unique(
        np.repeat(np.arange(n_texts) * len(is_byte), n_tokens) + tokens.values,
        return_counts=True,
    )
    text_ids, token_ids = np.divmod(pair_keys, len(is_byte))
    probs = counts / n_tokens[text_ids]
    equal_pairs = np.bincount(text_ids, counts * (counts - 1.0), n_texts)
    all_pairs = n_tokens * (n_tokens - 1.0)
    return {
        "n_tokens": n_tokens,
        "byte_fallback_share": np.bincount(
            text_ids, probs * is_byte[token_ids], n_texts
        ),
        "token_entropy": np.bincount(text_ids, -probs * np.log2(probs), n_texts),
        "collision_entropy": np.log2(
            np.maximum(all_pairs, 1) / np.maximum(equal_pairs, 1)
        ),
    }


def _detect_dominant_scripts(words: RaggedArray, vocabulary: pa.Array) -> np.ndarray:
    """Return the script with the most characters in each text. Words are classified by their first letter."""
    script_ids = np.zeros(len(vocabulary), np.int64)
    unmatched = np.arange(len(vocabulary))
    for script_id, pattern in enumerate(SCRIPTS.values(), 1):
        is_match = pc.match_substring_regex(
            vocabulary.take(unmatched), rf"^\PL*{pattern}"
        ).to_numpy(zero_copy_only=False)
        script_ids[unmatched[is_match]], unmatched = script_id, unmatched[~is_match]
    names = np.array([NO_SCRIPT, *SCRIPTS])
    char_counts = (character_counts(vocabulary) * (script_ids > 0))[words.values]
    totals = np.bincount(
        words.owners * len(names) + script_ids[words.values],
        char_counts,
        len(words) * len(names),
    )
    return names[totals.reshape(len(words), -1).argmax(axis=1)]


def _compute_metrics(path: str, column: pa.Array) -> Columns:
    texts = RaggedArray.from_bytes(column)
    encoder = word_encoder(path)
    words, vocabulary = split_words(texts, RAW_BYTE_TABLE).encode()
    word_tokens = encoder.encode(vocabulary)
    chunk_metrics = [
        _compute_token_metrics(words.part(rows), word_tokens, encoder.is_byte)
        for rows in texts.pieces()
    ]
    metrics = {
        name: np.concatenate([chunk[name] for chunk in chunk_metrics])
        for name in chunk_metrics[0]
    }
    metrics |= basic_counts(texts, words, vocabulary)
    return metrics | {
        "script": _detect_dominant_scripts(words, vocabulary),
        "chars_per_token": metrics["word_chars"] / np.maximum(metrics["n_tokens"], 1),
    }


def measure_fertility(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add the ``METRICS_SCHEMA`` columns. Whitespace is not tokenised. Metrics are 0 for texts without words."""
    return with_text_fields(
        docs,
        "text",
        partial(_compute_metrics, tokenizer or tokenizer_path(DEFAULT_TOKENIZER)),
        METRICS_SCHEMA,
    )


def _lookup_thresholds(
    bands: Mapping[str, QualityThresholds], language: Column
) -> Column:
    def to_struct(thresholds: QualityThresholds) -> Column:
        return F.struct(
            *[
                F.lit(float(limit)).alias(name)
                for name, limit in asdict(thresholds).items()
            ]
        )

    threshold_map = F.map_from_arrays(
        F.lit(list(bands)), F.array(*map(to_struct, bands.values()))
    )
    return F.coalesce(
        *[
            F.try_element_at(threshold_map, key)
            for key in (F.concat_ws("/", "script", language), "script")
        ]
    )


def judge_quality(
    docs: DataFrame,
    tokenizer: str | None = None,
    bands: Mapping[str, QualityThresholds] = DEFAULT_THRESHOLDS,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the quality metrics, ``base_failed`` (too short or repetitive), ``reasons`` and ``kept``.

    Thresholds are looked up in ``bands`` by detected script and ``lang``, falling back to the script alone if the
    pair is not configured or ``lang`` is null or missing. Texts with no matching thresholds or no letters are
    rejected. Documents are evaluated independently, in a single pass with no shuffle.
    """
    thresholds = _lookup_thresholds(
        bands, F.col("lang") if "lang" in docs.columns else F.lit(None)
    )
    too_short = F.col("n_words") < min_words
    repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    rejection_rules = {
        "too_short": too_short,
        "repetitive": repetitive,
        "script": thresholds.isNull(),
        "chars_per_token": ~F.col("chars_per_token").between(
            thresholds["min_chars_per_token"], thresholds["max_chars_per_token"]
        ),
        "byte_fallback": F.col("byte_fallback_share")
        > thresholds["max_byte_fallback_share"],
        "token_entropy": F.col("collision_entropy") < thresholds["min_token_entropy"],
    }
    reasons = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in rejection_rules.items()])
    )
    evaluated_df = measure_fertility(docs, tokenizer).withColumns(
        {"base_failed": too_short | repetitive, "reasons": reasons}
    )
    return evaluated_df.withColumn("kept", F.size("reasons") == 0)


def filter_by_quality(
    docs: DataFrame,
    tokenizer: str | None = None,
    bands: Mapping[str, QualityThresholds] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the input rows that pass :func:`judge_quality`, with their original columns."""
    input_columns = [name for name in ("text", "lang") if name in docs.columns]
    evaluated_df = judge_quality(
        docs.select(*input_columns, F.struct("*").alias("row")), tokenizer, bands
    )
    return evaluated_df.where("kept").select("row.*")
