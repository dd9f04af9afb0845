"""Exact word, symbol and repetition counts, shared by the quality rules and the quality classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltlake.llm.arrays import RaggedArray, ranges_to_mask, factorize
from voltlake.llm.words import RAW_WORD_PATTERN, is_utf8_start_byte

COUNTS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


def count_bytes(texts: RaggedArray, target_bytes: bytes) -> np.ndarray:
    """Count the bytes in each text that match any of ``target_bytes``."""
    mask = texts.values.tobytes().translate(
        bytes(byte in target_bytes for byte in range(256))
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), texts.offsets)
    )


def character_counts(words: pa.Array) -> np.ndarray:
    word_bytes = RaggedArray.from_bytes(words)
    return word_bytes.sum(is_utf8_start_byte(word_bytes.values))


def _count_duplicate_lines(texts: RaggedArray) -> np.ndarray:
    lines = pc.split_pattern(texts.to_bytes(), b"\n")
    encoded = lines.flatten().dictionary_encode()
    has_word = pc.match_substring_regex(encoded.dictionary, RAW_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    line_ids = encoded.indices.to_numpy()
    row_indices = pc.list_parent_indices(lines).to_numpy()
    is_duplicate = has_word[line_ids]
    is_duplicate[factorize(row_indices * len(has_word) + line_ids)[1]] = False
    return np.bincount(row_indices[is_duplicate], minlength=len(texts))


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    """Count the words in each text that are covered by repeated n-grams.

    Collision-free n-gram IDs are built word by word, starting from the row index so they never match across texts.
    """
    n_words = len(words.values)
    starts = np.flatnonzero(
        ranges_to_mask(n_words, words.starts, words.ends - REPEAT_WINDOW + 1)
    )
    ngram_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids, _ = factorize(ngram_ids * n_words + words.values[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    return words.sum(ranges_to_mask(n_words, starts, starts + REPEAT_WINDOW))


def basic_counts(
    texts: RaggedArray, words: RaggedArray, vocabulary: pa.Array
) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS_SCHEMA`` columns from texts and their dictionary-encoded, unnormalised words.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts
    words covered by trigrams that occur more than once in the text.
    """
    return {
        "n_words": words.lengths,
        "word_chars": words.sum(character_counts(vocabulary)[words.values]),
        "n_symbols": count_bytes(texts, SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": np.concatenate(
            [_count_repeated_words(words.part(rows)) for rows in texts.pieces()]
        ),
    }
