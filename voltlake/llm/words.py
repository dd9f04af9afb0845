"""Raw and normalized word tokenization, for Spark expressions and for batches inside a task."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from voltlake.llm.arrays import RaggedArray

SPACE = ord(" ")

# Each tokenization has a regex and a byte translation table that maps word delimiters to spaces.
# Raw words: delimited by ASCII whitespace.
RAW_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
RAW_BYTE_TABLE = bytes(
    SPACE if chr(byte) in string.whitespace else byte for byte in range(256)
)
# Normalized words: runs of digits, non-ASCII characters and lowercased ASCII letters.
NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NORMALIZED_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


def has_words(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(RAW_WORD_PATTERN))


def word_count(text: Column | str) -> Column:
    """Return the number of raw words, or 0 for null input."""
    return F.coalesce(F.regexp_count(text, F.lit(RAW_WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def normalized_words(text: Column | str) -> Column:
    """Return the array of normalized words, or an empty array for null input."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(NORMALIZED_WORD_PATTERN), 0)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. ``places`` holds each text's word offsets in the batch; ``spelling`` holds each word's bytes."""

    places: RaggedArray
    spelling: RaggedArray

    def encode(self) -> tuple[RaggedArray, pa.Array]:
        """Dictionary-encode the words, returning each text's word IDs and the vocabulary."""
        encoded = self.spelling.to_bytes().dictionary_encode()
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        return self.places.with_values(word_ids), encoded.dictionary.view(
            pa.large_string()
        )


def split_words(texts: RaggedArray, byte_table: bytes) -> Words:
    translated = np.frombuffer(texts.values.tobytes().translate(byte_table), np.uint8)
    in_word = translated != SPACE
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = texts.starts[texts.lengths > 0]
    is_word_start[text_starts] = in_word[text_starts]
    positions = np.flatnonzero(is_word_start)
    flat_bytes = translated[in_word]
    word_bytes = RaggedArray(
        flat_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(flat_bytes))
    )
    return Words(
        RaggedArray(positions, np.searchsorted(positions, texts.offsets)), word_bytes
    )


def is_utf8_start_byte(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a code point."""
    return (utf8 & 0xC0) != 0x80
