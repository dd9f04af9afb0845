"""Exact token counts for every text prefix, supporting prefix lookups and truncation without retokenizing.

A prefix's count is the tokens before its last word plus the tokens of that possibly partial word. Counts are
delta-encoded in ``token_steps``: one signed byte per character, giving the change in token count when that
character is appended. Deltas can be negative, since a whole word may need fewer tokens than its prefix.
"""

import functools
import json
import unicodedata
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from voltlake.llm.arrays import RaggedArray, lengths_to_offsets
from voltlake.llm.byte_level_steps import ByteLevelStepEncoder, is_byte_level
from voltlake.llm.piece_steps import PieceStepEncoder
from voltlake.llm.prefix_bpe import PrefixCounter
from voltlake.llm.tasks import (
    Columns,
    table_builder,
    sanitize_text,
    with_fields,
    with_text_fields,
)
from voltlake.llm.vocabularies import load_tokenizer
from voltlake.llm.words import RAW_BYTE_TABLE, SPACE, is_utf8_start_byte, split_words

# Minimum left context, in tokens, to retain when falling back to the tokenizer for prefix counts.
CONTEXT_TOKENS = 24


def _lower(text: str) -> str:
    """Lowercase each character independently to match the tokenizer. ``str.lower`` special-cases a final sigma."""
    return text.replace("Σ", "σ").lower()


class TokenStepEncoder:
    """Token steps under a ``.json`` byte-pair tokenizer that splits text by a pattern and drops white space."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        pre_tokenizer = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        if (
            config["model"]["type"] != "BPE"
            or not pre_tokenizer.get("invert")
            or self._encode(" \n").ids
        ):
            raise ValueError(
                f"{path} is no byte-pair tokenizer that splits by a pattern and drops white space"
            )
        self._piece = regex.compile(pre_tokenizer["pattern"]["Regex"])
        self._normalize = (
            self._tokenizer.normalizer.normalize_str
            if self._tokenizer.normalizer
            else str
        )
        self._fold = _lower if self._normalize("A") == "a" else str
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._counter = PrefixCounter(config["model"])
        self._is_regular = functools.cache(self._probe)
        self._short_steps = functools.lru_cache(maxsize=10_000)(
            self._steps_by_tokenizer
        )

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _probe(self, character: str) -> bool:
        """Check that the character stays a single character and the tokenizer normalises and splits it like the fast path."""
        folded = self._fold(character)
        sample = f"a{folded}{folded}!"
        spans = [
            span for _, span in self._tokenizer.pre_tokenizer.pre_tokenize_str(sample)
        ]
        is_known = unicodedata.category(character) != "Cn" and bool(
            self._piece.fullmatch(folded)
        )
        matches_tokenizer = self._normalize(character) == folded and spans == [
            m.span() for m in self._piece.finditer(sample)
        ]
        return len(folded) == 1 and is_known and matches_tokenizer

    def _steps_by_tokenizer(self, word: str) -> np.ndarray:
        """Compute token steps by running the tokenizer on each prefix.

        This is the fallback for rare words, such as special tokens, whose prefixes are normalised or split
        differently from the whole word.
        """
        counts, start, n_committed = [0], 0, 0
        for end in range(1, len(word)):
            tail = self._encode(word[start:end])
            counts.append(n_committed + len(tail))
            if (n_excess := len(tail) - CONTEXT_TOKENS) >= CONTEXT_TOKENS:
                next_start = start + tail.offsets[n_excess][0]
                if self._encode(word[next_start:end]).ids == tail.ids[n_excess:]:
                    start = next_start
                    n_committed = n_committed + n_excess
        return np.diff([*counts, len(self._encode(word))])

    def _regular_steps(self, words: list[str]) -> np.ndarray:
        pieces = self._piece.findall(self._fold(" ".join(words)))
        steps = self._counter.steps(pieces)
        # A prefix of a contraction such as 'll splits into two pieces, so fall back to the tokenizer.
        for row in np.flatnonzero(steps.lengths == 3):
            if pieces[row][0] == "'":
                steps[row][:] = self._short_steps(pieces[row])
        return steps.values

    def _word_steps(self, words: list[str]) -> RaggedArray:
        joined = " ".join(words)
        fallback_strings = [
            char for char in set(joined) - {" "} if not self._is_regular(char)
        ]
        fallback_strings += [token for token in self._specials if token in joined]
        is_regular = np.ones(len(words), bool)
        if fallback_strings or not unicodedata.is_normalized("NFC", joined):
            fallback_pattern = regex.compile(
                "|".join(map(regex.escape, fallback_strings)) or "(?!)"
            )
            is_regular[:] = [
                unicodedata.is_normalized("NFC", word)
                and not fallback_pattern.search(word)
                for word in words
            ]
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        steps = RaggedArray(np.zeros(offsets[-1], np.int8), offsets)
        steps.values[np.repeat(is_regular, steps.lengths)] = self._regular_steps(
            list(compress(words, is_regular))
        )
        for row in np.flatnonzero(~is_regular):
            steps[row][:] = self._steps_by_tokenizer(words[row])
        return steps

    def steps(self, texts: RaggedArray) -> RaggedArray:
        """Return the token steps for each text, processing each distinct word in the batch only once."""
        words, vocabulary = split_words(texts, RAW_BYTE_TABLE).encode()
        characters = texts.where(is_utf8_start_byte(texts.values))
        in_word = (
            np.frombuffer(
                characters.values.tobytes().translate(RAW_BYTE_TABLE), np.uint8
            )
            != SPACE
        )
        word_steps = self._word_steps(
            vocabulary.to_numpy(zero_copy_only=False).tolist()
        ).to_bytes()
        steps = np.zeros(len(in_word), np.int8)
        steps[in_word] = RaggedArray.from_bytes(
            word_steps.take(words.values), np.int8
        ).values
        return characters.with_values(steps)


@functools.lru_cache(maxsize=2)
def step_encoder(
    path: str,
) -> TokenStepEncoder | ByteLevelStepEncoder | PieceStepEncoder:
    if path.endswith(".model"):
        return PieceStepEncoder(path)
    config = json.loads(load_tokenizer(path).to_str())
    return (
        ByteLevelStepEncoder(config)
        if is_byte_level(config)
        else TokenStepEncoder(path)
    )


def _count_batch_tokens(path: str, column: pa.Array) -> Columns:
    steps = step_encoder(path).steps(RaggedArray.from_bytes(column))
    return {"n_tokens": steps.sum(steps.values), "token_steps": steps.to_bytes()}


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``n_tokens`` and ``token_steps`` in a single pass with no shuffle. Null texts have zero tokens.

    ``tokenizer`` is the path to a BPE file: a ``.json`` that drops whitespace or is byte-level like GPT-2's, a
    ``.tiktoken`` rank file for GPT-2's split pattern, or a SentencePiece ``.model`` with byte fallback. Counts
    match the format's reference library with no special tokens added. As in those libraries, a special token's
    literal string is encoded as that token for ``.json`` files and as ordinary text for the other formats.
    """
    return with_text_fields(
        docs,
        "text",
        functools.partial(_count_batch_tokens, tokenizer),
        "n_tokens bigint, token_steps binary",
    )


def _prefix_counts(steps: pa.Array) -> Iterator[np.ndarray]:
    rows = RaggedArray.from_bytes(steps, np.int8)
    return (lengths_to_offsets(rows[row]) for row in range(len(rows)))


def with_prefix_tokens(counts_df: DataFrame, n_chars: Column | int) -> DataFrame:
    """Add ``prefix_tokens``, the token count of the first ``n_chars`` characters. Null or negative lengths count as 0."""
    schema = "prefix_tokens bigint"
    build_table = table_builder(schema)

    def lookup_counts(steps: pa.Array, prefix_lengths: pa.Array) -> pa.Table:
        rows = zip(_prefix_counts(steps), prefix_lengths.to_pylist())
        return build_table(
            {
                "prefix_tokens": [
                    counts[min(length, len(counts) - 1)] for counts, length in rows
                ]
            }
        )

    return with_fields(
        counts_df,
        lookup_counts,
        schema,
        F.col("token_steps"),
        F.greatest(F.lit(n_chars), F.lit(0)),
    )


def truncate_to_budget(counts_df: DataFrame, budget: Column | int) -> DataFrame:
    """Add ``kept_chars``, ``kept_tokens`` and ``kept_text`` for the longest prefix with at most ``budget`` tokens.

    The budget can vary by row. Null or negative budgets are treated as 0.
    """
    schema = "kept_chars int, kept_tokens bigint"
    build_table = table_builder(schema)

    def find_longest_prefixes(steps: pa.Array, budgets: pa.Array) -> pa.Table:
        result: Columns = {"kept_chars": [], "kept_tokens": []}
        for counts, max_tokens in zip(_prefix_counts(steps), budgets.to_pylist()):
            prefix_length = np.flatnonzero(counts <= max_tokens)[-1]
            result["kept_chars"].append(prefix_length)
            result["kept_tokens"].append(counts[prefix_length])
        return build_table(result)

    prefixes_df = with_fields(
        counts_df,
        find_longest_prefixes,
        schema,
        F.col("token_steps"),
        F.greatest(F.lit(budget), F.lit(0)),
    )
    return prefixes_df.withColumn(
        "kept_text", F.left(sanitize_text("text"), F.col("kept_chars"))
    )
