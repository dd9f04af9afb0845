"""Compute the BPE token count of every prefix of a word using dynamic programming.

Removing the last token of a BPE encoding gives the encoding of the shorter prefix, so only each prefix's last
token is needed: ``count[i] = count[i - size(last[i])] + 1``. That token starts as the prefix's last byte. It is
extended to the left as long as it can merge with a token on the right edge of the previous token's merge tree,
at a lower rank than the merge that joins that edge token to its own left neighbour.
"""

import functools

import numpy as np
import pandas as pd
import pyarrow as pa

from voltlake.llm.arrays import RaggedArray, factorize
from voltlake.llm.vocabularies import byte_symbols
from voltlake.llm.words import is_utf8_start_byte

NO_TOKEN = -1

# Below this many active words, a Python loop is faster than vectorised operations.
SMALL_BATCH_WORDS = 64


class PrefixCounter:
    """Count prefix tokens using the merges in the ``model`` section of a tokenizer file.

    Each merged token must come from exactly one merge, ranked after the merges that produce its parts.
    """

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        left, right, merged = np.array(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        ).T
        self._tokens = max(vocabulary.values()) + 1
        self._never = len(pairs)
        self._merges = pd.Index(left * self._tokens + right)
        self._merged = merged
        self._rank, self._right = np.full(self._tokens, -1), np.full(
            self._tokens, NO_TOKEN
        )
        self._rank[merged], self._right[merged] = np.arange(len(pairs)), right
        is_out_of_order = (
            np.maximum(self._rank[left], self._rank[right]) > self._rank[merged]
        )
        if len(set(merged)) < len(pairs) or is_out_of_order.any():
            raise ValueError(
                "the merges are not in the order in which they were learned"
            )
        self._size = np.ones(self._tokens, np.int64)
        for a, b, token in zip(left, right, merged):
            self._size[token] = self._size[a] + self._size[b]
        # Byte-to-token lookup tables for word-internal and word-final positions.
        self._inner = np.array([vocabulary[symbol] for symbol in byte_symbols()])
        self._final = np.array(
            [vocabulary[symbol + suffix] for symbol in byte_symbols()]
        )
        self._absorb_one = functools.lru_cache(maxsize=100_000)(self._absorb_pair)

    def _absorb(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Merge each token with the right edge of the previous token, returning ``NO_TOKEN`` if no merge applies."""
        merged = np.full(len(tokens), NO_TOKEN)
        rows = np.arange(len(tokens))
        edge = prev_tokens
        rank_limit = np.full(len(tokens), self._never)
        while len(rows):
            rank = self._merges.get_indexer(edge * self._tokens + tokens[rows])
            mergeable = np.flatnonzero((rank >= 0) & (rank < rank_limit))
            merged[rows[mergeable]] = self._merged[rank[mergeable]]
            non_leaf = np.flatnonzero(self._right[edge] != NO_TOKEN)
            rows = rows[non_leaf]
            rank_limit = self._rank[edge[non_leaf]]
            edge = self._right[edge[non_leaf]]
        return merged

    def _absorb_pair(self, edge: int, token: int) -> int:
        merged, rank_limit = NO_TOKEN, self._never
        while edge != NO_TOKEN:
            pair_key = edge * self._tokens + token
            if (
                pair_key in self._merges
                and (rank := self._merges.get_loc(pair_key)) < rank_limit
            ):
                merged = int(self._merged[rank])
            rank_limit = self._rank[edge]
            edge = self._right[edge]
        return merged

    def _grow(
        self,
        tokens: np.ndarray,
        positions: np.ndarray,
        depth: int,
        last_tokens: np.ndarray,
    ) -> np.ndarray:
        rows = np.arange(len(tokens))
        while len(rows := rows[self._size[tokens[rows]] <= depth]):
            merged = self._absorb(
                last_tokens[positions[rows] - self._size[tokens[rows]]], tokens[rows]
            )
            rows = rows[merged != NO_TOKEN]
            tokens[rows] = merged[merged != NO_TOKEN]
        return tokens

    def _grow_one(
        self, token: int, pos: int, depth: int, last_tokens: np.ndarray
    ) -> int:
        while (size := self._size.item(token)) <= depth:
            if (
                merged := self._absorb_one(last_tokens.item(pos - size), token)
            ) == NO_TOKEN:
                break
            token = merged
        return token

    def count(self, words: RaggedArray) -> np.ndarray:
        """Return, for each byte, the token count its word would have if it ended at that byte.

        All words are processed together, one byte at a time, and common prefixes share the computation.
        """
        last_tokens, inner_counts, final_counts = (
            np.zeros(len(words.values), np.int64) for _ in range(3)
        )
        active_words = np.flatnonzero(words.lengths)
        prefix_ids = np.zeros(len(active_words), np.int64)
        depth = 0
        while len(active_words) >= SMALL_BATCH_WORDS:
            positions = words.starts[active_words] + depth
            prefix_ids, first_indices = factorize(
                prefix_ids * 256 + words.values[positions]
            )
            unique_positions = positions[first_indices]
            for counts, byte_tokens in (
                (final_counts, self._final),
                (inner_counts, self._inner),
            ):
                tokens = self._grow(
                    byte_tokens[words.values[unique_positions]],
                    unique_positions,
                    depth,
                    last_tokens,
                )
                sizes = self._size[tokens]
                counts[positions] = (
                    np.where(sizes <= depth, inner_counts[unique_positions - sizes], 0)
                    + 1
                )[prefix_ids]
            last_tokens[positions], depth = tokens[prefix_ids], depth + 1
            has_more_bytes = words.lengths[active_words] > depth
            active_words = active_words[has_more_bytes]
            prefix_ids = prefix_ids[has_more_bytes]

        for start, end in zip(
            words.starts[active_words].tolist(), words.ends[active_words].tolist()
        ):
            for pos in range(start + depth, end):
                for counts, byte_tokens in (
                    (final_counts, self._final),
                    (inner_counts, self._inner),
                ):
                    token = self._grow_one(
                        byte_tokens.item(words.values.item(pos)),
                        pos,
                        pos - start,
                        last_tokens,
                    )
                    prev_pos = pos - self._size.item(token)
                    counts[pos] = (
                        inner_counts.item(prev_pos) if prev_pos >= start else 0
                    ) + 1
                last_tokens[pos] = token
        return final_counts

    def steps(self, words: list[str]) -> RaggedArray:
        """Return the change in each word's token count as each character is appended. Words must be non-empty."""
        word_bytes = RaggedArray.from_bytes(pa.array(words, pa.large_string()))
        is_char_end = np.append(is_utf8_start_byte(word_bytes.values), True)[1:]
        counts = word_bytes.with_values(self.count(word_bytes)).where(is_char_end)
        deltas = counts.with_values(np.diff(counts.values, prepend=0))
        deltas.values[counts.starts] = counts.values[counts.starts]
        return deltas
