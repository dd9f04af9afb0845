"""Prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019) for one batch of texts.

A trigger is a short string whose rolling hash is divisible by a modulus. A phrase runs from one trigger to the
end of the next, so identical text is split the same way at any position. No phrase suffix that contains its
closing trigger is a proper prefix of another. Two corpus suffixes are therefore ordered by their dictionary
phrase suffixes, with ties broken by the parse suffixes that start at the trigger.

Here suffixes only need to be sorted by their first ``length`` bytes, which are called a window.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from voltlake.llm.arrays import (
    RaggedArray,
    ranges_to_mask,
    factorize,
    concat_ranges,
    mask_to_ranges,
    span_hashes,
)

# The 32-bit prime nearest to 2**32 divided by the golden ratio.
ROLLING_BASE = 0x9E3779B1


def _suffix_array(
    rows: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Truncate each row to its length and sort the distinct strings.

    Returns each row's rank and the longest common prefix (LCP) length between each rank and the previous one.
    """
    width = rows.shape[1]
    strings = np.ascontiguousarray(rows * (np.arange(width) < lengths[:, None]))
    distinct, ranks = np.unique(strings.view(f"S{width}").ravel(), return_inverse=True)
    sorted_rows = distinct.view(np.uint8).reshape(-1, width)
    return ranks, np.append(0, (sorted_rows[1:] != sorted_rows[:-1]).argmax(axis=1))


@dataclass(frozen=True)
class PrefixFreeParser:
    """Prefix-free parser. ``trigger_bytes`` and ``modulus`` affect how work is partitioned, not which windows match."""

    length: int = 100
    trigger_bytes: int = 12
    modulus: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.trigger_bytes < self.length:
            raise ValueError("a trigger must be shorter than a window")

    def triggers(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each trigger in the batch and the index of the text that contains it."""
        hashes = np.zeros(max(len(texts.values) - self.trigger_bytes + 1, 0), np.uint32)
        for offset in range(self.trigger_bytes):
            hashes += texts.values[offset : offset + len(hashes)]
            hashes *= np.uint32(ROLLING_BASE)
        positions = np.flatnonzero((hashes >> 16).astype(np.uint16) % self.modulus == 0)
        text_ids = texts.owner_of(positions)
        in_bounds = positions + self.trigger_bytes <= texts.ends[text_ids]
        return positions[in_bounds], text_ids[in_bounds]

    def _windows_without(
        self, texts: RaggedArray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the start positions of windows that contain none of the given byte ranges."""
        window_mask = ranges_to_mask(
            len(texts.values), texts.starts, texts.ends - self.length + 1
        )
        return window_mask & ~ranges_to_mask(
            len(window_mask), ends - self.length, starts + 1
        )

    def phrases(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and hash of each phrase that fits in a window and each window without a full phrase."""
        positions, text_ids = self.triggers(texts)
        starts = positions[:-1]
        ends = positions[1:] + self.trigger_bytes
        fits = (text_ids[:-1] == text_ids[1:]) & (ends - starts <= self.length)
        fallback_starts = np.flatnonzero(
            self._windows_without(texts, starts[fits], ends[fits])
        )
        starts = np.append(starts[fits], fallback_starts)
        ends = np.append(ends[fits], fallback_starts + self.length)
        return starts, ends, span_hashes(texts.values, starts, ends)

    def passages_without(
        self, texts: RaggedArray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte ranges of the maximal runs of windows that contain none of the given phrases."""
        run_starts, run_ends = mask_to_ranges(
            self._windows_without(texts, starts, ends)
        )
        return run_starts, run_ends + self.length - 1

    def contexts(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group all windows by their first trigger and return each group's byte range and trigger offset.

        Windows inside a single phrase have no trigger. They are returned in short chunks with an offset of -1.
        """
        positions, text_ids = self.triggers(texts)
        min_starts = np.append(0, positions + 1)[:-1]
        starts = np.maximum.reduce(
            [
                min_starts,
                positions + self.trigger_bytes - self.length,
                texts.starts[text_ids],
            ]
        )
        ends = np.minimum(positions + self.length, texts.ends[text_ids])
        has_window = ends - starts >= self.length

        run_starts, run_ends = self.passages_without(
            texts, positions, positions + self.trigger_bytes
        )
        n_chunks = (run_ends - run_starts) // self.length
        chunk_starts = np.repeat(run_starts, n_chunks) + self.length * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        chunk_ends = np.minimum(
            chunk_starts + 2 * self.length - 1, np.repeat(run_ends, n_chunks)
        )
        offsets = np.append(
            (positions - starts)[has_window], np.full(len(chunk_starts), -1)
        )
        return (
            np.append(starts[has_window], chunk_starts),
            np.append(ends[has_window], chunk_ends),
            offsets,
        )

    def first_windows(self, contexts: RaggedArray, offsets: np.ndarray) -> np.ndarray:
        """Mark the first occurrence of each distinct window, given contexts in corpus order and their trigger offsets.

        Phrases are sorted by their reversed bytes, which makes equal dictionary suffixes adjacent. Parse suffixes
        are sorted starting at their triggers. A window's sort position in the corpus is its pair of ranks. Two
        windows are equal if, in both orders, every LCP between their ranks covers that part of the window.
        """
        rows = sliding_window_view(np.pad(contexts.values, self.length), self.length)
        triggers = contexts.starts + offsets
        phrase_ranks, phrase_lcp = _suffix_array(
            rows[triggers + self.trigger_bytes, ::-1], offsets + self.trigger_bytes
        )
        parse_ranks, parse_lcp = _suffix_array(
            rows[triggers + self.length], contexts.lengths - offsets
        )

        is_first = np.zeros(len(contexts.values), bool)
        min_offsets = offsets - (contexts.lengths - self.length)
        for trigger_offset in range(offsets.max() + 1):
            active = np.flatnonzero(
                (min_offsets <= trigger_offset) & (trigger_offset <= offsets)
            )
            phrase_suffix_ids = np.cumsum(
                phrase_lcp < trigger_offset + self.trigger_bytes
            )[phrase_ranks[active]]
            parse_suffix_ids = np.cumsum(parse_lcp < self.length - trigger_offset)[
                parse_ranks[active]
            ]
            _, first_indices = factorize(
                phrase_suffix_ids * (len(contexts) + 1) + parse_suffix_ids
            )
            is_first[triggers[active[first_indices]] - trigger_offset] = True
        return is_first
