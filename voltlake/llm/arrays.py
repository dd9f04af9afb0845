"""Vectorised building blocks for the work that a task does on one batch of texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# The odd 64-bit number nearest to 2**64 divided by the golden ratio, and the multipliers of SplitMix64.
HASH_BASE = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB

# Steps with many temporary arrays take about so much text at once, so that those stay small and in the cache.
PIECE_BYTES = 256 << 10


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each run of the given lengths starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The members of many ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths in one buffer, as Arrow lays out strings and lists."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """A string or binary column, its bytes read as ``dtype``. Nulls are empty."""
        array = to_contiguous_array(column.cast(pa.large_binary()).fill_null(b""))
        if len(array) == 0:
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, bounds, content = array.buffers()
        offsets = np.frombuffer(bounds, np.int64, len(array) + 1, array.offset * 8)
        values = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        array = to_contiguous_array(column)
        return cls(
            array.flatten().to_numpy(),
            lengths_to_offsets(array.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def concatenate(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def to_bytes(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def pieces(self) -> list[slice]:
        """Runs of rows that hold about ``PIECE_BYTES`` each. There is at least one, which may be empty."""
        return bounded_slices(self.lengths * self.values.itemsize, PIECE_BYTES) or [
            slice(0, 0)
        ]

    def part(self, rows: slice) -> RaggedArray:
        """A run of rows, without copying its values."""
        offsets = self.offsets[rows.start : rows.stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.lengths[rows]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, keep: np.ndarray) -> RaggedArray:
        """The same rows with only the values that the mask keeps."""
        return RaggedArray(self.values[keep], lengths_to_offsets(self.sum(keep)))

    def sum(self, amounts: np.ndarray) -> np.ndarray:
        """Each row's total of amounts that are given per value."""
        return self.reduce(np.add, amounts)

    def reduce(self, operation: np.ufunc, amounts: np.ndarray) -> np.ndarray:
        """Combine amounts that are given per value within each row. An empty row gives 0."""
        results = np.zeros(
            len(self), np.float64 if amounts.dtype.kind == "f" else np.int64
        )
        filled = self.lengths > 0
        results[filled] = operation.reduceat(
            amounts, self.starts[filled], dtype=results.dtype
        )
        return results


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut rows into even runs whose sizes add up to at most ``limit``, not counting a run's last row."""
    offsets = lengths_to_offsets(sizes)
    runs_needed = offsets[-1] // limit + 1
    cuts = np.flatnonzero(
        np.diff(offsets[:-1] * runs_needed // (offsets[-1] + 1), prepend=-1)
    )
    return [slice(start, end) for start, end in pairwise([*cuts.tolist(), len(sizes)])]


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct keys as they first appear. Returns each key's number, and each number's first place."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes, np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A mask of the positions below ``size`` that lie in any of the half-open ranges."""
    order = np.argsort(starts, kind="stable")
    starts = np.clip(starts[order], 0, size)
    bounds = np.maximum.accumulate(
        np.column_stack([starts, np.clip(ends[order], starts, size)]).ravel()
    )
    lengths = np.diff(bounds, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(keys: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit keys, one to one, so that every bit depends on all others."""
    keys = (keys ^ (keys >> 30)) * np.uint64(MIX_FIRST)
    keys = (keys ^ (keys >> 27)) * np.uint64(MIX_SECOND)
    return keys ^ (keys >> 31)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit Karp-Rabin fingerprints of byte ranges. Equal bytes give equal values in any buffer."""
    size = len(data)
    powers = np.full(size + 1, HASH_BASE, np.uint64)
    np.cumprod(powers, out=powers)
    sums = np.zeros(size + 1, np.uint64)
    np.multiply(powers[:-1], data + np.uint16(1), out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix64(
        (sums[ends] - sums[starts])
        * powers[size - starts]
        * np.uint64(pow(HASH_BASE, -size, 2**64))
    )
