"""Word shingles and their weighted MinHash signatures, for one batch of texts.

Signatures use improved consistent weighted sampling (Ioffe, ICDM 2010): the probability that two texts collide
on a sample equals their weighted Jaccard similarity, sum(min weights) / sum(max weights).
"""

import functools

import numpy as np

from voltlake.llm.arrays import (
    HASH_BASE,
    RaggedArray,
    factorize,
    mix64,
    concat_ranges,
    span_hashes,
)
from voltlake.llm.words import NORMALIZED_BYTE_TABLE, split_words

# A shingle's three random variables come from three lookup tables, each indexed by different bits of its hash.
TABLE_BITS = 12
SHINGLE_BATCH_SIZE = 512


def count_shingles(texts: RaggedArray, size: int) -> tuple[RaggedArray, np.ndarray]:
    """Return the hashes and counts of each text's distinct shingles of ``size`` normalized words.

    A text with fewer words yields one shingle, and a text with no words yields none.
    """
    shingles, counts = zip(
        *[_count_chunk_shingles(texts.part(chunk), size) for chunk in texts.pieces()]
    )
    return RaggedArray.concatenate(shingles), np.concatenate(counts)


def _count_chunk_shingles(
    texts: RaggedArray, size: int
) -> tuple[RaggedArray, np.ndarray]:
    words = split_words(texts, NORMALIZED_BYTE_TABLE)
    word_bytes = words.spelling
    positions = words.places
    hashes = np.pad(
        span_hashes(word_bytes.values, word_bytes.starts, word_bytes.ends), (0, size)
    )
    shingles_per_text = np.maximum(
        positions.lengths - size + 1, np.minimum(positions.lengths, 1)
    )
    starts = concat_ranges(positions.starts, shingles_per_text)
    text_ends = np.repeat(positions.ends, shingles_per_text)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        shingles = shingles * np.uint64(HASH_BASE) + hashes[starts + offset] * (
            starts + offset < text_ends
        )
    shingles = mix64(shingles)
    codes, unique_idx = factorize(shingles + text_ends.astype(np.uint64))
    return RaggedArray(
        shingles[unique_idx], np.searchsorted(starts[unique_idx], positions.offsets)
    ), np.bincount(codes)


@functools.lru_cache(maxsize=2)
def _build_sampling_tables(num_samples: int, seed: int) -> tuple[np.ndarray, ...]:
    """Build lookup tables for the paper's random variables r, log(c) and beta."""
    rng = np.random.RandomState(seed)
    shape = (2**TABLE_BITS, num_samples)
    tables = (
        rng.gamma(2, size=shape),
        np.log(rng.gamma(2, size=shape)),
        rng.uniform(size=shape),
    )
    return tuple(table.astype(np.float32) for table in tables)


def sample(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int, seed: int
) -> np.ndarray:
    """Compute one text's signature. Each value encodes the sampled shingle and its quantized log weight."""
    sample_idx = np.arange(num_samples)
    min_log_a = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
        batch = slice(start, start + SHINGLE_BATCH_SIZE)
        r, log_c, beta = (
            table.take(
                (shingles[batch] >> TABLE_BITS * i).astype(np.int64) % len(table),
                axis=0,
            )
            for i, table in enumerate(_build_sampling_tables(num_samples, seed))
        )
        t = np.floor(np.log(weights[batch], dtype=np.float32)[:, None] / r + beta)
        log_a = log_c - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=0)
        candidates = shingles[batch][min_idx] + t[min_idx, sample_idx].astype(
            np.int64
        ).view(np.uint64)
        signature = np.where(
            log_a[min_idx, sample_idx] < min_log_a, candidates, signature
        )
        min_log_a = np.minimum(min_log_a, log_a[min_idx, sample_idx])
    return signature


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per signature and band. Keys match when the band index and all its samples match."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for start in range(0, signatures.shape[1], num_bands):
        keys = mix64(keys) + signatures[:, start : start + num_bands]
    return mix64(keys).view(np.int64)
