"""Tests for batch chunking, which bounds task memory and must not change results."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from voltlake.llm import arrays
from voltlake.llm.arrays import RaggedArray
from voltlake.llm.tasks import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, prepare_session
from voltlake.llm.text_statistics import basic_counts
from voltlake.llm.weighted_minhash import count_shingles
from voltlake.llm.words import RAW_BYTE_TABLE, split_words


def compute_text_features(texts: RaggedArray) -> list[np.ndarray]:
    shingles, frequencies = count_shingles(texts, 5)
    counts = basic_counts(texts, *split_words(texts, RAW_BYTE_TABLE).encode())
    return [shingles.values, shingles.offsets, frequencies, *counts.values()]


@pytest.mark.parametrize("piece_bytes", [1, 700])
def test_results_are_independent_of_chunk_size(monkeypatch, piece_bytes):
    texts = RaggedArray.from_bytes(
        pa.array(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(seed, 80) * 2 for seed in range(9)),
                None,
            ],
            pa.string(),
        )
    )
    monkeypatch.setattr(arrays, "PIECE_BYTES", 2**40)
    expected = compute_text_features(texts)
    monkeypatch.setattr(arrays, "PIECE_BYTES", piece_bytes)
    assert len(texts.pieces()) > 5
    assert all(map(np.array_equal, compute_text_features(texts), expected))


def test_empty_batch_has_no_shingles():
    shingles, frequencies = count_shingles(
        RaggedArray.from_bytes(pa.array([], pa.string())), 5
    )
    assert len(shingles) == len(frequencies) == 0


def test_prepare_session_sets_batch_limit_only_when_unset(spark):
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, "1m")
    prepare_session(spark)
    configured_limit = spark.conf.get(BATCH_BYTES_CONFIG_KEY)
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    prepare_session(spark)
    assert (configured_limit, spark.conf.get(BATCH_BYTES_CONFIG_KEY)) == (
        "1m",
        str(BATCH_BYTES),
    )
