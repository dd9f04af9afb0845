"""Count fine-grained keys, such as shingles, across a corpus and join the totals back to their documents.

A corpus has about as many such keys as words, so one row per key would shuffle far more data than the text
itself. Instead, documents are hash-partitioned into blocks. Each block pre-aggregates its key counts and sends
them as packed arrays to buckets of the key space, and each bucket returns the totals in request order. A key is
shuffled only once per block, regardless of its frequency.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrays import RaggedArray
from voltlake.llm.identity import DOCUMENT_KEY, select_keyed_texts
from voltlake.llm.tasks import (
    CHUNK_BYTES,
    ROW_BYTES,
    Columns,
    prepare_session,
    table_builder,
)

BLOCKS_PER_BUCKET = 2

# A key's high bits determine its bucket, so its six low bytes are enough to identify it within that bucket.
KEY_SUFFIX_BYTES = 6

COUNT_REQUEST_SCHEMA = "bucket bigint, block bigint, keys binary, counts binary"
COUNT_RESPONSE_SCHEMA = "bucket bigint, block bigint, counts binary"


def _build_count_requests(block_id: int, keys: np.ndarray, num_buckets: int) -> Columns:
    keys, counts = np.unique(keys, return_counts=True)
    bucket_ids, bucket_starts = np.unique(
        ((keys >> 32) * np.uint64(num_buckets)) >> 32, return_index=True
    )
    offsets = np.append(bucket_starts, len(keys))
    low_bytes = (
        keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_SUFFIX_BYTES].ravel()
    )
    return {
        "bucket": bucket_ids,
        "block": np.full(len(bucket_ids), block_id),
        "keys": RaggedArray(low_bytes, offsets * KEY_SUFFIX_BYTES).to_bytes(),
        "counts": RaggedArray(counts.astype(np.uint32), offsets).to_bytes(),
    }


def _build_count_responses(requests: pa.Table) -> Columns:
    low_bytes = RaggedArray.from_bytes(requests["keys"]).values.reshape(
        -1, KEY_SUFFIX_BYTES
    )
    _, codes = np.unique(
        np.pad(low_bytes, [(0, 0), (0, 8 - KEY_SUFFIX_BYTES)]).view("<u8").ravel(),
        return_inverse=True,
    )
    counts = RaggedArray.from_bytes(requests["counts"], np.uint32)
    totals = np.bincount(codes, counts.values).astype(np.float32)[codes]
    return {
        "bucket": requests["bucket"],
        "block": requests["block"],
        "counts": counts.with_values(totals).to_bytes(),
    }


class DocumentBlocks:
    """Hash-partitions documents by key into blocks of about ``block_bytes`` of text, spreading duplicate texts too."""

    def __init__(self, docs: DataFrame, block_bytes: int = CHUNK_BYTES):
        prepare_session(docs.sparkSession)
        self.documents, text_bytes = docs.agg(
            F.expr("count(*)"), F.sum(F.octet_length("text"))
        ).first()
        self.count = ((text_bytes or 0) + ROW_BYTES * self.documents) // block_bytes + 1
        self._texts = self.assign(select_keyed_texts(docs))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``block`` column by hashing the document key."""
        return df.withColumn(
            "block", F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(self.count))
        )

    def apply(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``other`` by ``block`` and apply ``func`` to each group."""
        build_table = table_builder(schema)
        cogrouped = self._texts.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda documents, rows: build_table(func(documents, rows)), schema
        )

    def apply_with_counts(
        self,
        extract_keys: Callable[[RaggedArray], np.ndarray],
        func: Callable[[pa.Table, Callable[[np.ndarray], np.ndarray]], Columns],
        schema: str,
    ) -> DataFrame:
        """Count the 64-bit keys returned by ``extract_keys`` across the corpus, then apply ``func`` to each block.

        ``func`` receives the block's documents and a lookup function. The lookup must be called with all of the
        block's keys, in any order, and returns their corpus-wide counts as float32.
        """
        num_buckets = -(-self.count // BLOCKS_PER_BUCKET)
        build_requests = table_builder(COUNT_REQUEST_SCHEMA)
        build_responses = table_builder(COUNT_RESPONSE_SCHEMA)

        def count_block_keys(documents: pa.Table) -> pa.Table:
            keys = extract_keys(RaggedArray.from_bytes(documents["text"]))
            return build_requests(
                _build_count_requests(documents["block"][0].as_py(), keys, num_buckets)
            )

        def sum_counts(requests: pa.Table) -> pa.Table:
            return build_responses(_build_count_responses(requests))

        def process_block(documents: pa.Table, responses: pa.Table) -> Columns:
            totals = RaggedArray.from_bytes(
                responses.sort_by("bucket")["counts"], np.float32
            ).values
            return func(
                documents, lambda keys: totals[np.unique(keys, return_inverse=True)[1]]
            )

        requests = self._texts.groupBy("block").applyInArrow(
            count_block_keys, COUNT_REQUEST_SCHEMA
        )
        return self.apply(
            requests.groupBy("bucket").applyInArrow(sum_counts, COUNT_RESPONSE_SCHEMA),
            process_block,
            schema,
        )
