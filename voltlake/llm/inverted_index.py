"""Positional inverted index with phrase and proximity search.

The index is a document-partitioned table. Each segment covers a few megabytes of consecutive texts and has one
row per term, with the term's positions delta-encoded in ``gaps``. Postings of frequent terms are therefore spread
across segments, and building the index needs no shuffle. Each segment also has a directory row with a null term,
which lists its documents and stores their word counts in ``gaps``.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrays import (
    RaggedArray,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    to_contiguous_array,
)
from voltlake.llm.identity import DOCUMENT_KEY, select_keyed_texts
from voltlake.llm.tasks import Columns, prepare_session, table_builder, text_chunks
from voltlake.llm.words import NORMALIZED_BYTE_TABLE, split_words
from voltlake.sources.scratch import materialize

SEGMENT_BYTES = 8 << 20
INDEX_SCHEMA = "segment bigint, term string, gaps array<int>, doc_ids array<bigint>, text_hashes array<int>"

# Approximate number of words in each block of phrases broadcast to the executors.
PHRASE_BLOCK_WORDS = 2_000_000
CANDIDATE_BATCH_SIZE = 500_000

# Within a task, each posting is packed into one integer: term_id * TERM_STRIDE + position.
TERM_STRIDE = 2**34


def _build_segment(segment_id: int, documents: pa.RecordBatch) -> Columns:
    words, terms = split_words(
        RaggedArray.from_bytes(documents["text"]), NORMALIZED_BYTE_TABLE
    ).encode()
    positions = (
        np.sort(words.values * TERM_STRIDE + np.arange(len(words.values))) % TERM_STRIDE
    )
    offsets = lengths_to_offsets(np.bincount(words.values))
    gaps = np.diff(positions, prepend=0)
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    gap_lists = RaggedArray(
        np.append(gaps, words.lengths), np.append(offsets, len(gaps) + len(words))
    )
    directory_offsets = np.append(np.zeros(len(terms) + 1, np.int32), len(words))
    return {
        "segment": np.full(len(gap_lists), segment_id),
        "term": pa.concat_arrays([terms, pa.nulls(1, terms.type)]),
        "gaps": gap_lists.to_lists(),
        "doc_ids": pa.ListArray.from_arrays(directory_offsets, documents["doc_id"]),
        "text_hashes": pa.ListArray.from_arrays(
            directory_offsets, documents["text_hash"]
        ),
    }


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index the normalized words of every document. Materialize the result to reuse it across searches."""
    prepare_session(docs.sparkSession)
    build_table = table_builder(INDEX_SCHEMA)

    def index_partition(batches):
        chunks = (
            batch[chunk]
            for batch in batches
            for chunk in text_chunks(batch["text"], segment_bytes)
        )
        for chunk_index, documents in enumerate(chunks):
            # Hash the document keys into the segment id so indexes from multiple loads can share one table.
            segment_key = (
                TaskContext.get().partitionId(),
                chunk_index,
                documents.select(DOCUMENT_KEY).to_pydict(),
            )
            yield from build_table(
                _build_segment(
                    xxhash.xxh3_64_intdigest(repr(segment_key).encode()) >> 1, documents
                )
            ).to_batches()

    return select_keyed_texts(docs).mapInArrow(index_partition, INDEX_SCHEMA)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``segment``, ``slot`` within that segment, document key and ``n_words`` of each indexed row."""
    entries = F.posexplode(F.arrays_zip("doc_ids", "text_hashes", "gaps")).alias(
        "slot", "entry"
    )
    documents = (
        index.where("term IS NULL")
        .select("segment", entries)
        .select("segment", "slot", "entry.*")
    )
    return documents.toDF("segment", "slot", "doc_id", "text_hash", "n_words")


@dataclass(frozen=True)
class Postings:
    """Sorted postings for the query terms in one segment, with a sentinel at each end."""

    keys: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def decode(cls, rows: pa.Table, vocabulary: pa.Array) -> "Postings":
        term_ids = pc.index_in(rows["term"], vocabulary).to_numpy().astype(np.int64)
        gaps = RaggedArray.from_lists(rows["gaps"]).take(np.argsort(term_ids))
        prefix_sums = lengths_to_offsets(gaps.values)
        keys = (
            np.repeat(
                np.sort(term_ids) * TERM_STRIDE - prefix_sums[gaps.starts], gaps.lengths
            )
            + prefix_sums[1:]
        )
        frequencies = np.bincount(
            np.sort(term_ids), gaps.lengths, len(vocabulary)
        ).astype(np.int64)
        return cls(
            np.concatenate([[-TERM_STRIDE], keys, [len(vocabulary) * TERM_STRIDE]]),
            frequencies,
        )

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        return (
            self.keys[
                concat_ranges(
                    np.searchsorted(self.keys, term_ids * TERM_STRIDE),
                    self.frequencies[term_ids],
                )
            ]
            % TERM_STRIDE
        )

    def nearest(
        self, term_ids: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return each term's nearest position in ``direction`` (inclusive), or a far out-of-range value if none exists."""
        insertion_points = np.searchsorted(
            self.keys,
            term_ids * TERM_STRIDE + positions,
            side="left" if direction > 0 else "right",
        )
        nearest_positions = (
            self.keys[insertion_points - (direction < 0)] - term_ids * TERM_STRIDE
        )
        return np.clip(nearest_positions, -TERM_STRIDE // 4, TERM_STRIDE // 4)


def _intersect_postings(
    postings: Postings, phrases: RaggedArray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find candidate matches by anchoring on each phrase's rarest term and intersecting postings, rarest first.

    Returns each candidate's phrase index, the anchor's offset in the phrase and its position in the segment.
    """
    frequency_order = np.lexsort((postings.frequencies[phrases.values], phrases.owners))
    anchors = frequency_order[phrases.starts]
    phrase_indices = np.repeat(
        np.arange(len(phrases)), postings.frequencies[phrases.values[anchors]]
    )
    positions = postings.positions(phrases.values[anchors])
    for rank in range(1, phrases.lengths.max()):
        word_indices = frequency_order[
            np.minimum(
                phrases.starts[phrase_indices] + rank, phrases.ends[phrase_indices] - 1
            )
        ]
        expected = positions + word_indices - anchors[phrase_indices]
        within_slop = (
            postings.nearest(phrases.values[word_indices], expected - slop, 1)
            <= expected + slop
        )
        phrase_indices = phrase_indices[within_slop]
        positions = positions[within_slop]
    return phrase_indices, (anchors - phrases.starts)[phrase_indices], positions


def _find_minimal_spans(
    postings: Postings, phrases: RaggedArray, slop: int
) -> np.ndarray:
    """Return (phrase index, first position, last position) for each minimal span with a phrase's words in order."""
    phrase_indices, anchor_offsets, positions = _intersect_postings(
        postings, phrases, slop
    )
    lengths = phrases.lengths[phrase_indices]
    if slop == 0:
        return np.column_stack(
            [
                phrase_indices,
                positions - anchor_offsets,
                positions - anchor_offsets + lengths - 1,
            ]
        )
    first, last = positions.copy(), positions.copy()
    for step in range(1, phrases.lengths.max()):
        for boundary, direction in ((first, -1), (last, 1)):
            word_offsets = anchor_offsets + step * direction
            active = np.flatnonzero((word_offsets >= 0) & (word_offsets < lengths))
            term_ids = phrases.values[
                phrases.starts[phrase_indices[active]] + word_offsets[active]
            ]
            boundary[active] = postings.nearest(
                term_ids, boundary[active] + direction, direction
            )
    spans = np.unique(
        np.column_stack([phrase_indices, first, last])[last - first < lengths + slop],
        axis=0,
    )
    # Both endpoints are monotonic in the anchor position, so a span can only contain a neighbour that shares an endpoint.
    same_phrase, same_first, same_last = (spans[1:] == spans[:-1]).T
    is_minimal = np.ones(len(spans), bool)
    is_minimal[1:] &= ~(same_phrase & same_first)
    is_minimal[:-1] &= ~(same_phrase & same_last)
    return spans[is_minimal]


def _search_segment(
    rows: pa.Table,
    phrase_ids: pa.Array,
    phrases: RaggedArray,
    vocabulary: pa.Array,
    slop: int,
) -> Columns:
    directory = rows.filter(pc.is_null(rows["term"]))
    postings = Postings.decode(rows.filter(pc.is_valid(rows["term"])), vocabulary)
    candidate_counts = phrases.reduce(np.minimum, postings.frequencies[phrases.values])
    candidate_phrases = np.flatnonzero(candidate_counts)
    span_batches = [np.empty((0, 3), np.int64)]
    for batch_slice in bounded_slices(
        candidate_counts[candidate_phrases], CANDIDATE_BATCH_SIZE
    ):
        spans = _find_minimal_spans(
            postings, phrases.take(candidate_phrases[batch_slice]), slop
        )
        spans[:, 0] = candidate_phrases[batch_slice][spans[:, 0]]
        span_batches.append(spans)
    spans = np.concatenate(span_batches)
    doc_offsets = lengths_to_offsets(RaggedArray.from_lists(directory["gaps"]).values)
    slot, last_slot = np.searchsorted(doc_offsets, spans[:, 1:].T, side="right") - 1
    (phrase_indices, first, last), slot = (
        spans[slot == last_slot].T,
        slot[slot == last_slot],
    )
    return {
        "segment": np.full(len(slot), rows["segment"][0].as_py()),
        "slot": slot,
        "doc_id": pc.list_flatten(directory["doc_ids"]).take(slot),
        "text_hash": pc.list_flatten(directory["text_hashes"]).take(slot),
        "phrase_id": phrase_ids.take(phrase_indices),
        "start": first - doc_offsets[slot],
        "end": last + 1 - doc_offsets[slot],
    }


def _search_block(index: DataFrame, phrase_block: DataFrame, slop: int) -> DataFrame:
    """Search for one block of phrases, materializing the matches so the block is freed before the next is collected."""
    table = phrase_block.toArrow()
    encoded = to_contiguous_array(pc.list_flatten(table["words"])).dictionary_encode()
    lengths = pc.list_value_length(table["words"]).to_numpy()
    phrases = RaggedArray(
        encoded.indices.to_numpy().astype(np.int64), lengths_to_offsets(lengths)
    )
    query_broadcast = index.sparkSession.sparkContext.broadcast(
        (table["phrase_id"], phrases, encoded.dictionary)
    )

    id_type = phrase_block.schema["phrase_id"].dataType.simpleString()
    schema = f"segment bigint, slot int, doc_id bigint, text_hash int, phrase_id {id_type}, start bigint, end bigint"
    build_table = table_builder(schema)
    query_terms = phrase_block.select(
        F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("wanted")
    ).distinct()
    filtered_index = index.join(
        F.broadcast(query_terms), F.expr("term <=> wanted"), "left_semi"
    )
    matches = filtered_index.groupBy("segment").applyInArrow(
        lambda rows: build_table(_search_segment(rows, *query_broadcast.value, slop)),
        schema,
    )
    try:
        return materialize(matches)
    finally:
        query_broadcast.destroy()


def find_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    block_words: int = PHRASE_BLOCK_WORDS,
) -> DataFrame:
    """Find all occurrences of ``(phrase_id, words)`` phrases in a materialized index. Words must be normalized.

    A match is a minimal span within one document that contains the words in order, with at most ``slop`` extra
    words in total. Returns the document identifiers, ``phrase_id``, and ``start`` and ``end`` word offsets.
    Empty phrases match nothing. Only postings for the query terms are shuffled, and only one block of about
    ``block_words`` words is held in memory at a time, regardless of the number of phrases.
    """
    phrases = materialize(
        phrases.where("size(words) > 0").select("phrase_id", "words").distinct()
    )
    num_blocks = (
        phrases.agg(F.sum(F.size("words"))).first()[0] or 0
    ) // block_words + 1
    block_id = F.pmod(F.xxhash64("phrase_id", "words"), F.lit(num_blocks))
    return reduce(
        DataFrame.union,
        [
            _search_block(index, phrases.where(block_id == n), slop)
            for n in range(num_blocks)
        ],
    )
