"""Exact substring deduplication across the corpus, using suffix sorting on a prefix-free parse.

1. Parse the corpus and count the dictionary phrases. A window containing a unique phrase cannot repeat, so
   pruning those windows leaves only candidate passages. Identical candidates are deduplicated before sorting.
2. Partition the dictionary and parse by trigger, since identical windows share their first trigger. Each task
   sorts the suffixes in its partition and emits the first occurrence of each window.
3. Group windows by their raw bytes instead if they have no trigger, or one too skewed for a single task.
4. Remove every candidate window that is not a first occurrence from its document.

Fingerprints are used only for pruning. Windows are compared byte for byte, so the result is exact.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrays import (
    RaggedArray,
    ranges_to_mask,
    lengths_to_offsets,
    concat_ranges,
    mask_to_ranges,
)
from voltlake.llm.blocks import DocumentBlocks
from voltlake.llm.identity import DOCUMENT_KEY, KEY_SCHEMA
from voltlake.llm.prefix_free_parse import PrefixFreeParser
from voltlake.llm.tasks import CHUNK_BYTES, Columns, table_builder, text_chunks
from voltlake.session import releasing_shuffles
from voltlake.sources.scratch import materialize, materialize_with_count, materialized

PASSAGE_SCHEMA = f"{KEY_SCHEMA}, start int, text binary"
CONTEXT_SCHEMA = f"{PASSAGE_SCHEMA}, trigger_offset int"
WINDOWS_SCHEMA = f"{KEY_SCHEMA}, start int, windows int"
RESULT_SCHEMA = """
    doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"""

# Approximate number of contexts a task sorts at once. Triggers with more contexts are treated as skewed keys.
CONTEXTS_PER_SORT = 50_000

# Contexts overlap, so they are extracted from smaller chunks of text.
CONTEXT_CHUNK_BYTES = CHUNK_BYTES // 8


def _locate_positions(
    rows: pa.Table | pa.RecordBatch, texts: RaggedArray, positions: np.ndarray
) -> Columns:
    """Map positions in a batch of documents or passages to a document key and a ``start`` offset in that document."""
    row_indices = texts.owner_of(positions)
    base_offsets = (
        rows["start"].to_numpy()[row_indices] if "start" in rows.column_names else 0
    )
    return {name: rows[name].take(row_indices) for name in DOCUMENT_KEY} | {
        "start": base_offsets + positions - texts.starts[row_indices]
    }


def _extract_passages(
    rows: pa.Table | pa.RecordBatch,
    texts: RaggedArray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Columns:
    passages = RaggedArray(
        texts.values[concat_ranges(starts, ends - starts)],
        lengths_to_offsets(ends - starts),
    )
    return _locate_positions(rows, texts, starts) | {"text": passages.to_bytes()}


def _extract_repeated_passages(
    parser: PrefixFreeParser,
    documents: pa.Table,
    count: Callable[[np.ndarray], np.ndarray],
) -> Columns:
    texts = RaggedArray.from_bytes(documents["text"])
    starts, ends, fingerprints = parser.phrases(texts)
    is_unique = count(fingerprints) == 1
    return _extract_passages(
        documents,
        texts,
        *parser.passages_without(texts, starts[is_unique], ends[is_unique]),
    )


def _first_occurrences(passages: DataFrame) -> DataFrame:
    """Return the first occurrence of each text. With partial aggregation, each task shuffles one row per text."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY, "start")
    return (
        passages.groupBy("text")
        .agg(F.min(sort_key).alias("place"))
        .select("place.*", "text")
        .drop("unnamed")
    )


def _extract_contexts(passages: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    build_table = table_builder(CONTEXT_SCHEMA)

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in text_chunks(batch["text"], CONTEXT_CHUNK_BYTES)
        ):
            texts = RaggedArray.from_bytes(rows["text"])
            starts, ends, offsets = parser.contexts(texts)
            yield from build_table(
                _extract_passages(rows, texts, starts, ends)
                | {"trigger_offset": offsets}
            ).to_batches()

    trigger_expr = f"if(trigger_offset < 0, NULL, hash(substring(text, trigger_offset + 1, {parser.trigger_bytes})))"
    return passages.mapInArrow(extract_from_batches, CONTEXT_SCHEMA).withColumn(
        "trigger", F.expr(trigger_expr)
    )


def _find_first_windows_by_sorting(
    contexts: DataFrame, parser: PrefixFreeParser, n_buckets: int
) -> DataFrame:
    build_table = table_builder(WINDOWS_SCHEMA)

    def find_first_windows(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in (*DOCUMENT_KEY, "start")])
        texts = RaggedArray.from_bytes(rows["text"])
        starts, ends = mask_to_ranges(
            parser.first_windows(texts, rows["trigger_offset"].to_numpy())
        )
        return build_table(
            _locate_positions(rows, texts, starts) | {"windows": ends - starts}
        )

    bucketed_df = contexts.withColumn("trigger", F.pmod("trigger", F.lit(n_buckets)))
    return bucketed_df.groupBy("trigger").applyInArrow(
        find_first_windows, WINDOWS_SCHEMA
    )


def _find_first_windows_by_grouping(
    contexts: DataFrame, window_length: int
) -> DataFrame:
    exploded_df = _first_occurrences(contexts).selectExpr(
        "*", f"explode(sequence(0, length(text) - {window_length})) AS shift"
    )
    windows = exploded_df.selectExpr(
        *DOCUMENT_KEY,
        "start + shift AS start",
        f"substring(text, shift + 1, {window_length}) AS text",
    )
    return _first_occurrences(windows).selectExpr(
        *DOCUMENT_KEY, "start", "1 AS windows"
    )


@materialized
def _mark_window_runs(
    blocks: DocumentBlocks, parser: PrefixFreeParser, contexts_per_sort: int
) -> DataFrame:
    """Return runs of candidate duplicate windows, plus runs of first occurrences flagged with ``is_first``."""
    passages = materialize(
        blocks.apply_with_counts(
            lambda texts: parser.phrases(texts)[2],
            partial(_extract_repeated_passages, parser),
            PASSAGE_SCHEMA,
        )
    )
    contexts, n_contexts = materialize_with_count(
        _extract_contexts(_first_occurrences(passages), parser)
    )
    trigger_contexts = contexts.where("trigger IS NOT NULL")
    skewed_triggers = materialize(
        trigger_contexts.groupBy("trigger")
        .count()
        .where(F.col("count") > contexts_per_sort)
    )
    fallback_contexts = contexts.where("trigger IS NULL").unionByName(
        trigger_contexts.join(skewed_triggers, "trigger", "left_semi")
    )
    first_windows = _find_first_windows_by_sorting(
        trigger_contexts.join(skewed_triggers, "trigger", "left_anti"),
        parser,
        n_contexts // contexts_per_sort + 1,
    )
    first_windows = first_windows.union(
        _find_first_windows_by_grouping(fallback_contexts, parser.length)
    ).withColumn("is_first", F.lit(True))
    return first_windows.union(
        passages.selectExpr(
            *DOCUMENT_KEY, "start", f"length(text) - {parser.length - 1}", "false"
        )
    )


def _remove_repeated_spans(
    window_length: int, documents: pa.Table, window_runs: pa.Table
) -> Columns:
    def build_join_keys(rows: pa.Table, index_column: str) -> pa.Table:
        id_columns = {
            "unnamed": rows["doc_id"].is_null(),
            "doc_id": rows["doc_id"].fill_null(0),
        }
        return pa.table(
            id_columns
            | {"text_hash": rows["text_hash"], index_column: np.arange(len(rows))}
        )

    texts = RaggedArray.from_bytes(documents["text"])
    matches = build_join_keys(window_runs, "mark").join(
        build_join_keys(documents, "row"),
        ["unnamed", *DOCUMENT_KEY],
        join_type="inner",
        use_threads=False,
    )
    window_runs = window_runs.take(matches["mark"])
    starts = texts.starts[matches["row"].to_numpy()] + window_runs["start"].to_numpy()
    ends = starts + window_runs["windows"].to_numpy()
    is_first = window_runs["is_first"].to_numpy()
    n_bytes = len(texts.values)
    dup_starts, dup_ends = mask_to_ranges(
        ranges_to_mask(n_bytes, starts, ends)
        & ~ranges_to_mask(n_bytes, starts[is_first], ends[is_first])
    )

    # Pad each text by one position so adjacent spans do not merge across document boundaries.
    padded_offsets = texts.offsets + np.arange(len(texts) + 1)
    row_indices = texts.owner_of(dup_starts)
    bounds = np.array(
        mask_to_ranges(
            ranges_to_mask(
                padded_offsets[-1],
                dup_starts + row_indices,
                dup_ends + window_length - 1 + row_indices,
            )
        )
    )
    span_offsets = np.searchsorted(bounds[0], padded_offsets)
    bounds -= np.repeat(padded_offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(list(bounds), ["start", "end"])
    deduplicated = texts.where(
        ~ranges_to_mask(n_bytes, dup_starts, dup_ends + window_length - 1)
    )
    return {
        "doc_id": documents["doc_id"],
        "n_bytes": texts.lengths,
        "n_removed": texts.lengths - deduplicated.lengths,
        "spans": pa.LargeListArray.from_arrays(span_offsets, spans),
        "kept": deduplicated.to_bytes(),
    }


def remove_repeats(
    docs: DataFrame,
    parser: PrefixFreeParser = PrefixFreeParser(),
    block_bytes: int = CHUNK_BYTES,
    contexts_per_sort: int = CONTEXTS_PER_SORT,
) -> DataFrame:
    """Remove every byte covered by a substring of ``parser.length`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings never cross document boundaries and are
    matched against the original input. Returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and
    the ``kept`` bytes for each row. Removal may split a character; use ``make_valid_utf8`` to get valid text back.

    Null IDs sort last. Different texts with the same ID are ordered by hash. Rows with the same ID and text are
    treated as one document, and each receives the same result.
    """
    blocks = DocumentBlocks(docs, block_bytes)
    with releasing_shuffles(docs.sparkSession):
        window_runs = _mark_window_runs(blocks, parser, contexts_per_sort)
    return blocks.apply(
        blocks.assign(window_runs),
        partial(_remove_repeated_spans, parser.length),
        RESULT_SCHEMA,
    )
