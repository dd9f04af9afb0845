import hashlib
import random
import re

import pytest

from tests.llm.corpus import documents, generate_text, read_rows, create_partitioned_df
from tests.support import collect_sorted_rows
from voltlake.llm.prefix_free_parse import PrefixFreeParser
from voltlake.llm.queries import repeated_passage_removal
from voltlake.llm.repeated_passages import remove_repeats


def reference_passage_dedup(
    texts: dict[int, str | None], min_length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Deduplicate substrings by brute force, returning each document's removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining_bytes
    return results


def test_passage_removal_matches_brute_force(spark, corpus_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(corpus_dir, "documents")}
    expected = []
    for doc_id, (spans, remaining_bytes) in reference_passage_dedup(texts, 100).items():
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(remaining_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert collect_sorted_rows(repeated_passage_removal(spark, corpus_dir)) == expected


@pytest.mark.parametrize(
    ("parser", "contexts_per_sort"),
    [
        (PrefixFreeParser(12, 3, 4), 10_000),
        (PrefixFreeParser(12, 4, 3), 60),
        (PrefixFreeParser(9, 2, 1), 900),
    ],
)
def test_output_matches_reference_across_parsers_and_sort_sizes(
    spark, parser, contexts_per_sort
):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("ab\x00é", [6, 4, 2, 1], k=rng.randrange(120)))
        for _ in range(120)
    ]
    texts += [texts[5], texts[6], "ab" * 200, "\x00" * 90, None]
    result_df = remove_repeats(documents(spark, texts), parser, 3000, contexts_per_sort)
    actual = {
        row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    }
    assert actual == reference_passage_dedup(dict(enumerate(texts)), parser.length)


def test_repeat_must_span_100_bytes_within_one_document(spark):
    text = generate_text(1, 60)
    docs = documents(
        spark,
        [text[:150], text[150:], f"<{text[:99]}>", f"<<{text[20:120]}>", text[100:200]],
    )
    assert collect_sorted_rows(remove_repeats(docs), "doc_id", "n_removed") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 100),
        (4, 0),
    ]


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    result_df = remove_repeats(
        create_partitioned_df(
            spark, [(None, text_a), (5, text_a), (5, text_a), (5, text_b)]
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_removed") == [
        (None, len(text_a)),
        (5, 0),
        (5, 0),
        (5, 0),
    ]
