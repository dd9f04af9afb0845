"""Detect license texts and notices in documents using patience alignment against templates.

Coverage is the fraction of template words that are aligned, so matching tolerates substituted names, rewrapped
lines, comment markers and small edits. A bag-of-words prefilter gives an upper bound on coverage, which lets
nearly all documents skip alignment.
"""

import functools
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.alignment import Pair, align
from voltlake.llm.arrays import RaggedArray
from voltlake.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from voltlake.llm.tasks import Columns, with_text_fields
from voltlake.llm.words import (
    NORMALIZED_BYTE_TABLE,
    Words,
    is_utf8_start_byte,
    split_words,
)

MATCHES_SCHEMA = """
    license_matches array<struct<license: string, category: string, coverage: double, start: bigint, end: bigint>>"""

# Unicode quotes, dashes and spaces are treated as word separators, like their ASCII equivalents.
TYPOGRAPHY_PATTERN = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}]"


@dataclass(frozen=True)
class CompiledTemplate:
    """A template encoded as word ids, with the minimum number of aligned words required for a match."""

    template: LicenseTemplate
    words: list[int]
    key_words: frozenset[int]
    needed: int


@dataclass(frozen=True)
class LicenseMatch:
    pattern: CompiledTemplate
    aligned: int
    first: int
    last: int

    @property
    def merit(self) -> float:
        """Match score: +1 per aligned word, -1 per missing template word and -0.5 per extra word in the text."""
        return (
            2 * self.aligned
            - len(self.pattern.words)
            - (self.last - self.first + 1 - self.aligned) / 2
        )


def _tokenize(texts: pa.Array) -> tuple[RaggedArray, Words]:
    cleaned = RaggedArray.from_bytes(
        pc.replace_substring_regex(texts, TYPOGRAPHY_PATTERN, " ")
    )
    return cleaned, split_words(cleaned, NORMALIZED_BYTE_TABLE)


@functools.lru_cache(maxsize=2)
def _compile_templates(
    templates: tuple[LicenseTemplate, ...], min_coverage: float
) -> tuple[list[CompiledTemplate], pa.Array]:
    texts = pa.array(
        [
            text
            for template in templates
            for text in (template.text, template.key_words)
        ],
        pa.string(),
    )
    word_ids, vocabulary = _tokenize(texts)[1].encode()
    patterns = []
    for index, template in enumerate(templates):
        if words := word_ids[2 * index].tolist():
            min_aligned = max(math.ceil(min_coverage * len(words) - 1e-9), 1)
            patterns.append(
                CompiledTemplate(
                    template,
                    words,
                    frozenset(word_ids[2 * index + 1].tolist()),
                    min_aligned,
                )
            )
    return patterns, vocabulary


def _trim_alignment(pairs: list[Pair]) -> list[Pair]:
    """Return the highest-scoring slice of an alignment, scoring +1 per pair and -0.25 per word inserted in the text.

    This removes spurious alignments of common words before or after the actual match.
    """
    best_slice = slice(0)
    best_score = 0.0
    start = 0
    score = 0.0
    for index, (template_pos, text_pos) in enumerate(pairs):
        prev_template_pos, prev_text_pos = pairs[max(index - 1, 0)]
        score -= (
            max(text_pos - prev_text_pos - (template_pos - prev_template_pos), 0) / 4
        )
        if score <= 0:
            start, score = index, 0.0
        score += 1
        if score > best_score:
            best_slice = slice(start, index + 1)
            best_score = score
    return pairs[best_slice]


def _find_template_matches(
    pattern: CompiledTemplate, word_ids: np.ndarray
) -> Iterator[LicenseMatch]:
    """Align the template at each candidate start position, trying those with the most matching seed words first.

    Seeds are the template words that are rarest in this document. There is one more seed than the number of
    words a match may omit, so every match contains at least one.
    """
    template_length = len(pattern.words)
    max_margin = len(pattern.words) // 4 + 2
    doc_counts = np.bincount(word_ids + 1, minlength=max(pattern.words) + 2)[1:]
    template_counts = Counter(pattern.words)
    seed_offsets = np.argsort(doc_counts[pattern.words], kind="stable")[
        : template_length - pattern.needed + 1
    ]
    candidate_starts = np.concatenate(
        [
            np.flatnonzero(word_ids == pattern.words[offset]) - offset
            for offset in seed_offsets
        ]
    )
    candidate_starts, seed_hits = np.unique(candidate_starts, return_counts=True)
    visited_buckets = set()
    for candidate_start in candidate_starts[
        np.argsort(-seed_hits, kind="stable")
    ].tolist():
        if 2 * candidate_start // max_margin in visited_buckets:
            continue
        visited_buckets.add(2 * candidate_start // max_margin)
        # Words just outside a match can make its anchors non-unique, so also try the window without a margin.
        for margin in (0, max_margin):
            start = max(candidate_start - margin, 0)
            window = word_ids[
                start : candidate_start + template_length + margin
            ].tolist()
            if (Counter(window) & template_counts).total() < pattern.needed:
                continue
            pairs = _trim_alignment(align(pattern.words, window))
            if len(pairs) >= pattern.needed and pattern.key_words <= {
                pattern.words[template_pos] for template_pos, _ in pairs
            }:
                yield LicenseMatch(
                    pattern, len(pairs), start + pairs[0][1], start + pairs[-1][1]
                )
            if len(pairs) == template_length:
                break


def _drop_overlapping_matches(
    matches: list[LicenseMatch], num_words: int
) -> list[LicenseMatch]:
    selected = []
    is_covered = np.zeros(num_words, bool)
    for match in sorted(matches, key=lambda match: -match.merit):
        if not is_covered[match.first : match.last + 1].any():
            is_covered[match.first : match.last + 1] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


def _scan(
    templates: tuple[LicenseTemplate, ...], min_coverage: float, column: pa.Array
) -> Columns:
    patterns, vocabulary = _compile_templates(templates, min_coverage)
    texts, words = _tokenize(column)
    word_ids = (
        pc.index_in(words.spelling.to_bytes().view(vocabulary.type), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    encoded = words.places.with_values(word_ids)
    in_vocabulary = word_ids >= 0
    term_doc_keys, term_counts = np.unique(
        word_ids[in_vocabulary].astype(np.int64) * len(texts)
        + encoded.owners[in_vocabulary],
        return_counts=True,
    )
    postings = RaggedArray(
        term_doc_keys % len(texts),
        np.searchsorted(term_doc_keys, np.arange(len(vocabulary) + 1) * len(texts)),
    )

    matches_by_row: dict[int, list[LicenseMatch]] = {}
    for pattern in patterns:
        terms, template_counts = np.unique(pattern.words, return_counts=True)
        doc_counts = postings.with_values(term_counts).take(terms)
        max_aligned = np.bincount(
            postings.take(terms).values,
            np.minimum(doc_counts.values, template_counts[doc_counts.owners]),
        )
        for row in np.flatnonzero(max_aligned >= pattern.needed).tolist():
            matches_by_row.setdefault(row, []).extend(
                _find_template_matches(pattern, encoded[row])
            )

    results: list[list[dict]] = [[] for _ in range(len(texts))]
    for row, matches in matches_by_row.items():
        char_byte_offsets = texts.starts[row] + np.flatnonzero(
            is_utf8_start_byte(texts[row])
        )
        for match in _drop_overlapping_matches(matches, encoded.lengths[row]):
            template, first, last = match.pattern.template, *(
                encoded.starts[row] + [match.first, match.last]
            )
            byte_span = (
                words.places.values[first],
                words.places.values[last] + words.spelling.lengths[last],
            )
            start, end = np.searchsorted(char_byte_offsets, byte_span)
            record = {
                "license": template.license,
                "category": template.category,
                "start": start,
                "end": end,
            }
            results[row].append(
                record | {"coverage": match.aligned / len(match.pattern.words)}
            )
    return {"license_matches": results}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add ``license_matches`` (with coverage and character spans), distinct ``licenses`` and ``license_category``.

    When matches overlap, the highest-scoring one is kept, with ties broken by template order. The category is
    that of the most restrictive license granted, "reserved" if the text only reserves rights, or null if nothing
    matches. Documents are scanned independently, without a shuffle.
    """
    if unknown := {template.category for template in templates} - set(CATEGORIES):
        raise ValueError(
            f"unknown categories {sorted(unknown)}; choose from {list(CATEGORIES)}"
        )
    scanned = with_text_fields(
        docs,
        "text",
        functools.partial(_scan, tuple(templates), min_coverage),
        MATCHES_SCHEMA,
    )
    *grant_categories, reserved_category = CATEGORIES
    matched_categories = F.col("license_matches.category")
    category_cases = [
        F.when(F.array_contains(matched_categories, name), name)
        for name in (*reversed(grant_categories), reserved_category)
    ]
    licenses = F.sort_array(F.array_distinct("license_matches.license"))
    return scanned.withColumns(
        {"licenses": licenses, "license_category": F.coalesce(*category_cases)}
    )
