from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_rows,
)
from voltlake.llm.alignment import align, longest_increasing_subsequence
from voltlake.llm.license_templates import (
    APACHE_NOTICE,
    BSD_THIRD_CLAUSE,
    BSD_TWO_CLAUSES,
    MIT,
    TEMPLATES,
)
from voltlake.llm.licenses import scan_licenses
from voltlake.llm.queries import license_findings

SAMPLE_NOTICES = {
    "GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
}


@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence)
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@given(st.text("abcdefgh", max_size=25), st.text("abcdefgh", max_size=25))
def test_alignment_pairs_equal_words_in_order(template, text):
    pairs = align(template, text)
    assert all(
        template[template_index] == text[text_index]
        for template_index, text_index in pairs
    )
    assert all(
        a < next_a and b < next_b for (a, b), (next_a, next_b) in pairwise(pairs)
    )


def test_aligns_words_unique_only_within_a_gap():
    assert align("A1x2B3x4C", "A5x6B7x8C") == [(0, 0), (2, 2), (4, 4), (6, 6), (8, 8)]


def test_detects_each_template_with_correct_license_and_span(spark):
    texts = [
        f"é {generate_text(n, 50)}\n{template.text}\n{generate_text(n + 1, 50)}"
        for n, template in enumerate(TEMPLATES)
    ]
    for row in scan_licenses(documents(spark, texts)).collect():
        template, (match,) = TEMPLATES[row.doc_id], row.license_matches
        assert (match.license, match.coverage, row.license_category) == (
            template.license,
            1,
            template.category,
        )
        assert row.text[match.start : match.end] == template.text.strip().rstrip("./")


def test_handles_edited_repeated_and_partial_licenses(spark):
    # The copyright holder is fictional, and the license texts are deliberately altered.
    customized_bsd = BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE.replace(
        "the copyright holder", "Example Widgets Limited Company"
    )
    commented_apache = APACHE_NOTICE.upper().replace("\n", "\n# ").replace('"', "”")
    texts = [
        customized_bsd,
        commented_apache,
        MIT * 3,
        MIT[:250],
        " ".join(sorted(MIT.split())),
        "Released under the ACME License",
    ]
    texts += [
        f"All rights reserved. {MIT}",
        f"{MIT} Licensed under CC BY-NC 4.0.",
        "the " * 5000,
        *EDGE_CASE_TEXTS,
    ]
    results = collect_by_id(scan_licenses(documents(spark, texts)))
    assert results[0].licenses == ["BSD-3-Clause"]
    assert results[0].license_matches[0].coverage == pytest.approx(0.97, abs=0.01)
    assert [
        (match.license, match.coverage) for match in results[1].license_matches
    ] == [("Apache-2.0", 1)]
    assert [
        (match.license, match.coverage) for match in results[2].license_matches
    ] == [("MIT", 1)] * 3
    assert (results[6].license_category, results[7].license_category) == (
        "permissive",
        "restricted",
    )
    assert all(
        (results[n].licenses, results[n].license_category) == ([], None)
        for n in [3, 4, 5, *range(8, len(texts))]
    )


def test_detects_sample_notices_without_false_positives(spark, sample_dir):
    results = collect_by_id(license_findings(spark, sample_dir))
    for row in read_rows(sample_dir, "documents"):
        expected_licenses = {
            name for notice, name in SAMPLE_NOTICES.items() if notice in row["text"]
        }
        assert expected_licenses <= set(results[row["doc_id"]].licenses)
        assert (
            not results[row["doc_id"]].licenses
            or "licens" in row["text"].lower()
            or "rights" in row["text"].lower()
        )
