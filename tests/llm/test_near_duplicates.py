import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    read_rows,
    create_partitioned_df,
)
from tests.support import collect_sorted_rows
from voltlake.llm.arrays import mix64
from voltlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from voltlake.llm.queries import near_duplicate_classes
from voltlake.llm.weighted_minhash import sample


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple[int, int]]:
    """Return each document ID paired with the lowest ID in its connected component.

    Compares all pairs that share a shingle and links those with weighted Jaccard similarity of at least 0.8.
    """
    counts, postings = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        shingles = [
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        ]
        counts[doc_id] = Counter(shingles if words else [text or ""])
        for shingle in counts[doc_id]:
            postings[shingle].append(doc_id)
    idf = {
        shingle: 2 - math.log(len(ids)) / math.log(len(texts))
        for shingle, ids in postings.items()
    }
    weights = {
        n: Counter({s: (1 + math.log(tf)) * idf[s] for s, tf in freqs.items()})
        for n, freqs in counts.items()
    }
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in {
        pair
        for ids in set(map(tuple, postings.values()))
        for pair in combinations(ids, 2)
    }:
        if (
            labels[a] != labels[b]
            and 4 * len(counts[a].keys() & counts[b].keys()) >= len(counts[a]) // 4
        ):
            if (weights[a] & weights[b]).total() >= 0.8 * (
                weights[a] | weights[b]
            ).total():
                low, high = sorted((labels[a], labels[b]))
                labels = {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
    return sorted(labels.items())


def test_clusters_match_brute_force(spark, corpus_dir):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in read_rows(corpus_dir, "documents")}
    )
    cluster_sizes = Counter(label for _, label in expected)
    actual = collect_sorted_rows(near_duplicate_classes(spark, corpus_dir))
    assert actual == [
        (doc_id, label, cluster_sizes[label], doc_id == label)
        for doc_id, label in expected
    ]
    assert len(cluster_sizes) < len(expected)


def test_tiling_skewed_lsh_buckets_preserves_clusters(spark):
    original = generate_text(1, 200)
    texts = [
        replace_random_words(original, seed, 1 + seed % 6) for seed in range(90)
    ] + [original] * 30
    texts += [
        replace_random_words(texts[seed], 1000 + seed, 1) for seed in range(5, 90, 6)
    ] + [generate_text(2, 200)]
    for step in range(25):
        texts.append(replace_random_words(texts[-1], 2000 + step, 3))
    expected = brute_force_clusters(dict(enumerate(texts)))
    high_recall_config = SimilarityConfig(bands=40, samples_per_band=2)
    clusters_df = duplicate_classes(
        documents(spark, texts), high_recall_config, block_bytes=30_000
    )
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == expected
    assert 10 < len({label for _, label in expected}) < 80


@pytest.mark.parametrize("size", [3, 2000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    shingles = mix64(np.arange(size, dtype=np.uint64) + 1)
    rng = np.random.default_rng(size)
    weights_a, weights_b = rng.uniform(0.5, 6, (2, size))
    collision_rate = (
        sample(shingles, weights_a, 1500, 0)
        == sample(shingles[::-1], weights_b[::-1], 1500, 0)
    ).mean()
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.04,
    )


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    a = generate_text(1, 200)
    b = generate_text(2, 200)
    c = generate_text(3, 200)
    rows = [
        (4, a),
        (4, a),
        (None, a),
        (9, replace_random_words(a, 1, 1)),
        (9, b),
        (None, c),
        (7, None),
        (6, ""),
        (8, "?"),
    ]
    deduplicated_df = drop_near_duplicates(create_partitioned_df(spark, rows))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, c),
        (4, a),
        (6, ""),
        (8, "?"),
        (9, b),
    ]
