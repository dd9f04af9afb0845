import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    read_rows,
    write_tables,
)
from tests.support import collect_sorted_rows
from voltlake.llm.boosted_trees import TreeEnsemble, fit_boosted_trees
from voltlake.llm.quality_classifier import (
    FEATURE_NAMES,
    score_quality,
    train_classifier,
    with_statistics,
)
from voltlake.llm.queries import quality_scores
from voltlake.llm.recipe import read_corpus_table


def test_ensemble_learns_interaction_and_matches_reference_traversal():
    samples = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((samples[:, 0] > 0.5) ^ (samples[:, 3] > -0.3)).astype(float)
    model = TreeEnsemble.from_json(
        fit_boosted_trees(samples[:3000], labels[:3000]).to_json()
    )
    assert ((model.predict(samples[3000:]) >= 0.5) == labels[3000:]).mean() > 0.96
    for row in samples[:10]:
        margin = model.prior
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert model.predict(row[None])[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_held_out_accuracy_beats_majority_baseline(spark, sample_dir):
    scores = collect_by_id(quality_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scores.values()
    )
    held_out = [
        row for row in read_rows(sample_dir, "labels") if scores[row["doc_id"]].held_out
    ]
    accuracy = np.mean(
        [scores[row["doc_id"]].predicted == row["quality"] for row in held_out]
    )
    assert accuracy > max(0.92, np.mean([row["quality"] for row in held_out]) + 0.04)


def test_scores_are_independent_of_held_out_labels_and_metadata(
    spark, sample_dir, tmp_path
):
    flipped_label = F.expr(
        "if(crc32(CAST(doc_id AS string)) % 3 = 1, 1 - quality, quality)"
    )
    labels_df = read_corpus_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    )
    docs = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .orderBy(F.desc("doc_id"))
    )
    modified_dir = write_tables(tmp_path, documents=docs, labels=labels_df)
    assert collect_sorted_rows(
        quality_scores(spark, modified_dir)
    ) == collect_sorted_rows(quality_scores(spark, sample_dir))


def test_statistics_for_short_and_null_text(spark):
    rows_by_id = collect_by_id(
        with_statistics(documents(spark, ["Go go go go go\n#1 café!", None]))
    )
    features = dict(zip(FEATURE_NAMES, rows_by_id[0].statistics))
    assert (
        features["top_word_share"],
        features["distinct_word_share"],
        features["repeat_word_share"],
    ) == (4 / 7,) * 3
    assert (
        features["upper_case_share"],
        features["symbol_share"],
        features["non_ascii_share"],
    ) == (1 / 24, 1 / 24, 2 / 24)
    assert set(rows_by_id[1].statistics) == {0}


def test_training_respects_max_rows_and_handles_single_class_or_null_labels(spark):
    features_df = with_statistics(
        documents(spark, [generate_text(n, 20) for n in range(60)])
    ).withColumn("good", F.lit(1))
    assert train_classifier(features_df, "good", max_rows=9).prior == pytest.approx(
        np.log(10)
    )
    untrained_model = train_classifier(
        features_df.withColumn("good", F.lit(None).cast("int")), "good"
    )
    assert set(
        collect_sorted_rows(
            score_quality(features_df, untrained_model), "score", "predicted"
        )
    ) == {(0.5, 1)}
