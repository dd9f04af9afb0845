"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All but the last
return rows of ``docs`` unmodified, including any extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from voltlake.llm.decontamination import decontaminate
from voltlake.llm.mixing import sample_mix
from voltlake.llm.near_duplicates import drop_near_duplicates
from voltlake.llm.quality_rules import filter_by_quality
from voltlake.llm.recipe import (
    NUM_SHARDS,
    read_corpus_table,
    plan_default_mix,
    compute_document_sizes,
)
from voltlake.llm.sharding import assign_shards, write_shards
from voltlake.llm.words import has_words
from voltlake.session import build_session
from voltlake.sources.location import Location
from voltlake.sources.scratch import materialized, scratch_scope
from voltlake.sources.warehouse import Warehouse


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outside their token fertility range. Null text counts as short."""
    return filter_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest ID in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Rows with null text are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice according to the default source mix. Texts without words are excluded."""
    return sample_mix(
        docs, plan_default_mix(compute_document_sizes(docs)), has_words("text")
    )


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Each copy of a document is assigned independently."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("sharding", sharding),
]


@materialized
def _materialize_stage(spark: SparkSession, sf_dir: str, stage_index: int) -> DataFrame:
    """Write a stage's output to Parquet and read it back. Its intermediate input is deleted afterwards."""
    docs = (
        _materialize_stage(spark, sf_dir, stage_index - 1)
        if stage_index
        else read_corpus_table(spark, sf_dir, "documents")
    )
    return STAGES[stage_index][1](spark, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the sharded rows."""
    return _materialize_stage(spark, sf_dir, len(STAGES) - 1)


def run_resumable(warehouse: Warehouse, sf_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output as a table and record its row count as progress.

    An interrupted run resumes after the last completed stage, so the input must not change between runs.
    Raises ``ValueError`` if the warehouse was initialized from a different input directory.
    """
    spark = warehouse.spark
    corpus_path = str(Location(warehouse.spark, sf_dir))
    if (recorded_path := warehouse.progress("corpus")) not in (None, corpus_path):
        raise ValueError(f"{warehouse.root} holds the stages of {recorded_path}")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in warehouse:
            with scratch_scope(), warehouse.release() as draft:
                draft.note_progress("corpus", corpus_path)
                draft.note_progress(
                    name, draft.replace(name, stage(spark, docs, sf_dir))
                )
        docs = spark.read.parquet(*warehouse.folders(name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "--corpus",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--stages",
        required=True,
        help="where each stage's result is kept; give it again to resume",
    )
    parser.add_argument("--shards", required=True, help="a new folder for the shards")
    args = parser.parse_args()
    warehouse = Warehouse(build_session(), args.stages)
    write_shards(run_resumable(warehouse, args.corpus), args.shards)
    for name, _ in STAGES:
        print(f"{name}: {warehouse.progress(name):,} rows")


if __name__ == "__main__":
    main()
