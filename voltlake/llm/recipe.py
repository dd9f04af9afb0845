"""The default corpus recipe: table locations, source mixing and sharding settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.mixing import assign_cyclic_weights, plan_mix
from voltlake.llm.words import word_count
from voltlake.sources.scratch import materialize

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
NUM_SHARDS = 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` in words, materialized to avoid rescanning the text."""
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )


def plan_default_mix(sizes: DataFrame) -> DataFrame:
    """Plan a mix with a budget of 1.5 times the corpus size, sampling each document at most twice."""
    total_words = sizes.agg(F.sum("size")).first()[0] or 0
    return plan_mix(
        sizes,
        assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        BUDGET_RATIO * total_words,
        MAX_EPOCHS,
    )
