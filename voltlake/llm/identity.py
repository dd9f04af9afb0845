"""Document keys and key-based filtering of document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.tasks import unused_column_name, sanitize_text
from voltlake.sources.scratch import materialize_with_count

# Composite key of document id and text hash. The hash is only needed to disambiguate null or duplicate ids.
DOCUMENT_KEY = ("doc_id", "text_hash")
KEY_SCHEMA = "doc_id bigint, text_hash int"

MAX_BROADCAST_DOCUMENTS = 500_000


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.hash(sanitize_text("text")).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*_key_columns(), sanitize_text("text").alias("text"))


def filter_documents(
    docs: DataFrame,
    selected_keys: DataFrame,
    keep: bool,
    max_broadcast_keys: int = MAX_BROADCAST_DOCUMENTS,
) -> DataFrame:
    """Return the rows of ``docs`` whose key is in ``selected_keys``, or all other rows if ``keep`` is false.

    The distinct keys are counted first and broadcast if within ``max_broadcast_keys``. Otherwise both sides are shuffled.
    """
    key_col_name = unused_column_name(docs, "chosen")
    keys, key_count = materialize_with_count(
        selected_keys.select(F.struct(*DOCUMENT_KEY).alias(key_col_name)).distinct()
    )
    keys = F.broadcast(keys) if key_count <= max_broadcast_keys else keys
    return docs.join(
        keys,
        F.struct(*_key_columns()) == F.col(key_col_name),
        "left_semi" if keep else "left_anti",
    )
