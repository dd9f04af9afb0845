"""JSON extracts of the form ``{"meta": {"columns": [names]}, "data": [positional records]}``."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.json_text import (
    DECIMAL_PREFILTER_PATTERN,
    STRICT_JSON_OPTIONS,
    restore_decimals,
    quote_decimals,
    string_array,
)
from voltlake.functions.times import timestamp

# ``meta`` is read as a string so that an unexpected structure cannot fail parsing. ``seal`` is the envelope checksum.
DOCUMENT_SCHEMA = "struct<meta: string, data: array<array<string>>, seal: string>"
ENVELOPE_SCHEMA = f"parts array<array<{DOCUMENT_SCHEMA}>>, unreadable string"
JSON_PARSE_OPTIONS = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "unreadable"}


def _parse_documents(files_df: DataFrame) -> DataFrame:
    """Parse each file into a ``documents`` column, which is null for corrupt files.

    The text is parsed once, wrapped in an envelope that ends with its checksum. Spark ignores trailing content
    after a JSON value, so the checksum is used to detect it: it only parses in the expected position if there is none.
    """
    text = F.col("text")
    is_array = text.rlike(r"\A[ \t\r\n]*+\[")
    checksum = F.xxhash64(text).cast("string")
    array_text = F.when(is_array, text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )
    envelope = F.concat(
        F.lit('{"parts":['), array_text, F.lit(',[{"seal":"'), checksum, F.lit('"}]]}')
    )
    parsed_df = files_df.withColumn(
        "envelope",
        F.from_json(quote_decimals(envelope), ENVELOPE_SCHEMA, JSON_PARSE_OPTIONS),
    )

    documents = F.get("envelope.parts", 0)
    is_valid = (
        F.isnull("envelope.unreadable")
        & (F.get(F.get("envelope.parts", 1), 0)["seal"] == checksum)
        & (is_array | (F.array_size(documents) == 1))
        & ~F.exists(
            documents,
            lambda doc: doc.isNull() | F.exists(doc["data"], F.isnull).eqNullSafe(True),
        )
    )
    return parsed_df.withColumn("documents", F.when(is_valid, documents))


def stage_documents(files_df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Return one staging row per document in ``(source_file_name, text)`` files. A root array may contain several.

    Blank files are skipped. A file with malformed JSON or an unexpected structure produces a single row that
    is flagged as corrupt and retains the raw text. None of its records are loaded.
    """
    non_blank_df = files_df.where(
        ~F.col("text").rlike(r"\A[ \t\r\n]*+\z").eqNullSafe(True)
    )
    is_corrupt = F.isnull("documents")
    documents_df = _parse_documents(non_blank_df).select(
        "source_file_name",
        is_corrupt.alias("is_corrupt"),
        F.when(is_corrupt, F.col("text")).alias("corrupt_text"),
        F.col("text").rlike(DECIMAL_PREFILTER_PATTERN).alias("has_decimals"),
        F.posexplode(F.coalesce("documents", F.array(F.lit(None)))).alias(
            "doc_index", "document"
        ),
    )
    header = string_array(F.from_json("document.meta", "columns variant")["columns"])
    restored_data = F.transform(
        "document.data", lambda record: F.transform(record, restore_decimals)
    )
    return documents_df.select(
        "source_file_name",
        F.col("doc_index").cast("bigint"),
        F.when(
            ~F.col("is_corrupt"), F.coalesce(F.array_size("document.data"), F.lit(0))
        )
        .cast("bigint")
        .alias("record_count"),
        "is_corrupt",
        timestamp(loaded_at).alias("loaded_at"),
        F.when(
            (F.array_size(header) > 0) & F.forall(header, F.isnotnull), header
        ).alias("header"),
        F.when(F.col("has_decimals"), restored_data)
        .otherwise(F.col("document.data"))
        .alias("data"),
        "corrupt_text",
    )


def flatten_records(staged_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode documents into one bronze row per record, with its source file, zero-based index and load time."""
    records_df = staged_df.select(
        "source_file_name", "loaded_at", *extra_columns, F.posexplode("data")
    )
    return records_df.selectExpr(
        "source_file_name",
        "CAST(pos AS bigint) AS source_file_row",
        "loaded_at",
        "col AS raw_data",
        *extra_columns,
    )


def _header_position(field: str) -> Column:
    """Return the field's zero-based index in the header, or null if it is missing."""
    return F.nullif(F.array_position("header", field), F.lit(0)).cast("int") - 1


def flatten_records_by_header(
    staged_df: DataFrame, default_positions: Mapping[str, int], *extra_columns: str
) -> DataFrame:
    """Return one row per record with a string column per field, resolved by name if the document has a header.

    The positions are looked up once per document, before its records are exploded.
    """
    has_header = F.isnotnull("header")
    header_positions = F.array(*map(_header_position, default_positions))
    positions = F.when(has_header, header_positions).otherwise(
        F.lit(list(default_positions.values()))
    )
    documents_df = staged_df.withColumns(
        {"has_header": has_header, "positions": positions}
    )
    return flatten_records(
        documents_df, "doc_index", "has_header", "positions"
    ).selectExpr(
        "source_file_name",
        "doc_index",
        "source_file_row",
        "has_header",
        *[
            f"get(raw_data, positions[{index}]) AS `{field}`"
            for index, field in enumerate(default_positions)
        ],
        *extra_columns,
    )


def header_drift(
    staged_df: DataFrame, default_positions: Mapping[str, int]
) -> DataFrame:
    """Return documents with moved or missing header fields, which a positional load would misread."""
    field_names = F.lit(list(default_positions))
    expected_positions = F.lit(list(default_positions.values()))

    def is_missing(name: Column) -> Column:
        return ~F.array_contains("header", name)

    def has_moved(name: Column, index: Column) -> Column:
        return ~is_missing(name) & (
            F.array_position("header", name) - 1 != F.get(expected_positions, index)
        )

    drift_df = staged_df.where("header IS NOT NULL").select(
        "source_file_name",
        "doc_index",
        "record_count",
        F.filter(field_names, has_moved).alias("moved_fields"),
        F.filter(field_names, is_missing).alias("missing_fields"),
    )
    return drift_df.where("array_size(moved_fields) + array_size(missing_fields) > 0")
