"""Silver registrations in a form into which new bronze rows can be folded, without old bronze.

A stored row must be able to compete with later ones, so it keeps what it takes to restore its bronze row.
Fields that cleaning leaves as they are, which include all the long ones, are not kept a second time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.plans.registrations import (
    FIELDS,
    POSITIONS,
    RECORD_WIDTH,
    SILVER_COLUMNS,
    latest_records,
    registration_key,
    with_clean_fields,
    filter_non_null_vin,
)

# The unique key of a stored row, in both silver and the fact table.
KEY = ("vin", "_raw_year")

# Keys are eight-byte hashes, so the broadcast stays below about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000

# Passthrough fields keep their raw value in a silver column. The remaining positions are stored in ``_raw_rest``.
PASSTHROUGH_FIELDS = {
    field.position: field.name
    for field in FIELDS
    if not field.is_integer and not field.clean
}
REMAINING_POSITIONS = [
    position for position in range(RECORD_WIDTH) if position not in PASSTHROUGH_FIELDS
]


def _to_stored_rows(bronze: DataFrame, strict: bool) -> DataFrame:
    remaining_fields_sql = ", ".join(
        f"get(raw_data, {position})" for position in REMAINING_POSITIONS
    )
    extra_fields_sql = f"slice(raw_data, {RECORD_WIDTH + 1}, array_size(raw_data))"
    return with_clean_fields(latest_records(bronze), strict).selectExpr(
        *SILVER_COLUMNS,
        "source_file_row AS _source_file_row",
        f"get(raw_data, {POSITIONS['model_year']}) AS _raw_year",
        "array_size(raw_data) AS _raw_width",
        f"to_json(concat(array({remaining_fields_sql}), {extra_fields_sql})) AS _raw_rest",
    )


def stored_silver(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Build silver in its storage layout: the silver columns followed by the internal metadata columns."""
    return _to_stored_rows(filter_non_null_vin(bronze), strict)


def restore_bronze(stored: DataFrame) -> DataFrame:
    """Reconstruct the original bronze rows from stored silver rows."""
    field_exprs = PASSTHROUGH_FIELDS | {
        position: f"rest[{index}]" for index, position in enumerate(REMAINING_POSITIONS)
    }
    standard_fields_sql = ", ".join(
        field_exprs[position] for position in range(RECORD_WIDTH)
    )
    extra_fields_sql = f"slice(rest, {len(REMAINING_POSITIONS) + 1}, _raw_width)"
    return stored.withColumn(
        "rest", F.from_json("_raw_rest", "array<string>")
    ).selectExpr(
        "source_file_name",
        "_source_file_row AS source_file_row",
        "loaded_at",
        f"slice(concat(array({standard_fields_sql}), {extra_fields_sql}), 1, _raw_width) AS raw_data",
    )


def key_hashes(batch: DataFrame) -> DataFrame:
    return (
        filter_non_null_vin(batch)
        .select(F.xxhash64(*registration_key()).alias("hash"))
        .distinct()
    )


def upsert_batch(
    stored: DataFrame, batch: DataFrame, strict: bool = False
) -> DataFrame:
    """Upsert a batch of bronze rows into the stored rows, keeping the latest record per key."""
    return _to_stored_rows(
        restore_bronze(stored).unionByName(filter_non_null_vin(batch)), strict
    )


def upsert_recent_rows(
    stored: DataFrame,
    recent: DataFrame,
    batch: DataFrame,
    hashes: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Return the ``recent`` rows of stored silver after upserting a batch.

    The caller must check that ``hashes``, the batch's :func:`key_hashes`, is small enough to broadcast.
    Only the stored rows that share a key hash with the batch are restored and shuffled.
    """
    hash_matches = F.xxhash64(*KEY) == F.col("hash")
    matched = stored.join(F.broadcast(hashes), hash_matches, "left_semi")
    return recent.join(F.broadcast(hashes), hash_matches, "left_anti").unionByName(
        upsert_batch(matched, batch, strict)
    )
