"""Change data capture: deriving change feeds and merging them into a current-state table.

A feed row is a row image with ``cdc_action`` (``INSERT`` or ``DELETE``), ``is_update`` and a ``change_seq``
for ordering. An update is two rows: the pre-image as a delete and the post-image as an insert. Rows with the
same ``change_seq`` are duplicates. A state table has the source columns plus ``merged_at`` and ``is_deleted``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.times import timestamp
from voltlake.operators.joins import lookup_join
from voltlake.operators.ordering import with_next

IS_INSERT = "cdc_action = 'INSERT'"
IS_NEW_IMAGE = "cdc_action = 'INSERT' AND is_update"
IS_REMOVAL = "cdc_action = 'DELETE' AND NOT is_update"

STATE_COLUMNS = ("merged_at", "is_deleted")
LEDGER_COLUMNS = ("insert_seq", "update_seq", "delete_seq")


def _payload_columns(state: DataFrame, key: str) -> list[str]:
    return [column for column in state.columns if column not in (key, *STATE_COLUMNS)]


def initial_changes(snapshot: DataFrame) -> DataFrame:
    """Build the change feed for an initial load, in which every row is a plain insert."""
    return snapshot.selectExpr("'INSERT' AS cdc_action", "false AS is_update", "*")


def capture_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Diff two snapshots into a change feed. Both must have one row per key; values are compared null-safely."""
    old = before.select(key, F.struct(*after.columns).alias("old"))
    new = after.select(key, F.struct(*after.columns).alias("new"))
    return (
        old.join(new, key, "full")
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            "old IS NOT NULL AND new IS NOT NULL AS is_update",
            "explode(map('DELETE', old, 'INSERT', new)) AS (cdc_action, image)",
        )
        .where("image IS NOT NULL")
        .select("cdc_action", "is_update", "image.*")
    )


def capture_sync_changes(active: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Like :func:`capture_changes`, but ``active`` may have duplicate keys. A key is updated if any row differs."""
    row = F.struct(*snapshot.columns)
    min_max_rows = active.groupBy(key).agg(
        F.min(row).alias("least"), F.max(row).alias("greatest")
    )
    joined = min_max_rows.join(snapshot.select(key, row.alias("wanted")), key, "left")
    before = joined.selectExpr(
        "if(greatest <=> wanted, least, greatest) AS image"
    ).select("image.*")
    return capture_changes(before, snapshot, key)


def _drop_update_preimages(changes: DataFrame) -> DataFrame:
    """Keep inserts, update post-images and deletes."""
    return changes.where(f"{IS_INSERT} OR {IS_REMOVAL}")


def net_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change and the number of distinct changes for each key.

    Counts are aggregated separately so that deduplication shuffles only the key and sequence number, not whole rows.
    """
    filtered = _drop_update_preimages(changes)
    latest = filtered.groupBy(key).agg(
        F.max_by(F.struct(*changes.columns), "change_seq").alias("last")
    )
    counts = filtered.groupBy(key).agg(
        F.count_distinct("change_seq").alias("n_changes")
    )
    return latest.join(counts, key).select("last.*", "n_changes")


def version_history(changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history: one row per inserted image, valid until the key's next insert or delete."""
    versions = with_next(
        _drop_update_preimages(changes).distinct(), key, "change_seq", ["captured_at"]
    ).where(IS_INSERT)
    return versions.selectExpr(
        "change_seq AS from_seq",
        "next.change_seq AS to_seq",
        "captured_at AS valid_from",
        "next.captured_at AS valid_to",
        "next IS NULL AS is_current",
        *columns,
    )


def compute_merge_effects(
    state: DataFrame,
    changes: DataFrame,
    key: str,
    ledger: DataFrame | None = None,
    revive: bool = False,
) -> DataFrame:
    """Compute the net effect on each key of applying the changes one at a time in ``change_seq`` order.

    An insert creates a missing row, an update overwrites and reactivates a row, and a delete soft-deletes it.
    A plain insert on an existing row is ignored, unless ``revive`` is set, which treats it as an update.

    A key's final state therefore depends only on its first insert, last update and last delete. These are found
    by aggregation, so a key with millions of changes costs no more to shuffle than any other. The ``ledger``
    stores their sequence numbers from earlier merges. With it, late-arriving changes are ordered correctly and
    replays are idempotent. Keys with no effective changes are omitted.

    The result has the key's new ledger entry, the ``image`` to store if the values change, ``is_new``,
    ``deleted``, and ``alters_state``, which is false when only the ledger entry changes.
    """
    image = F.struct("change_seq", *_payload_columns(state, key))
    change_summary = changes.groupBy(key).agg(
        F.min(F.when(F.expr(IS_INSERT), image)).alias("first_insert"),
        F.max(F.when(F.expr(IS_INSERT if revive else IS_NEW_IMAGE), image)).alias(
            "last_update"
        ),
        F.expr(f"max(change_seq) FILTER (WHERE {IS_REMOVAL}) AS last_removal"),
    )
    if ledger is None:
        with_ledger = change_summary.withColumns(
            dict.fromkeys(LEDGER_COLUMNS, F.lit(None).cast("bigint"))
        )
    else:
        with_ledger = change_summary.join(ledger, key, "left")
    existing_keys = state.select(key).distinct().withColumn("present", F.lit(True))

    flagged = with_ledger.join(existing_keys, key, "left").selectExpr(
        "*",
        # A row that predates the first merge has no insert_seq, so no insert can precede it.
        """first_insert IS NOT NULL
           AND (present IS NULL OR (first_insert.change_seq < insert_seq) IS TRUE) AS creates""",
        "greatest(last_update.change_seq, update_seq) IS DISTINCT FROM update_seq AS updates",
        "greatest(last_removal, delete_seq) IS DISTINCT FROM delete_seq AS removes",
    )
    effects = flagged.where("creates OR updates OR removes").selectExpr(
        key,
        "if(creates, first_insert.change_seq, insert_seq) AS insert_seq",
        "greatest(last_update.change_seq, update_seq) AS update_seq",
        "greatest(last_removal, delete_seq) AS delete_seq",
        "CASE WHEN updates THEN last_update WHEN creates AND update_seq IS NULL THEN first_insert END AS image",
        "present IS NULL AND creates AS is_new",
        "present IS NOT NULL AND removes AS removes_row",
    )
    return effects.selectExpr(
        "* EXCEPT (removes_row)",
        "(delete_seq = greatest(insert_seq, update_seq, delete_seq)) IS TRUE AS deleted",
        "image IS NOT NULL OR (removes_row AND deleted) AS alters_state",
    )


def apply_effects(
    state: DataFrame, effects: DataFrame, key: str, now: datetime
) -> DataFrame:
    """Apply :func:`compute_merge_effects` output to the state. All rows of a key are updated; null keys never match."""
    payload_columns = _payload_columns(state, key)
    updates = effects.where("alters_state AND NOT is_new").selectExpr(
        key, "image AS _image", "deleted AS _deleted"
    )
    existing = lookup_join(state, updates, [key]).select(
        key,
        *[
            F.expr(f"if(_image IS NULL, `{name}`, _image.`{name}`) AS `{name}`")
            for name in payload_columns
        ],
        F.nvl2("_deleted", timestamp(now), "merged_at").alias("merged_at"),
        F.coalesce("_deleted", "is_deleted").alias("is_deleted"),
    )
    inserts = effects.where("is_new").select(
        key,
        "image.*",
        timestamp(now).alias("merged_at"),
        F.expr("deleted AS is_deleted"),
    )
    return existing.unionByName(inserts.drop("change_seq")).select(*state.columns)


def update_ledger(ledger: DataFrame, effects: DataFrame, key: str) -> DataFrame:
    return ledger.join(effects, key, "left_anti").unionByName(
        effects.select(key, *LEDGER_COLUMNS)
    )


def merge_changes(
    state: DataFrame, changes: DataFrame, key: str, now: datetime, revive: bool = False
) -> DataFrame:
    """Upsert a full change feed into a state table, with soft deletes."""
    return apply_effects(
        state, compute_merge_effects(state, changes, key, revive=revive), key, now
    )


def reconcile(state: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return one row per key that differs between a state table and its source, classified by ``problem``."""
    payload_columns = _payload_columns(source, key)
    payload = F.struct(*payload_columns)
    is_active = F.expr("is_deleted = false")
    state_by_key = (
        state.where(F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.count_if(is_active).alias("active"),
            F.max(F.when(is_active, payload)).alias("mirror"),
        )
    )
    diff_sql = ", ".join(
        f"if(mirror.`{name}` <=> origin.`{name}`, NULL, '{name}')"
        for name in payload_columns
    )
    classified = state_by_key.join(
        source.select(key, payload.alias("origin")), key, "full"
    ).selectExpr(
        key,
        """CASE WHEN active > 1 THEN 'DUPLICATE'
                WHEN origin IS NULL THEN if(active = 1, 'EXTRA', NULL)
                WHEN active IS NULL THEN 'MISSING'
                WHEN active = 0 THEN 'INACTIVE'
                WHEN mirror IS DISTINCT FROM origin THEN 'DIFFERENT' END AS problem""",
        "coalesce(active, 0) AS active_rows",
        f"if(problem = 'DIFFERENT', array_compact(array({diff_sql})), array()) AS differing_columns",
    )
    return classified.where("problem IS NOT NULL")
