"""Tests for change data capture (CDC), the CDC merge and downstream station tables."""

import itertools
import random
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    EARLIER,
    NOW,
    make_change_row,
    create_df,
    collect_sorted_rows,
    make_station_row,
    collect_sorted_values,
)
from voltlake.jobs.refresh import refresh_silver_stations
from voltlake.jobs.stations import (
    add_stations,
    build_station_models,
    merge_station_changes,
    sync_from_snapshot,
)
from voltlake.jobs.views import AnalystViews
from voltlake.operators.cdc import capture_changes, merge_changes
from voltlake.operators.cleanse import active_rows
from voltlake.operators.column_tests import ColumnTests, summarize_tests
from voltlake.plans.stations import KEY, SOURCE_COLUMNS
from voltlake.queries.inputs import table

CHANGE_TYPES = list(itertools.product(("INSERT", "DELETE"), (False, True)))


def apply_changes_sequentially(
    state_rows: list[dict], changes: list[dict], revive: bool
) -> list[dict]:
    """Apply changes one at a time in sequence order, as a reference implementation of the merge."""
    rows = [dict(row) for row in state_rows]
    for change in sorted(changes, key=lambda change: change["change_seq"]):
        after_image = {name: change[name] for name in SOURCE_COLUMNS} | {
            "merged_at": NOW,
            "is_deleted": False,
        }
        matched_rows = [row for row in rows if row[KEY] == change[KEY]]
        if change["cdc_action"] == "INSERT" and not matched_rows:
            rows.append(after_image)
        for row in matched_rows:
            if change["cdc_action"] == "INSERT" and (change["is_update"] or revive):
                row.update(after_image)
            if change["cdc_action"] == "DELETE" and not change["is_update"]:
                row.update(merged_at=NOW, is_deleted=True)
    return rows


def generate_change_sequences() -> tuple[list[dict], list[dict]]:
    """Generate one station for each combination of initial state and sequence of up to four changes."""
    sequences = [
        change_types
        for length in range(5)
        for change_types in itertools.product(CHANGE_TYPES, repeat=length)
    ]
    state_rows, changes = [make_station_row(None)], []
    for station_id, (deleted_flags, change_types) in enumerate(
        itertools.product([[], [False], [True, None]], sequences)
    ):
        state_rows += [
            make_station_row(station_id, is_deleted=flag) for flag in deleted_flags
        ]
        for action, is_update in change_types:
            seq = len(changes)
            changes.append(
                make_change_row(
                    seq, station_id, action, is_update, num_ports=seq, network=None
                )
            )
    return state_rows, changes


@pytest.mark.parametrize("revive", [False, True])
def test_merge_matches_sequential_apply_for_any_order_and_batching(
    spark, warehouse, revive
):
    state_rows, changes = generate_change_sequences()
    expected = collect_sorted_rows(
        create_df(
            spark,
            "station_state",
            apply_changes_sequentially(state_rows, changes, revive),
        )
    )
    initial_df = create_df(spark, "station_state", state_rows)
    assert (
        collect_sorted_rows(
            merge_changes(
                initial_df,
                create_df(spark, "station_changes", changes),
                KEY,
                NOW,
                revive,
            )
        )
        == expected
    )

    changes_with_duplicates = changes + changes[::3]
    random.Random(7).shuffle(changes_with_duplicates)
    warehouse.replace("station_state", initial_df)
    for batch_index in range(4):
        merge_station_changes(
            warehouse,
            create_df(
                spark, "station_changes", changes_with_duplicates[batch_index::4]
            ),
            NOW,
            revive,
        )
    assert collect_sorted_rows(warehouse.read("station_state")) == expected

    version = warehouse.version("station_state")
    assert (
        merge_station_changes(
            warehouse, create_df(spark, "station_changes", changes), EARLIER, revive
        )
        == 0
    )
    assert warehouse.version("station_state") == version


SNAPSHOTS = st.dictionaries(
    st.integers(0, 12), st.sampled_from([None, "", "a", "A", "a "])
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(SNAPSHOTS, SNAPSHOTS)
def test_merging_captured_changes_reproduces_new_snapshot(spark, old, new):
    state_df = create_df(
        spark,
        "station_state",
        [make_station_row(key, network=name) for key, name in old.items()],
    )
    snapshot_df = create_df(
        spark,
        "station_source",
        [make_station_row(key, network=name) for key, name in new.items()],
    )
    changes_df = capture_changes(state_df, snapshot_df, KEY).selectExpr(
        "*", "ascii(cdc_action) AS change_seq"
    )
    assert collect_sorted_rows(
        active_rows(merge_changes(state_df, changes_df, KEY, NOW)), *SOURCE_COLUMNS
    ) == collect_sorted_rows(snapshot_df)


def test_state_stays_in_sync_with_source_snapshots(spark, warehouse):
    def sync(*rows: dict) -> int:
        return sync_from_snapshot(
            warehouse, create_df(spark, "station_source", list(rows)), NOW
        )

    def read_state() -> list[tuple]:
        return collect_sorted_rows(
            warehouse.read("station_state"), KEY, "power_level_kw", "is_deleted"
        )

    assert sync(make_station_row(1), make_station_row(2), make_station_row(3)) == 3
    version = warehouse.version("station_state")
    assert sync(make_station_row(1), make_station_row(2), make_station_row(3)) == 0
    assert warehouse.version("station_state") == version

    assert (
        sync(
            make_station_row(1),
            make_station_row(2, power_level_kw=350),
            make_station_row(4),
        )
        == 3
    )
    assert read_state() == [
        (1, 50, False),
        (2, 350, False),
        (3, 50, True),
        (4, 50, False),
    ]
    assert (
        len(
            set(
                collect_sorted_values(
                    warehouse.read("station_captured_changes"), "change_seq"
                )
            )
        )
        == 3 + 4
    )

    sync(make_station_row(3, power_level_kw=7))
    assert read_state() == [(1, 50, True), (2, 350, True), (3, 7, False), (4, 50, True)]

    older_change = make_change_row(0, 3, "INSERT", is_update=True, power_level_kw=11)
    assert (
        merge_station_changes(
            warehouse, create_df(spark, "station_changes", [older_change]), NOW
        )
        == 0
    )
    newer_change = older_change | {
        "change_seq": 1,
        "captured_at": NOW + timedelta(minutes=1),
    }
    merge_station_changes(
        warehouse, create_df(spark, "station_changes", [newer_change]), NOW
    )
    assert (3, 11, False) in read_state()


def test_active_rows_match_source_after_merging_stale_changes(
    spark, warehouse, data_dir
):
    source_df = table(spark, data_dir, "station_source")
    changes_df = table(spark, data_dir, "station_changes")
    synced_row = source_df.first().asDict() | {"is_deleted": False}
    duplicates_df = create_df(
        spark,
        "station_state",
        [synced_row | {"merged_at": NOW}, synced_row | {"city": "Stale"}],
    )
    warehouse.replace(
        "station_state", table(spark, data_dir, "station_state").union(duplicates_df)
    )
    sync_from_snapshot(
        warehouse,
        source_df,
        EARLIER,
        feed_position=max(collect_sorted_values(changes_df, "change_seq")),
    )
    assert merge_station_changes(warehouse, changes_df, NOW) == 0
    active_df = active_rows(warehouse.read("station_state")).where(f"{KEY} IS NOT NULL")
    assert set(collect_sorted_rows(active_df, *SOURCE_COLUMNS)) == set(
        collect_sorted_rows(source_df)
    )


def test_merge_matches_bigint_change_keys_to_int_state_keys(spark):
    state_df = create_df(spark, "station_state", [make_station_row(1)])
    changes_df = create_df(
        spark,
        "station_changes",
        [make_change_row(1, 1, "INSERT", is_update=True, power_level_kw=11)],
    )
    merged_df = merge_changes(
        state_df.withColumn(KEY, state_df[KEY].cast("int")), changes_df, KEY, NOW
    )
    assert collect_sorted_rows(merged_df, KEY, "power_level_kw") == [(1, 11)]


def test_failed_column_test_preserves_previous_dimension(spark, warehouse):
    warehouse.replace(
        "station_state", create_df(spark, "station_state", [make_station_row(1)])
    )
    assert (
        collect_sorted_rows(
            build_station_models(warehouse), "failures", "dimension_built"
        )
        == [(0, True)] * 8
    )

    warehouse.replace(
        "station_state",
        create_df(spark, "station_state", [make_station_row(2), make_station_row(2)]),
    )
    assert not any(
        collect_sorted_values(build_station_models(warehouse), "dimension_built")
    )
    assert collect_sorted_values(warehouse.read("stations_silver"), KEY) == [2, 2]
    assert collect_sorted_values(warehouse.read("stations_dimension"), KEY) == [1]


def test_nulls_fail_only_the_not_null_test(spark):
    df = create_df(
        spark,
        "station_state",
        [
            make_station_row(1, network=name)
            for name in (None, None, None, "x", "x", "ok")
        ],
    )
    tests = ColumnTests(
        not_null=["network"], unique=["network"], accepted_values={"network": ["ok"]}
    )
    summary = collect_sorted_rows(summarize_tests(df, tests), "test_name", "failures")
    assert summary == [("accepted_values", 1), ("not_null", 3), ("unique", 1)]


def test_insert_requests_are_accepted_or_rejected_once(spark, warehouse, awkward_dir):
    requests_df = table(spark, awkward_dir, "station_inserts")
    with pytest.raises(Exception, match="row refused for station_id, state, num_ports"):
        add_stations(warehouse, requests_df, strict=True)
    assert warehouse.tables() == []

    add_stations(warehouse, requests_df.where("insert_id < 2"), strict=True)
    add_stations(warehouse, requests_df)
    added_rows = collect_sorted_rows(
        warehouse.read("stations_added"),
        "insert_id",
        "num_ports",
        "status",
        "power_level_kw",
    )
    assert added_rows == [
        (0, 1, "Active", 50),
        (1, None, None, 50),
        (2, -3, "Active", 8),
    ]
    assert warehouse.read("stations_refused").count() == requests_df.count() - 3


def test_views_cache_results_until_refresh(spark, warehouse):
    def publish_stations(*station_ids: int) -> None:
        warehouse.replace(
            "station_state",
            create_df(
                spark, "station_state", [make_station_row(key) for key in station_ids]
            ),
        )
        refresh_silver_stations(warehouse)

    count_query = "SELECT count(*) FROM stations_silver"
    publish_stations(1)
    with AnalystViews(warehouse) as views:
        cached_df = views.sql(count_query)
        publish_stations(1, 2)
        assert views.sql(count_query) is cached_df and cached_df.storageLevel.useMemory
        assert collect_sorted_rows(
            views.sql("SELECT max(station_id) FROM stations_silver")
        ) == [(1,)]
        views.refresh()
        assert (
            collect_sorted_rows(cached_df),
            collect_sorted_rows(views.sql(count_query)),
        ) == ([(1,)], [(2,)])
    assert not spark.catalog.tableExists("stations_silver")
