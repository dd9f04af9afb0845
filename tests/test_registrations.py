"""Silver registrations, the marts and named measures on hand-checked rows."""

import random

import pytest

from tests.support import (
    EARLIER,
    NOW,
    bronze_row,
    create_df,
    collect_sorted_rows,
    make_station_row,
    collect_sorted_values,
    make_vehicle_rows,
    write_file,
)
from voltlake.jobs import refresh
from voltlake.plans import coverage, dashboard, marts
from voltlake.plans.measures import metrics_with_subtotals, query_metrics
from voltlake.plans.registrations import (
    PLUG_IN_HYBRID,
    clean_registrations,
    dim_models,
    fact_registrations,
    latest_records,
    filter_non_null_vin,
)
from voltlake.plans.stations import clean_stations, dim_stations
from voltlake.plans.stored_silver import (
    MAX_BROADCAST_KEYS,
    restore_bronze,
    stored_silver,
)
from voltlake.queries.inputs import table


def build_fact_df(spark, rows):
    return fact_registrations(
        clean_registrations(create_df(spark, "raw_registrations", rows))
    )


def test_deduplication_orders_by_load_time_then_lineage_then_content(spark):
    rows = [
        bronze_row("z", 9, None, vin="TIME", model="lost"),
        bronze_row("a", 0, NOW, vin="TIME", model="won"),
        bronze_row("a", 9, vin="FILE", model="lost"),
        bronze_row("b", 0, vin="FILE", model="won"),
        bronze_row("a", 2, vin="ROW", model="zero"),
        bronze_row("a", 10, vin="ROW", model="won"),
        bronze_row(vin="CONTENT", model=None),
        bronze_row(vin="CONTENT", model="won"),
        bronze_row(vin=None, model="dropped"),
    ]
    assert collect_sorted_values(build_fact_df(spark, rows), "model") == ["WON"] * 4


@pytest.mark.parametrize(
    ("fields", "message"),
    [
        ({"base_msrp": "n/a"}, "NOT_A_NUMBER in base_msrp"),
        ({"vin": "X" * 11}, "TOO_LONG in vin"),
    ],
)
def test_strict_mode_raises_on_invalid_value(spark, fields, message):
    assert (
        clean_registrations(
            create_df(spark, "raw_registrations", [bronze_row()]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(Exception, match=message):
        clean_registrations(
            create_df(spark, "raw_registrations", [bronze_row(**fields)]), strict=True
        ).count()


def test_stored_silver_round_trips_bronze_rows(spark, data_dir):
    bronze_df = table(spark, data_dir, "raw_registrations")
    assert collect_sorted_rows(
        restore_bronze(stored_silver(bronze_df))
    ) == collect_sorted_rows(latest_records(filter_non_null_vin(bronze_df)))


@pytest.mark.parametrize("max_broadcast_keys", [MAX_BROADCAST_KEYS, 0])
def test_incremental_upserts_match_full_rebuild(
    spark, warehouse, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr("voltlake.jobs.refresh.MAX_BROADCAST_KEYS", max_broadcast_keys)
    choice = random.Random(1).choice
    rows = [
        bronze_row(
            choice("ab"),
            choice([0, 1]),
            choice([None, EARLIER, NOW]),
            vin=choice([None, "", *"ABCDEFG"]),
            model_year=choice([None, "2021", "2021.0"]),
            model=choice([None, *"xyz"]),
        )
        for _ in range(120)
    ]
    for batch in (rows[:60], rows[100:], rows[60:100], rows[100:]):
        refresh.fold_into_silver(
            warehouse, create_df(spark, "raw_registrations", batch)
        )
    assert (
        refresh.fold_into_silver(warehouse, create_df(spark, "raw_registrations", []))
        is None
    )
    rebuilt_df = clean_registrations(create_df(spark, "raw_registrations", rows))
    assert collect_sorted_rows(
        warehouse.read("registrations_silver")
    ) == collect_sorted_rows(rebuilt_df)


def test_refresh_is_incremental_on_append_and_full_on_bronze_replace(
    spark, warehouse, tmp_path
):
    history_path = tmp_path / "history.parquet"
    warehouse.adopt(
        "raw_registrations",
        write_file(history_path, "raw_registrations", [bronze_row(vin="A")]),
    )
    assert refresh.refresh_silver_registrations(warehouse) == 1
    assert refresh.refresh_silver_registrations(warehouse) is None

    history_path.write_text(
        "made unreadable, to show that a fold does not need old bronze"
    )
    warehouse.append(
        "raw_registrations",
        create_df(spark, "raw_registrations", [bronze_row(vin="B")]),
    )
    assert refresh.refresh_silver_registrations(warehouse) == 1
    assert collect_sorted_values(warehouse.read("registrations_silver"), "vin") == [
        "A",
        "B",
    ]

    warehouse.replace(
        "raw_registrations",
        create_df(spark, "raw_registrations", [bronze_row(vin="C")]),
    )
    refresh.refresh_silver_registrations(warehouse)
    assert collect_sorted_values(warehouse.read("registrations_silver"), "vin") == ["C"]


def test_new_record_rewrites_only_recent_silver_and_fact_rows(spark, warehouse):
    def append_and_refresh(*rows: dict) -> tuple[int | None, int | None]:
        warehouse.append(
            "raw_registrations", create_df(spark, "raw_registrations", list(rows))
        )
        rows_written = refresh.refresh_silver_registrations(
            warehouse
        ), refresh.refresh_table(warehouse, refresh.FACT)
        rebuilt_df = clean_registrations(warehouse.read("raw_registrations"))
        assert collect_sorted_rows(
            warehouse.read("registrations_silver")
        ) == collect_sorted_rows(rebuilt_df)
        assert collect_sorted_rows(
            warehouse.read("registrations_fact")
        ) == collect_sorted_rows(fact_registrations(rebuilt_df))
        return rows_written

    assert append_and_refresh(
        *make_vehicle_rows(99), bronze_row(vin="MOVES", model_year=None)
    ) == (100, 100)
    assert append_and_refresh(
        bronze_row(vin="MOVES", model_year=None, loaded_at=NOW, city="New")
    ) == (1, 1)
    assert append_and_refresh(bronze_row(vin="ANOTHER")) == (2, 2)
    assert (refresh.compact_silver(warehouse), refresh.compact_silver(warehouse)) == (
        101,
        None,
    )
    assert append_and_refresh() == (None, 101)
    assert append_and_refresh(bronze_row(vin="LAST")) == (1, 1)


def test_yearly_growth_skips_missing_and_out_of_range_years(spark):
    counts_by_year = {
        "2009": 5,
        "2010": 16,
        "2012": 15,
        "2025": 30,
        "2026": 1,
        "n/a": 1,
    }
    fact_df = build_fact_df(
        spark,
        [
            row
            for year, count in counts_by_year.items()
            for row in make_vehicle_rows(count, model_year=year)
        ],
    )
    growth_rows = collect_sorted_rows(
        marts.yearly_growth(fact_df),
        "model_year",
        "prev_year_registrations",
        "yoy_growth_pct",
    )
    assert growth_rows == [(2010, None, None), (2012, 16, -6.3), (2025, 15, 100.0)]


def test_headline_kpis_round_half_to_even(spark):
    rows = make_vehicle_rows(1, electric_range="100") + make_vehicle_rows(
        7, electric_range="0", ev_type=PLUG_IN_HYBRID
    )
    rows += make_vehicle_rows(
        8, model_year="2021", electric_range="101", ev_type=None
    ) + make_vehicle_rows(1000, model_year="1999")
    fact_df = build_fact_df(spark, rows)
    kpis_df = dashboard.headline_kpis(
        marts.by_region(fact_df), marts.yearly_growth(fact_df)
    )
    assert collect_sorted_rows(kpis_df) == [(1016, "1,016", 6.2, 0.0, 100.0)]


def test_headline_kpis_handle_empty_input(spark):
    fact_df = build_fact_df(spark, [])
    kpis_df = dashboard.headline_kpis(
        marts.by_region(fact_df), marts.yearly_growth(fact_df)
    )
    assert collect_sorted_rows(kpis_df) == [(0, "0", None, None, None)]


def test_coverage_status_changes_above_20_and_50_vehicles_per_port(spark):
    counts_by_city = {"A": 20, "B": 21, "C": 50, "D": 51, "E": 99, "F": 1}
    fact_df = build_fact_df(
        spark,
        [
            row
            for city, count in counts_by_city.items()
            for row in make_vehicle_rows(count, city=city)
        ],
    )
    state_rows = [
        make_station_row(i, city=city, num_ports=None if city == "E" else 1)
        for i, city in enumerate("ABCDE")
    ]
    dimension_df = dim_stations(
        clean_stations(create_df(spark, "station_state", state_rows))
    )
    columns = ("city", "total_charging_ports", "coverage_status")

    assert collect_sorted_rows(
        coverage.charging_coverage(fact_df, dimension_df, ports_once=True), *columns
    ) == [
        ("A", 1, "Well-served"),
        ("B", 1, "Moderate"),
        ("C", 1, "Moderate"),
        ("D", 1, "Under-served"),
        ("E", None, "Well-served"),
        ("F", None, "No Coverage"),
    ]
    assert ("D", 51, "Well-served") in collect_sorted_rows(
        coverage.charging_coverage(fact_df, dimension_df), *columns
    )


def test_model_keys_distinguish_null_from_empty_and_are_stable(spark):
    make_model_pairs = [("A", None), (None, "A"), ("A", ""), ("", "A"), ("A", "B")]
    rows = [
        row
        for make, model in make_model_pairs
        for row in make_vehicle_rows(2, make=make, model=model)
    ]
    keys = collect_sorted_values(dim_models(build_fact_df(spark, rows)), "model_key")
    assert len(set(keys)) == len(keys) == len(make_model_pairs)
    assert dim_models(build_fact_df(spark, rows[:1])).first().model_key in keys


def test_metric_queries_support_measures_dimensions_and_filters(spark):
    fact_df = build_fact_df(
        spark,
        make_vehicle_rows(3, make="A")
        + make_vehicle_rows(1, make="B")
        + make_vehicle_rows(4, make="B", state="OR"),
    )
    shares_df = query_metrics(
        fact_df,
        {"share": "market_share_pct", "n": "registrations"},
        ["make"],
        "state = 'WA'",
    )
    assert collect_sorted_rows(shares_df) == [("A", 75.0, 3), ("B", 25.0, 1)]
    assert collect_sorted_rows(query_metrics(fact_df, ["unique_makes"])) == [(2,)]
    assert collect_sorted_rows(
        metrics_with_subtotals(fact_df, ["market_share_pct"], ["make"])
    ) == [
        ("all", None, 100.0),
        ("make", "A", 37.5),
        ("make", "B", 62.5),
    ]
    assert collect_sorted_rows(
        marts.make_versus_rest(fact_df, "A"), "is_leader", "year_share_pct"
    ) == [(False, 62.5), (True, 37.5)]
    with pytest.raises(ValueError, match="top_speed"):
        query_metrics(fact_df, ["top_speed"])
