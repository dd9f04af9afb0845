"""Test graph, geospatial and prediction queries against brute-force references and held-out data."""

import itertools
import math
import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    bronze_row,
    create_df,
    collect_sorted_rows,
    run_reference_sql,
)
from voltlake.operators.components import connected_components
from voltlake.operators.kmeans import cluster_points
from voltlake.operators.nearest import nearest_site
from voltlake.plans import predictions
from voltlake.plans.registrations import (
    PLUG_IN_HYBRID,
    clean_registrations,
    fact_registrations,
)
from voltlake.queries import planning, registrations
from voltlake.sources.scratch import get_shared_folder
from voltlake.sources.tables import create_literal_table


def reference_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Compute connected components in memory by merging sets."""
    component_by_node = {}
    for a, b in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
        )
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {
            id(members): members for members in component_by_node.values()
        }.values()
    }


def create_df_from_tuples(spark, rows: Iterable[tuple], schema: str):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_literal_table(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def expected_rows(query_name: str, data_dir: str) -> list[dict]:
    columns, rows = run_reference_sql(query_name, data_dir)
    return [dict(zip(columns, row)) for row in rows]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    randrange = random.Random(5).randrange
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1050)]
        + [(1001, 1000)]
    )
    edges += [(randrange(2000, 2200), randrange(2200, 2400)) for _ in range(200)]
    nodes_by_label = defaultdict(list)
    for node, label in connected_components(
        create_df_from_tuples(spark, edges, "a bigint, b bigint")
    ).collect():
        nodes_by_label[label].append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(
        map(sorted, reference_components(edges))
    )
    assert all(label in nodes for label, nodes in nodes_by_label.items())


def test_iterative_query_cleans_up_intermediate_tables(spark, awkward_dir):
    scratch_dir = Path(get_shared_folder(spark))
    existing_tables = set(scratch_dir.glob("*/scratch-*"))
    groups_df = registrations.vehicle_identity_groups(spark, awkward_dir)
    (remaining_table,) = set(scratch_dir.glob("*/scratch-*")) - existing_tables
    assert all(remaining_table.name in file for file in groups_df.inputFiles())


def test_identity_groups_match_reference_components(spark, data_dir):
    pairs = [
        (row["vin"], row["dol_vehicle_id"])
        for row in expected_rows("raw_fields", data_dir)
    ]
    expected = []
    for component in reference_components(
        (("vin", vin), ("id", vehicle_id))
        for vin, vehicle_id in pairs
        if vin and vehicle_id
    ):
        ids = [value for node_type, value in component if node_type == "id"]
        expected += [
            (vehicle_id, min(ids), len(ids), len(component) - len(ids))
            for vehicle_id in ids
        ]
    assert_same_rows(
        registrations.vehicle_identity_groups(spark, data_dir).collect(), expected
    )


def test_corridors_match_reference_components(spark, data_dir):
    stations_by_cell = defaultdict(set)
    for row in expected_rows("stations_dimension", data_dir):
        lat, lon = row["latitude"], row["longitude"]
        if (
            row["power_level_kw"] >= 150
            and None not in (lat, lon)
            and abs(lat) <= 90
            and abs(lon) <= 180
        ):
            stations_by_cell[math.floor(4 * lat), math.floor(4 * lon)].add(
                row["station_id"]
            )
    expected = [
        (
            *cell,
            len(stations_by_cell[cell]),
            *min(corridor),
            len(corridor),
            sum(len(stations_by_cell[member]) for member in corridor),
        )
        for corridor in reference_components(
            (a, b)
            for a, b in itertools.product(stations_by_cell, stations_by_cell)
            if math.dist(a, b) < 2
        )
        for cell in corridor
    ]
    assert_same_rows(
        planning.fast_charging_corridors(spark, data_dir).collect(), expected
    )


def haversine_km(a: tuple, b: tuple) -> float:
    (lon_a, lat_a), (lon_b, lat_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize("block_size", [8, 4096])
def test_nearest_site_matches_brute_force(spark, block_size):
    """Cover a dense cluster, a pole, the antimeridian, exact ties and points beyond the search radius."""
    uniform = random.Random(11).uniform

    def generate_points(count_per_box: int) -> list[tuple]:
        bounding_boxes = [
            (-122.01, -122, 47, 47.01),
            (-124, -120, 45, 49),
            (-180, 180, 89.5, 90),
            (179.5, 180.5, -1, 1),
        ]
        return [
            ((uniform(w, e) + 180) % 360 - 180, uniform(s, n))
            for w, e, s, n in bounding_boxes
            for _ in range(count_per_box)
        ]

    points = [*generate_points(80), (10.0, 10.0), (20.0, 20.0), (0.0, -90.0)]
    sites = [
        *generate_points(40),
        (10.25, 10.0),
        (9.75, 10.0),
        (20.0, 20.0),
        (20.0, 20.0),
    ]
    expected = []
    for point in points:
        _, key = min(
            (round(haversine_km(point, site), 8), key) for key, site in enumerate(sites)
        )
        distance = haversine_km(point, sites[key])
        expected.append(
            (*point, key, distance) if distance <= 50 else (*point, None, None)
        )

    result_df = nearest_site(
        create_df_from_tuples(spark, points, "longitude double, latitude double"),
        create_df_from_tuples(
            spark,
            [(*site, key) for key, site in enumerate(sites)],
            "longitude double, latitude double, key int",
        ),
        "key",
        max_km=50,
        block_size=block_size,
    )
    assert_same_rows(result_df.collect(), expected)


def assert_kmeans_converged(clusters: list[tuple], points: list[tuple], k: int) -> None:
    """Assert that each cluster (id, x, y, point count, mean squared distance) is centred on the mean of its points."""
    assert [cluster[0] for cluster in clusters] == list(
        range(1, min(k, len(set(points))) + 1)
    )
    centroids = [cluster[1:3] for cluster in clusters]
    coordinates = np.array(points)
    assert centroids == sorted(centroids)
    squared_distances = ((coordinates[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    for index, (_, x, y, count, mean_squared_distance) in enumerate(clusters):
        in_cluster = squared_distances.argmin(axis=1) == index
        assert in_cluster.sum() == count > 0
        assert math.dist(coordinates[in_cluster].mean(axis=0), (x, y)) <= 0.01
        assert squared_distances[in_cluster, index].mean() == pytest.approx(
            mean_squared_distance, abs=1e-9
        )


def test_proposed_sites_are_centroids_of_unserved_vehicles(spark, data_dir):
    sites = collect_sorted_rows(planning.new_station_sites(spark, data_dir))
    assert_kmeans_converged(
        sites, run_reference_sql("unserved_vehicle_points", data_dir)[1], 20
    )


def test_kmeans_handles_outlier_and_is_independent_of_row_order(spark):
    """The outlier stretches the seeding grid until all other points share one cell."""
    uniform = random.Random(2).uniform
    points = [(uniform(0, 0.5), uniform(0, 0.5)) for _ in range(200)] + [
        (170.0, 80.0)
    ] * 3
    points_df = create_df_from_tuples(
        spark, [(*point, 1) for point in points], "x double, y double, weight bigint"
    )
    clusters = collect_sorted_rows(cluster_points(points_df, 4, 0.005))
    assert_kmeans_converged(clusters, points, 4)
    assert (
        collect_sorted_rows(cluster_points(points_df.repartition(5, "y"), 4, 0.005))
        == clusters
    )


def test_predicted_ranges_beat_mean_baseline_on_held_out_vehicles(spark, sample_dir):
    predictions_df = planning.electric_range_imputation(spark, sample_dir)
    rows = predictions_df.collect()
    fact_rows = expected_rows("registrations_fact", sample_dir)
    assert Counter(row[:4] for row in rows) == Counter(
        tuple(map(row.get, predictions_df.columns[:4])) for row in fact_rows
    )
    assert all(1 <= row.predicted_range <= 1000 for row in rows)

    train_mean = np.mean([row.electric_range for row in rows if row.role == "train"])
    held_out = np.array(
        [
            (row.electric_range, row.predicted_range)
            for row in rows
            if row.role == "test"
        ]
    )
    mae = np.abs(held_out[:, 0] - held_out[:, 1]).mean()
    baseline_mae = np.abs(held_out[:, 0] - train_mean).mean()
    assert len(held_out) >= 500 and mae <= baseline_mae / 2
    assert tuple(predictions.range_errors(predictions_df).first()) == pytest.approx(
        (len(held_out), mae, baseline_mae)
    )


def test_predicted_types_beat_majority_baseline_on_held_out_vehicles(spark, sample_dir):
    predictions_df = planning.ev_type_inference(spark, sample_dir)
    rows = predictions_df.collect()
    assert len(rows) == len(expected_rows("registrations_silver", sample_dir))
    assert {row.predicted_type for row in rows} == {"BEV", "PHEV"}

    ((majority_type, _),) = Counter(
        row.known_type for row in rows if row.role == "train"
    ).most_common(1)
    held_out = [row for row in rows if row.role == "test"]
    error_rate = np.mean([row.predicted_type != row.known_type for row in held_out])
    baseline_error_rate = np.mean([majority_type != row.known_type for row in held_out])
    assert len(held_out) >= 500 and error_rate <= baseline_error_rate / 2
    assert tuple(predictions.type_errors(predictions_df).first()) == pytest.approx(
        (len(held_out), error_rate, baseline_error_rate)
    )


def test_predictions_depend_only_on_training_rows(spark):
    non_training_rows = [
        bronze_row(
            vin="HELD OUT",
            dol_vehicle_id="15",
            electric_range="900",
            ev_type=PLUG_IN_HYBRID,
        ),
        bronze_row(
            vin="UNSEEN",
            electric_range="1001",
            make=None,
            model="?",
            model_year=None,
            ev_type=None,
        ),
    ]
    training_row = bronze_row(vin="TRAINED", dol_vehicle_id=None, electric_range="100")
    for rows, expected_range, expected_type in (
        ([*non_training_rows, training_row], 100.0, "BEV"),
        (non_training_rows, None, None),
    ):
        silver_df = clean_registrations(create_df(spark, "raw_registrations", rows))
        roles = ["test", "train", "unknown"] if expected_type else ["test", "unknown"]
        ranges_df = predictions.impute_range(fact_registrations(silver_df))
        assert collect_sorted_rows(ranges_df, "role", "predicted_range") == [
            (role, expected_range) for role in roles
        ]
        assert collect_sorted_rows(
            predictions.infer_type(silver_df), "role", "predicted_type"
        ) == [(role, expected_type) for role in roles]
