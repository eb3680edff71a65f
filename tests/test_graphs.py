"""Test PageRank, connected components and proximity clustering against brute-force implementations."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from tapmart.operators.graphs import connected_components, page_rank
from tapmart.operators.proximity import proximity_clusters
from tapmart.queries.analytics import stop_flow_rank
from tests.comparison import assert_rows_equal, connect_duckdb

DEGREES_PER_KM = math.degrees(1 / 6371)


def power_iteration(edges: list[tuple], damping: float) -> dict:
    """Return each node's outgoing weight, incoming weight and PageRank, wrapped in ``pytest.approx``."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    source, target = (
        np.array([node_index[edge[endpoint]] for edge in edges]) for endpoint in (0, 1)
    )
    weight = np.array([edge[2] for edge in edges], float)
    out_weight = np.bincount(source, weight, len(nodes))
    in_weight = np.bincount(target, weight, len(nodes))
    rank = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        contributions = np.bincount(
            target, rank[source] * weight / out_weight[source], len(nodes)
        )
        rank = (1 - damping + damping * rank[out_weight == 0].sum()) / len(
            nodes
        ) + damping * contributions
    return {
        node: pytest.approx((out_weight[i], in_weight[i], rank[i]), rel=2e-4)
        for node, i in node_index.items()
    }


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def haversine_km(a: tuple, b: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = (map(math.radians, point) for point in (a, b))
    hav_angle = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(hav_angle))


def assert_clusters_match_brute_force(table, coords: list[tuple]) -> dict:
    valid = [
        n
        for n, (lat, lon) in enumerate(coords)
        if None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180
    ]
    edges = [
        (a, b)
        for a, b in itertools.combinations(valid, 2)
        if haversine_km(coords[a], coords[b]) <= 0.25
    ]
    expected = find_connected_components(range(len(coords)), edges)
    points = table(
        "id int, lat double, lon double",
        *((n, *coord) for n, coord in enumerate(coords)),
    )
    assert_rows_equal(proximity_clusters(points, "id", 0.25), expected.items())
    return expected


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stop_ranks_match_power_iteration(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = connect_duckdb(data_dir).sql(
        "SELECT tap_in_stops, tap_out_stops, count(*) FROM taps"
        " WHERE corridor_id IS NOT NULL AND tap_in_stops <> tap_out_stops GROUP BY ALL"
    )
    ranks = {row[0]: row[1:] for row in stop_flow_rank(spark, data_dir).collect()}
    assert ranks == power_iteration(edges.fetchall(), 0.85)
    assert sum(rank for _, _, rank in ranks.values()) == pytest.approx(1)


def test_stop_ranks_are_empty_for_empty_input(spark, empty_dir):
    assert stop_flow_rank(spark, empty_dir).collect() == []


def test_page_rank_with_hub_cycles_and_dangling_nodes(table):
    rng = random.Random(2)
    pairs = {
        (rng.choice([0, rng.randrange(30)]), rng.randrange(45)) for _ in range(130)
    }
    edges = [(source, target, rng.randint(1, 50)) for source, target in sorted(pairs)]
    ranks = page_rank(table("source int, target int, weight int", *edges), damping=0.6)
    assert {row[0]: row[1:] for row in ranks.collect()} == power_iteration(edges, 0.6)


def test_connected_components_with_chain_star_pair_and_self_loop(table):
    chain = [(n, n + 1) for n in range(200)]
    star = [(300, n) for n in range(301, 400)]
    edges = [*chain, *star, (500, 501), (501, 500), (7000, 7000)]
    labels = dict(
        connected_components(table("source int, target int", *edges)).collect()
    )
    min_node_ids = {
        node: min(other for other in labels if labels[other] == label)
        for node, label in labels.items()
    }
    assert min_node_ids == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_long_chain_converges_to_one_component(spark):
    labels = connected_components(
        spark.range(20_000).selectExpr("id AS source", "id + 1 AS target")
    )
    assert_rows_equal(
        labels.groupBy("component").count().drop("component"), [(20_001,)]
    )


def test_clustering_handles_pole_antimeridian_and_invalid_coordinates(table):
    rng = random.Random(4)
    polar = [(90 - rng.random() / 70, rng.uniform(-180, 180)) for _ in range(60)]
    antimeridian = [
        (rng.random() / 50, rng.choice([-1, 1]) * (180 - rng.random() / 200))
        for _ in range(60)
    ]
    invalid = [
        (None, 1.0),
        (90.0001, 0.0),
        (90.0001, 0.0),
        (0.0, 180.0001),
        (math.nan, 0.0),
        (0.0, math.inf),
    ]
    clusters = assert_clusters_match_brute_force(
        table, polar + antimeridian + [(90.0, n) for n in range(20)] + invalid
    )
    assert 20 < len(set(clusters.values())) < 100


@pytest.mark.parametrize("gap_km, clusters", [(0.2499, 1), (0.2501, 2)])
def test_dense_clusters_merge_iff_closest_points_are_within_radius(
    table, gap_km, clusters
):
    rng = random.Random(6)

    def make_dense_cluster(boundary_km: float, direction: int) -> list[tuple]:
        offsets = [0.0] + [direction * rng.uniform(0.002, 0.02) for _ in range(150)]
        return [
            (-6.2 + (boundary_km + offset) * DEGREES_PER_KM, 106.8)
            for offset in offsets
        ]

    labels = assert_clusters_match_brute_force(
        table, make_dense_cluster(0, -1) + make_dense_cluster(gap_km, 1)
    )
    assert len(set(labels.values())) == clusters
