"""Check connected components, walking distances and centrality against all-pairs shortest paths."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest

from cityreach.functions.projection import project_point
from cityreach.operators import routing
from cityreach.operators.centrality import (
    partition_source_nodes,
    compute_local_centrality,
)
from cityreach.operators.routing import compute_shortest_distances
from cityreach.plans.streets.blocks import street_blocks
from cityreach.plans.streets.network import street_betweenness, street_components
from cityreach.plans.streets.walking import (
    station_walksheds,
    walking_distance_to_green,
    walking_distance_to_stop,
)
from cityreach.sources.inputs import read_input
from cityreach.sources.tables import StoredTable
from tests.support import (
    assert_same_rows,
    distances,
    frame,
    positions,
    read_table,
    reference_sql_result,
)


@dataclass
class Graph:
    """One city's nodes, sorted by id, and an adjacency matrix of edge lengths (infinity where there is no edge)."""

    ids: np.ndarray
    places: np.ndarray
    links: np.ndarray

    def __post_init__(self):
        self.routes = np.where(np.eye(len(self.ids)), 0, self.links)
        for via in range(len(self.ids)):
            self.routes = np.minimum(
                self.routes, self.routes[:, [via]] + self.routes[via]
            )

    def attach(self, points):
        """Return point-to-node snap distances: infinite except to the nearest non-isolated node within 1000 m."""
        dists = np.where(
            np.isfinite(self.links).any(axis=0), distances(points, self.places), np.inf
        )
        is_nearest = dists == dists.min(axis=1, initial=1000, keepdims=True)
        return np.where(is_nearest & (is_nearest.cumsum(axis=1) == 1), dists, np.inf)

    def walks(self, initial_dists):
        """Return the shortest walking distance to every node, given each node's initial distance."""
        return (initial_dists[:, None] + self.routes).min(axis=0, initial=np.inf)

    def centrality(self, limit):
        """Yield each node's id, reachable node count, total distance and brute-force betweenness within the limit."""
        num_nodes = len(self.ids)
        dists = np.where(self.routes <= limit, self.routes, np.nan)
        path_counts = np.eye(num_nodes)
        for source in range(num_nodes):
            for node in np.argsort(dists[source])[1:]:
                is_predecessor = (
                    np.abs(dists[source] + self.links[node] - dists[source, node])
                    < 1e-6
                )
                path_counts[source, node] = path_counts[source, is_predecessor].sum()
        for node in range(num_nodes):
            is_on_path = np.abs(dists[:, [node]] + dists[node] - dists) < 1e-6
            is_on_path[node] = is_on_path[:, node] = False
            path_fractions = (
                np.outer(path_counts[node], path_counts[node])[is_on_path]
                / path_counts[is_on_path]
            )
            yield self.ids[node], (dists[node] > 0).sum(), np.nansum(
                dists[node]
            ), path_fractions.sum() / 2


@pytest.fixture
def graphs(spark, data_dir):
    """Build a reference graph for every city that has nodes, buildings or stops."""
    nodes = frame(
        read_input(spark, data_dir, "street_nodes").select(
            "*", *project_point("lon", "lat")
        )
    )
    edges = read_table(data_dir, "street_edges").merge(
        reference_sql_result(data_dir, "prepare_streets")
    )
    edges = edges.query("street_length > 0 and from_node != to_node")
    tables = (
        nodes,
        read_table(data_dir, "buildings"),
        read_table(data_dir, "transport_stops"),
    )
    cities = {city for table in tables for city in table.city_id}
    graphs_by_city = {}
    for city in cities:
        city_nodes = nodes[nodes.city_id == city].sort_values("node_id")
        node_index = {node: i for i, node in enumerate(city_nodes.node_id)}
        adjacency = np.full((len(city_nodes), len(city_nodes)), np.inf)
        for edge in edges[edges.city_id == city].itertuples():
            if edge.from_node in node_index and edge.to_node in node_index:
                a = node_index[edge.from_node]
                b = node_index[edge.to_node]
                adjacency[a, b] = adjacency[b, a] = min(
                    adjacency[a, b], edge.street_length
                )
        graphs_by_city[city] = Graph(
            city_nodes.node_id.to_numpy(), city_nodes[["x", "y"]].to_numpy(), adjacency
        )
    return graphs_by_city


def test_street_components(spark, data_dir, graphs):
    expected = []
    for city, graph in graphs.items():
        components = [
            (graph.ids[reachable].min(), reachable.sum())
            for reachable in np.isfinite(graph.routes)
        ]
        largest = min(
            components,
            key=lambda component: (-component[1], component[0]),
            default=None,
        )
        expected += [
            (node, city, *component, component == largest)
            for node, component in zip(graph.ids, components)
        ]
    assert_same_rows(street_components(spark, data_dir), expected)


def test_street_betweenness(spark, data_dir, graphs):
    expected = [
        (
            node,
            city,
            num_reachable,
            total_dist / num_reachable if num_reachable else None,
            betweenness,
        )
        for city, graph in graphs.items()
        for node, num_reachable, total_dist, betweenness in graph.centrality(1000)
    ]
    assert_same_rows(street_betweenness(spark, data_dir), expected)


def test_walking_distance_to_stop(spark, data_dir, graphs):
    all_stops = read_table(data_dir, "transport_stops")
    expected = []
    for city, buildings in read_table(data_dir, "buildings").groupby("city_id"):
        graph = graphs[city]
        building_coords = positions(buildings, "bldg")
        stop_coords = positions(all_stops[all_stops.city_id == city], "stop")
        dists_to_stop = graph.walks(
            graph.attach(stop_coords).min(axis=0, initial=np.inf)
        )
        direct_dists = distances(building_coords, stop_coords).min(
            axis=1, initial=np.inf
        )
        for building, snap_dists, direct_dist in zip(
            buildings.building_id, graph.attach(building_coords), direct_dists
        ):
            node = next(iter(graph.ids[np.isfinite(snap_dists)]), None)
            dists = ((snap_dists + dists_to_stop).min(initial=np.inf), direct_dist)
            expected.append(
                (
                    building,
                    city,
                    node,
                    *(dist if dist <= 5000 else None for dist in dists),
                )
            )
    assert_same_rows(walking_distance_to_stop(spark, data_dir), expected)


def test_station_walksheds(spark, data_dir, graphs):
    all_buildings = read_table(data_dir, "buildings")
    expected = []
    for stop in (
        read_table(data_dir, "transport_stops")
        .query("transport_mode in ('train', 'subway')")
        .itertuples()
    ):
        graph = graphs[stop.city_id]
        stop_coords = [stop.stop_x, stop.stop_y]
        buildings = all_buildings[all_buildings.city_id == stop.city_id]
        building_coords = positions(buildings, "bldg")
        dists_to_nodes = graph.walks(graph.attach(stop_coords)[0])
        reachable = (graph.attach(building_coords) + dists_to_nodes).min(
            axis=1, initial=np.inf
        ) <= 600
        metrics = (
            (dists_to_nodes <= 600).sum(),
            reachable.sum(),
            buildings.building_area[reachable].sum(),
        )
        num_within_radius = (distances(stop_coords, building_coords) <= 600).sum()
        expected.append(
            (
                stop.stop_id,
                stop.city_id,
                stop.transport_mode,
                *metrics,
                num_within_radius,
            )
        )
    assert_same_rows(station_walksheds(spark, data_dir), expected)


def distance_to_outline(points, starts, ends):
    """Return each point's distance to the nearest edge, and whether the edges enclose it by the even-odd rule."""
    vectors = ends - starts
    offset = points[:, None] - starts
    fraction = (
        (offset * vectors).sum(axis=2) / np.maximum((vectors**2).sum(axis=1), 1e-300)
    ).clip(0, 1)
    side = vectors[:, 0] * offset[..., 1] - vectors[:, 1] * offset[..., 0]
    crosses = ((starts[:, 1] > points[:, 1:]) != (ends[:, 1] > points[:, 1:])) & (
        (side > 0) == (vectors[:, 1] > 0)
    )
    return (
        np.linalg.norm(offset - fraction[..., None] * vectors, axis=2).min(axis=1),
        crosses.sum(axis=1) % 2 == 1,
    )


def distance_to_feature(points, edges):
    """Return each point's distance to a map feature, or 0 for points inside it."""

    def measure_outline(segments):
        return distance_to_outline(
            points, segments[["x", "y"]].to_numpy(), segments[["x2", "y2"]].to_numpy()
        )

    dists, _ = measure_outline(edges)
    for _, shape in edges[edges.closed].groupby("shape_no"):
        in_outer_ring, *in_holes = (
            measure_outline(ring)[1] for _, ring in shape.groupby("ring_no")
        )
        dists[in_outer_ring & ~np.any(in_holes, axis=0)] = 0
    return dists


def test_walking_distance_to_green(spark, data_dir, graphs):
    green_spaces = reference_sql_result(data_dir, "prepare_green_spaces")[
        ["city_id", "feature_id"]
    ].drop_duplicates()
    edges = reference_sql_result(data_dir, "feature_segments").merge(green_spaces)
    all_buildings = reference_sql_result(data_dir, "prepare_buildings").merge(
        reference_sql_result(data_dir, "green_edge_distance")
    )
    expected = []
    for city, buildings in all_buildings.groupby("city_id"):
        graph = graphs.get(city) or Graph(
            np.empty(0), np.empty((0, 2)), np.empty((0, 0))
        )
        entrance_dists = np.full(len(graph.ids), np.inf)
        for _, space in edges[edges.city_id == city].groupby("feature_id"):
            dists = np.where(
                np.isfinite(graph.links).any(axis=0),
                distance_to_feature(graph.places, space),
                np.inf,
            )
            is_nearest = dists == dists.min(initial=1000)
            is_entrance = (
                dists <= 50
                if (dists <= 50).any()
                else is_nearest & (is_nearest.cumsum() == 1)
            )
            entrance_dists[is_entrance] = np.minimum(entrance_dists, dists)[is_entrance]
        dists_to_green = graph.walks(entrance_dists)
        for building, snap_dists in zip(
            buildings.itertuples(), graph.attach(positions(buildings, "bldg"))
        ):
            walk_dist = (
                0
                if building.edge_distance <= 0.001
                else (snap_dists + dists_to_green).min(initial=np.inf)
            )
            node = next(iter(graph.ids[np.isfinite(snap_dists)]), None)
            expected.append(
                (
                    city,
                    building.feature_id,
                    node,
                    walk_dist if walk_dist <= 1000 else None,
                    building.edge_distance,
                )
            )
    assert_same_rows(walking_distance_to_green(spark, data_dir), expected)


def test_street_blocks(spark, data_dir, graphs, tmp_path):
    all_buildings = read_table(data_dir, "buildings")
    expected, outlines = [], {}
    for city, graph in graphs.items():
        buildings = all_buildings[all_buildings.city_id == city]
        unvisited_arcs = set(zip(*np.nonzero(np.isfinite(graph.links))))
        while unvisited_arcs:
            ring, arc = [], min(unvisited_arcs)
            while arc in unvisited_arcs:
                unvisited_arcs.remove(arc)
                ring.append(arc[0])
                angles = np.arctan2(*(graph.places - graph.places[arc[1]]).T[::-1])
                clockwise = sorted(
                    np.flatnonzero(np.isfinite(graph.links[arc[1]])),
                    key=lambda node: -angles[node],
                )
                arc = arc[1], clockwise[(clockwise.index(arc[0]) + 1) % len(clockwise)]
            starts = graph.places[ring]
            ends = graph.places[np.roll(ring, -1)]
            area = np.linalg.det(np.stack([starts, ends], axis=1) - starts[0]).sum() / 2
            if area > 1:
                dists, is_inside = distance_to_outline(
                    positions(buildings, "bldg"), starts, ends
                )
                bldg_areas = buildings.building_area[is_inside | (dists == 0)]
                block_key = tuple(graph.ids[ring[:2]])
                perimeter = np.linalg.norm(ends - starts, axis=1).sum()
                expected.append(
                    (
                        *block_key,
                        city,
                        len(ring),
                        perimeter,
                        area,
                        len(bldg_areas),
                        bldg_areas.sum(),
                        bldg_areas.sum() / area,
                    )
                )
                outlines[block_key] = list(map(tuple, starts))
    assert expected
    assert_same_rows(street_blocks(spark, data_dir, str(tmp_path)), expected)
    stored_blocks = StoredTable(spark, f"{tmp_path}/street_blocks").read().collect()
    assert {
        (block.from_node, block.to_node): block.outline for block in stored_blocks
    } == outlines


@pytest.fixture(scope="module")
def lattice(spark):
    """Build a square grid graph with many tied shortest paths and one shortcut between opposite corners."""
    coords = np.array(
        [
            (100.0 * column, 100.0 * row)
            for column in range(-3, 4)
            for row in range(-2, 3)
        ]
    )
    adjacency = np.where(distances(coords, coords) == 100, 100.0, np.inf)
    adjacency[0, -1] = adjacency[-1, 0] = 50
    tail, head = np.nonzero(np.isfinite(adjacency))
    x, y = coords[tail].T
    arcs = pd.DataFrame(
        {
            "city_id": 1,
            "tail": tail,
            "head": head,
            "length": adjacency[tail, head],
            "x": x,
            "y": y,
        }
    )
    return (
        Graph(np.arange(len(coords)), coords, adjacency),
        spark.createDataFrame(arcs).checkpoint(),
    )


@pytest.mark.parametrize("task_rows", [1, 20])
def test_shortest_distances_across_many_small_partitions(spark, lattice, task_rows):
    graph, arcs = lattice
    seeds = [(1, 0, 0.0), (2, 17, 30.0), (2, 4, 250.0), (3, 9, 501.0)]
    routes = [
        (source, node, offset + graph.routes[start, node])
        for source, start, offset in seeds
        for node in graph.ids
    ]
    shortest = (
        pd.DataFrame(routes, columns=["source", "node", "distance"])
        .groupby(["source", "node"])
        .min()
    )
    expected = shortest.query("distance <= 500").reset_index()
    seeds = spark.createDataFrame(seeds, "source bigint, node bigint, distance double")
    assert_same_rows(compute_shortest_distances(arcs, seeds, 500, task_rows), expected)


def test_betweenness_is_split_across_tied_shortest_paths(lattice):
    graph, arcs = lattice
    assert_same_rows(
        compute_local_centrality(arcs, 400.0, crew_size=40, max_arcs=110),
        list(graph.centrality(400)),
    )


@pytest.fixture(scope="module")
def dense_core(spark):
    """Build a 60 x 60 grid graph with 10 m arcs, with a third of the nodes concentrated in one 60 m square."""
    nodes = spark.range(3600).selectExpr(
        "1L AS city_id", "id AS tail", "id DIV 60 AS i", "id % 60 AS j"
    )
    return (
        nodes.selectExpr(
            "*",
            "stack(4, i + 1, j, i - 1, j, i, j + 1, i, j - 1) AS (k, l)",
            "IF(i < 20, 1D, 200D) AS s",
        )
        .where("least(k, l) >= 0 AND greatest(k, l) < 60")
        .selectExpr(
            "city_id",
            "tail",
            "60 * k + l AS head",
            "10D AS length",
            "s * i AS x",
            "s * j AS y",
        )
        .checkpoint()
    )


def test_dense_core_routing_uses_small_tasks_and_few_iterations(
    spark, dense_core, monkeypatch
):
    max_task_sizes = []
    original_search_tasks = routing._search_tasks

    def spy_search_tasks(*args):
        tasks = original_search_tasks(*args)
        max_task_sizes.append(
            frame(tasks.groupBy("patch", "part").count())["count"].max()
        )
        return tasks

    monkeypatch.setattr(routing, "_search_tasks", spy_search_tasks)
    routes = frame(
        compute_shortest_distances(
            dense_core,
            spark.sql("SELECT 0L source, 0L node, 0D distance"),
            2000,
            task_rows=2000,
        )
    )
    assert (
        len(routes) == 3600
        and (routes.distance == 10 * (routes.node // 60 + routes.node % 60)).all()
    )
    # The far corner is 118 arcs away, and the core has 4,700 arcs.
    assert len(max_task_sizes) <= 12 and max(max_task_sizes) <= 2200


def test_source_partitions_are_split_until_within_arc_limit(dense_core):
    source_nodes, partition_arcs = partition_source_nodes(
        dense_core, 30.0, crew_size=20_000, max_arcs=3000
    )
    assert source_nodes.count() == 3600
    assert frame(partition_arcs.groupBy("crew").count())["count"].max() <= 3000
