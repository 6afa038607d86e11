"""Test transit hubs, built-up areas, transit deserts, convex hulls and site selection against brute force."""

import numpy as np
import pandas as pd
import pytest

from cityreach.operators.clustering import cluster_single_linkage, cluster_dbscan
from cityreach.operators.components import with_connected_components
from cityreach.plans.green.access import new_park_sites
from cityreach.plans.reports.areas import built_up_clusters
from cityreach.plans.reports.cities import city_extent
from cityreach.plans.transit.coverage import new_stop_sites, transit_deserts
from cityreach.plans.transit.stops import transit_hubs
from tests.support import (
    assert_same_rows,
    distances,
    flood_fill,
    frame,
    positions,
    read_table,
    reference_sql_result,
)


def dbscan(coords, eps, min_points):
    """Return each point's DBSCAN role and the lowest core point index in its cluster, or -1 for noise.

    Ties for the nearest core point are broken by lowest index.
    """
    dist_matrix = distances(coords, coords)
    is_core = (dist_matrix <= eps).sum(axis=1) >= min_points
    core_labels = flood_fill((dist_matrix <= eps) & is_core & is_core[:, None])
    dist_to_cores = np.where(is_core, dist_matrix, np.inf)
    is_member = dist_to_cores.min(axis=1) <= eps
    roles = np.select([is_core, is_member], ["core", "border"], "scattered")
    return roles, np.where(is_member, core_labels[dist_to_cores.argmin(axis=1)], -1)


def uncovered_buildings(data_dir, limit):
    buildings = reference_sql_result(data_dir, "nearest_stop_distances")
    return buildings[~(buildings.nearest_distance <= limit)].groupby("city_id")


def test_transit_hubs(spark, data_dir):
    expected = []
    for city, stops in read_table(data_dir, "transport_stops").groupby("city_id"):
        coords = positions(stops, "stop")
        for _, hub in stops.groupby(flood_fill(distances(coords, coords) <= 100)):
            modes = ",".join(sorted(set(hub.transport_mode)))
            hub_stats = (
                city,
                hub.stop_id.min(),
                len(hub),
                modes,
                hub.stop_x.mean(),
                hub.stop_y.mean(),
            )
            expected += [(stop, *hub_stats) for stop in hub.stop_id]
    assert_same_rows(transit_hubs(spark, data_dir), expected)


def test_built_up_clusters(spark, data_dir):
    expected = []
    for city, buildings in (
        read_table(data_dir, "buildings").sort_values("building_id").groupby("city_id")
    ):
        ids = buildings.building_id.to_numpy()
        roles, clusters = dbscan(positions(buildings, "bldg"), 100, 5)
        for building, role, cluster in zip(ids, roles, clusters):
            membership = (
                (ids[cluster], (clusters == cluster).sum())
                if cluster >= 0
                else (None, None)
            )
            expected.append((building, city, role, *membership))
    assert_same_rows(built_up_clusters(spark, data_dir), expected)


@pytest.mark.parametrize("crowd", [0, 2])
def test_clustering_matches_brute_force_for_dense_and_sparse_cells(spark, crowd):
    rng = np.random.default_rng(5)
    coords = (
        rng.integers(-30, 30, (60, 1, 2)) * 20.0 + rng.integers(0, 3, (60, 3, 2)) * 10
    ).reshape(-1, 2)
    points_df = spark.createDataFrame(
        pd.DataFrame(coords, columns=["x", "y"]).assign(
            city_id=1, id=range(len(coords))
        )
    )

    linkage_df = frame(cluster_single_linkage(points_df, 100, crowd)).sort_values("id")
    min_member_ids = linkage_df.groupby("component").id.transform("min")
    assert (
        min_member_ids.tolist() == flood_fill(distances(coords, coords) <= 100).tolist()
    )

    dbscan_df = frame(cluster_dbscan(points_df, "id", 100, 6, crowd)).sort_values("id")
    min_core_ids = dbscan_df.component.map(
        dbscan_df[dbscan_df.role == "core"].groupby("component").id.min()
    ).fillna(-1)
    roles, clusters = dbscan(coords, 100, 6)
    assert (dbscan_df.role.tolist(), min_core_ids.tolist()) == (
        roles.tolist(),
        clusters.tolist(),
    )


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path_nodes = np.random.default_rng(1).permutation(300).tolist()
    edges = [
        (a, b, position)
        for position, (a, b) in enumerate(zip(path_nodes, path_nodes[1:]))
    ]
    edges += [(300, leaf, 0) for leaf in range(301, 400)] + [(400, 400, 0)]
    edges = spark.createDataFrame(edges, "a bigint, b bigint, place int")
    actual = frame(
        with_connected_components(
            spark.range(402), "id", edges, ["place"], links_per_task=40
        )
    )
    components = sorted(map(sorted, actual.groupby("component").id.agg(list)))
    assert components == [list(range(300)), list(range(300, 400)), [400], [401]]


def test_transit_deserts(spark, data_dir):
    expected = []
    for city, buildings in uncovered_buildings(data_dir, 600):
        cells = np.floor(positions(buildings, "bldg") / 250)
        labels = flood_fill(distances(cells, cells) < 1.5)
        for label, desert in buildings.groupby(labels):
            sizes = (
                len(np.unique(cells[labels == label], axis=0)),
                len(desert),
                desert.building_area.sum(),
            )
            expected.append(
                (
                    desert.building_id.min(),
                    city,
                    *sizes,
                    desert.bldg_x.mean(),
                    desert.bldg_y.mean(),
                )
            )
    assert_same_rows(transit_deserts(spark, data_dir), expected)


def greedy_picks(buildings_by_city, radius):
    for city, buildings in buildings_by_city:
        coords = positions(buildings, "bldg")
        candidates = np.unique(radius * (np.floor(coords / radius) + 0.5), axis=0)
        coverage = distances(candidates, coords) <= radius
        for rank in range(1, 6):
            if coverage.any():
                best = coverage.sum(axis=1).argmax()
                gain = coverage[best].sum()
                coverage = coverage[:, ~coverage[best]]
                yield city, rank, *candidates[best], gain, coverage.shape[1]


def test_new_stop_sites(spark, data_dir):
    assert_same_rows(
        new_stop_sites(spark, data_dir),
        list(greedy_picks(uncovered_buildings(data_dir, 100), 100)),
    )


def test_new_park_sites(spark, data_dir):
    buildings = read_table(data_dir, "buildings")
    covered_ids = (
        reference_sql_result(data_dir, "green_access")
        .query("nearby_green_area > 0")
        .building_id
    )
    uncovered_by_city = buildings[~buildings.building_id.isin(covered_ids)].groupby(
        "city_id"
    )
    assert_same_rows(
        new_park_sites(spark, data_dir), list(greedy_picks(uncovered_by_city, 500))
    )


def hull_area(coords):
    """Compute convex hull area by monotone chain, as the area under the upper hull minus that under the lower."""
    sorted_points = np.unique(coords - coords[0], axis=0).tolist()
    area = 0.0
    for points in (sorted_points, sorted_points[::-1]):
        chain = []
        for x, y in points:
            while len(chain) > 1:
                (ax, ay), (bx, by) = chain[-2:]
                if (bx - ax) * (y - ay) < (by - ay) * (x - ax):
                    break
                chain.pop()
            chain.append((x, y))
        area += sum(
            (bx - ax) * (ay + by) / 2 for (ax, ay), (bx, by) in zip(chain, chain[1:])
        )
    return area


def test_city_extent(spark, data_dir):
    expected = []
    for city, buildings in reference_sql_result(data_dir, "building_results").groupby(
        "city_id"
    ):
        x, y = buildings.bldg_x, buildings.bldg_y
        bbox = (x.min(), x.max(), y.min(), y.max(), np.ptp(x) * np.ptp(y))
        expected.append(
            (city, len(buildings), *bbox, hull_area(positions(buildings, "bldg")))
        )
    assert_same_rows(city_extent(spark, data_dir), expected)
