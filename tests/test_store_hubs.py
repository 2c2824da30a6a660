"""Store hubs: radius pairs and components against DuckDB, linkage against a naive solver, laws."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest

from hubplan.functions.geo import haversine_np, travel_radius_km
from hubplan.operators import diameter_clusters
from hubplan.operators import linkage as LK
from hubplan.operators.spatial import connected_components, radius_pairs, reach_components
from hubplan.session import stored


def test_travel_radius_default():
    assert abs(1.35 * 2.22 / 15 - 0.1998) < 1e-12
    assert abs(travel_radius_km() - 0.834168) < 1e-6


def test_haversine_one_degree():
    assert abs(haversine_np(0.0, 0.0, 0.0, 1.0) - 111.195080) < 1e-5


def naive_complete(d):
    """Textbook complete linkage: repeatedly merge the closest pair of clusters."""
    clusters = [[i] for i in range(len(d))]
    heights = []
    while len(clusters) > 1:
        best = None
        for a, b in itertools.combinations(range(len(clusters)), 2):
            h = max(d[i, j] for i in clusters[a] for j in clusters[b])
            if best is None or h < best[0]:
                best = (h, a, b)
        h, a, b = best
        heights.append(h)
        clusters[a] = clusters[a] + clusters[b]
        del clusters[b]
    return heights


def naive_cut(d, t):
    clusters = [[i] for i in range(len(d))]
    while True:
        best = None
        for a, b in itertools.combinations(range(len(clusters)), 2):
            h = max(d[i, j] for i in clusters[a] for j in clusters[b])
            if h <= t and (best is None or h < best[0]):
                best = (h, a, b)
        if best is None:
            return sorted(sorted(c) for c in clusters)
        _, a, b = best
        clusters[a] = clusters[a] + clusters[b]
        del clusters[b]


@pytest.mark.parametrize("seed", range(20))
def test_linkage_matches_naive(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(2, 25))
    lat = 37.0 + rng.random(n) * 0.02
    lon = 127.0 + rng.random(n) * 0.02
    d = LK.distance_matrix(lat, lon)
    assert np.allclose(sorted(LK.linkage_table(d)[:, 2]), naive_complete(d))


@pytest.mark.parametrize("crowded", [128, 4], ids=["one limit", "growing limits"])
def test_diameter_clusters_match_naive(spark, monkeypatch, crowded):
    monkeypatch.setattr(diameter_clusters, "CROWDED", crowded)
    rng = np.random.default_rng(crowded)
    km = 1 / 111.195080  # degrees of latitude per km
    groups = {"line": (np.array([0.0, 0.5 * km, 1.1 * km]), np.zeros(3)), "one": (np.zeros(1), np.zeros(1)),
              "stack": (np.full(9, 37.0), np.full(9, 127.0))}
    for k in range(8):
        lat, lon = 37.0 + rng.random(40) * 0.02, 127.0 + rng.random(40) * 0.02
        lat[10:14], lon[10:14] = lat[0], lon[0]  # several stores in one building
        groups[f"g{k}"] = lat, lon
    points = spark.createDataFrame([(g, i, float(a), float(b)) for g, (lat, lon) in groups.items()
                                    for i, (a, b) in enumerate(zip(lat, lon))], "area string, id long, lat double, lon double")
    found = {}
    for r in diameter_clusters.diameter_clusters(points.repartition(5), 0.834168, ["area"]).collect():
        found.setdefault(r.area, {}).setdefault((r.cluster, r.diameter_km), []).append(r.id)
    for g, (lat, lon) in groups.items():
        d = LK.distance_matrix(lat, lon)
        assert sorted(sorted(members) for members in found[g].values()) == naive_cut(d, 0.834168)
        for (cluster, diameter), members in found[g].items():
            assert cluster == min(members) and abs(diameter - d[np.ix_(members, members)].max()) < 1e-9


def test_diameter_clusters_of_no_points(spark):
    points = spark.createDataFrame([], "area string, id long, lat double, lon double")
    assert diameter_clusters.diameter_clusters(points, 0.834168, ["area"]).count() == 0


def test_crowded_stores_connect_like_single_pairs(spark):
    """Dense districts with gaps near the limit, so that some are joined by a few close pairs only."""
    rng = np.random.default_rng(8)
    km = 1 / 111.195080
    rows = [(float(37 + (y * 1.25 + rng.random() * 0.5) * km), float(127 + (x * 1.7 + rng.random() * 0.5) * km)) for x in range(4) for y in range(4) for _ in range(60)]
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(rows)], "id long, lat double, lon double")
    edges = radius_pairs(points, 0.834168)
    want = {r.id: r.comp for r in connected_components(points.select("id"), edges).collect()}
    found = reach_components(points, 0.834168).collect()
    assert {r.id: r.component for r in found} == want and 1 < len(set(want.values())) < 16
    assert all(r.size == list(want.values()).count(r.component) for r in found)


def test_components_of_ids_with_several_fields(spark):
    node = "struct<area:string,id:long>"
    nodes = spark.createDataFrame([((a, i),) for a in "xy" for i in range(40)], f"id {node}")
    links = [((a, i), (a, i + 1)) for a in "xy" for i in range(39) if i != 20]
    found = connected_components(nodes, spark.createDataFrame(links, f"id_a {node}, id_b {node}")).collect()
    assert {(tuple(r.id), tuple(r.comp)) for r in found} == {((a, i), (a, 0 if i <= 20 else 21)) for a in "xy" for i in range(40)}


def test_neighbouring_cells_are_not_sent_to_every_task(spark, capsys):
    rows = stored(spark.range(1000).selectExpr("id", "37 + id / 1000 AS lat", "127D AS lon"))
    radius_pairs(rows, 0.2).explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert radius_pairs(rows, 0.2).count() == 999


def test_only_small_stored_tables_are_sent_to_every_task(spark, capsys):
    for limit, sent in ((1 << 20, True), (100, False)):
        stored(spark.range(1000), limit).join(stored(spark.range(500), limit), "id").explain()
        assert ("Broadcast" in capsys.readouterr().out) == sent


def test_clusters_are_joined_by_shuffle(spark, capsys):
    points = spark.range(20).selectExpr("'a' AS search_area", "id", "37 + id / 1000 AS lat", "127D AS lon")
    found = diameter_clusters.diameter_clusters(points, 0.2, ["search_area"])
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert found.count() == 20


def test_linkage_tree_needs_no_memory_for_every_pair():
    import tracemalloc
    rng = np.random.default_rng(5)
    lat, lon = 37 + rng.random(1500) / 50, 127 + rng.random(1500) / 50
    points = pd.DataFrame({"area": "a", "id": np.arange(1500), "lat": lat, "lon": lon})
    tracemalloc.start()
    tree, fit = LK.group_tree(points, ["area"]), LK.group_cophenetic(points, ["area"])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    d = LK.distance_matrix(lat, lon)
    assert most < d.nbytes / 2
    want = LK.linkage_table(d)
    assert np.array_equal(tree[["left", "right", "height_km", "size"]].to_numpy(float), want)
    joined, members = np.zeros_like(d), {i: [i] for i in range(1500)}
    for k, (a, b, height, _) in enumerate(want):
        joined[np.ix_(members[a], members[b])] = height
        members[1500 + k] = members[a] + members[b]
    pairs = np.triu_indices(1500, 1)
    assert np.isclose(fit.cophenetic[0], np.corrcoef(d[pairs], np.maximum(joined, joined.T)[pairs])[0, 1], rtol=1e-12)
