"""Spatial joins without all-pairs products.

* Radius pairs: points are bucketed on 3-D unit vectors with cell side equal to the
  chord of the radius, so every pair within the radius lies in neighbouring cells;
  an equi-join on cell ids replaces the theta join (no pole or antimeridian cases). Points
  stand in every neighbouring cell there, many times what their table's size suggests, so
  these joins are always shuffled and never sent whole to every task.
* Nearest neighbour within a group: a grid search in levels. The first cells are so small
  that none is crowded; at level L they are 2^L times as wide; a point is settled once its best candidate in the 3x3 block is within the
  cell size (nothing outside the block can be nearer) or the cell covers the group's
  whole extent. Only unsettled points go on to the next, coarser level.
* Connected components: minimum-label propagation with pointer jumping, one shuffle
  per round, lineage cut by reliable checkpoints.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubplan.functions.geo import EARTH_RADIUS_KM, chord_for_km, degree_distance, haversine_km, unit_vector
from hubplan.session import checkpoint_root, stored

_OFFSETS_3D = list(itertools.product((-1, 0, 1), repeat=3))
#: Of every two opposite neighbours one, and the cell itself.
_OFFSETS_HALF = [o for o in _OFFSETS_3D if o >= (0, 0, 0)]
_OFFSETS_2D = list(itertools.product((-1, 0, 1), repeat=2))

#: Places in the fullest cell of the first, finest grid.
CROWDED = 128
#: Sides of small cells that fit into the reach of a point.
CELLS_PER_REACH = 8


def _offsets_col(offsets):
    return F.array(*[F.struct(*[F.lit(v).alias(f"d{i}") for i, v in enumerate(o)]) for o in offsets])


def grid_cell(lat: Column, lon: Column, km: float) -> list[Column]:
    """Cell (cx, cy, cz) of a position; positions within km of each other lie in the same or adjoining cells."""
    side = chord_for_km(km)
    return [F.floor(v / side).alias(name) for v, name in zip(unit_vector(lat, lon), ("cx", "cy", "cz"), strict=True)]


def radius_pairs(points: DataFrame, max_km: float, id_col: str = "id", by: list[str] | None = None) -> DataFrame:
    """Pairs (id_a < id_b) within max_km great-circle distance, optionally within the same `by` group."""
    by = by or []
    cells = points.select(*by, F.col(id_col).alias("id"), "lat", "lon", *grid_cell(F.col("lat"), F.col("lon"), max_km))
    probe = cells.select(*by, F.col("id").alias("id_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"),
                         "cx", "cy", "cz", F.explode(_offsets_col(_OFFSETS_HALF)).alias("o")).select(
        *by, "id_a", "lat_a", "lon_a", (F.col("o") == F.struct(*[F.lit(0)] * 3)).alias("same"),
        (F.col("cx") + F.col("o.d0")).alias("cx"), (F.col("cy") + F.col("o.d1")).alias("cy"),
        (F.col("cz") + F.col("o.d2")).alias("cz"))
    target = cells.select(*by, F.col("id").alias("id_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"),
                          "cx", "cy", "cz")
    j = probe.hint("merge").join(target, by + ["cx", "cy", "cz"]).filter(~F.col("same") | (F.col("id_a") < F.col("id_b"))).filter("id_a <> id_b")
    km = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return j.select(*by, F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"), km.alias("km")).filter(F.col("km") <= max_km)


def pairs_between(points: DataFrame, targets: DataFrame, max_km: float) -> DataFrame:
    """(id_a, id_b, km) for each point and target within max_km of each other; both have id, lat and lon."""
    axes = ["cx", "cy", "cz"]
    cell = grid_cell(F.col("lat"), F.col("lon"), max_km)
    probe = points.select("id", "lat", "lon", *cell, F.explode(_offsets_col(_OFFSETS_3D)).alias("o")).select(
        F.col("id").alias("id_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"),
        *[(F.col(c) + F.col(f"o.d{i}")).alias(c) for i, c in enumerate(axes)])
    placed = targets.select(F.col("id").alias("id_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), *cell)
    km = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return probe.hint("merge").join(placed, axes).select("id_a", "id_b", km.alias("km")).filter(F.col("km") <= max_km)


def within_reach(points: DataFrame, targets: DataFrame, max_km: float) -> DataFrame:
    """(id, in_reach, nearest_id, nearest_km) for each point: how many targets lie within max_km, and the closest one.

    Both have id, lat and lon; ids are unique. Points without a target in reach have 0 and nulls; of equally
    close targets the smaller id is taken. Targets are put into small cells first. A cell that lies wholly
    in reach counts by its total, and is opened only if it may hold the closest target.
    """
    small = max_km / CELLS_PER_REACH
    # no two targets of a cell are further apart: a cube's diagonal, as a great-circle distance
    across = 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(3) * chord_for_km(small) / 2)) * (1 + 1e-9)
    cell = ["sx", "sy", "sz"]
    placed = targets.select(F.col("id").alias("target"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"),
                            *[c.alias(n) for c, n in zip(grid_cell(F.col("lat"), F.col("lon"), small), cell, strict=True)])
    cells = placed.groupBy(*cell).agg(F.count("target").alias("n"), F.min(F.struct("to_lat", "to_lon")).alias("one")).select(*cell, "n", "one.*")
    reach = max_km + across
    around = cells.select("*", *grid_cell(F.col("to_lat"), F.col("to_lon"), reach))
    probe = points.select("id", "lat", "lon", *grid_cell(F.col("lat"), F.col("lon"), reach), F.explode(_offsets_col(_OFFSETS_3D)).alias("o")).select(
        "id", "lat", "lon", *[(F.col(c) + F.col(f"o.d{i}")).alias(c) for i, c in enumerate(("cx", "cy", "cz"))])
    km = haversine_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
    near = probe.hint("merge").join(around, ["cx", "cy", "cz"]).select("id", "lat", "lon", *cell, "n", km.alias("km")).filter(F.col("km") <= reach)
    whole = F.col("km") + across <= max_km
    known = near.groupBy("id").agg(F.sum(F.when(whole, F.col("n")).otherwise(0)).alias("whole_cells"), F.min(F.col("km") + across).alias("bound"))
    opened = near.join(known.select("id", "bound"), "id").filter(~whole | (F.col("km") - across <= F.col("bound"))).select(
        "id", "lat", "lon", *cell, whole.alias("whole"))
    exact = opened.join(placed, cell).select("id", "whole", "target", km.alias("km")).filter(F.col("km") <= max_km)
    found = exact.groupBy("id").agg(F.count_if(~F.col("whole")).alias("single"), F.min(F.struct("km", "target")).alias("nearest"))
    return points.select("id").join(known, "id", "left").join(found, "id", "left").select(
        "id", (F.coalesce("whole_cells", F.lit(0)) + F.coalesce("single", F.lit(0))).cast("long").alias("in_reach"),
        F.col("nearest.target").alias("nearest_id"), F.col("nearest.km").alias("nearest_km"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, comp) with comp = smallest id of the connected component.

    nodes: column id, of any type that has an order. edges: columns id_a, id_b. Isolated nodes are their
    own component. Rounds go on until no label falls any more.
    """
    checkpoint_root(nodes.sparkSession)
    und = edges.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst")).unionByName(
        edges.select(F.col("id_b").alias("src"), F.col("id_a").alias("dst"))).checkpoint()
    labels = nodes.select("id").distinct().withColumn("comp", F.col("id"))
    if und.isEmpty():
        return labels
    labels = stored(labels)
    while True:
        # one hop: every node takes the smallest label among itself and its neighbours
        hop = und.join(labels, und["src"] == labels["id"]).select(F.col("dst").alias("id"), "comp")
        own = labels.withColumn("before", F.col("comp"))
        near = own.unionByName(hop, allowMissingColumns=True).groupBy("id").agg(
            F.min("comp").alias("comp"), F.max("before").alias("before"))
        # pointer jumping: a node also takes its label's label
        via = near.select(F.col("id").alias("via"), F.col("comp").alias("via_comp"))
        found = stored(near.join(via, near["comp"] == via["via"]).select(
            "id", F.least("comp", "via_comp").alias("comp"), "before"))
        labels = found.select("id", "comp")
        if found.filter("comp <> before").isEmpty():
            return labels


def reach_components(points: DataFrame, max_km: float) -> DataFrame:
    """(id, component, size) for points with id, lat, lon, linked if within max_km; component is its smallest id.

    All points of a cell whose diagonal is within max_km are linked, so cells are connected, not points. Two
    cells are linked if small cells within them are surely close enough. Where that leaves it open, points
    are compared, but only between cells that nothing else connects.
    """
    whole, parts = max_km / math.sqrt(3) * (1 - 1e-9), 4
    # chords are shorter than arcs, so the diagonal is checked on the sphere
    across = 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(3) * chord_for_km(whole / parts) / 2)) * (1 + 1e-9)
    if 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(3) * chord_for_km(whole) / 2)) > max_km:
        raise ValueError("max_km is too large for cells of a sphere")
    axes = ("cx", "cy", "cz")
    small = [F.floor(v / (chord_for_km(whole) / parts)).alias(n) for v, n in zip(unit_vector(F.col("lat"), F.col("lon")), axes, strict=True)]
    placed = stored(points.select("id", "lat", "lon", F.struct(*small).alias("part")))
    cell = lambda part: F.struct(*[F.floor(F.col(f"{part}.{n}") / parts).alias(n) for n in axes])
    one_each = placed.groupBy("part").agg(F.min(F.struct("lat", "lon")).alias("p")).select(F.col("part").alias("id"), "p.*")
    near = stored(radius_pairs(one_each, max_km + 2 * across).select("id_a", "id_b", "km", cell("id_a").alias("a"), cell("id_b").alias("b")).filter("a <> b"))
    sure = F.col("km") + 2 * across <= max_km
    cells = placed.select(cell("part").alias("id")).distinct()
    first = stored(connected_components(cells, near.filter(sure).select(F.col("a").alias("id_a"), F.col("b").alias("id_b")).distinct()))
    of = lambda end: first.select(F.col("id").alias(end), F.col("comp").alias(f"comp_{end}"))
    side = lambda end: placed.select(F.col("part").alias(f"id_{end}"), F.col("lat").alias(f"lat_{end}"), F.col("lon").alias(f"lon_{end}"))
    opened = near.filter(~sure).join(of("a"), "a").join(of("b"), "b").filter("comp_a <> comp_b").select("id_a", "id_b", "comp_a", "comp_b")
    km = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    links = opened.join(side("a"), "id_a").join(side("b"), "id_b").filter(km <= max_km).select(F.col("comp_a").alias("id_a"), F.col("comp_b").alias("id_b")).distinct()
    joined = connected_components(first.select(F.col("comp").alias("id")), links).withColumnRenamed("comp", "last")
    cell_of = first.join(joined, first["comp"] == joined["id"]).select(first["id"].alias("cell"), "last")
    found = stored(placed.select("id", cell("part").alias("cell")).join(cell_of, "cell").select("id", "last"))
    named = found.groupBy("last").agg(F.min("id").alias("component"), F.count("id").alias("size"))
    return found.join(named, "last").select("id", "component", "size")


def nearest_in_group(points: DataFrame, by: list[str], id_col: str, cell0: float = 0.002,
                     max_levels: int = 60) -> DataFrame:
    """(by..., id, nn) with nn the smallest Euclidean degree distance to another point of the group.

    Points alone in their group get null. Points at one position count as one place, and the first cells are
    so small that none holds more than CROWDED places.
    """
    pts = stored(points.select(*by, F.col(id_col).alias("id"), "lat", "lon"))
    merged = pts.groupBy(*by, "lat", "lon").agg(F.min("id").alias("id"), F.count("id").alias("n"))
    ext = merged.groupBy(*by).agg(
        F.count("id").alias("places"), F.greatest(F.max("lat") - F.min("lat"), F.max("lon") - F.min("lon")).alias("extent"))
    places = stored(merged.join(ext, by))
    cell = lambda c: [F.floor(F.col("lat") / c).alias("gx"), F.floor(F.col("lon") / c).alias("gy")]
    for _ in range(30):
        if (places.groupBy(*by, *cell(cell0)).count().agg(F.max("count")).first()[0] or 0) <= CROWDED:
            break
        cell0 /= 2
    others = places.filter("places > 1")
    todo = others.filter("n = 1").select(*by, "id", "lat", "lon", "extent")
    done = [places.filter("n > 1 OR places = 1").select(*by, "id", F.when(F.col("n") > 1, 0.0).alias("nn"))]
    for level in range(max_levels):
        c = cell0 * (2 ** level)
        grid = others.select(*by, F.col("id").alias("id_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), *cell(c))
        probe = todo.select("*", F.explode(_offsets_col(_OFFSETS_2D)).alias("o"), *cell(c)).withColumn(
            "gx", F.col("gx") + F.col("o.d0")).withColumn("gy", F.col("gy") + F.col("o.d1"))
        cand = probe.hint("merge").join(grid, by + ["gx", "gy"]).filter(F.col("id") != F.col("id_b"))
        best = cand.groupBy(*by, "id").agg(F.min(degree_distance(F.col("lat"), F.col("lon"), F.col("lat_b"), F.col("lon_b"))).alias("nn"))
        settled = (F.col("nn") <= c) | (F.col("nn").isNotNull() & (F.lit(c) >= F.col("extent")))
        seen = stored(todo.join(best, by + ["id"], "left").withColumn("settled", F.coalesce(settled, F.lit(False))))
        done.append(seen.filter("settled").select(*by, "id", "nn"))
        todo = seen.filter("NOT settled").drop("nn", "settled")
        if todo.isEmpty():
            break
    else:
        raise RuntimeError("nearest-neighbour search did not settle every point")
    found = reduce(DataFrame.unionByName, done).withColumnRenamed("id", "place")
    placed = merged.select(*by, "lat", "lon", F.col("id").alias("place")).join(found, by + ["place"])
    return pts.join(placed, by + ["lat", "lon"]).select(*by, "id", "nn")


def isolation(nn: DataFrame, by: list[str], pct: float = 0.9, floor: float = 0.0015, min_points: int = 3) -> DataFrame:
    """eps per group = max(floor, pct-quantile of nn); isolated = nn > eps.

    Groups under min_points get null eps; if fewer than 2 points would remain, none is isolated.
    """
    g = nn.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.percentile("nn", pct).alias("q"))
    g = g.withColumn("eps", F.when(F.col("n") >= min_points, F.greatest(F.lit(floor), F.col("q"))))
    j = nn.join(g.select(*by, "n", "eps"), by)
    kept = j.groupBy(*by).agg(F.count_if(~(F.col("nn") > F.col("eps")) | F.col("eps").isNull()).alias("kept"))
    j = j.join(kept, by)
    iso = F.when(F.col("eps").isNull() | (F.col("kept") < 2), F.lit(False)).otherwise(
        F.coalesce(F.col("nn") > F.col("eps"), F.lit(False)))
    return j.select(*by, "id", "nn", "eps", iso.alias("isolated"), "n")


def scale_weights(df: DataFrame, by: list[str], col: str = "households", lo: float = 0.15, hi: float = 1.0) -> DataFrame:
    """Min-max scale within each group to [lo, hi]; a constant group gets the midpoint 0.5."""
    g = df.groupBy(*by).agg(F.min(col).alias("_mn"), F.max(col).alias("_mx"))
    j = df.join(g, by)
    w = F.when(F.col("_mx") == F.col("_mn"), F.lit(0.5)).otherwise(
        lo + (hi - lo) * (F.col(col) - F.col("_mn")) / (F.col("_mx") - F.col("_mn")))
    return j.withColumn("weight", w).drop("_mn", "_mx")


def weighted_centres(df: DataFrame, by: list[str], weight: str = "households") -> DataFrame:
    sw = F.sum(weight)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("complexes"), sw.cast("bigint").alias("households"),
        F.try_divide(F.sum(F.col("lat") * F.col(weight)), sw.cast("double")).alias("lat"),
        F.try_divide(F.sum(F.col("lon") * F.col(weight)), sw.cast("double")).alias("lon"))


def small_group_hubs(df: DataFrame, by: list[str], max_points: int = 2, weight: str = "households") -> DataFrame:
    """One hub per group of at most max_points points: plain mean position, all points as outline.

    Groups are sized first, so only rows of small groups are ever gathered into an outline.
    """
    small = df.groupBy(*by).agg(F.count(F.lit(1)).alias("complexes")).filter(F.col("complexes") <= max_points)
    g = df.join(small, by).groupBy(*by).agg(
        F.first("complexes").alias("complexes"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
        F.sum(weight).cast("bigint").alias("households"),
        F.collect_list(F.struct("lat", "lon")).alias("outline"))
    return g.select(*by, "lat", "lon", "complexes", "households", "outline")
