"""Complete-linkage clusters cut at a diameter, for all groups together and without a limit on their size.

Two clusters may merge if their farthest members are within the limit, the closest such clusters
first. Clusters that are each other's closest merge in any order with the same outcome, so every round
merges all of them at once. Distances between clusters are rows; after a merge the longer of two
distances counts, and a pair with a missing distance is too far apart.

All merges at short distances come before those at longer ones. Where places are crowded, clusters are
therefore first built at a small limit that doubles until it reaches the given one: at each limit only
the clusters of the one before are compared, and each of them by its outline alone, because the point
farthest from any other lies on the outline. The number of compared pairs so follows the number of
places, however densely they lie.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubplan import session
from hubplan.functions.geo import haversine_km, unit_vector
from hubplan.operators.spatial import grid_cell, radius_pairs

#: Places in the fullest grid cell at the first limit.
CROWDED = 32
MAX_HALVINGS = 30
#: Directions in which a cluster's outermost places are looked for.
DIRECTIONS = 16
#: Twice the least area, on the unit sphere, by which a place must lie within the outline to be left out.
INSIDE = 1e-15
#: Clusters, distances and merges are always joined by shuffle. The rounds make so many tables that their
#: copies would fill the driver, where each takes at least a page of memory.
stored = partial(session.stored, sent_whole=0)


def diameter_clusters(points: DataFrame, max_km: float, by: list[str], id_col: str = "id") -> DataFrame:
    """(by..., id, cluster, diameter_km) for points with by..., id, lat, lon; ids are unique in their group.

    cluster is the smallest id in it. Distances are great-circle. Of equal distances, that between the
    smaller ids counts as the shorter one, so the result doesn't depend on how rows are stored.
    """
    points = stored(points.select(*by, F.col(id_col).alias("id"), "lat", "lon"))
    # places are merged into one at distance 0
    places = stored(points.groupBy(*by, "lat", "lon").agg(F.min("id").alias("id")))
    outlines, limit, merges = places, _first_limit(places, max_km, by), None
    while True:
        merged = _merged(_distances(outlines, limit, by), by)
        merges = merged if merges is None else merges.unionByName(merged)
        if limit >= max_km:
            break
        limit *= 2
        moved = outlines.join(_roots(merged, by), [*by, "id"], "left")
        outlines = _outlines(moved.select(*by, F.coalesce("cluster", "id").alias("id"), "lat", "lon"), by)
    roots = _roots(merges, by)
    diameters = merges.join(roots, [*by, "id"]).groupBy(*by, "cluster").agg(F.max("km").alias("diameter_km")).hint("merge")
    placed = places.join(roots, [*by, "id"], "left").select(*by, "lat", "lon", F.coalesce("cluster", "id").alias("cluster"))
    return points.join(placed, [*by, "lat", "lon"]).join(diameters, [*by, "cluster"], "left").select(
        *by, F.col("id").alias(id_col), "cluster", F.coalesce("diameter_km", F.lit(0.0)).alias("diameter_km"))


def _first_limit(places: DataFrame, max_km: float, by: list[str]) -> float:
    """max_km, halved until no grid cell is crowded."""
    for halvings in range(MAX_HALVINGS):
        cells = places.groupBy(*by, *grid_cell(F.col("lat"), F.col("lon"), max_km / 2 ** halvings)).count()
        if (cells.agg(F.max("count")).first()[0] or 0) <= CROWDED:
            return max_km / 2 ** halvings
    return max_km / 2 ** MAX_HALVINGS


def _distances(outlines: DataFrame, limit: float, by: list[str]) -> DataFrame:
    """(by..., a, b, km): the farthest distance between clusters a < b, for those within the limit."""
    one_each = outlines.groupBy(*by, "id").agg(F.min(F.struct("lat", "lon")).alias("p")).select(*by, "id", "p.*")
    near = radius_pairs(one_each, limit, by=by).select(*by, F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    side = lambda end: outlines.select(*by, F.col("id").alias(end), F.col("lat").alias(f"lat_{end}"), F.col("lon").alias(f"lon_{end}"))
    km = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return near.join(side("a"), [*by, "a"]).join(side("b"), [*by, "b"]).groupBy(*by, "a", "b").agg(
        F.max(km).alias("km")).filter(F.col("km") <= limit)


def _merged(distances: DataFrame, by: list[str]) -> DataFrame:
    """(by..., id, into, km): every cluster that merges into another one, until none can merge any more."""
    distances, merges = stored(distances), None
    while True:
        ends = distances.select(*by, F.explode(F.array("a", "b")).alias("id"), F.struct("km", "a", "b").alias("link"))
        closest = ends.groupBy(*by, "id").agg(F.min("link").alias("link"))
        mutual = stored(closest.groupBy(*by, "link").count().filter("count = 2").select(
            *by, F.col("link.b").alias("id"), F.col("link.a").alias("into"), "link.km"))
        merges = mutual if merges is None else merges.unionByName(mutual)
        if mutual.isEmpty():
            return merges
        moved = mutual.select(*by, F.explode(F.array("id", "into")).alias("id"), "into")
        both = distances
        for end in ("a", "b"):
            both = both.join(moved.select(*by, F.col("id").alias(end), F.col("into").alias(f"into_{end}")), [*by, end], "left")
        to = [F.coalesce(f"into_{end}", end) for end in ("a", "b")]
        parts = [F.when(F.col(f"into_{end}").isNull(), 1).otherwise(2) for end in ("a", "b")]
        distances = stored(both.select(*by, F.least(*to).alias("a"), F.greatest(*to).alias("b"), "km", (parts[0] * parts[1]).alias("parts"))
                             .filter("a <> b").groupBy(*by, "a", "b").agg(F.max("km").alias("km"), F.count("km").alias("n"), F.max("parts").alias("parts"))
                             .filter("n = parts").select(*by, "a", "b", "km"))


def _roots(merges: DataFrame, by: list[str]) -> DataFrame:
    """(by..., id, cluster): where each merged cluster ends up, by following merges two steps, then four and so on."""
    to = stored(merges.select(*by, "id", F.col("into").alias("cluster")))
    while True:
        further = to.select(*by, F.col("id").alias("cluster"), F.col("cluster").alias("further"))
        found = stored(to.join(further, [*by, "cluster"], "left"))
        to = found.select(*by, "id", F.coalesce("further", "cluster").alias("cluster"))
        if found.filter("further IS NOT NULL").isEmpty():
            return to


def _outlines(places: DataFrame, by: list[str]) -> DataFrame:
    """The places of each cluster without those inside the polygon of its outermost places.

    A place to the left of every side of a closed polygon is inside it, whatever the polygon's shape.
    """
    def outermost(k: int):
        angle = 2 * math.pi * k / DIRECTIONS
        return F.max_by(F.struct("lat", "lon"), F.col("lon") * math.cos(angle) + F.col("lat") * math.sin(angle))

    corners = places.groupBy(*by, "id").agg(F.array(*[outermost(k) for k in range(DIRECTIONS)]).alias("corners"))
    point = lambda p: F.array(*unit_vector(p["lat"], p["lon"]))

    def side(a, k):  # the normal of the plane through two corners and the Earth's centre
        b = F.get("vectors", F.pmod(k + 1, F.lit(DIRECTIONS)))
        return F.array(*[a[i] * b[j] - a[j] * b[i] for i, j in ((1, 2), (2, 0), (0, 1))])

    sides = corners.select(*by, "id", F.transform("corners", point).alias("vectors")).select(
        *by, "id", F.filter(F.transform("vectors", side), lambda n: (n[0] != 0) | (n[1] != 0) | (n[2] != 0)).alias("sides"))
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    inside = (F.size("sides") > 2) & F.forall("sides", lambda n: n[0] * x + n[1] * y + n[2] * z > INSIDE)
    return stored(places.join(sides, [*by, "id"]).filter(~inside).select(*by, "id", "lat", "lon"))
