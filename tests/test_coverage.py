"""Stores in reach of complexes against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from hubplan.functions.geo import haversine_np
from hubplan.operators.spatial import within_reach


def test_crowded_targets_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    place = lambda n: (37 + rng.random(n) * 0.03, 127 + rng.random(n) * 0.03)
    (lat, lon), (to_lat, to_lon) = place(60), place(3000)
    to_lat[:500], to_lon[:500] = to_lat[0], to_lon[0]  # one building with many stores
    lat[0], lat[1], lon[1] = 36.0, to_lat[0], to_lon[0]
    table = lambda a, b: spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(zip(a, b))], "id long, lat double, lon double")
    found = {r.id: r for r in within_reach(table(lat, lon), table(to_lat, to_lon), 0.834168).collect()}
    assert len(found) == 60 and (found[0].in_reach, found[0].nearest_id, found[0].nearest_km) == (0, None, None)
    for i in range(1, 60):
        km = haversine_np(lat[i], lon[i], to_lat, to_lon)
        assert (found[i].in_reach, found[i].nearest_id) == ((km <= 0.834168).sum(), np.argmin(km))
