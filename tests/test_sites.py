"""Site profile against DuckDB; the order of robot sites against a choice of one site at a time."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hubplan.functions.geo import haversine_np
from hubplan.functions.text import city_district
from hubplan.plans.housing import housing_geocode_cached


def test_district_of_an_address(spark):
    texts = ["경기도 성남시 분당구 정자동 1", " 성남시\u00a0 분당구  정자동", "성남시 분당구", "경기도 가평군 설악면", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "a string").select(*city_district(F.col("a"))).collect()
    assert [tuple(r) for r in rows] == [("성남시 분당구", "정자동")] * 2 + [(None, None)] * 4


def one_at_a_time(stores, homes, max_km):
    """[(store, homes, households)] by trying every store at every step."""
    reach = {i: {j for j, (_, a, b) in enumerate(homes) if haversine_np(lat, lon, a, b) <= max_km} for i, lat, lon in stores}
    served, order = set(), []
    while True:
        adds = {i: sum(homes[j][0] for j in r - served) for i, r in reach.items()}
        best = min(adds, key=lambda i: (-adds[i], i), default=None)
        if best is None or not adds[best]:
            return order
        order.append((best, len(reach[best] - served), adds[best]))
        served |= reach[best]
