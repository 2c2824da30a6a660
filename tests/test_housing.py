"""Housing jobs against DuckDB, round trips, hand-made cases and brute-force hulls."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from hubplan.operators import spatial as S
from hubplan.plans import housing as P
from tests.oracle import duck, rows_equal

CASES = [
    (P.address_tokens, P.ADDRESS_TOKENS_SQL),
    (P.housing_district_extract, P.HOUSING_DISTRICT_EXTRACT_SQL),
    (P.housing_stats, P.HOUSING_STATS_SQL),
    (P.housing_histogram, P.HOUSING_HISTOGRAM_SQL),
    (P.housing_density, P.HOUSING_DENSITY_SQL),
    (P.housing_geocode_cached, P.HOUSING_GEOCODE_CACHED_SQL),
    (P.housing_nearest_neighbor, P.HOUSING_NEAREST_NEIGHBOR_SQL),
    (P.housing_isolated_points, P.HOUSING_ISOLATED_POINTS_SQL),
    (P.household_weights, P.HOUSEHOLD_WEIGHTS_SQL),
    (P.small_neighbourhood_hubs, P.SMALL_NEIGHBOURHOOD_HUBS_SQL),
    (P.neighbourhood_household_centres, P.NEIGHBOURHOOD_HOUSEHOLD_CENTRES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert rows_equal(job(spark, base), duck(base), sql) > 0


def test_encoded_roundtrip_is_intact(spark, sf001):
    back = P.encoded_csv_roundtrip(spark, sf001, area_text="")
    src = sorted(tuple(r) for r in P.housing_district_extract(spark, sf001, "").collect())
    def legacy(v):  # the code page has no no-break space; it is written as a plain space
        return v.replace("\u00a0", " ") if isinstance(v, str) else v

    for enc, expect in (("cp949", sorted(tuple(legacy(v) for v in r) for r in src)), ("utf-8-sig", src)):
        got = sorted(tuple(r)[1:] for r in back.filter(F.col("source_encoding") == enc).collect())
        assert got == expect, enc
    hangul = {ch for r in src for v in r if isinstance(v, str) for ch in v if "\uac00" <= ch <= "\ud7a3"}
    got_hangul = {ch for r in back.collect() for v in r if isinstance(v, str) for ch in v if "\uac00" <= ch <= "\ud7a3"}
    assert hangul == got_hangul


def test_tokens_hand_case(spark):
    df = spark.createDataFrame([("c1", "a  b c d e f"), ("c2", "a b"), ("c3", None)], "complex_code string, address string")
    from hubplan.operators.housing import address_tokens
    rows = {r.complex_code: r for r in address_tokens(df).collect()}
    assert rows["c1"].clean_sp == "a  b c d" and rows["c1"].clean_ws == "a b c d e"
    assert rows["c2"].gu == "기타지역" and rows["c3"].clean_ws is None


def test_nearest_and_isolation_hand_case(spark):
    pts = spark.createDataFrame([("g", "d", "a", 0.0, 0.0), ("g", "d", "b", 0.001, 0.0), ("g", "d", "c", 0.011, 0.0)],
                                "gu string, dong string, complex_code string, lat double, lon double")
    nn = S.nearest_in_group(pts, ["gu", "dong"], "complex_code")
    iso = {r.id: r for r in S.isolation(nn, ["gu", "dong"]).collect()}
    assert abs(iso["a"].eps - 0.0082) < 1e-12
    assert [iso[k].isolated for k in "abc"] == [False, False, True]


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(4):
        n = [1, 2, 30, 200][g]
        scale = [0.01, 0.5, 0.002, 0.05][g]
        for i in range(n):
            rows.append((f"g{g}", "d", f"p{g}-{i}", float(rng.normal(0, scale)), float(rng.normal(0, scale))))
    rows.append(("g2", "d", "dup", rows[3][3], rows[3][4]))  # made-up repeated position
    df = spark.createDataFrame(rows, "gu string, dong string, complex_code string, lat double, lon double")
    got = {r.id: r.nn for r in S.nearest_in_group(df, ["gu", "dong"], "complex_code").collect()}
    for gu in {r[0] for r in rows}:
        grp = [r for r in rows if r[0] == gu]
        for r in grp:
            ds = [np.hypot(r[3] - o[3], r[4] - o[4]) for o in grp if o[2] != r[2]]
            want = min(ds) if ds else None
            assert (got[r[2]] is None and want is None) or abs(got[r[2]] - want) < 1e-12


def _brute_hull_set(pts):
    pts = np.unique(np.asarray(pts, float), axis=0)
    verts = set()
    n = len(pts)
    for i in range(n):
        for j in range(n):
            if i == j:
                continue
            a, b = pts[i], pts[j]
            c = (b[0] - a[0]) * (pts[:, 1] - a[1]) - (b[1] - a[1]) * (pts[:, 0] - a[0])
            if np.all(c >= -1e-15):
                # all points left of a->b: collinear points strictly inside the edge are not vertices
                verts.add(tuple(a)); verts.add(tuple(b))
    return verts


def test_map_layer_keeps_korean(spark, sf001):
    r = P.housing_map_layer(spark, sf001).first()
    rec = json.loads(r.record)
    assert list(rec) == ["complex_name", "lat", "lon", "households", "size"]
    assert "\\u" not in r.record and rec["size"] == r.size


def test_cache_extension_is_restartable(spark, sf001):
    import os
    import tempfile
    from hubplan.operators.housing import extend_cache
    from hubplan.sources.tables import read_table
    cache_path = os.path.join(tempfile.mkdtemp(prefix="cache-", dir="/tmp"), "coord_cache")
    read_table(spark, sf001, "coord_cache").write.parquet(cache_path)
    reg = read_table(spark, sf001, "housing_complexes")
    resp = read_table(spark, sf001, "geocode_responses")
    before = spark.read.parquet(cache_path).count()
    added = extend_cache(spark, reg, cache_path, resp)
    cache = spark.read.parquet(cache_path)
    assert cache.count() == before + added and added > 0
    assert cache.select("clean_address").distinct().count() == cache.count()
    assert extend_cache(spark, reg, cache_path, resp) == 0          # a rerun resolves nothing new
    from hubplan.operators.housing import geocode_register
    with_cache = geocode_register(reg, spark.read.parquet(cache_path), resp)
    assert with_cache.count() == P.housing_geocode_cached(spark, sf001).count()


def test_housing_map_centre(spark, sf001):
    c = P.housing_map_centre(spark, sf001).first()
    pts = P.housing_geocode_cached(spark, sf001).agg(F.count("*").alias("n"), F.avg("lon").alias("lon")).first()
    assert c.points == pts.n and abs(c.lon - pts.lon) < 1e-12
