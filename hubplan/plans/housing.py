"""Housing jobs: register extracts and encodings, cached geocoding, neighbourhood profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubplan.operators import housing as H
from hubplan.operators import profile as PR
from hubplan.operators import spatial as S
from hubplan.operators.hulls import hull_vertices
from hubplan.plans.stores import CLEAN_WS_SQL, LATEST_RESPONSES_SQL, WS_CLASS_SQL, trim_sql
from hubplan.session import scratch_path
from hubplan.sources.csv_io import read_csv_any, write_csv
from hubplan.sources.tables import HOUSING_COMPLEXES, read_table

NBHD = ["gu", "dong"]


def address_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.address_tokens(read_table(spark, base_dir, "housing_complexes"))


def housing_district_extract(spark: SparkSession, base_dir: str, area_text: str = "") -> DataFrame:
    """Register rows whose address contains area_text (every addressed row for the empty text)."""
    return H.extract_area(read_table(spark, base_dir, "housing_complexes"), area_text)


def write_extract_legacy(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save an extract with a header in CP949, every Hangul syllable intact."""
    write_csv(df, path, encoding="cp949", mode=mode)


def encoded_csv_roundtrip(spark: SparkSession, base_dir: str, area_text: str = "") -> DataFrame:
    """Write the extract as CP949 and as UTF-8 with BOM, read both back without naming the encoding."""
    extract = housing_district_extract(spark, base_dir, area_text)
    root = scratch_path(spark, "register-extract")
    write_csv(extract, f"{root}/legacy", encoding="cp949")
    write_csv(extract, f"{root}/utf8", encoding="utf-8-sig")
    back = [read_csv_any(spark, f"{root}/{sub}", schema=HOUSING_COMPLEXES, prefer=("cp949", "utf-8"))
            for sub in ("legacy", "utf8")]
    cols = ["source_encoding"] + [f.name for f in HOUSING_COMPLEXES.fields]
    return back[0].unionByName(back[1]).select(*cols)


def _register_households(spark: SparkSession, base_dir: str, area_text: str | None = None) -> DataFrame:
    reg = read_table(spark, base_dir, "housing_complexes").dropDuplicates().filter(F.col("households").isNotNull())
    if area_text is not None:
        reg = H.extract_area(reg, area_text)
    return reg


def housing_stats(spark: SparkSession, base_dir: str, area_text: str | None = None) -> DataFrame:
    return PR.household_stats(_register_households(spark, base_dir, area_text))


def housing_histogram(spark: SparkSession, base_dir: str, bins: int = 30) -> DataFrame:
    return PR.histogram(_register_households(spark, base_dir), bins=bins)


def housing_density(spark: SparkSession, base_dir: str, grid: int = 200) -> DataFrame:
    return PR.density_curve(_register_households(spark, base_dir), grid=grid)


def housing_geocode_cached(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.geocode_register(read_table(spark, base_dir, "housing_complexes"),
                              read_table(spark, base_dir, "coord_cache"),
                              read_table(spark, base_dir, "geocode_responses"))


def housing_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.neighbourhood_key(housing_geocode_cached(spark, base_dir))


def _nearest(points: DataFrame) -> DataFrame:
    nn = S.nearest_in_group(points, NBHD, "complex_code")
    return points.join(nn.withColumnRenamed("id", "complex_code"), NBHD + ["complex_code"])


def housing_nearest_neighbor(spark: SparkSession, base_dir: str) -> DataFrame:
    return _nearest(housing_points(spark, base_dir)).select(
        "complex_code", "gu", "dong", "lat", "lon", F.col("nn").alias("nn_deg"))


def _isolation(points: DataFrame) -> DataFrame:
    nn = S.nearest_in_group(points, NBHD, "complex_code")
    return S.isolation(nn, NBHD).withColumnRenamed("id", "complex_code")


def housing_isolated_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return _isolation(housing_points(spark, base_dir)).select(
        "complex_code", "gu", "dong", F.col("nn").alias("nn_deg"), "eps", "isolated")


def household_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = housing_points(spark, base_dir)
    iso = _isolation(pts).filter((F.col("n") >= 3) & ~F.col("isolated")).select(*NBHD, "complex_code")
    kept = pts.join(iso, NBHD + ["complex_code"])
    return S.scale_weights(kept, NBHD).select("complex_code", "gu", "dong", "households", "weight")


def small_neighbourhood_hubs(spark: SparkSession, base_dir: str) -> DataFrame:
    hubs = S.small_group_hubs(housing_points(spark, base_dir), NBHD)
    return hubs.withColumn("outline", F.array_sort("outline"))


def neighbourhood_household_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.weighted_centres(housing_points(spark, base_dir), NBHD).select(
        "gu", "dong", "complexes", "households", "lat", "lon")


def neighbourhood_hulls(spark: SparkSession, base_dir: str) -> DataFrame:
    return hull_vertices(housing_points(spark, base_dir), NBHD, "complex_code")


def housing_map_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.map_layer(housing_geocode_cached(spark, base_dir))


def housing_map_centre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point count and mean position of the housing map layer."""
    return H.map_center(housing_geocode_cached(spark, base_dir))


def write_map_layer(layer: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Records as JSON lines (one object per line, Korean text unescaped)."""
    layer.select(F.col("record").alias("value")).write.mode(mode).text(path)


_TOK = "regexp_split_to_array(" + trim_sql("address") + ", '" + WS_CLASS_SQL + "+')"

ADDRESS_TOKENS_SQL = """
SELECT complex_code, address,
  CASE WHEN address IS NOT NULL THEN array_to_string(list_slice(@TOK@, 1, 5), ' ') END AS clean_ws,
  CASE WHEN address IS NOT NULL THEN array_to_string(list_slice(string_split(address, ' '), 1, 5), ' ') END AS clean_sp,
  CASE WHEN address IS NOT NULL THEN COALESCE(@TOK@[3], '기타지역') END AS gu,
  CASE WHEN address IS NOT NULL THEN COALESCE(@TOK@[4], '기타지역') END AS dong
FROM housing_complexes
""".replace("@TOK@", _TOK)

HOUSING_DISTRICT_EXTRACT_SQL = "SELECT * FROM housing_complexes WHERE address IS NOT NULL"

HOUSING_STATS_SQL = """
WITH r AS (SELECT DISTINCT * FROM housing_complexes WHERE households IS NOT NULL)
SELECT CAST(COUNT(households) AS BIGINT) AS n, AVG(households) AS mean, QUANTILE_CONT(households, 0.5) AS median,
       MIN(households) AS min, MAX(households) AS max, STDDEV_POP(households) AS std,
       QUANTILE_CONT(households, 0.25) AS p25, QUANTILE_CONT(households, 0.75) AS p75
FROM r
"""

HOUSING_HISTOGRAM_SQL = """
WITH r AS (SELECT DISTINCT * FROM housing_complexes WHERE households IS NOT NULL),
s AS (SELECT CAST(MIN(households) AS DOUBLE) AS lo, CAST(MAX(households) AS DOUBLE) AS hi FROM r),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 1
                  ELSE LEAST(CAST(FLOOR((households - s.lo) / ((s.hi - s.lo) / 30)) AS INTEGER) + 1, 30) END AS bin
      FROM r, s),
c AS (SELECT bin, COUNT(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.i AS INTEGER) AS bin, s.lo + (g.i - 1) * (s.hi - s.lo) / 30 AS lo,
       CASE WHEN g.i = 30 THEN s.hi ELSE s.lo + g.i * (s.hi - s.lo) / 30 END AS hi,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS count
FROM range(1, 31) g(i) CROSS JOIN s LEFT JOIN c ON c.bin = g.i
"""

HOUSING_DENSITY_SQL = """
WITH r AS (SELECT DISTINCT * FROM housing_complexes WHERE households IS NOT NULL),
s AS (SELECT COUNT(*) AS n, STDDEV_SAMP(households) AS sd, CAST(MIN(households) AS DOUBLE) AS lo,
             CAST(MAX(households) AS DOUBLE) AS hi FROM r),
g AS (SELECT CAST(i AS INTEGER) AS point, s.lo + (i - 1) * (s.hi - s.lo) / 199 AS x, s.n, s.sd,
             s.sd * POWER(s.n, -0.2) AS h, s.lo, s.hi FROM range(1, 201) t(i), s),
k AS (SELECT g.point, g.x, g.n, g.sd, g.h, g.lo, g.hi,
             SUM(EXP(-0.5 * POWER((g.x - r.households) / g.h, 2))) AS ks
      FROM g, r GROUP BY ALL),
d AS (SELECT point, x, CASE WHEN n >= 2 AND sd > 0 THEN ks / (n * h * SQRT(2 * PI())) END AS density, n, lo, hi FROM k)
SELECT point, x, density, density * n * (hi - lo) / 30 AS count_scale FROM d
"""

HOUSING_GEOCODE_CACHED_SQL = """
WITH {lp},
r AS (SELECT *, @CLEAN@ AS clean_address FROM (SELECT DISTINCT * FROM housing_complexes)
      WHERE address IS NOT NULL AND households IS NOT NULL),
k AS (SELECT DISTINCT clean_address FROM r),
hit AS (SELECT k.clean_address, c.lat, c.lon FROM k JOIN coord_cache c USING (clean_address)),
res AS (SELECT k.clean_address, co.lat, co.lon FROM k JOIN coords co ON k.clean_address = co.query
        WHERE k.clean_address NOT IN (SELECT clean_address FROM coord_cache)),
xy AS (SELECT * FROM hit UNION ALL SELECT * FROM res)
SELECT r.complex_code, r.address, r.complex_name, r.buildings, r.households, r.clean_address, xy.lat, xy.lon
FROM r JOIN xy USING (clean_address)
""".format(lp=LATEST_RESPONSES_SQL).replace("@CLEAN@", CLEAN_WS_SQL.replace("@T@", trim_sql("address")))

_POINTS = """
pts AS (SELECT g.*, COALESCE(@TOK@[3], '기타지역') AS gu, COALESCE(@TOK@[4], '기타지역') AS dong
        FROM (@GEO@) g)
""".replace("@TOK@", _TOK).replace("@GEO@", HOUSING_GEOCODE_CACHED_SQL)

HOUSING_NEAREST_NEIGHBOR_SQL = """
WITH @PTS@,
nn AS (SELECT a.complex_code, MIN(SQRT(POWER(a.lat - b.lat, 2) + POWER(a.lon - b.lon, 2))) AS d
       FROM pts a JOIN pts b ON a.gu = b.gu AND a.dong = b.dong AND a.complex_code <> b.complex_code
       GROUP BY a.complex_code)
SELECT p.complex_code, p.gu, p.dong, p.lat, p.lon, nn.d AS nn_deg FROM pts p LEFT JOIN nn USING (complex_code)
""".replace("@PTS@", _POINTS)

HOUSING_ISOLATED_POINTS_SQL = """
WITH nnp AS ({nn}),
g AS (SELECT gu, dong, COUNT(*) AS n, QUANTILE_CONT(nn_deg, 0.9) AS q FROM nnp GROUP BY gu, dong),
e AS (SELECT gu, dong, n, CASE WHEN n >= 3 THEN GREATEST(0.0015, q) END AS eps FROM g),
j AS (SELECT nnp.*, e.n, e.eps FROM nnp JOIN e USING (gu, dong)),
k AS (SELECT gu, dong, COUNT(*) FILTER (WHERE eps IS NULL OR NOT (nn_deg > eps)) AS kept FROM j GROUP BY gu, dong)
SELECT complex_code, gu, dong, nn_deg, eps,
       CASE WHEN eps IS NULL OR kept < 2 THEN false ELSE COALESCE(nn_deg > eps, false) END AS isolated
FROM j JOIN k USING (gu, dong)
""".format(nn=HOUSING_NEAREST_NEIGHBOR_SQL)

HOUSEHOLD_WEIGHTS_SQL = """
WITH iso AS ({iso}), @PTS@,
e AS (SELECT gu, dong FROM pts GROUP BY gu, dong HAVING COUNT(*) >= 3),
k AS (SELECT p.* FROM pts p JOIN iso USING (complex_code) JOIN e ON e.gu = p.gu AND e.dong = p.dong
      WHERE NOT iso.isolated),
m AS (SELECT gu, dong, MIN(households) AS mn, MAX(households) AS mx FROM k GROUP BY gu, dong)
SELECT k.complex_code, k.gu, k.dong, k.households,
       CASE WHEN m.mx = m.mn THEN 0.5 ELSE 0.15 + 0.85 * (k.households - m.mn) / (m.mx - m.mn) END AS weight
FROM k JOIN m USING (gu, dong)
""".format(iso=HOUSING_ISOLATED_POINTS_SQL).replace("@PTS@", _POINTS)

SMALL_NEIGHBOURHOOD_HUBS_SQL = """
WITH @PTS@
SELECT gu, dong, AVG(lat) AS lat, AVG(lon) AS lon, CAST(COUNT(*) AS BIGINT) AS complexes,
       CAST(SUM(households) AS BIGINT) AS households,
       list_sort(list({'lat': lat, 'lon': lon})) AS outline
FROM pts GROUP BY gu, dong HAVING COUNT(*) <= 2
""".replace("@PTS@", _POINTS)

NEIGHBOURHOOD_HOUSEHOLD_CENTRES_SQL = """
WITH @PTS@
SELECT gu, dong, CAST(COUNT(*) AS BIGINT) AS complexes, CAST(SUM(households) AS BIGINT) AS households,
       CASE WHEN SUM(households) <> 0 THEN SUM(lat * households) / SUM(households) END AS lat,
       CASE WHEN SUM(households) <> 0 THEN SUM(lon * households) / SUM(households) END AS lon
FROM pts GROUP BY gu, dong
""".replace("@PTS@", _POINTS)
