"""Store jobs: listing items, latest details, the store directory and store geocoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubplan.functions.text import clean_address_sp, clean_address_ws
from hubplan.operators import geocoding as G
from hubplan.operators import listings as L
from hubplan.sources.csv_io import BOM
from hubplan.sources.tables import read_table


def listing_item_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.extract_items(read_table(spark, base_dir, "listing_pages")).select(
        "page_id", "item_no", "search_area", "category", "category_order", "listing_id", "name", "usable")


def store_detail_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.latest_details(read_table(spark, base_dir, "store_details"))


def store_directory_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.directory(read_table(spark, base_dir, "listing_pages"), read_table(spark, base_dir, "store_details"))


def write_store_directory(directory: DataFrame, root: str, mode: str = "errorifexists") -> None:
    """One CSV file per search area (folder ``search_area=<name>``), header once, UTF-8 with BOM.

    Rows of an area follow category order, as if each category's batch were appended
    in turn. Areas are hash-partitioned so each area's rows are written by one task,
    all areas in parallel.
    """
    ordered = directory.repartition("search_area").sortWithinPartitions(
        "search_area", "category_order", "category", "listing_id")
    cols = ["search_area", "category_order", "category", "name", "listing_id", "address"]
    out = ordered.select(*cols).withColumnRenamed("category_order", BOM + "category_order")
    (out.write.mode(mode).partitionBy("search_area").option("header", True).option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(root))


def store_directory_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.directory_strict(read_table(spark, base_dir, "listing_pages"),
                              read_table(spark, base_dir, "store_details"))


def approx_store_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.approx_name_counts(read_table(spark, base_dir, "listing_pages"))


def geocode_stores(stores: DataFrame, responses: DataFrame) -> DataFrame:
    """Directory stores with coordinates from the stored responses, keyed by cleaned address."""
    G.require_columns(stores, ["name", "address"])
    keyed = stores.withColumn("clean_address", clean_address_sp(F.col("address")))
    return G.geocode(keyed, "clean_address", responses).select(
        "search_area", "category", "listing_id", "name", "clean_address", "lat", "lon")


def store_geocode(spark: SparkSession, base_dir: str) -> DataFrame:
    return geocode_stores(store_directory_build(spark, base_dir), read_table(spark, base_dir, "geocode_responses"))


def geocode_response_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.parse_responses(read_table(spark, base_dir, "geocode_responses"))


def coord_cache_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.cache_drift(read_table(spark, base_dir, "coord_cache"), read_table(spark, base_dir, "geocode_responses"))


def geocode_work_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    housing = read_table(spark, base_dir, "housing_complexes").filter(F.col("address").isNotNull()).select(
        clean_address_ws(F.col("address")).alias("clean_address"), F.lit("housing").alias("source"))
    stores = L.latest_details(read_table(spark, base_dir, "store_details")).filter(
        F.col("address").isNotNull()).select(
        clean_address_sp(F.col("address")).alias("clean_address"), F.lit("store").alias("source"))
    return G.work_queue(housing.unionByName(stores), read_table(spark, base_dir, "coord_cache"),
                        read_table(spark, base_dir, "geocode_responses"))


# DuckDB statements. RE2's \s is ASCII only, so the no-break and ideographic spaces are listed.
WS_CLASS_SQL = "[\\s\\x{00A0}\\x{3000}\\x{FEFF}]"
_TRIM = "regexp_replace(@X@, '^" + WS_CLASS_SQL + "+|" + WS_CLASS_SQL + "+$', '', 'g')"


def trim_sql(x: str) -> str:
    return _TRIM.replace("@X@", x)


_DECODE = ("replace(replace(replace(replace(replace({x}, '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), "
           "'&#39;', ''''), '&amp;', '&')")

_ITEMS_SQL = """
WITH parts AS (
  SELECT page_id, search_area, category, category_order, page_no,
         unnest(string_split(html, '<div class="item clearfix"')) AS chunk,
         generate_subscripts(string_split(html, '<div class="item clearfix"'), 1) AS pos
  FROM listing_pages),
items AS (
  SELECT page_id, CAST(pos - 1 AS INTEGER) AS item_no, search_area, category, category_order, page_no,
         TRY_CAST(NULLIF(regexp_extract(chunk, '^[^>]*data-id="([0-9]+)"', 1), '') AS BIGINT) AS listing_id,
         {name} AS name
  FROM parts WHERE pos > 1)
SELECT page_id, item_no, search_area, category, category_order, listing_id, name,
       listing_id IS NOT NULL AND name <> '' AS usable, page_no
FROM items
""".format(name=trim_sql(_DECODE.format(x="regexp_extract(chunk, '(?s)<div class=\"restaurant-name\">(.*?)</div>', 1)")))

LISTING_ITEM_EXTRACT_SQL = ("SELECT page_id, item_no, search_area, category, category_order, listing_id, name, "
                            "usable FROM (" + _ITEMS_SQL + ")")

STORE_DETAIL_LATEST_SQL = """
WITH d AS (SELECT *, {addr} AS a FROM store_details)
SELECT listing_id, CAST(COUNT(*) AS BIGINT) AS fetches,
       CAST(COUNT(*) FILTER (WHERE address_text IS NULL) AS BIGINT) AS failures,
       arg_min(a, (-epoch_us(fetched_at), -length(a), a)) FILTER (WHERE address_text IS NOT NULL) AS address,
       arg_max(status, (fetched_at, status)) AS last_status
FROM d GROUP BY listing_id
""".format(addr=trim_sql("address_text"))

_ACCEPTED = """
items AS (SELECT search_area, category, page_no, listing_id, MIN(category_order) AS category_order, MIN(name) AS name
          FROM ({items}) WHERE usable GROUP BY search_area, category, page_no, listing_id),
latest AS (SELECT listing_id, address FROM ({details}) WHERE address IS NOT NULL),
acc AS (SELECT i.*, l.address FROM items i JOIN latest l USING (listing_id)
        WHERE contains(l.address, i.search_area))
""".format(items=_ITEMS_SQL, details=STORE_DETAIL_LATEST_SQL)

STORE_DIRECTORY_BUILD_SQL = """
WITH {acc},
first AS (SELECT search_area, name, MIN(category_order) AS fo FROM acc GROUP BY search_area, name)
SELECT search_area, MIN(category_order) AS category_order, category, MIN(name) AS name, listing_id,
       MIN(address) AS address
FROM acc JOIN first USING (search_area, name) WHERE category_order = fo
GROUP BY search_area, category, listing_id
""".format(acc=_ACCEPTED)

STORE_DIRECTORY_STRICT_SQL = """
WITH {acc},
b AS (SELECT search_area, name, arg_min((category_order, listing_id, category, address),
                                       (category_order, listing_id, category, address)) AS s
      FROM acc GROUP BY search_area, name)
SELECT search_area, name, s[1] AS category_order, s[3] AS category, s[2] AS listing_id, s[4] AS address FROM b
""".format(acc=_ACCEPTED)

GEOCODE_RESPONSE_PARSE_SQL = """
WITH p AS (SELECT query, fetched_at, http_status, response,
                  try(json(response)) AS j FROM geocode_responses),
q AS (SELECT *, COALESCE(json_type(j) = 'OBJECT', false) AS valid_json FROM p)
SELECT query, fetched_at, http_status, valid_json,
       CASE WHEN valid_json AND json_type(j, '$.addresses') = 'ARRAY'
            THEN CAST(json_array_length(j, '$.addresses') AS INTEGER) END AS candidates,
       CASE WHEN valid_json AND json_type(j, '$.addresses') = 'ARRAY'
            THEN TRY_CAST(trim(json_extract_string(j, '$.addresses[0].y')) AS DOUBLE) END AS lat,
       CASE WHEN valid_json AND json_type(j, '$.addresses') = 'ARRAY'
            THEN TRY_CAST(trim(json_extract_string(j, '$.addresses[0].x')) AS DOUBLE) END AS lon
FROM q
"""

LATEST_RESPONSES_SQL = """
lr AS (SELECT query, arg_max(response, (fetched_at, response, http_status)) AS response,
              MAX(fetched_at) AS fetched_at, arg_max(http_status, (fetched_at, response, http_status)) AS http_status
       FROM geocode_responses GROUP BY query),
lp AS ({parse}),
coords AS (SELECT query, lat, lon FROM lp WHERE lat IS NOT NULL AND lon IS NOT NULL)
""".format(parse=GEOCODE_RESPONSE_PARSE_SQL.replace("FROM geocode_responses", "FROM lr"))

STORE_GEOCODE_SQL = """
WITH dir AS ({dir}), {lp},
k AS (SELECT *, array_to_string(list_slice(string_split(address, ' '), 1, 5), ' ') AS clean_address FROM dir)
SELECT k.search_area, k.category, k.listing_id, k.name, k.clean_address, c.lat, c.lon
FROM k JOIN coords c ON k.clean_address = c.query
""".format(dir=STORE_DIRECTORY_BUILD_SQL, lp=LATEST_RESPONSES_SQL)

_HAV = ("2 * 6371.0088 * asin(sqrt(least(power(sin(radians({b}.lat - {a}.lat) / 2), 2) + "
        "cos(radians({a}.lat)) * cos(radians({b}.lat)) * power(sin(radians({b}.lon - {a}.lon) / 2), 2), 1)))")

COORD_CACHE_DRIFT_SQL = """
WITH {lp}
SELECT k.clean_address, k.lat AS cache_lat, k.lon AS cache_lon, c.lat AS service_lat, c.lon AS service_lon,
       {hav} * 1000 AS drift_m, {hav} * 1000 > 50 AS stale
FROM coord_cache k JOIN coords c ON k.clean_address = c.query
""".format(lp=LATEST_RESPONSES_SQL, hav=_HAV.format(a="k", b="c"))

CLEAN_WS_SQL = ("array_to_string(list_slice(regexp_split_to_array(@T@, '" + WS_CLASS_SQL + "+'), 1, 5), ' ')")

GEOCODE_WORK_QUEUE_SQL = """
WITH {lp},
h AS (SELECT {hclean} AS clean_address, 'housing' AS source FROM housing_complexes WHERE address IS NOT NULL),
s AS (SELECT array_to_string(list_slice(string_split(address, ' '), 1, 5), ' ') AS clean_address, 'store' AS source
      FROM ({details}) WHERE address IS NOT NULL),
c AS (SELECT clean_address, CASE WHEN COUNT(DISTINCT source) > 1 THEN 'both' ELSE MIN(source) END AS source
      FROM (SELECT * FROM h UNION ALL SELECT * FROM s) GROUP BY clean_address)
SELECT c.clean_address, c.source,
       CASE WHEN lp.query IS NULL THEN 'never_asked'
            WHEN lp.valid_json AND lp.candidates = 0 THEN 'no_candidates' ELSE 'bad_response' END AS reason
FROM c LEFT JOIN lp ON c.clean_address = lp.query
WHERE c.clean_address NOT IN (SELECT clean_address FROM coord_cache)
  AND (lp.query IS NULL OR lp.lat IS NULL OR lp.lon IS NULL)
""".format(lp=LATEST_RESPONSES_SQL, details=STORE_DETAIL_LATEST_SQL, hclean=CLEAN_WS_SQL.replace("@T@", trim_sql("address")))

