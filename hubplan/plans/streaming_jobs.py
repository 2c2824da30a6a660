"""Incremental jobs over the stored tables read as streams or as daily arrival batches.

Each run works under a fresh folder below the shared checkpoint root (stream
checkpoints, state logs and quarantine), and returns the current state table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubplan.plans.stores import GEOCODE_RESPONSE_PARSE_SQL
from hubplan.session import scratch_path
from hubplan.sources.tables import read_table, table_path
from hubplan.streaming import coordinates as SC
from hubplan.streaming import demand as SD
from hubplan.streaming import directory as SDIR
from hubplan.streaming import merge as SM


def streaming_hourly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-time hourly totals from the feed as a stream; late rows go to the quarantine log."""
    root = scratch_path(spark, "streaming-hourly-demand")
    SD.hourly_demand_stream(spark, table_path(base_dir, "order_counts"), root)
    return SD.current_totals(spark, root)


def streaming_late_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows the hourly stream diverted as late (arrived over 24 h after their hour ended)."""
    root = scratch_path(spark, "streaming-hourly-demand")
    SD.hourly_demand_stream(spark, table_path(base_dir, "order_counts"), root)
    return SD.current_late(spark, root)


def streaming_weather_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming-weather")
    SD.weather_stream(spark, table_path(base_dir, "weather_obs"), root)
    return SD.current_weather(spark, root)


def streaming_demand_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming-demand")
    SD.hourly_demand_stream(spark, table_path(base_dir, "order_counts"), root)
    SD.weather_stream(spark, table_path(base_dir, "weather_obs"), root)
    return SD.demand_view(spark, root)


def incremental_demand_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "demand-merge")
    return SM.merge_daily(spark, read_table(spark, base_dir, "order_counts"), root)


def streaming_store_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming-directory")
    return SDIR.run(spark, table_path(base_dir, "listing_pages"), table_path(base_dir, "store_details"), root)


def streaming_coord_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    """The coordinate cache after all geocoding answers have come in as a stream."""
    root = scratch_path(spark, "streaming-coordinates")
    SC.coordinate_stream(spark, read_table(spark, base_dir, "coord_cache"), table_path(base_dir, "geocode_responses"), root)
    return SC.current_coordinates(spark, root)


STREAMING_HOURLY_DEMAND_SQL = """
WITH feed AS (SELECT DISTINCT * FROM order_counts WHERE hour BETWEEN 0 AND 23),
ok AS (SELECT * FROM feed
       WHERE loaded_at <= CAST(order_date AS TIMESTAMP) + (hour + 1) * INTERVAL 1 HOUR + INTERVAL 24 HOUR)
SELECT order_date, hour, province, district, CAST(COALESCE(SUM(orders), 0) AS BIGINT) AS orders,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM ok GROUP BY order_date, hour, province, district
"""

STREAMING_LATE_ORDERS_SQL = """
SELECT * FROM order_counts
WHERE hour BETWEEN 0 AND 23
  AND loaded_at > CAST(order_date AS TIMESTAMP) + (hour + 1) * INTERVAL 1 HOUR + INTERVAL 24 HOUR
"""

STREAMING_WEATHER_UPSERT_SQL = """
SELECT station_id, station_name, district, observed_at, temp_c, rain_mm, snow_cm, received_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id, observed_at
    ORDER BY received_at DESC, temp_c DESC NULLS LAST, rain_mm DESC NULLS LAST,
             snow_cm DESC NULLS LAST, station_name DESC, district DESC) AS rn
  FROM weather_obs) WHERE rn = 1
"""

INCREMENTAL_DEMAND_MERGE_SQL = """
WITH feed AS (SELECT DISTINCT * FROM order_counts WHERE hour BETWEEN 0 AND 23)
SELECT order_date, hour, province, district, CAST(COALESCE(SUM(orders), 0) AS BIGINT) AS orders,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE orders IS NULL) AS BIGINT) AS null_orders,
       MAX(loaded_at) AS last_loaded_at
FROM feed GROUP BY order_date, hour, province, district
"""


def _demand_from(totals_sql: str) -> str:
    from hubplan.plans.demand import WEATHER_HOURLY_CLEAN_SQL
    return f"""
WITH totals AS ({totals_sql}), wx AS ({WEATHER_HOURLY_CLEAN_SQL})
SELECT t.order_date, t.hour,
       list_element(['월요일','화요일','수요일','목요일','금요일','토요일','일요일'], isodow(t.order_date)) AS weekday,
       w.temp, w.rain, w.snow, t.province, t.district, '음식' AS category, t.orders
FROM totals t JOIN wx w ON t.district = w.district AND t.order_date = w.obs_date AND t.hour = w.hour
"""


STREAMING_DEMAND_DATASET_SQL = _demand_from(STREAMING_HOURLY_DEMAND_SQL)

STREAMING_COORD_CACHE_SQL = f"""
WITH answers AS (SELECT query AS clean_address, lat, lon, fetched_at AS updated_at FROM ({GEOCODE_RESPONSE_PARSE_SQL})
                 WHERE lat IS NOT NULL AND lon IS NOT NULL
                 QUALIFY ROW_NUMBER() OVER (PARTITION BY query ORDER BY fetched_at DESC, lat DESC, lon DESC) = 1)
SELECT clean_address, lat, lon, updated_at, 'service' AS source FROM answers a
WHERE NOT EXISTS (FROM coord_cache c WHERE c.clean_address = a.clean_address AND c.cached_at >= a.updated_at)
UNION ALL
SELECT clean_address, lat, lon, cached_at, 'cache' FROM coord_cache c
WHERE NOT EXISTS (FROM answers a WHERE c.clean_address = a.clean_address AND c.cached_at < a.updated_at)
"""
