"""Demand jobs: the hourly demand-and-weather table and its building blocks.

Each job takes (spark, base_dir), reads the stored tables under base_dir with
explicit schemas and returns a lazy DataFrame. The ``*_SQL`` constants state the
same results in DuckDB SQL over views named like the tables; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubplan.operators import demand as D
from hubplan.session import reliable
from hubplan.sources.csv_io import read_csv, read_csv_positional, typed, write_csv
from hubplan.sources.tables import ORDER_COUNTS, WEATHER_OBS, read_table

DEMAND_COLUMNS = ["order_date", "hour", "weekday", "temp", "rain", "snow", "province", "district",
                  "category", "orders"]


def hourly_demand_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly order totals per district from the feed alone (weather not required)."""
    return D.hourly_totals(read_table(spark, base_dir, "order_counts"))


def weather_hourly_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned hourly weather per district (latest version per station-hour)."""
    return D.weather_hourly(read_table(spark, base_dir, "weather_obs"))


def demand_dataset(spark: SparkSession, base_dir: str, district: str | None = None) -> DataFrame:
    """Flagship: hourly orders per district joined to that district's weather."""
    return D.demand_dataset(read_table(spark, base_dir, "order_counts"),
                            read_table(spark, base_dir, "weather_obs"), district)


def write_demand_dataset(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save the demand table with a header, listed column order, UTF-8 with byte-order mark."""
    write_csv(df.select(*DEMAND_COLUMNS), path, encoding="utf-8-sig", mode=mode)


def demand_dataset_from_files(spark: SparkSession, orders: str, weather: str, target: str, district: str | None = None,
                              null_text: str = "") -> DataFrame:
    """The hourly demand table from raw files, saved as CSV at target.

    orders: CSV in UTF-8 without a header, columns in the order of the order feed. weather: CSV in CP949 with a
    header. null_text stands for a missing value in both.
    """
    feed = typed(read_csv_positional(spark, orders, ORDER_COUNTS.fieldNames(), null_text=null_text), ORDER_COUNTS)
    observed = typed(read_csv(spark, weather, "cp949", null_text), WEATHER_OBS)
    table = reliable(D.demand_dataset(feed, observed, district))
    write_demand_dataset(table, target)
    return table


def demand_dataset_with_visibility(spark: SparkSession, base_dir: str) -> DataFrame:
    weather = read_table(spark, base_dir, "weather_obs")
    ds = D.demand_dataset(read_table(spark, base_dir, "order_counts"), weather)
    vis = D.visibility_hourly(read_table(spark, base_dir, "visibility_obs"), weather)
    return D.join_visibility(ds, vis)


def weather_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    totals = D.hourly_totals(read_table(spark, base_dir, "order_counts"))
    return D.coverage_gaps(totals, D.weather_hourly(read_table(spark, base_dir, "weather_obs")))


def order_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.quarantine_feed(read_table(spark, base_dir, "order_counts"))


HOURLY_DEMAND_TOTALS_SQL = """
WITH feed AS (SELECT DISTINCT * FROM order_counts WHERE hour BETWEEN 0 AND 23)
SELECT order_date, hour, province, district,
       CAST(COALESCE(SUM(orders), 0) AS BIGINT) AS orders,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE orders IS NULL) AS BIGINT) AS null_orders
FROM feed GROUP BY order_date, hour, province, district
"""

WEATHER_HOURLY_CLEAN_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id, observed_at
      ORDER BY received_at DESC, temp_c DESC NULLS LAST, rain_mm DESC NULLS LAST,
               snow_cm DESC NULLS LAST, station_name DESC, district DESC) AS rn
    FROM weather_obs) WHERE rn = 1),
hourly AS (
  SELECT district, CAST(observed_at AS DATE) AS obs_date, CAST(hour(observed_at) AS INTEGER) AS hour,
         station_id, temp_c AS temp, COALESCE(rain_mm, 0.0) AS rain, COALESCE(snow_cm, 0.0) AS snow
  FROM latest)
SELECT district, obs_date, hour, temp, rain, snow FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY district, obs_date, hour ORDER BY station_id) AS rn
  FROM hourly) WHERE rn = 1
"""

DEMAND_DATASET_SQL = f"""
WITH totals AS ({HOURLY_DEMAND_TOTALS_SQL}),
wx AS ({WEATHER_HOURLY_CLEAN_SQL})
SELECT t.order_date, t.hour,
       list_element(['월요일','화요일','수요일','목요일','금요일','토요일','일요일'], isodow(t.order_date)) AS weekday,
       w.temp, w.rain, w.snow, t.province, t.district, '음식' AS category, t.orders
FROM totals t JOIN wx w ON t.district = w.district AND t.order_date = w.obs_date AND t.hour = w.hour
"""

DEMAND_DATASET_WITH_VISIBILITY_SQL = f"""
WITH ds AS ({DEMAND_DATASET_SQL}),
named AS (SELECT station_id, district, COUNT(*) AS n, MAX(received_at) AS latest FROM weather_obs GROUP BY station_id, district),
st AS (SELECT station_id, district FROM (SELECT *, ROW_NUMBER() OVER (
         PARTITION BY station_id ORDER BY n DESC, latest DESC, district DESC) AS place FROM named) AS ranked WHERE place = 1),
vs AS (SELECT station_id, observed_at, MAX(visibility_10m) AS visibility FROM visibility_obs
       GROUP BY station_id, observed_at),
vd AS (SELECT st.district, CAST(vs.observed_at AS DATE) AS obs_date,
              CAST(hour(vs.observed_at) AS INTEGER) AS hour, vs.station_id, vs.visibility
       FROM vs JOIN st USING (station_id)),
v1 AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY district, obs_date, hour
                                                   ORDER BY station_id) AS rn FROM vd) WHERE rn = 1)
SELECT ds.*, v1.visibility FROM ds
JOIN v1 ON ds.district = v1.district AND ds.order_date = v1.obs_date AND ds.hour = v1.hour
"""

WEATHER_COVERAGE_GAPS_SQL = f"""
WITH totals AS ({HOURLY_DEMAND_TOTALS_SQL}), wx AS ({WEATHER_HOURLY_CLEAN_SQL})
SELECT t.district, CAST(COUNT(*) AS BIGINT) AS demand_hours,
       CAST(COUNT(*) FILTER (WHERE w.district IS NULL) AS BIGINT) AS missing,
       COUNT(*) FILTER (WHERE w.district IS NULL) / COUNT(*) AS missing_share
FROM totals t LEFT JOIN wx w
  ON t.district = w.district AND t.order_date = w.obs_date AND t.hour = w.hour
GROUP BY t.district
"""

ORDER_FEED_QUARANTINE_SQL = """
SELECT order_date, hour, category, province, district, orders, loaded_at,
       list_filter([CASE WHEN hour IS NULL OR hour NOT BETWEEN 0 AND 23 THEN 'bad_hour' END,
                    CASE WHEN orders IS NULL THEN 'null_orders' END,
                    CASE WHEN orders < 0 THEN 'negative_orders' END], lambda x: x IS NOT NULL) AS reasons
FROM (SELECT DISTINCT * FROM order_counts)
WHERE hour IS NULL OR hour NOT BETWEEN 0 AND 23 OR orders IS NULL OR orders < 0
"""
