"""Profile jobs over the demand table and the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubplan.operators import features as FE
from hubplan.operators import profile as PR
from hubplan.plans.demand import DEMAND_DATASET_SQL, demand_dataset
from hubplan.sources.tables import RAW_TABLES, read_table


def demand_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.facet_means(demand_dataset(spark, base_dir))


def peak_hours(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return PR.peak_hours(demand_dataset(spark, base_dir), k)


def weekday_calendar_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.weekday_calendar(demand_dataset(spark, base_dir))


def rain_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.rain_uplift(demand_dataset(spark, base_dir))


def demand_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.describe_numeric(demand_dataset(spark, base_dir), ["temp", "rain", "snow", "orders"])


def demand_surges(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.iqr_surges(demand_dataset(spark, base_dir))


def hour_profile_forecast_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.hour_mean_scores(demand_dataset(spark, base_dir))


def approx_order_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.approx_quantiles(demand_dataset(spark, base_dir))


def missing_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    out = None
    for name in RAW_TABLES:
        part = PR.missing_profile(read_table(spark, base_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def demand_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.feature_table(demand_dataset(spark, base_dir)).select(*FE.FEATURE_TABLE_COLUMNS)


def demand_holdout_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    return FE.holdout_split(demand_dataset(spark, base_dir), seed=seed).select(
        "order_date", "hour", "province", "district", "split")


def district_demand_report(spark: SparkSession, base_dir: str, district: str | None = None) -> DataFrame:
    """The demand evaluation of one district in one row, or of every district when none is given."""
    return PR.district_report(demand_dataset(spark, base_dir, district))


_DS = f"ds AS ({DEMAND_DATASET_SQL})"

DEMAND_PROFILE_REPORT_SQL = f"""
WITH {_DS},
long AS (
  SELECT district, 'hour' AS facet, CAST(hour AS VARCHAR) AS bucket, orders FROM ds
  UNION ALL SELECT district, 'weekday', weekday, orders FROM ds
  UNION ALL SELECT district, 'weather', CASE WHEN rain > 0 THEN 'wet' ELSE 'clear' END, orders FROM ds),
agg AS (SELECT district, facet, bucket, AVG(orders) AS mean_orders, CAST(COUNT(*) AS BIGINT) AS n_rows
        FROM long GROUP BY district, facet, bucket)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY district, facet ORDER BY mean_orders DESC, bucket) AS INTEGER) AS rank
FROM agg
"""

PEAK_HOURS_SQL = f"""
WITH {_DS},
agg AS (SELECT district, hour, AVG(orders) AS mean_orders FROM ds GROUP BY district, hour),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY district ORDER BY mean_orders DESC, hour) AS INTEGER) AS rank FROM agg)
SELECT district, rank, hour, mean_orders FROM r WHERE rank <= 3
"""

WEEKDAY_CALENDAR_PROFILE_SQL = f"""
WITH {_DS},
days AS (SELECT CAST(i AS INTEGER) AS weekday_num,
                list_element(['월요일','화요일','수요일','목요일','금요일','토요일','일요일'], i + 1) AS weekday
         FROM range(7) t(i)),
agg AS (SELECT district, CAST(isodow(order_date) - 1 AS INTEGER) AS weekday_num, COUNT(*) AS n, AVG(orders) AS m
        FROM ds GROUP BY ALL)
SELECT d.district, days.weekday_num, days.weekday, CAST(COALESCE(a.n, 0) AS BIGINT) AS n_rows, a.m AS mean_orders
FROM (SELECT DISTINCT district FROM ds) d CROSS JOIN days
LEFT JOIN agg a ON a.district = d.district AND a.weekday_num = days.weekday_num
"""

RAIN_UPLIFT_SQL = f"""
WITH {_DS},
agg AS (SELECT district,
          CAST(COUNT(*) FILTER (WHERE rain > 0) AS BIGINT) AS wet_rows,
          CAST(COUNT(*) FILTER (WHERE rain = 0) AS BIGINT) AS dry_rows,
          AVG(orders) FILTER (WHERE rain > 0) AS wet_mean,
          AVG(orders) FILTER (WHERE rain = 0) AS dry_mean
        FROM ds GROUP BY district)
SELECT *, CASE WHEN dry_mean <> 0 THEN 100.0 * (wet_mean - dry_mean) / dry_mean END AS uplift_pct FROM agg
"""

DEMAND_DESCRIBE_SQL = f"""
WITH {_DS},
long AS (SELECT district, 'temp' AS column_name, temp AS value FROM ds
         UNION ALL SELECT district, 'rain', rain FROM ds
         UNION ALL SELECT district, 'snow', snow FROM ds
         UNION ALL SELECT district, 'orders', CAST(orders AS DOUBLE) FROM ds)
SELECT district, column_name, CAST(COUNT(value) AS BIGINT) AS count, AVG(value) AS mean,
       STDDEV_SAMP(value) AS std, MIN(value) AS min,
       QUANTILE_CONT(value, 0.25) AS p25, QUANTILE_CONT(value, 0.5) AS p50,
       QUANTILE_CONT(value, 0.75) AS p75, MAX(value) AS max
FROM long GROUP BY district, column_name
"""

DEMAND_SURGES_SQL = f"""
WITH {_DS},
st AS (SELECT district, QUANTILE_CONT(orders, 0.75) + 1.5 * (QUANTILE_CONT(orders, 0.75) - QUANTILE_CONT(orders, 0.25)) AS fence,
              COUNT(*) AS n FROM ds GROUP BY district),
f AS (SELECT ds.district, ds.order_date, ds.hour, ds.orders, st.fence, st.n FROM ds JOIN st USING (district)
      WHERE ds.orders > st.fence)
SELECT district, order_date, hour, orders, fence,
       CAST(COUNT(*) OVER (PARTITION BY district) AS BIGINT) AS surge_rows,
       COUNT(*) OVER (PARTITION BY district) / n AS surge_share
FROM f
"""

HOUR_PROFILE_FORECAST_SCORES_SQL = f"""
WITH {_DS},
m AS (SELECT district, hour, AVG(orders) AS p FROM ds GROUP BY district, hour),
j AS (SELECT ds.district, CAST(ds.orders AS DOUBLE) AS y, m.p FROM ds JOIN m USING (district, hour))
SELECT district, CAST(COUNT(*) AS BIGINT) AS n,
       CASE WHEN VAR_POP(y) > 0 THEN 1 - SUM((y - p) * (y - p)) / (VAR_POP(y) * COUNT(*)) END AS r2,
       SQRT(AVG(POWER(LN(1 + y) - LN(1 + GREATEST(p, 0)), 2))) AS rmsle
FROM j GROUP BY district
"""

DEMAND_FEATURE_TABLE_SQL = f"""
WITH {_DS},
b AS (SELECT *, CAST(isodow(order_date) - 1 AS INTEGER) AS wd FROM ds)
SELECT order_date, hour, province, district, orders,
  wd AS weekday_num, CAST(month(order_date) AS INTEGER) AS month, CAST(day(order_date) AS INTEGER) AS day,
  CAST(order_date IN ('2021-01-01','2021-02-10','2021-02-11','2021-02-12','2021-02-13','2021-03-01',
                      '2021-05-05','2021-05-19','2021-06-06') AS INTEGER) AS is_holiday,
  CAST(wd >= 5 AS INTEGER) AS is_weekend,
  CAST(hour BETWEEN 11 AND 13 AS INTEGER) AS is_lunch, CAST(hour BETWEEN 17 AND 20 AS INTEGER) AS is_dinner,
  CAST(hour BETWEEN 11 AND 13 OR hour BETWEEN 17 AND 20 AS INTEGER) AS is_peak,
  CAST(hour >= 21 OR hour <= 3 AS INTEGER) AS is_late_night,
  SIN(2 * PI() * hour / 24) AS hour_sin, COS(2 * PI() * hour / 24) AS hour_cos,
  SIN(2 * PI() * month(order_date) / 12) AS month_sin, COS(2 * PI() * month(order_date) / 12) AS month_cos,
  SIN(2 * PI() * wd / 7) AS weekday_sin, COS(2 * PI() * wd / 7) AS weekday_cos,
  temp * rain AS temp_rain, temp * temp AS temp_sq,
  CAST(rain > 0 AS INTEGER) AS is_rain, CAST(snow > 0 AS INTEGER) AS is_snow,
  -ABS(temp - 17.5) AS comfort, temp + 2.5 * rain + 4 * snow AS outdoor_before,
  temp - 2.5 * rain - 4 * snow AS outdoor_after
FROM b
"""

DEMAND_HOLDOUT_SPLIT_SQL = f"""
WITH {_DS}
SELECT order_date, hour, province, district,
  CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(order_date AS VARCHAR) || '|' || CAST(hour AS VARCHAR) || '|'
       || province || '|' || district), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
FROM ds
"""


def _missing_sql(table: str, cols: list[tuple[str, str, bool]]) -> str:
    parts = []
    for name, dtype, is_float in cols:
        cond = f"{name} IS NULL" + (f" OR isnan({name})" if is_float else "")
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS data_type, "
                     f"CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS nulls, "
                     f"100.0 * COUNT(*) FILTER (WHERE {cond}) / COUNT(*) AS null_pct FROM {table}")
    return "\nUNION ALL ".join(parts)


def _missing_value_profile_sql() -> str:
    from hubplan.sources.tables import SCHEMAS
    from pyspark.sql import types as T
    blocks = []
    for t, sch in SCHEMAS.items():
        blocks.append(_missing_sql(t, [(f.name, f.dataType.simpleString(),
                                        isinstance(f.dataType, T.DoubleType)) for f in sch.fields]))
    return "\nUNION ALL ".join(blocks)


MISSING_VALUE_PROFILE_SQL = _missing_value_profile_sql()

DISTRICT_DEMAND_REPORT_SQL = f"""
WITH {_DS},
s AS (SELECT district, COUNT(*) AS rows, COUNT(*) FILTER (WHERE temp IS NULL) AS temp_missing, AVG(orders) AS mean_orders,
             quantile_cont(orders, 0.75) + 1.5 * (quantile_cont(orders, 0.75) - quantile_cont(orders, 0.25)) AS fence,
             [AVG(orders) FILTER (WHERE isodow(order_date) = 1), AVG(orders) FILTER (WHERE isodow(order_date) = 2),
              AVG(orders) FILTER (WHERE isodow(order_date) = 3), AVG(orders) FILTER (WHERE isodow(order_date) = 4),
              AVG(orders) FILTER (WHERE isodow(order_date) = 5), AVG(orders) FILTER (WHERE isodow(order_date) = 6),
              AVG(orders) FILTER (WHERE isodow(order_date) = 7)] AS weekday_means,
             AVG(orders) FILTER (WHERE rain > 0) AS wet, AVG(orders) FILTER (WHERE rain = 0) AS dry
      FROM ds GROUP BY district),
u AS (SELECT district, COUNT(*) AS surge_rows FROM ds JOIN s USING (district) WHERE orders > fence GROUP BY district),
h AS (SELECT district, hour, AVG(orders) AS m FROM ds GROUP BY district, hour),
p AS (SELECT district, list_slice(list(hour ORDER BY m DESC, hour), 1, 3) AS peak_hours FROM h GROUP BY district)
SELECT district, rows, temp_missing, mean_orders, fence, COALESCE(surge_rows, 0) AS surge_rows, weekday_means, peak_hours,
       CASE WHEN dry <> 0 THEN 100.0 * (wet - dry) / dry END AS rain_uplift_pct
FROM s JOIN p USING (district) LEFT JOIN u USING (district)
"""
