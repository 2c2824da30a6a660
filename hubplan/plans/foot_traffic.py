"""Foot-traffic jobs: yearly scan and totals, growth trend and next year's projected table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubplan.operators import trend as TR
from hubplan.session import reliable
from hubplan.sources.csv_io import read_csv, write_csv
from hubplan.sources.tables import FOOT_TRAFFIC, read_table


def foot_traffic_yearly_scan(spark: SparkSession, base_dir: str, district: str | None = None) -> DataFrame:
    """Stacked yearly rows of one district (every district when none is given)."""
    return TR.yearly_scan(read_table(spark, base_dir, "foot_traffic"), district)


def foot_traffic_yearly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.yearly_totals(read_table(spark, base_dir, "foot_traffic"))


def foot_traffic_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.trend_growth(TR.yearly_totals(read_table(spark, base_dir, "foot_traffic")))


def foot_traffic_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    ft = read_table(spark, base_dir, "foot_traffic")
    return TR.project_template(ft, TR.trend_growth(TR.yearly_totals(ft)))


def foot_traffic_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far past forecasts would have been off, per district and year."""
    return TR.backtest(read_table(spark, base_dir, "foot_traffic"))


def foot_traffic_forecast_from_files(spark: SparkSession, files: dict[int, str], target: str, null_text: str = "") -> DataFrame:
    """Next year's foot traffic from one CSV file a year, saved as CSV at target.

    Columns are matched by name without surrounding spaces. A measure that a year's file lacks is null there.
    """
    years = [spark.createDataFrame([], FOOT_TRAFFIC)]
    for year, path in sorted(files.items()):
        rows = read_csv(spark, path, null_text=null_text)
        numbers = [*TR.measure_columns(rows), "area_km2"]
        years.append(rows.select(F.lit(year).alias("base_year"), *[
            F.col(c).cast("double").alias(c) if c in numbers else F.col(c) for c in rows.columns]))
    traffic = TR.union_years(years)
    table = reliable(TR.project_template(traffic, TR.trend_growth(TR.yearly_totals(traffic))))
    write_forecast(table, target)
    return table


def write_forecast(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save the projected rows with a header, UTF-8 with byte-order mark."""
    write_csv(df, path, encoding="utf-8-sig", mode=mode)


_TRIM = "regexp_replace(cty_nm, '^[\\s\\x{{00A0}}\\x{{3000}}]+|[\\s\\x{{00A0}}\\x{{3000}}]+$', '', 'g')"

_DISTINCT = """d AS (SELECT *, {trim} AS district FROM (SELECT DISTINCT * FROM foot_traffic))"""

FOOT_TRAFFIC_YEARLY_TOTALS_SQL = """
WITH {d}
SELECT district, base_year AS year, CAST(COUNT(*) AS BIGINT) AS rows,
  SUM(COALESCE(mal_cnt,0) + COALESCE(fml_cnt,0) + COALESCE(age10_cnt,0) + COALESCE(age30_cnt,0)
      + COALESCE(age50_cnt,0) + COALESCE(age70_cnt,0)) AS total
FROM d GROUP BY district, base_year
"""

FOOT_TRAFFIC_GROWTH_SQL = """
WITH t AS ({totals}),
g AS (SELECT district, CAST(COUNT(DISTINCT year) AS INTEGER) AS years, MAX(year) AS latest_year,
             arg_max(total, year) AS latest_total,
             regr_slope(total, year) AS b, regr_intercept(total, year) AS a
      FROM t GROUP BY district)
SELECT district, years, latest_year, latest_total, latest_year + 1 AS target_year,
       a + b * (latest_year + 1) AS predicted_total,
       (a + b * (latest_year + 1)) / latest_total AS growth_ratio,
       100.0 * ((a + b * (latest_year + 1)) / latest_total - 1) AS growth_pct
FROM g WHERE years >= 2 AND latest_total <> 0
"""

FOOT_TRAFFIC_FORECAST_SQL = """
WITH {d}, gr AS ({growth})
SELECT replace(d.etl_ymd, CAST(gr.latest_year AS VARCHAR), CAST(gr.target_year AS VARCHAR)) AS etl_ymd,
       d.district AS cty_nm, d.adm_nm, d.adm_cd, d.area_km2,
       round_even(d.mal_cnt * gr.growth_ratio * 100, 0) / 100 AS mal_cnt,
       round_even(d.fml_cnt * gr.growth_ratio * 100, 0) / 100 AS fml_cnt,
       round_even(d.age10_cnt * gr.growth_ratio * 100, 0) / 100 AS age10_cnt,
       round_even(d.age30_cnt * gr.growth_ratio * 100, 0) / 100 AS age30_cnt,
       round_even(d.age50_cnt * gr.growth_ratio * 100, 0) / 100 AS age50_cnt,
       round_even(d.age70_cnt * gr.growth_ratio * 100, 0) / 100 AS age70_cnt
FROM d JOIN gr ON d.district = gr.district AND d.base_year = gr.latest_year
"""

FOOT_TRAFFIC_YEARLY_SCAN_SQL = """
SELECT base_year AS year, etl_ymd, {trim} AS cty_nm, adm_nm, adm_cd, area_km2,
       mal_cnt, fml_cnt, age10_cnt, age30_cnt, age50_cnt, age70_cnt
FROM foot_traffic
"""

_D = _DISTINCT.format(trim=_TRIM.format())
FOOT_TRAFFIC_YEARLY_TOTALS_SQL = FOOT_TRAFFIC_YEARLY_TOTALS_SQL.format(d=_D)
FOOT_TRAFFIC_GROWTH_SQL = FOOT_TRAFFIC_GROWTH_SQL.format(totals=FOOT_TRAFFIC_YEARLY_TOTALS_SQL)
FOOT_TRAFFIC_FORECAST_SQL = FOOT_TRAFFIC_FORECAST_SQL.format(d=_D, growth=FOOT_TRAFFIC_GROWTH_SQL)
FOOT_TRAFFIC_YEARLY_SCAN_SQL = FOOT_TRAFFIC_YEARLY_SCAN_SQL.format(trim=_TRIM.format())

_MEASURES = ["mal_cnt", "fml_cnt", "age10_cnt", "age30_cnt", "age50_cnt", "age70_cnt"]

FOOT_TRAFFIC_BACKTEST_SQL = f"""
WITH {_D}, t AS ({FOOT_TRAFFIC_YEARLY_TOTALS_SQL}),
l AS (SELECT a.district, a.year, any_value(a.total) AS actual_total, CAST(COUNT(*) AS INTEGER) AS train_years,
             regr_slope(b.total, b.year) * a.year + regr_intercept(b.total, b.year) AS trend_total,
             MAX(b.total) FILTER (WHERE b.year = a.year - 1) AS previous_total
      FROM t a JOIN t b ON a.district = b.district AND b.year < a.year GROUP BY a.district, a.year
      HAVING COUNT(*) >= 2 AND previous_total <> 0),
p AS (SELECT l.district, l.year, adm_cd, replace(etl_ymd, CAST(base_year AS VARCHAR), CAST(l.year AS VARCHAR)) AS etl_ymd,
             SUM({" + ".join(f"COALESCE(round_even({m} * (trend_total / previous_total) * 100, 0) / 100, 0)" for m in _MEASURES)}) AS p
      FROM d JOIN l ON d.district = l.district AND base_year = l.year - 1 GROUP BY ALL),
a AS (SELECT l.district, l.year, adm_cd, etl_ymd, SUM({" + ".join(f"COALESCE({m}, 0)" for m in _MEASURES)}) AS a
      FROM d JOIN l ON d.district = l.district AND base_year = l.year GROUP BY ALL),
e AS (SELECT district, year, SUM(abs(COALESCE(p, 0) - COALESCE(a, 0))) AS off
      FROM p FULL JOIN a USING (district, year, adm_cd, etl_ymd) GROUP BY district, year)
SELECT district, year, train_years, actual_total, trend_total, previous_total,
       100 * (trend_total - actual_total) / NULLIF(actual_total, 0) AS trend_error_pct,
       100 * (previous_total - actual_total) / NULLIF(actual_total, 0) AS previous_error_pct,
       100 * off / NULLIF(actual_total, 0) AS daily_error_pct
FROM l JOIN e USING (district, year)
"""
