"""Foot traffic: stacked yearly files, yearly totals, linear trend and next-year projection.

Everything is per district: one aggregation to yearly totals (tiny), a second to
the trend line per district, and a join of the latest year's rows to the
per-district ratio, which Catalyst/AQE broadcast only when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubplan.functions.calendar import shift_year_text
from hubplan.functions.text import trim_ws
from hubplan.session import reliable


def measure_columns(df: DataFrame, marker: str = "cnt") -> list[str]:
    """Measures are the columns whose name contains the marker (case-insensitive)."""
    return [c for c in df.columns if marker.lower() in c.lower()]


def union_years(frames: list[DataFrame]) -> DataFrame:
    """Union-all by name; a measure absent from a year's file is null in its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def trimmed(df: DataFrame) -> DataFrame:
    return df.withColumn("cty_nm", trim_ws(F.col("cty_nm")))


def yearly_scan(df: DataFrame, district: str | None = None) -> DataFrame:
    """Rows of one district (all when None) with cty_nm trimmed and base_year renamed year."""
    out = trimmed(df)
    if district is not None:
        out = out.filter(F.col("cty_nm") == F.lit(district.strip()))
    cols = [c for c in out.columns if c != "base_year"]
    return out.select(F.col("base_year").alias("year"), *cols)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact stored repeats count once; the district is the trimmed cty_nm."""
    return df.dropDuplicates().withColumn("district", trim_ws(F.col("cty_nm")))


def row_total(measures: list[str]):
    return sum((F.coalesce(F.col(m), F.lit(0.0)) for m in measures), F.lit(0.0))


def yearly_totals(df: DataFrame, measures: list[str] | None = None) -> DataFrame:
    measures = measures or measure_columns(df)
    d = distinct_rows(df)
    return d.groupBy("district", F.col("base_year").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row_total(measures)).alias("total"))


def trend_growth(totals: DataFrame) -> DataFrame:
    """Least-squares line of total on year per district, projected one year past the latest."""
    x = F.col("year").cast("double")
    g = totals.groupBy("district").agg(
        F.countDistinct("year").cast("int").alias("years"),
        F.max("year").alias("latest_year"),
        F.max_by("total", "year").alias("latest_total"),
        F.regr_slope("total", x).alias("b"), F.regr_intercept("total", x).alias("a"))
    g = g.filter((F.col("years") >= 2) & (F.col("latest_total") != 0))
    target = F.col("latest_year") + 1
    pred = F.col("a") + F.col("b") * target.cast("double")
    return g.select(
        "district", "years", "latest_year", "latest_total", target.alias("target_year"),
        pred.alias("predicted_total"),
        (pred / F.col("latest_total")).alias("growth_ratio"),
        (100.0 * (pred / F.col("latest_total") - 1.0)).alias("growth_pct"))


def round2(c):
    """Round half to even on the scaled binary value, as NumPy does (1.015 -> 1.01)."""
    return F.rint(c * 100.0) / 100.0


def project_template(df: DataFrame, growth: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Latest-year rows of each district scaled by its growth ratio; dates moved one year on."""
    measures = measures or measure_columns(df)
    d = distinct_rows(df)
    j = d.join(growth.select("district", "latest_year", "target_year", "growth_ratio"),
               (d["district"] == growth["district"]) & (d["base_year"] == growth["latest_year"]), "inner")
    keep = [c for c in df.columns if c not in measures and c not in ("base_year", "etl_ymd", "cty_nm")]
    return j.select(
        shift_year_text(F.col("etl_ymd"), F.col("latest_year"), F.col("target_year")).alias("etl_ymd"),
        d["district"].alias("cty_nm"),
        *[d[c] for c in keep],
        *[round2(d[m] * F.col("growth_ratio")).alias(m) for m in measures])


def backtest(df: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Past years projected from the years before them, beside what was counted.

    A year is tested if its district has rows of the year before, with a total other than zero, and of an
    earlier one. daily_error_pct compares each place and date, so errors of opposite sign do not cancel out.
    """
    measures = measures or measure_columns(df)
    totals = reliable(yearly_totals(df, measures))
    tested = totals.select("district", F.col("year").alias("tested"), F.col("total").alias("actual_total"))
    x = F.col("year").cast("double")
    lines = tested.join(totals, "district").filter("year < tested").groupBy("district", "tested", "actual_total").agg(
        F.count("year").cast("int").alias("train_years"), F.regr_slope("total", x).alias("b"), F.regr_intercept("total", x).alias("a"),
        F.max(F.when(F.col("year") == F.col("tested") - 1, F.col("total"))).alias("previous_total"))
    lines = reliable(lines.filter("train_years >= 2 AND previous_total <> 0").withColumn(
        "trend_total", F.col("a") + F.col("b") * F.col("tested").cast("double")))
    rows = distinct_rows(df)
    ratio = F.col("trend_total") / F.col("previous_total")
    place = ["district", "tested", "adm_cd", "etl_ymd"]
    projected = rows.withColumn("tested", F.col("base_year") + 1).join(lines, ["district", "tested"]).withColumn(
        "etl_ymd", shift_year_text(F.col("etl_ymd"), F.col("base_year"), F.col("tested"))).select(
        *place, sum((F.coalesce(round2(F.col(m) * ratio), F.lit(0.0)) for m in measures), F.lit(0.0)).alias("off"))
    counted = rows.withColumn("tested", F.col("base_year")).join(lines, ["district", "tested"]).select(
        *place, (-row_total(measures)).alias("off"))
    daily = projected.unionByName(counted).groupBy(*place).agg(F.abs(F.sum("off")).alias("off")).groupBy(
        "district", "tested").agg(F.sum("off").alias("off"))
    pct = lambda error, name: F.try_divide(100.0 * error, F.col("actual_total")).alias(name)
    return lines.join(daily, ["district", "tested"]).select(
        "district", F.col("tested").alias("year"), "train_years", "actual_total", "trend_total", "previous_total",
        pct(F.col("trend_total") - F.col("actual_total"), "trend_error_pct"),
        pct(F.col("previous_total") - F.col("actual_total"), "previous_error_pct"), pct(F.col("off"), "daily_error_pct"))
