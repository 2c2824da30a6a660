"""Profiles of the demand table and of raw tables.

All statistics are single aggregations (map-side combinable) over the demand table
or a raw table; exact quantiles use ``percentile``, which keeps one count per
distinct value of a group, never the group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubplan.functions.calendar import WEEKDAY_NAMES
from hubplan.session import reliable


def facet_means(ds: DataFrame) -> DataFrame:
    """Mean orders per district by hour of day, weekday and wet/clear weather, ranked."""
    facets = F.array(
        F.struct(F.lit("hour").alias("facet"), F.col("hour").cast("string").alias("bucket")),
        F.struct(F.lit("weekday").alias("facet"), F.col("weekday").alias("bucket")),
        F.struct(F.lit("weather").alias("facet"),
                 F.when(F.col("rain") > 0, "wet").otherwise("clear").alias("bucket")),
    )
    long = ds.select("district", "orders", F.inline(facets))
    agg = long.groupBy("district", "facet", "bucket").agg(
        F.avg("orders").alias("mean_orders"), F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("district", "facet").orderBy(F.desc("mean_orders"), F.asc("bucket"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def peak_hours(ds: DataFrame, k: int = 3) -> DataFrame:
    by_hour = ds.groupBy("district", "hour").agg(F.avg("orders").alias("mean_orders"))
    w = Window.partitionBy("district").orderBy(F.desc("mean_orders"), F.asc("hour"))
    return (by_hour.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k).select("district", "rank", "hour", "mean_orders"))


def weekday_calendar(ds: DataFrame, names: list[str] = WEEKDAY_NAMES) -> DataFrame:
    """Seven rows per district, Monday first; empty weekdays keep n_rows 0 and a null mean."""
    spark = ds.sparkSession
    days = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "weekday_num int, weekday string")
    agg = ds.groupBy("district", F.weekday("order_date").alias("weekday_num")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("orders").alias("mean_orders"))
    districts = ds.select("district").distinct()
    grid = districts.crossJoin(F.broadcast(days))  # seven fixed rows per district
    return grid.join(agg, ["district", "weekday_num"], "left").select(
        "district", "weekday_num", "weekday",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "mean_orders")


def rain_uplift(ds: DataFrame) -> DataFrame:
    wet, dry = F.col("rain") > 0, F.col("rain") == 0
    agg = ds.groupBy("district").agg(
        F.count_if(wet).alias("wet_rows"), F.count_if(dry).alias("dry_rows"),
        F.avg(F.when(wet, F.col("orders"))).alias("wet_mean"),
        F.avg(F.when(dry, F.col("orders"))).alias("dry_mean"),
    )
    return agg.withColumn(
        "uplift_pct",
        F.try_divide(100.0 * (F.col("wet_mean") - F.col("dry_mean")), F.col("dry_mean")))


def describe_numeric(ds: DataFrame, cols: list[str], by: str = "district") -> DataFrame:
    """count, mean, sample std, min, linear-interpolated quartiles and max per group and column."""
    long = ds.select(by, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])))
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = long.groupBy(by, "column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        q.alias("q"), F.max("value").alias("max"))
    return agg.select(by, "column_name", "count", "mean", "std", "min",
                      F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p75"), "max")


def iqr_surges(ds: DataFrame, col: str = "orders", k: float = 1.5, by: str = "district") -> DataFrame:
    """Rows strictly above p75 + k*(p75 - p25) of their group, with the group's surge count and share."""
    stats = ds.groupBy(by).agg(
        F.percentile(col, F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
        F.count(F.lit(1)).alias("group_rows"))
    stats = stats.select(by, (F.col("q")[1] + k * (F.col("q")[1] - F.col("q")[0])).alias("fence"), "group_rows")
    flagged = ds.join(stats, by).filter(F.col(col) > F.col("fence"))
    # surge counts per group as an aggregate joined back: no group is gathered into one task
    counts = flagged.groupBy(by).agg(F.count(F.lit(1)).alias("surge_rows"))
    return flagged.join(counts, by).select(
        by, "order_date", "hour", col, "fence", "surge_rows",
        (F.col("surge_rows") / F.col("group_rows")).alias("surge_share"))


def district_report(ds: DataFrame) -> DataFrame:
    """One row per district: missing temperatures, surge fence and rows, weekday means, peak hours and rain effect.

    Rows are first counted by hour, weekday, rain and orders, so that the demand table is read once and
    all figures follow from the counts.
    """
    counts = reliable(ds.groupBy("district", "hour", F.weekday("order_date").alias("day"), F.signum("rain").alias("wet"), "orders").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("temp").isNull() | F.isnan("temp")).alias("temp_missing")))

    def mean(rows=None):
        pick = lambda c: c if rows is None else F.when(rows, c)
        return F.try_divide(F.sum(pick(F.col("orders") * F.col("n"))).cast("double"), F.sum(pick(F.col("n"))))

    wet, dry = mean(F.col("wet") > 0), mean(F.col("wet") == 0)
    quartiles = F.percentile("orders", F.array(F.lit(0.25), F.lit(0.75)), F.col("n"))
    stats = counts.groupBy("district").agg(
        F.sum("n").alias("rows"), F.sum("temp_missing").alias("temp_missing"), mean().alias("mean_orders"), quartiles.alias("q"),
        F.array(*[mean(F.col("day") == d) for d in range(7)]).alias("weekday_means"),
        F.try_divide(100.0 * (wet - dry), dry).alias("rain_uplift_pct")).withColumn("fence", F.expr("q[1] + 1.5 * (q[1] - q[0])"))
    surges = counts.join(stats.select("district", "fence"), "district").groupBy("district").agg(
        F.sum(F.when(F.col("orders") > F.col("fence"), F.col("n")).otherwise(0)).alias("surge_rows"))
    by_hour = counts.groupBy("district", "hour").agg((-mean()).alias("less"))
    peaks = by_hour.groupBy("district").agg(  # 24 hours at most
        F.slice(F.array_sort(F.collect_list(F.struct("less", "hour"))), 1, 3)["hour"].alias("peak_hours"))
    return stats.join(surges, "district").join(peaks, "district").select(
        "district", "rows", "temp_missing", "mean_orders", "fence", "surge_rows", "weekday_means", "peak_hours", "rain_uplift_pct")


def r2_expr(y, p):
    """1 - SSE/SST on unclipped predictions (null when SST is 0)."""
    sse = F.sum(F.pow(y - p, 2))
    sst = F.var_pop(y) * F.count(y)
    return 1.0 - F.try_divide(sse, sst)


def rmsle_expr(y, p):
    return F.sqrt(F.avg(F.pow(F.log1p(y) - F.log1p(F.greatest(p, F.lit(0.0))), 2)))


def hour_mean_scores(ds: DataFrame) -> DataFrame:
    means = ds.groupBy("district", "hour").agg(F.avg("orders").alias("p"))
    j = ds.select("district", "hour", F.col("orders").cast("double").alias("y")).join(means, ["district", "hour"])
    return j.groupBy("district").agg(
        F.count(F.lit(1)).alias("n"), r2_expr(F.col("y"), F.col("p")).alias("r2"),
        rmsle_expr(F.col("y"), F.col("p")).alias("rmsle"))


def approx_quantiles(ds: DataFrame, col: str = "orders", levels=(0.25, 0.5, 0.75, 0.9, 0.99),
                     accuracy: int = 10000, by: str = "district") -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch, relative rank error 1/accuracy)."""
    q = F.percentile_approx(col, list(levels), accuracy)
    names = [f"q{int(round(lv * 100))}" for lv in levels]
    agg = ds.groupBy(by).agg(F.count(col).alias("n"), q.alias("q"))
    return agg.select(by, "n", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def missing_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: type, row count, nulls (NaN counts as null) and null percentage, null for an empty table."""
    checks = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        isnull = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            isnull = isnull | F.isnan(c)
        checks.append(F.count_if(isnull).alias(f.name))
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *checks)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"`{f.name}`").alias("nulls")) for f in df.schema.fields])
    return agg.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("rows"),
                      F.inline(entries)).select(
        "table_name", "column_name", "data_type", "rows", "nulls",
        F.try_divide(100.0 * F.col("nulls"), F.col("rows")).alias("null_pct"))


def household_stats(df: DataFrame, col: str = "households") -> DataFrame:
    q = F.percentile(col, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return df.agg(F.count(col).alias("n"), F.avg(col).alias("mean"), q.alias("q"),
                  F.min(col).alias("min"), F.max(col).alias("max"),
                  F.stddev_pop(col).alias("std")).select(
        "n", "mean", F.col("q")[1].alias("median"), "min", "max", "std",
        F.col("q")[0].alias("p25"), F.col("q")[2].alias("p75"))


def histogram(df: DataFrame, col: str = "households", bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max; the last bin is closed; empty bins are kept."""
    spark = df.sparkSession
    stats = df.agg(F.min(col).cast("double").alias("lo_all"), F.max(col).cast("double").alias("hi_all"))
    width = (F.col("hi_all") - F.col("lo_all")) / bins
    idx = F.when(F.col("hi_all") == F.col("lo_all"), F.lit(1)).otherwise(
        F.least(F.floor((F.col(col) - F.col("lo_all")) / width).cast("int") + 1, F.lit(bins)))
    counted = df.select(col).crossJoin(F.broadcast(stats)).groupBy(idx.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    return grid.join(counted, "bin", "left").select(
        "bin",
        (F.col("lo_all") + (F.col("bin") - 1) * width).alias("lo"),
        F.when(F.col("bin") == bins, F.col("hi_all")).otherwise(F.col("lo_all") + F.col("bin") * width).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def density_curve(df: DataFrame, col: str = "households", grid: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density on an even grid, bandwidth s*n^(-1/5), scaled by n * bin width.

    Values are first reduced to (value, count); each distinct value then adds its
    kernel to the fixed grid points, and one aggregation per point sums them. The
    only other input is the one-row statistics table.
    """
    spark = df.sparkSession
    stats = df.agg(F.count(col).alias("n"), F.stddev_samp(col).alias("s"),
                   F.min(col).cast("double").alias("lo"), F.max(col).cast("double").alias("hi"))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    xpos = F.col("lo") + (F.col("point") - 1) * (F.col("hi") - F.col("lo")) / (grid - 1)
    vals = df.groupBy(F.col(col).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    contrib = (vals.crossJoin(F.broadcast(stats))
               .select("v", "c", "h", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(grid))).alias("point"))
               .groupBy("point")
               .agg(F.sum(F.col("c") * F.exp(-0.5 * F.pow((xpos - F.col("v")) / F.col("h"), 2))).alias("ksum")))
    pts = spark.range(1, grid + 1).select(F.col("id").cast("int").alias("point")).crossJoin(F.broadcast(stats))
    out = pts.join(contrib, "point", "left").withColumn("x", xpos)
    ok = (F.col("n") >= 2) & (F.col("s") > 0)
    dens = F.when(ok, F.col("ksum") / (F.col("n") * F.col("h") * F.lit((2 * 3.141592653589793) ** 0.5)))
    return out.select("point", "x", dens.alias("density"), "n", "lo", "hi").select(
        "point", "x", "density",
        (F.col("density") * F.col("n") * (F.col("hi") - F.col("lo")) / bins).alias("count_scale"))
