"""Hourly demand: feed cleaning, hourly totals, weather versions and the joined table.

Scale notes. The order feed is the largest input. Exact repeats are removed and
categories are summed in a single shuffle: the feed is hash-partitioned on the
hour key (date, hour, province, district) once, and both the row-level
de-duplication and the hourly sum run inside that partitioning (hash
partitioning on a subset of the de-duplication key satisfies it). The hour key
is fine-grained, so the busy district spreads over many partitions. Weather is
one row per station-hour; its joins are left to Catalyst/AQE, which broadcast it
only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubplan.functions.calendar import weekday_name

HOUR_KEY = ["order_date", "hour", "province", "district"]
FEED_COLUMNS = ["order_date", "hour", "category", "province", "district", "orders", "loaded_at"]
FOOD_CATEGORY = "음식"


def valid_hour(col="hour"):
    return F.col(col).between(0, 23)


def dedup_feed(raw: DataFrame, key: list[str] = HOUR_KEY) -> DataFrame:
    """Exact repeats of feed rows count once; partitioned by the hour key."""
    return raw.select(*FEED_COLUMNS).repartition(*key).dropDuplicates()


def hourly_totals(raw: DataFrame, district: str | None = None) -> DataFrame:
    """One row per (order_date, hour, province, district) of valid hours.

    orders = sum of non-null orders (0 when all are null); rows = de-duplicated
    feed rows; null_orders = those with null orders.
    """
    feed = raw.filter(valid_hour())
    if district is not None:
        feed = feed.filter(F.col("district") == F.lit(district))
    return (
        dedup_feed(feed)
        .groupBy(*HOUR_KEY)
        .agg(
            F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("orders").isNull()).alias("null_orders"),
        )
    )


def latest_weather(weather: DataFrame) -> DataFrame:
    """Latest received version of every (station_id, observed_at).

    Ties on received_at go to the larger temp_c (nulls last), then rain_mm, then
    snow_cm. A max over a struct is a plain aggregate, so it combines map-side.
    """
    v = F.max(F.struct(
        F.col("received_at"), F.col("temp_c"), F.col("rain_mm"), F.col("snow_cm"),
        F.col("station_name"), F.col("district"),
    )).alias("v")
    return weather.groupBy("station_id", "observed_at").agg(v).select(
        "station_id",
        F.col("v.station_name").alias("station_name"),
        F.col("v.district").alias("district"),
        "observed_at",
        F.col("v.temp_c").alias("temp_c"),
        F.col("v.rain_mm").alias("rain_mm"),
        F.col("v.snow_cm").alias("snow_cm"),
        F.col("v.received_at").alias("received_at"),
    )


def clean_weather(latest: DataFrame) -> DataFrame:
    """Hourly weather per district from resolved versions.

    Date and hour are split out of observed_at; rain and snow default to 0.0, temp
    stays null. When two stations name a district, the smaller station_id is used.
    """
    w = latest.select(
        "district",
        F.to_date("observed_at").alias("obs_date"),
        F.hour("observed_at").alias("hour"),
        "station_id",
        F.col("temp_c").alias("temp"),
        F.coalesce(F.col("rain_mm"), F.lit(0.0)).alias("rain"),
        F.coalesce(F.col("snow_cm"), F.lit(0.0)).alias("snow"),
    )
    pick = F.min(F.struct("station_id", "temp", "rain", "snow")).alias("w")
    return w.groupBy("district", "obs_date", "hour").agg(pick).select(
        "district", "obs_date", "hour",
        F.col("w.temp").alias("temp"), F.col("w.rain").alias("rain"), F.col("w.snow").alias("snow"),
    )


def weather_hourly(weather: DataFrame) -> DataFrame:
    return clean_weather(latest_weather(weather))


def join_weather(totals: DataFrame, weather_clean: DataFrame) -> DataFrame:
    """Inner join of hourly totals to the district's weather; hours without weather vanish."""
    w = weather_clean.withColumnRenamed("district", "w_district").withColumnRenamed("hour", "w_hour")
    j = totals.join(
        w,
        (totals["district"] == w["w_district"]) & (totals["order_date"] == w["obs_date"])
        & (totals["hour"] == w["w_hour"]),
        "inner",
    )
    return j.select(
        "order_date", "hour",
        weekday_name(F.col("order_date")).alias("weekday"),
        "temp", "rain", "snow", "province", "district",
        F.lit(FOOD_CATEGORY).alias("category"),
        "orders",
    )


def demand_dataset(raw: DataFrame, weather: DataFrame, district: str | None = None) -> DataFrame:
    """The ten-column hourly demand-and-weather table."""
    totals = hourly_totals(raw, district)
    wx = weather_hourly(weather)
    if district is not None:
        wx = wx.filter(F.col("district") == F.lit(district))
    return join_weather(totals, wx)


def station_districts(weather: DataFrame) -> DataFrame:
    """The district each station serves: the one that most of its observations name, of equals the latest received."""
    named = weather.groupBy("station_id", "district").agg(F.count(F.lit(1)).alias("rows"), F.max("received_at").alias("latest"))
    return named.groupBy("station_id").agg(F.max(F.struct("rows", "latest", "district")).alias("most")).select("station_id", "most.district")


def visibility_hourly(visibility: DataFrame, weather: DataFrame) -> DataFrame:
    """Visibility per (district, date, hour): the largest non-null value of the station-hour.

    Exact repeats cannot change a maximum, so no separate de-duplication is needed.
    The district's smallest station id is used, as for weather.
    """
    per_station = visibility.groupBy("station_id", "observed_at").agg(
        F.max("visibility_10m").alias("visibility")
    )
    stations = station_districts(weather)
    per_district = per_station.join(stations, "station_id", "inner").select(
        "district",
        F.to_date("observed_at").alias("obs_date"),
        F.hour("observed_at").alias("hour"),
        "station_id", "visibility",
    )
    return per_district.groupBy("district", "obs_date", "hour").agg(
        F.min(F.struct("station_id", "visibility")).alias("v")
    ).select("district", "obs_date", "hour", F.col("v.visibility").alias("visibility"))


def join_visibility(dataset: DataFrame, vis_hourly: DataFrame) -> DataFrame:
    v = vis_hourly.withColumnRenamed("district", "v_district").withColumnRenamed("hour", "v_hour")
    j = dataset.join(
        v,
        (dataset["district"] == v["v_district"]) & (dataset["order_date"] == v["obs_date"])
        & (dataset["hour"] == v["v_hour"]),
        "inner",
    )
    return j.select(*[dataset[c] for c in dataset.columns], v["visibility"])


def quarantine_feed(raw: DataFrame) -> DataFrame:
    """Distinct feed rows that cannot enter hourly demand, with every reason that applies."""
    reasons = F.filter(
        F.array(
            F.when(~valid_hour() | F.col("hour").isNull(), F.lit("bad_hour")),
            F.when(F.col("orders").isNull(), F.lit("null_orders")),
            F.when(F.col("orders") < 0, F.lit("negative_orders")),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        raw.select(*FEED_COLUMNS)
        .filter(~valid_hour() | F.col("hour").isNull() | F.col("orders").isNull() | (F.col("orders") < 0))
        .dropDuplicates()
        .withColumn("reasons", reasons)
    )


def coverage_gaps(totals: DataFrame, weather_clean: DataFrame) -> DataFrame:
    """Per district: order hours, those without a weather hour, and their share."""
    w = weather_clean.select(
        F.col("district").alias("w_district"), "obs_date", F.col("hour").alias("w_hour"),
        F.lit(True).alias("has_weather"),
    )
    j = totals.join(
        w,
        (totals["district"] == w["w_district"]) & (totals["order_date"] == w["obs_date"])
        & (totals["hour"] == w["w_hour"]),
        "left",
    )
    return j.groupBy("district").agg(
        F.count(F.lit(1)).alias("demand_hours"),
        F.count_if(F.col("has_weather").isNull()).alias("missing"),
    ).withColumn("missing_share", F.col("missing") / F.col("demand_hours"))
