"""Housing register: address tokens, extract by area, cached geocoding, neighbourhood keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubplan.functions.text import OTHER_AREA, clean_address_sp, clean_address_ws, ws_token
from hubplan.operators import geocoding as G

REGISTER_COLUMNS = ["complex_code", "address", "complex_name", "buildings", "households", "approved_ymd"]


def address_tokens(register: DataFrame) -> DataFrame:
    a = F.col("address")
    return register.select(
        "complex_code", "address",
        clean_address_ws(a).alias("clean_ws"), clean_address_sp(a).alias("clean_sp"),
        ws_token(a, 2).alias("gu"), ws_token(a, 3).alias("dong"))


def extract_area(register: DataFrame, area_text: str = "") -> DataFrame:
    """Rows whose address contains area_text exactly; a null address never matches."""
    return register.filter(F.col("address").isNotNull() & F.col("address").contains(F.lit(area_text)))


def neighbourhood_key(df: DataFrame, col: str = "address") -> DataFrame:
    """gu = third and dong = fourth white-space token of the address (or the other-area label)."""
    return df.withColumn("gu", ws_token(F.col(col), 2, OTHER_AREA)).withColumn("dong", ws_token(F.col(col), 3, OTHER_AREA))


def geocode_register(register: DataFrame, cache: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per complex with coordinates: cache first, then the latest stored response.

    Exact repeats count once; rows without an address, coordinates or households drop out.
    """
    rows = register.select(*REGISTER_COLUMNS).dropDuplicates().filter(
        F.col("address").isNotNull() & F.col("households").isNotNull()
    ).withColumn("clean_address", clean_address_ws(F.col("address")))
    coords = G.cached_coordinates(rows, cache, responses).drop("from_cache")
    return rows.join(coords, "clean_address", "inner").select(
        "complex_code", "address", "complex_name", "buildings", "households", "clean_address", "lat", "lon")


def extend_cache(spark: SparkSession, register: DataFrame, cache_path: str, responses: DataFrame) -> int:
    """Append newly resolvable clean addresses to the cache table at cache_path.

    Entries already cached are never rewritten. The append is one Spark write job,
    committed atomically, so a run stopped before it leaves the cache unchanged and
    a rerun resolves only what is still missing. Returns the number of rows appended.
    """
    cache = spark.read.parquet(cache_path)
    keys = register.filter(F.col("address").isNotNull()).select(
        clean_address_ws(F.col("address")).alias("clean_address")).distinct()
    missing = keys.join(cache.select("clean_address"), "clean_address", "left_anti")
    coords = G.service_coordinates(responses)
    new = missing.join(coords, missing["clean_address"] == coords["query"], "inner").select(
        "clean_address", "lat", "lon", F.localtimestamp().alias("cached_at"))
    new = new.select(*[F.col(c).cast(cache.schema[c].dataType) for c in cache.columns])
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        new = new.checkpoint()
    n = new.count()
    if n:
        new.write.mode("append").parquet(cache_path)
    return n


def marker_size(households):
    return F.when(households > 1500, 15).when(households > 700, 10).otherwise(6)


def map_layer(points: DataFrame) -> DataFrame:
    """Map records as JSON text, non-ASCII characters written as themselves."""
    size = marker_size(F.col("households"))
    rec = F.to_json(F.struct("complex_name", "lat", "lon", "households", size.alias("size")))
    return points.select("complex_code", size.cast("int").alias("size"), rec.alias("record"))


def map_center(points: DataFrame) -> DataFrame:
    return points.agg(F.count(F.lit(1)).alias("points"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
