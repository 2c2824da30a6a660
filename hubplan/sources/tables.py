"""Explicit schemas of the stored input tables and a reader for them.

Every job reads through :func:`read_table`, so no schema is ever inferred and a
table whose stored types drift fails loudly at the scan instead of deep in a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_COUNTS = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("orders", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

WEATHER_OBS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("rain_mm", T.DoubleType()),
    T.StructField("snow_cm", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

VISIBILITY_OBS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("visibility_10m", T.DoubleType()),
])

FOOT_TRAFFIC = T.StructType([
    T.StructField("base_year", T.IntegerType()),
    T.StructField("etl_ymd", T.StringType()),
    T.StructField("cty_nm", T.StringType()),
    T.StructField("adm_nm", T.StringType()),
    T.StructField("adm_cd", T.StringType()),
    T.StructField("area_km2", T.DoubleType()),
    T.StructField("mal_cnt", T.DoubleType()),
    T.StructField("fml_cnt", T.DoubleType()),
    T.StructField("age10_cnt", T.DoubleType()),
    T.StructField("age30_cnt", T.DoubleType()),
    T.StructField("age50_cnt", T.DoubleType()),
    T.StructField("age70_cnt", T.DoubleType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("search_area", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("category_order", T.IntegerType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

STORE_DETAILS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("address_text", T.StringType()),
])

HOUSING_COMPLEXES = T.StructType([
    T.StructField("complex_code", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("complex_name", T.StringType()),
    T.StructField("buildings", T.IntegerType()),
    T.StructField("households", T.IntegerType()),
    T.StructField("approved_ymd", T.StringType()),
])

GEOCODE_RESPONSES = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("response", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

COORD_CACHE = T.StructType([
    T.StructField("clean_address", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("cached_at", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "order_counts": ORDER_COUNTS,
    "weather_obs": WEATHER_OBS,
    "visibility_obs": VISIBILITY_OBS,
    "foot_traffic": FOOT_TRAFFIC,
    "listing_pages": LISTING_PAGES,
    "store_details": STORE_DETAILS,
    "housing_complexes": HOUSING_COMPLEXES,
    "geocode_responses": GEOCODE_RESPONSES,
    "coord_cache": COORD_CACHE,
}

RAW_TABLES = tuple(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_source(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream of one table: a folder of parquet files, or a single stored file.

    A single file is read through its folder with a file-name filter, since file
    streams watch folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.getFileStatus(location).isFile():
        folder, _, fname = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", fname).parquet(folder)
    return reader.parquet(path)
