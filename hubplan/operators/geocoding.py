"""Geocoding from stored service responses and a coordinate cache.

Responses are resolved to the latest per query with one aggregate, parsed with
built-in JSON functions, and attached by equi-joins on the cleaned address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubplan.functions.geo import haversine_km
from hubplan.functions.geocode import parse_response


def require_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """Fail when columns are missing, naming those present."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns {missing}; columns present: {df.columns}")
    return df


def conform(df: DataFrame, required: list[str], rename: dict[str, str] | None = None,
            constants: dict[str, object] | None = None, order: list[str] | None = None) -> DataFrame:
    """Check required columns, rename, add constant columns and keep ``order`` (all columns when None)."""
    require_columns(df, required)
    out = df
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    for name, value in (constants or {}).items():
        out = out.withColumn(name, F.lit(value))
    return out.select(*(order or out.columns))


def parse_responses(responses: DataFrame) -> DataFrame:
    p = parse_response(F.col("response"))
    return responses.select("query", "fetched_at", "http_status", p.alias("p")).select(
        "query", "fetched_at", "http_status", F.col("p.valid_json").alias("valid_json"),
        F.col("p.candidates").alias("candidates"), F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"))


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest stored response of every query, parsed."""
    latest = responses.groupBy("query").agg(
        F.max(F.struct("fetched_at", "response", "http_status")).alias("r"))
    return parse_responses(latest.select(
        "query", F.col("r.fetched_at").alias("fetched_at"), F.col("r.http_status").alias("http_status"),
        F.col("r.response").alias("response")))


def service_coordinates(responses: DataFrame) -> DataFrame:
    """(query, lat, lon) for queries whose latest response has a numeric first candidate."""
    return latest_responses(responses).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()) \
        .select("query", "lat", "lon")


def geocode(df: DataFrame, key: str, responses: DataFrame) -> DataFrame:
    """Attach lat, lon by cleaned address; rows without coordinates are dropped."""
    coords = service_coordinates(responses)
    return df.join(coords.hint("merge"), df[key] == coords["query"], "inner").drop("query")  # both grow with the stores


def cached_coordinates(keys: DataFrame, cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Coordinates of distinct clean addresses: the cache wins; otherwise the latest response.

    Only addresses the cache lacks are looked up in the responses (anti-join), the
    work a restarted run still has to do.
    """
    k = keys.select("clean_address").distinct()
    hit = k.join(cache.select("clean_address", "lat", "lon"), "clean_address", "inner") \
        .withColumn("from_cache", F.lit(True))
    miss = k.join(cache.select("clean_address"), "clean_address", "left_anti")
    coords = service_coordinates(responses)
    resolved = miss.join(coords, miss["clean_address"] == coords["query"], "inner").select(
        "clean_address", "lat", "lon").withColumn("from_cache", F.lit(False))
    return hit.unionByName(resolved)


def cache_drift(cache: DataFrame, responses: DataFrame, stale_m: float = 50.0) -> DataFrame:
    coords = service_coordinates(responses)
    j = cache.join(coords, cache["clean_address"] == coords["query"], "inner")
    drift = haversine_km(cache["lat"], cache["lon"], coords["lat"], coords["lon"]) * 1000.0
    return j.select(
        cache["clean_address"], cache["lat"].alias("cache_lat"), cache["lon"].alias("cache_lon"),
        coords["lat"].alias("service_lat"), coords["lon"].alias("service_lon"), drift.alias("drift_m"),
    ).withColumn("stale", F.col("drift_m") > stale_m)


def work_queue(candidates: DataFrame, cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Clean addresses (with their source) that still need the service, with the reason."""
    src = candidates.groupBy("clean_address").agg(
        F.when(F.countDistinct("source") > 1, F.lit("both")).otherwise(F.min("source")).alias("source"))
    todo = src.join(cache.select("clean_address"), "clean_address", "left_anti")
    latest = latest_responses(responses)
    j = todo.join(latest, todo["clean_address"] == latest["query"], "left")
    has_coords = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    reason = (F.when(F.col("query").isNull(), "never_asked")
              .when(F.col("valid_json") & (F.col("candidates") == 0), "no_candidates")
              .otherwise("bad_response"))
    return j.filter(F.col("query").isNull() | ~has_coords).select(
        "clean_address", "source", reason.alias("reason"))
