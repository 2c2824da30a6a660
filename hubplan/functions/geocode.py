"""Parsing of stored geocoding responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Response body: {"status":..,"addresses":[{"x": "LON", "y": "LAT", ...}, ...], ...}
RESPONSE_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("addresses", T.ArrayType(T.StructType([
        T.StructField("x", T.StringType()),
        T.StructField("y", T.StringType()),
    ]))),
])


def parse_response(body: Column) -> Column:
    """Struct(valid_json, candidates, lat, lon) of one response body.

    A body that is not a JSON object gives valid_json false and null elsewhere; a body
    without an ``addresses`` array gives null candidates; the first candidate's ``y``
    and ``x`` are latitude and longitude when they are numeric.
    """
    variant = F.try_parse_json(body)
    valid = F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))
    parsed = F.from_json(body, RESPONSE_SCHEMA, {"mode": "PERMISSIVE"})
    addrs = F.when(valid, parsed["addresses"])
    first = F.try_element_at(addrs, F.lit(1))
    lat = F.trim(first["y"]).try_cast("double")
    lon = F.trim(first["x"]).try_cast("double")
    return F.struct(
        valid.alias("valid_json"),
        F.when(addrs.isNotNull(), F.size(addrs)).alias("candidates"),
        addrs.isNull().alias("no_list"),
        lat.alias("lat"),
        lon.alias("lon"),
    )
