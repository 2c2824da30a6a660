"""The coordinate cache kept current by a stream of geocoding answers.

The stream remembers the latest usable answer of every address, so neither the order of files nor repeated
answers matter. Answers that are new or later than the stored position are written to the cache, an upsert
log whose first entries are the cache that the stream started from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubplan.operators.geocoding import parse_responses
from hubplan.sources.tables import stream_source
from hubplan.streaming.demand import _run
from hubplan.streaming.upsert_log import exists, read_current, write_epoch

KEY = ["clean_address"]
#: Epoch of the positions that the stream starts from; its own batches count from 0.
BEFORE_STREAM = -1


def coordinate_stream(spark: SparkSession, cache: DataFrame, source: str, root: str, once: bool = True, max_files: int | None = None):
    """Apply the answers found in `source` to the cache under `root`; a rerun goes on where the last run stopped.

    The given cache counts in the first run only. An answer replaces a cached position if it is later.
    """
    path = f"{root}/coordinates"
    if not exists(spark, f"{path}/epoch={BEFORE_STREAM}"):
        write_epoch(cache.select(*KEY, "lat", "lon", F.col("cached_at").alias("updated_at"), F.lit("cache").alias("source")), path, BEFORE_STREAM)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        answers = batch.select(*KEY, "r.lat", "r.lon", F.col("r.fetched_at").alias("updated_at"), F.lit("service").alias("source"))
        stored = read_current(spark, path, KEY, before=epoch_id).select(*KEY, F.col("updated_at").alias("stored_at"), F.col("source").alias("stored_from"))
        later = F.col("stored_at").isNull() | (F.col("updated_at") > F.col("stored_at")) | (F.col("stored_from") == "service")
        write_epoch(answers.join(stored, KEY, "left").filter(later).drop("stored_at", "stored_from"), path, epoch_id)

    usable = parse_responses(stream_source(spark, source, "geocode_responses", max_files)).filter("lat IS NOT NULL AND lon IS NOT NULL")
    latest = usable.groupBy(F.col("query").alias("clean_address")).agg(F.max(F.struct("fetched_at", "lat", "lon")).alias("r"))
    return _run(latest.writeStream.outputMode("update").foreachBatch(upsert), f"{root}/_checkpoints/coordinates", once)


def current_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Every address cached or answered, with its position, the time of it and where it came from."""
    return read_current(spark, f"{root}/coordinates", KEY).select(*KEY, "lat", "lon", "updated_at", "source")
