"""Streaming hourly demand, weather upsert and the demand view over both.

Hourly totals: each feed row with a valid hour is late or on time by its own two times
(late: loaded more than 24 h after the end of its hour). Late rows go to a quarantine
table. On-time rows are kept in a log by arrival day, so that a repeat is found however
much later it arrives, and are added to the stored totals of their hours. No watermark is
used: files may arrive in any order, and one early row must not close the hours of others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubplan.functions.calendar import hour_end
from hubplan.operators import demand as D
from hubplan.sources.tables import ORDER_COUNTS, WEATHER_OBS, stream_source
from hubplan.streaming.merge import TOTALS_SCHEMA, add_rows
from hubplan.streaming.upsert_log import exists, read_current, read_folders, write_epoch, write_partitions

LATE_AFTER = "INTERVAL 24 HOURS"
HOUR_KEY = D.HOUR_KEY


def _run(query_builder, checkpoint: str, once: bool = True):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if once else q.trigger(processingTime="10 seconds")
    handle = q.start()
    if once:
        handle.awaitTermination()
    return handle


def classify_feed(feed: DataFrame) -> DataFrame:
    """Valid-hour rows with the late flag."""
    he = hour_end(F.col("order_date"), F.col("hour"))
    return feed.filter(D.valid_hour()).withColumn("late", F.col("loaded_at") > he + F.expr(LATE_AFTER))


def hourly_demand_stream(spark: SparkSession, source: str, root: str, once: bool = True, max_files: int | None = None):
    """Maintain on-time hourly totals at root/totals, their feed rows at root/rows and late rows at root/late."""
    feed = classify_feed(stream_source(spark, source, "order_counts", max_files))

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.filter("late").select(*D.FEED_COLUMNS), f"{root}/late", epoch_id)
        rows = _new_rows(spark, batch.filter("NOT late").select(*D.FEED_COLUMNS), f"{root}/rows", epoch_id)
        add_rows(spark, rows, f"{root}/totals", epoch_id)

    return _run(feed.writeStream.foreachBatch(sink), f"{root}/_checkpoints/totals", once)


def _new_rows(spark: SparkSession, rows: DataFrame, path: str, epoch_id: int) -> DataFrame:
    """The distinct rows that no earlier batch held, after adding them to the log of rows.

    Repeats agree on loaded_at, so only the log's folders of the batch's arrival days are read.
    """
    rows = rows.dropDuplicates().withColumn("loaded_day", F.to_date("loaded_at"))
    days = [r[0] for r in rows.select("loaded_day").distinct().collect()]
    known = read_folders(spark, path, "loaded_day", days)
    if known is not None:
        known = known.filter(F.col("epoch") < epoch_id).select(*[F.col(c).alias(f"known_{c}") for c in D.FEED_COLUMNS])
        same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in D.FEED_COLUMNS]
        rows = rows.join(known, same, "left_anti")
    # evens out the files: a busy day is split, small ones are not
    write_partitions(rows.hint("rebalance", "loaded_day"), path, epoch_id, ["loaded_day"])
    added = read_folders(spark, path, "loaded_day", days)
    return rows.limit(0) if added is None else added.filter(F.col("epoch") == epoch_id).select(*D.FEED_COLUMNS)


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    return read_current(spark, f"{root}/totals", HOUR_KEY, TOTALS_SCHEMA).select(*HOUR_KEY, "orders", "rows")


def current_late(spark: SparkSession, root: str) -> DataFrame:
    if not exists(spark, f"{root}/late"):
        return spark.createDataFrame([], ORDER_COUNTS)
    return spark.read.parquet(f"{root}/late").drop("epoch")


def weather_stream(spark: SparkSession, source: str, root: str, once: bool = True):
    """Append the latest version of every station-hour in each batch to root/weather (no lateness cut)."""
    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(D.latest_weather(batch), f"{root}/weather", epoch_id)

    return _run(stream_source(spark, source, "weather_obs").writeStream.foreachBatch(sink), f"{root}/_checkpoints/weather", once)


def current_weather(spark: SparkSession, root: str) -> DataFrame:
    """The latest received version of every station-hour, whichever batch brought it."""
    if not exists(spark, f"{root}/weather"):
        return spark.createDataFrame([], WEATHER_OBS)
    return D.latest_weather(spark.read.parquet(f"{root}/weather"))


def demand_view(spark: SparkSession, root: str) -> DataFrame:
    """The demand table over the current totals and current weather; a re-sent observation
    revises its hour as soon as the weather log holds it."""
    totals = current_totals(spark, root)
    return D.join_weather(totals, D.clean_weather(current_weather(spark, root)))
