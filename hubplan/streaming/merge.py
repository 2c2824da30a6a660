"""Daily merge of order-feed arrivals into the stored hourly demand table.

Batches are calendar days of loaded_at, merged in order. Each batch reads only the
totals committed by earlier batches, adds its distinct rows to the totals of their
hours, and writes the changed hours under its own batch number. Re-running a batch
thus recomputes the same output and overwrites the same partitions; a committed
batch is skipped outright.

Batches that follow each other are merged in one pass: the totals after each of them are
running totals of what they add to an hour, so a long backlog takes no longer than its rows.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubplan.operators import demand as D
from hubplan.streaming.upsert_log import exists, read_current, read_folders, touch, write_partitions

TOTALS_SCHEMA = ("order_date date, hour int, province string, district string, orders bigint, rows bigint, "
                 "null_orders bigint, last_loaded_at timestamp_ntz")


def batch_number(day) -> int:
    return int(day.strftime("%Y%m%d"))


def merge_batch(spark: SparkSession, arrivals: DataFrame, root: str, batch: int) -> bool:
    """Merge one batch of arrivals; returns False when the batch was already committed.

    Exact repeats agree on loaded_at, so they always fall in the same arrival day:
    removing repeats inside the batch counts each row once over the whole feed.
    """
    marker = f"{root}/commits/{batch}"
    if exists(spark, marker):
        return False
    add_rows(spark, arrivals.filter(D.valid_hour()).select(*D.FEED_COLUMNS).dropDuplicates(), f"{root}/totals", batch)
    touch(spark, marker)
    return True


def add_rows(spark: SparkSession, rows: DataFrame, path: str, batch: int, batches: Column | None = None) -> None:
    """Add distinct feed rows to the stored totals of their hours.

    The totals log is partitioned by order_date and batch, so a batch reads only the
    folders of the order dates it touches (arrivals are at most days late), never
    the whole history; it reads only batches before it, so a re-run recomputes and
    overwrites exactly its own partitions.

    With ``batches``, the number of each row's batch, the totals after each of them are
    written; ``batch`` is the first of them.
    """
    epoch = F.lit(batch) if batches is None else batches
    delta = rows.withColumn("epoch", epoch.cast("long")).groupBy(*D.HOUR_KEY, "epoch").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("d_orders"),
        F.count(F.lit(1)).alias("d_rows"),
        F.count_if(F.col("orders").isNull()).alias("d_null"),
        F.max("loaded_at").alias("d_last"))
    if batches is not None:
        so_far = Window.partitionBy(*D.HOUR_KEY).orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
        delta = delta.select(*D.HOUR_KEY, "epoch", *[F.sum(c).over(so_far).alias(c) for c in ("d_orders", "d_rows", "d_null")],
                             F.max("d_last").over(so_far).alias("d_last"))
    delta = delta.persist()
    dates = [r[0] for r in delta.select("order_date").distinct().collect()]
    if dates:
        prior_log = read_folders(spark, path, "order_date", dates)
        if prior_log is None:
            prior = spark.createDataFrame([], TOTALS_SCHEMA)
        else:
            prior = latest_rows(prior_log.filter(F.col("epoch") < batch), D.HOUR_KEY)
        merged = delta.join(prior, D.HOUR_KEY, "left").select(
            *D.HOUR_KEY,
            (F.coalesce("orders", F.lit(0)) + F.col("d_orders")).alias("orders"),
            (F.coalesce("rows", F.lit(0)) + F.col("d_rows")).alias("rows"),
            (F.coalesce("null_orders", F.lit(0)) + F.col("d_null")).alias("null_orders"),
            F.greatest("last_loaded_at", "d_last").alias("last_loaded_at"), "epoch")
        # few files for each folder, or every task would write one for every date
        write_partitions(merged.hint("rebalance", "order_date"), path, None, ["order_date"])
    delta.unpersist()


def latest_rows(log: DataFrame, key: list[str]) -> DataFrame:
    cols = [c for c in log.columns if c not in key and c != "epoch"]
    newest = log.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("epoch")).alias("r"))
    return newest.select(*key, *[F.col(f"r.{c}").alias(c) for c in cols])


def merge_daily(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Merge every arrival day of the feed in order and return the current table.

    The list of days is the only thing collected (one date per day).
    """
    days = [r["d"] for r in feed.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").collect()]
    marker = lambda day: f"{root}/commits/{batch_number(day)}"
    for committed, run in groupby(days, lambda day: exists(spark, marker(day))):
        if not committed:
            run = list(run)
            rows = feed.filter(F.to_date("loaded_at").between(F.lit(run[0]), F.lit(run[-1])) & D.valid_hour())
            add_rows(spark, rows.select(*D.FEED_COLUMNS).dropDuplicates(), f"{root}/totals", batch_number(run[0]),
                     F.date_format("loaded_at", "yyyyMMdd"))
            for day in run:
                touch(spark, marker(day))
    return current_table(spark, root)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    return read_current(spark, f"{root}/totals", D.HOUR_KEY, TOTALS_SCHEMA)
