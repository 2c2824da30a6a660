"""The store directory maintained from page and detail streams.

Both streams append what arrives to epoch-partitioned logs (usable items; raw
detail rows). After each micro-batch, the directory of every search area the batch
touched is recomputed from the logs and written as that area's new version, so a
name accepted later under an earlier-ordered category retracts its previous rows.
Once every row has arrived, the current directory equals the batch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubplan.operators import listings as L
from hubplan.sources.tables import STORE_DETAILS, stream_source
from hubplan.streaming.upsert_log import exists, read_groups_current, write_epoch

DIRECTORY_SCHEMA = ("search_area string, category_order int, category string, name string, listing_id bigint, "
                    "address string")
_ITEM_SCHEMA = "search_area string, category string, page_no int, listing_id bigint, category_order int, name string"


def _items(spark: SparkSession, root: str) -> DataFrame:
    if not exists(spark, f"{root}/items"):
        return spark.createDataFrame([], _ITEM_SCHEMA)
    return spark.read.parquet(f"{root}/items").drop("epoch")


def _details(spark: SparkSession, root: str) -> DataFrame:
    if not exists(spark, f"{root}/details"):
        return spark.createDataFrame([], STORE_DETAILS)
    return spark.read.parquet(f"{root}/details").drop("epoch")


def _directory_from_logs(spark: SparkSession, root: str, areas: DataFrame | None = None) -> DataFrame:
    items = _items(spark, root).groupBy("search_area", "category", "page_no", "listing_id").agg(
        F.min("category_order").alias("category_order"), F.min("name").alias("name"))
    if areas is not None:
        items = items.join(areas, "search_area", "left_semi")
    addr = L.latest_details(_details(spark, root)).filter(F.col("address").isNotNull()).select("listing_id", "address")
    acc = items.join(addr, "listing_id").filter(F.col("address").contains(F.col("search_area")))
    first = acc.groupBy("search_area", "name").agg(F.min("category_order").alias("first_order"))
    kept = acc.join(first, ["search_area", "name"]).filter(F.col("category_order") == F.col("first_order"))
    return kept.groupBy("search_area", "category", "listing_id").agg(
        F.min("category_order").alias("category_order"), F.min("name").alias("name"), F.min("address").alias("address"),
    ).select("search_area", "category_order", "category", "name", "listing_id", "address")


def _refresh(spark: SparkSession, root: str, areas: DataFrame, epoch: int) -> None:
    areas = areas.distinct()
    fresh = _directory_from_logs(spark, root, areas).withColumn("deleted", F.lit(False))
    # an area left without rows keeps a retraction marker so its old rows disappear
    marker = areas.join(fresh.select("search_area").distinct(), "search_area", "left_anti").select(
        "search_area", F.lit(None).cast("int").alias("category_order"), F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("bigint").alias("listing_id"),
        F.lit(None).cast("string").alias("address"), F.lit(True).alias("deleted"))
    write_epoch(fresh.unionByName(marker), f"{root}/directory", epoch)


def _version(spark: SparkSession, root: str) -> int:
    """One more than the newest stored version, so versions increase across both streams and all restarts.

    A retried batch recomputes its areas from the logs and simply adds a newer version.
    """
    if not exists(spark, f"{root}/directory"):
        return 0
    newest = spark.read.parquet(f"{root}/directory").agg(F.max("epoch")).first()[0]
    return 0 if newest is None else newest + 1


def run(spark: SparkSession, pages_source: str, details_source: str, root: str) -> DataFrame:
    """Process every available page and detail row, then return the current directory."""
    pages = stream_source(spark, pages_source, "listing_pages")
    details = stream_source(spark, details_source, "store_details")

    def on_pages(batch: DataFrame, epoch_id: int) -> None:
        items = L.extract_items(batch).filter("usable").select(
            "search_area", "category", "page_no", "listing_id", "category_order", "name")
        write_epoch(items, f"{root}/items", epoch_id)
        _refresh(spark, root, items.select("search_area"), _version(spark, root))

    def on_details(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{root}/details", epoch_id)
        touched = _items(spark, root).join(batch.select("listing_id").distinct(), "listing_id").select("search_area")
        _refresh(spark, root, touched, _version(spark, root))

    for name, stream, fn in (("pages", pages, on_pages), ("details", details, on_details)):
        (stream.writeStream.foreachBatch(fn).option("checkpointLocation", f"{root}/_checkpoints/{name}")
         .trigger(availableNow=True).start().awaitTermination())
    return current_directory(spark, root)


def current_directory(spark: SparkSession, root: str) -> DataFrame:
    cols = DIRECTORY_SCHEMA.replace(", address string", ", address string, deleted boolean")
    return read_groups_current(spark, f"{root}/directory", ["search_area"], cols).select(
        "search_area", "category_order", "category", "name", "listing_id", "address")

