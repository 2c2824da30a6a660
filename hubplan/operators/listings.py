"""Store listings: item extraction from stored list pages, detail resolution, directory rules.

The first-accepted-category rule is an aggregate (minimum category order per
search area and name) joined back to the items, so a popular chain name never
has to be gathered and sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubplan.functions.text import html_unescape_all, trim_ws

ITEM_OPEN = '<div class="item clearfix"'


def extract_items(pages: DataFrame) -> DataFrame:
    """One row per item block of every page: item_no, listing_id (null without data-id),
    name (entities decoded, trimmed; empty when blank) and usable."""
    chunks = pages.select(
        "page_id", "search_area", "category", "category_order", "page_no", "fetched_at",
        F.posexplode(F.split(F.col("html"), ITEM_OPEN)).alias("pos", "chunk"),
    ).filter(F.col("pos") >= 1)
    raw_id = F.regexp_extract(F.col("chunk"), '^[^>]*data-id="([0-9]+)"', 1)
    raw_name = F.regexp_extract(F.col("chunk"), '(?s)<div class="restaurant-name">(.*?)</div>', 1)
    name = trim_ws(html_unescape_all(raw_name))
    return chunks.select(
        "page_id", F.col("pos").cast("int").alias("item_no"), "search_area", "category", "category_order",
        "page_no", "fetched_at",
        F.nullif(raw_id, F.lit("")).try_cast("bigint").alias("listing_id"),
        name.alias("name"),
    ).withColumn("usable", F.col("listing_id").isNotNull() & (F.col("name") != ""))


def usable_items(pages: DataFrame) -> DataFrame:
    """Usable items; re-fetched copies (same area, category, page and listing) count once."""
    items = extract_items(pages).filter("usable")
    return items.groupBy("search_area", "category", "page_no", "listing_id").agg(
        F.min("category_order").alias("category_order"), F.min("name").alias("name"))


def latest_details(details: DataFrame) -> DataFrame:
    """Per listing: fetches, failures, latest usable address (trimmed) and last status."""
    addr = trim_ws(F.col("address_text"))
    neg_time = -F.unix_micros(F.col("fetched_at").cast("timestamp"))
    pick = F.min(F.when(F.col("address_text").isNotNull(),
                        F.struct(neg_time.alias("t"), (-F.length(addr)).alias("l"), addr.alias("a"))))
    return details.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("address_text").isNull()).alias("failures"),
        pick.alias("p"),
        F.max(F.struct("fetched_at", "status")).alias("s"),
    ).select("listing_id", "fetches", "failures", F.col("p.a").alias("address"),
             F.col("s.status").alias("last_status"))


def accepted_items(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Usable items whose listing's latest address contains the search area text."""
    addr = latest_details(details).filter(F.col("address").isNotNull()).select("listing_id", "address")
    j = usable_items(pages).join(addr.hint("merge"), "listing_id", "inner")  # both grow with the stores
    return j.filter(F.col("address").contains(F.col("search_area")))


def directory(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Each name kept only in its accepted category with the smallest order, per search area.

    Every accepted item of the name in that category survives (a chain's branches
    listed together all stay).
    """
    acc = accepted_items(pages, details)
    first = acc.groupBy("search_area", "name").agg(F.min("category_order").alias("first_order"))
    kept = acc.join(first, ["search_area", "name"]).filter(F.col("category_order") == F.col("first_order"))
    return kept.groupBy("search_area", "category", "listing_id").agg(
        F.min("category_order").alias("category_order"), F.min("name").alias("name"),
        F.min("address").alias("address"),
    ).select("search_area", "category_order", "category", "name", "listing_id", "address")


def directory_strict(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Exactly one entry per (search area, name): smallest category order, then listing id."""
    acc = accepted_items(pages, details)
    return acc.groupBy("search_area", "name").agg(
        F.min(F.struct("category_order", "listing_id", "category", "address")).alias("b")
    ).select("search_area", "name", F.col("b.category_order").alias("category_order"),
             F.col("b.category").alias("category"), F.col("b.listing_id").alias("listing_id"),
             F.col("b.address").alias("address"))


def approx_name_counts(pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact item count and HyperLogLog++ distinct-name estimate per area and category."""
    return usable_items(pages).groupBy("search_area", "category").agg(
        F.count(F.lit(1)).alias("items"),
        F.approx_count_distinct("name", rsd).cast("bigint").alias("approx_names"))
