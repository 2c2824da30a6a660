"""Incremental jobs: final state against DuckDB and the batch jobs, restarts and re-runs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hubplan.plans import streaming_jobs as P
from hubplan.plans.stores import store_directory_build
from hubplan.sources.tables import read_table
from hubplan.streaming import coordinates as SC
from hubplan.streaming import demand as SD
from hubplan.streaming import directory as SDIR
from hubplan.streaming import merge as SM
from tests.oracle import duck, rows_equal


@pytest.mark.parametrize("job,sql", [
    (P.streaming_hourly_demand, P.STREAMING_HOURLY_DEMAND_SQL),
    (P.streaming_weather_upsert, P.STREAMING_WEATHER_UPSERT_SQL),
    (P.streaming_demand_dataset, P.STREAMING_DEMAND_DATASET_SQL),
], ids=["hourly", "weather", "dataset"])
def test_stream_final_state_matches_duckdb(spark, sf0001, job, sql):
    assert rows_equal(job(spark, sf0001), duck(sf0001), sql) > 0


def _split_landing(spark, df, col, folder):
    """Write the first half of the rows by col as one landing file; return the other half."""
    ordered = df.orderBy(col).collect()
    half = len(ordered) // 2
    spark.createDataFrame(ordered[:half], df.schema).coalesce(1).write.mode("append").parquet(folder)
    return ordered[half:]


def test_hourly_stream_resumes_without_double_counting(spark, sf0001):
    feed = read_table(spark, sf0001, "order_counts")
    root = tempfile.mkdtemp(prefix="stream-restart-", dir="/tmp")
    landing = os.path.join(root, "landing")
    rest = _split_landing(spark, feed, "loaded_at", landing)
    SD.hourly_demand_stream(spark, landing, root)          # first run sees half the feed
    spark.createDataFrame(rest, feed.schema).coalesce(1).write.mode("append").parquet(landing)
    SD.hourly_demand_stream(spark, landing, root)          # restart from the checkpoint
    SD.hourly_demand_stream(spark, landing, root)          # nothing new: nothing changes
    rows_equal(SD.current_totals(spark, root), duck(sf0001), P.STREAMING_HOURLY_DEMAND_SQL)


def test_hourly_stream_keeps_on_time_rows_in_any_order_of_files(spark, data_root, tmp_path):
    """Rows loaded before their hour, repeats in later files and a restart change nothing."""
    odd = f"{data_root}/odd"
    feed = read_table(spark, odd, "order_counts").withColumn("part", F.ntile(4).over(Window.orderBy("loaded_at")))
    landing, root = f"{tmp_path}/landing", f"{tmp_path}/state"
    for parts in ([4, 1], [3, 2, 1]):  # the last quarter comes first, the first one comes twice
        for part in parts:
            feed.filter(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(landing)
        SD.hourly_demand_stream(spark, landing, root, max_files=1)
    assert rows_equal(SD.current_totals(spark, root), duck(odd), P.STREAMING_HOURLY_DEMAND_SQL) > 0


def test_daily_merge_matches_batch_and_reruns_change_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="merge-", dir="/tmp")
    feed = read_table(spark, sf0001, "order_counts")
    got = SM.merge_daily(spark, feed, root)
    rows_equal(got, duck(sf0001), P.INCREMENTAL_DEMAND_MERGE_SQL)
    first_day = feed.select(F.min(F.to_date("loaded_at"))).first()[0]
    assert SM.merge_batch(spark, feed.filter(F.to_date("loaded_at") == F.lit(first_day)), root,
                          SM.batch_number(first_day)) is False
    rows_equal(SM.current_table(spark, root), duck(sf0001), P.INCREMENTAL_DEMAND_MERGE_SQL)


def test_backlog_in_one_pass_writes_what_single_days_write(spark, sf0001, tmp_path, monkeypatch):
    feed = read_table(spark, sf0001, "order_counts")
    days = [r[0] for r in feed.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").limit(6).collect()]
    feed = feed.filter(F.to_date("loaded_at") <= F.lit(days[-1]))
    of_day = lambda day: feed.filter(F.to_date("loaded_at") == F.lit(day))
    for day in days:
        SM.merge_batch(spark, of_day(day), f"{tmp_path}/single", SM.batch_number(day))
    SM.merge_batch(spark, of_day(days[0]), f"{tmp_path}/backlog", SM.batch_number(days[0]))
    passes, add_rows = [], SM.add_rows
    monkeypatch.setattr(SM, "add_rows", lambda *args: passes.append(args) or add_rows(*args))
    SM.merge_daily(spark, feed, f"{tmp_path}/backlog")
    logs = [sorted(map(str, spark.read.parquet(f"{tmp_path}/{name}/totals").collect())) for name in ("single", "backlog")]
    assert logs[0] == logs[1] and len(passes) == 1


def test_directory_stream_equals_batch(spark, sf001):
    got = P.streaming_store_directory(spark, sf001)
    want = store_directory_build(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_directory_retracts_when_earlier_category_arrives_later(spark, sf001):
    pages = read_table(spark, sf001, "listing_pages")
    root = tempfile.mkdtemp(prefix="dir-", dir="/tmp")
    landing = os.path.join(root, "pages")
    # later-ordered categories arrive first, earlier ones in a second file
    pages.filter(F.col("category_order") > 6).coalesce(1).write.parquet(landing)
    details = os.path.join(root, "details")
    read_table(spark, sf001, "store_details").coalesce(1).write.parquet(details)
    SDIR.run(spark, landing, details, root)
    pages.filter(F.col("category_order") <= 6).coalesce(1).write.mode("append").parquet(landing)
    got = SDIR.run(spark, landing, details, root)
    want = store_directory_build(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_late_rows_match_duckdb(spark, sf0001):
    # the stream keeps late rows as they arrived, repeats included
    rows_equal(P.streaming_late_orders(spark, sf0001), duck(sf0001), P.STREAMING_LATE_ORDERS_SQL)


def test_stream_reads_a_file_and_a_folder_of_parts_alike(spark, sf0001, tmp_path):
    from hubplan.sources.tables import read_table, stream_source, table_path
    read_table(spark, sf0001, "store_details").repartition(3).write.parquet(f"{tmp_path}/store_details.parquet")
    counts = []
    for n, base in enumerate((sf0001, str(tmp_path))):
        feed = stream_source(spark, table_path(base, "store_details"), "store_details")
        feed.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/state{n}").trigger(
            availableNow=True).start(f"{tmp_path}/out{n}").awaitTermination()
        counts.append(spark.read.parquet(f"{tmp_path}/out{n}").count())
    assert counts[0] == counts[1] > 0


def test_coordinate_stream_in_any_order_of_files_and_after_a_restart(spark, data_root, tmp_path):
    odd = f"{data_root}/odd"
    answers = read_table(spark, odd, "geocode_responses").withColumn("part", F.ntile(4).over(Window.orderBy("fetched_at")))
    landing, root, cache = f"{tmp_path}/landing", f"{tmp_path}/state", read_table(spark, odd, "coord_cache")
    for parts in ([4, 1], [3, 2, 1]):  # the last quarter comes first, the first one comes twice
        for part in parts:
            answers.filter(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(landing)
        SC.coordinate_stream(spark, cache, landing, root, max_files=1)
    assert rows_equal(SC.current_coordinates(spark, root), duck(odd), P.STREAMING_COORD_CACHE_SQL) > 0


def test_coordinate_stream_matches_duckdb(spark, sf0001):
    assert rows_equal(P.streaming_coord_cache(spark, sf0001), duck(sf0001), P.STREAMING_COORD_CACHE_SQL) > 0


def test_totals_take_one_file_for_each_date(spark, tmp_path):
    """However many tasks add up the rows of a batch."""
    rows = spark.range(960).select(
        F.date_add(F.lit("2021-01-01").cast("date"), (F.col("id") % 4).cast("int")).alias("order_date"), (F.col("id") % 24).cast("int").alias("hour"),
        F.lit("a").alias("category"), F.lit("P").alias("province"), F.concat(F.lit("X"), F.col("id")).alias("district"),
        F.lit(2).cast("long").alias("orders"), F.lit("2021-01-05 00:00:00").cast("timestamp_ntz").alias("loaded_at"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"  # small tables would else be added up by one task
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        SM.add_rows(spark, rows, f"{tmp_path}/totals", 0)
    finally:
        spark.conf.set(coalesce, before)
    assert len(list(tmp_path.rglob("*.parquet"))) == 4
    assert spark.read.parquet(f"{tmp_path}/totals").agg(F.sum("orders"), F.sum("rows")).first()[:] == (1920, 960)
