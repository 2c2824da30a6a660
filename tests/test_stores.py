"""Store jobs against DuckDB, and hand-made directory cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from hubplan.operators import listings as L
from hubplan.plans import stores as P
from hubplan.sources.tables import LISTING_PAGES, STORE_DETAILS
from tests.oracle import duck, rows_equal

CASES = [
    (P.listing_item_extract, P.LISTING_ITEM_EXTRACT_SQL),
    (P.store_detail_latest, P.STORE_DETAIL_LATEST_SQL),
    (P.store_directory_build, P.STORE_DIRECTORY_BUILD_SQL),
    (P.store_directory_strict, P.STORE_DIRECTORY_STRICT_SQL),
    (P.geocode_response_parse, P.GEOCODE_RESPONSE_PARSE_SQL),
    (P.store_geocode, P.STORE_GEOCODE_SQL),
    (P.coord_cache_drift, P.COORD_CACHE_DRIFT_SQL),
    (P.geocode_work_queue, P.GEOCODE_WORK_QUEUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert rows_equal(job(spark, base), duck(base), sql) > 0


def test_approx_counts_close_to_exact(spark, sf001):
    got = P.approx_store_counts(spark, sf001).collect()
    exact = {}
    for r in L.usable_items(__import__("hubplan.sources.tables", fromlist=["read_table"]).read_table(
            spark, sf001, "listing_pages")).collect():
        exact.setdefault((r.search_area, r.category), set()).add(r.name)
    ok = sum(abs(g.approx_names - len(exact[(g.search_area, g.category)])) <= 0.05 * len(exact[(g.search_area, g.category)])
             for g in got)
    assert ok >= math.ceil(0.95 * len(got))


def _page(pid, cat, order, items, area="구 동"):
    body = "".join(
        f'<div class="item clearfix"{"" if i is None else f" data-id=\"{i}\""}><div class="restaurant-name">{n}</div></div>'
        for i, n in items)
    return (pid, area, cat, order, 1, dt.datetime(2021, 7, 1), f"<html><body>{body}</body></html>")


def test_first_accepted_category_keeps_repeats(spark):
    pages = spark.createDataFrame([
        _page(1, "c1", 1, [(10, "A"), (11, " A\n"), (None, "B"), (12, "  ")]),
        _page(2, "c2", 2, [(13, "A &amp; Co"), (14, "A")]),
    ], LISTING_PAGES)
    t = dt.datetime(2021, 8, 1)
    # made-up pages, names and address for this test
    details = spark.createDataFrame([(i, t, "ok", " 도 시 구 동 1 ") for i in (10, 11, 13, 14)], STORE_DETAILS)
    rows = sorted((r.category, r.listing_id, r.name) for r in L.directory(pages, details).collect())
    assert rows == [("c1", 10, "A"), ("c1", 11, "A"), ("c2", 13, "A & Co")]
    strict = sorted((r.name, r.listing_id) for r in L.directory_strict(pages, details).collect())
    assert strict == [("A", 10), ("A & Co", 13)]


def test_missing_columns_are_reported(spark):
    df = spark.createDataFrame([("x",)], "name string")
    with pytest.raises(ValueError, match="columns present"):
        P.geocode_stores(df, df)


def test_directory_export_one_file_per_area(spark, sf001):
    import glob
    import os
    import tempfile
    root = os.path.join(tempfile.mkdtemp(prefix="directory-", dir="/tmp"), "out")
    d = P.store_directory_build(spark, sf001)
    P.write_store_directory(d, root)
    areas = {r.search_area for r in d.select("search_area").distinct().collect()}
    folders = glob.glob(os.path.join(root, "search_area=*"))
    assert len(folders) == len(areas)
    for f in folders:
        files = glob.glob(os.path.join(f, "*.csv"))
        assert len(files) == 1
        lines = open(files[0], encoding="utf-8").read().splitlines()
        assert lines[0].startswith("\ufeffcategory_order,") and sum(ln.startswith("\ufeff") for ln in lines) == 1
        orders = [int(ln.split(",")[0]) for ln in lines[1:]]
        assert orders == sorted(orders)
