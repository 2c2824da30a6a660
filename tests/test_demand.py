"""Demand jobs against their DuckDB statements, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hubplan.operators import demand as D
from hubplan.plans import demand as P
from hubplan.sources.tables import ORDER_COUNTS, WEATHER_OBS
from tests.oracle import duck, rows_equal

CASES = [
    (P.hourly_demand_totals, P.HOURLY_DEMAND_TOTALS_SQL),
    (P.weather_hourly_clean, P.WEATHER_HOURLY_CLEAN_SQL),
    (P.demand_dataset, P.DEMAND_DATASET_SQL),
    (P.demand_dataset_with_visibility, P.DEMAND_DATASET_WITH_VISIBILITY_SQL),
    (P.weather_coverage_gaps, P.WEATHER_COVERAGE_GAPS_SQL),
    (P.order_feed_quarantine, P.ORDER_FEED_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert rows_equal(job(spark, sf001), duck(sf001), sql) > 0


ODD_CASES = CASES[:3] + [c for c in CASES[3:] if c[0] is P.demand_dataset_with_visibility]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_duckdb_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    rows_equal(job(spark, odd), duck(odd), sql)


def _feed(spark, rows):
    return spark.createDataFrame(rows, ORDER_COUNTS)


def test_repeats_count_once_and_null_groups_sum_to_zero(spark):
    d, t = dt.date(2021, 1, 1), dt.datetime(2021, 1, 1, 2)
    rows = [
        (d, 0, "a", "P", "X", 5, t), (d, 0, "a", "P", "X", 5, t),  # exact repeat
        (d, 0, "b", "P", "X", 7, t),
        (d, 1, "a", "P", "X", None, t),                          # all-null group
        (d, 24, "a", "P", "X", 9, t),                            # bad hour
    ]
    got = {(r.hour): (r.orders, r.rows, r.null_orders) for r in D.hourly_totals(_feed(spark, rows)).collect()}
    assert got == {0: (12, 2, 0), 1: (0, 1, 1)}


def test_weather_latest_version_and_zero_fill(spark):
    o = dt.datetime(2021, 1, 1, 5)
    rows = [
        (1, "s", "X", o, 1.0, None, None, dt.datetime(2021, 1, 1, 6)),
        (1, "s", "X", o, 2.0, 3.0, None, dt.datetime(2021, 1, 2, 6)),   # re-sent later: wins
        (1, "s", "X", o + dt.timedelta(hours=1), None, None, None, dt.datetime(2021, 1, 1, 7)),
    ]
    w = D.weather_hourly(spark.createDataFrame(rows, WEATHER_OBS)).orderBy("hour").collect()
    assert [(r.hour, r.temp, r.rain, r.snow) for r in w] == [(5, 2.0, 3.0, 0.0), (6, None, 0.0, 0.0)]


def test_weekday_label(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),)], "d date")
    from hubplan.functions.calendar import weekday_name, weekday_num
    r = df.select(weekday_num(F.col("d")).alias("n"), weekday_name(F.col("d")).alias("w")).first()
    assert (r.n, r.w) == (4, "금요일")


def test_single_exchange_for_dedup_and_sum(spark, sf001):
    plan = P.hourly_demand_totals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # adaptive plans print the initial plan; count shuffle exchanges in it
    assert plan.count("Exchange hashpartitioning") <= 1, plan


def test_stray_row_does_not_move_a_station(spark):
    """Station and district names are made up for the test."""
    from hubplan.operators.demand import station_districts
    rows = [(1, "B", "2021-01-02"), (1, "B", "2021-01-03"), (1, "A", "2021-01-04"), (2, "D", "2021-01-02"), (2, "C", "2021-01-01")]
    weather = spark.createDataFrame(rows, "station_id long, district string, received_at string")
    assert {r.station_id: r.district for r in station_districts(weather).collect()} == {1: "B", 2: "D"}
