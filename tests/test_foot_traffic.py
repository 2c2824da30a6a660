"""Foot-traffic jobs against DuckDB, and the hand-made trend and rounding cases."""

from __future__ import annotations

import pytest

from hubplan.operators import trend as TR
from hubplan.plans import foot_traffic as P
from tests.oracle import duck, rows_equal

CASES = [
    (P.foot_traffic_yearly_scan, P.FOOT_TRAFFIC_YEARLY_SCAN_SQL),
    (P.foot_traffic_yearly_totals, P.FOOT_TRAFFIC_YEARLY_TOTALS_SQL),
    (P.foot_traffic_growth, P.FOOT_TRAFFIC_GROWTH_SQL),
    (P.foot_traffic_forecast, P.FOOT_TRAFFIC_FORECAST_SQL),
    (P.foot_traffic_backtest, P.FOOT_TRAFFIC_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert rows_equal(job(spark, base), duck(base), sql) > 0


def test_trend_hand_case(spark):
    totals = spark.createDataFrame([("d", 2022, 100.0), ("d", 2023, 110.0), ("d", 2024, 125.0), ("d", 2025, 130.0)],
                                   "district string, year int, total double")
    r = TR.trend_growth(totals).first()
    assert abs(r.predicted_total - 142.5) < 1e-9 and abs(r.growth_ratio - 1.096154) < 1e-6


def test_round_half_even_on_binary(spark):
    r = spark.range(1).select(TR.round2(__import__("pyspark.sql.functions", fromlist=["lit"]).lit(1.015)).alias("x")).first()
    assert r.x == 1.01
