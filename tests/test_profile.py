"""Profile jobs against DuckDB, and hand-computed statistics."""

from __future__ import annotations

import pytest

from hubplan.operators import profile as PR
from hubplan.plans import profile as P
from tests.oracle import duck, rows_equal

CASES = [
    (P.demand_profile_report, P.DEMAND_PROFILE_REPORT_SQL),
    (P.peak_hours, P.PEAK_HOURS_SQL),
    (P.weekday_calendar_profile, P.WEEKDAY_CALENDAR_PROFILE_SQL),
    (P.rain_uplift, P.RAIN_UPLIFT_SQL),
    (P.demand_describe, P.DEMAND_DESCRIBE_SQL),
    (P.demand_surges, P.DEMAND_SURGES_SQL),
    (P.hour_profile_forecast_scores, P.HOUR_PROFILE_FORECAST_SCORES_SQL),
    (P.demand_feature_table, P.DEMAND_FEATURE_TABLE_SQL),
    (P.demand_holdout_split, P.DEMAND_HOLDOUT_SPLIT_SQL),
    (P.missing_value_profile, P.MISSING_VALUE_PROFILE_SQL),
    (P.district_demand_report, P.DISTRICT_DEMAND_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert rows_equal(job(spark, sf001), duck(sf001), sql) > 0


def test_report_of_one_district_is_its_row_of_all(spark, sf0001):
    rows = P.district_demand_report(spark, sf0001).collect()
    assert P.district_demand_report(spark, sf0001, rows[0].district).collect() == rows[:1]
    assert P.district_demand_report(spark, sf0001, "nowhere").collect() == []


def test_split_share_and_stability(spark, sf001):
    df = P.demand_holdout_split(spark, sf001)
    a = {tuple(r[:4]): r[4] for r in df.collect()}
    b = {tuple(r[:4]): r[4] for r in df.repartition(3).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.17 < share < 0.23


def test_approx_quantiles_within_rank_error(spark, sf001):
    import math
    from hubplan.plans.demand import demand_dataset
    ds = demand_dataset(spark, sf001)
    got = {r.district: r for r in P.approx_order_quantiles(spark, sf001).collect()}
    vals = {}
    for r in ds.select("district", "orders").collect():
        vals.setdefault(r.district, []).append(r.orders)
    for d, v in vals.items():
        v.sort()
        n = len(v)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90"), (0.99, "q99")):
            x = got[d][name]
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_household_stats_hand_case(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "households int")
    r = PR.household_stats(df).first()
    assert (r.p25, r.median, r.p75) == (1.75, 3.0, 5.5)
    assert abs(r.std - 3.491060) < 1e-6


def test_describe_hand_case(spark):
    df = spark.createDataFrame([("d", 1.0), ("d", 2.0), ("d", 4.0), ("d", 10.0)], "district string, x double")
    r = PR.describe_numeric(df, ["x"]).first()
    assert abs(r["std"] - 4.031129) < 1e-6 and (r.p25, r.p50, r.p75) == (1.75, 3.0, 5.5)


def test_histogram_closed_last_bin_and_constant(spark):
    df = spark.createDataFrame([(0,), (10,), (30,)], "households int")
    rows = {r.bin: r for r in PR.histogram(df, bins=3).collect()}
    assert [rows[i]["count"] for i in (1, 2, 3)] == [1, 1, 1] and rows[3].hi == 30.0
    const = spark.createDataFrame([(7,), (7,)], "households int")
    rows = {r.bin: r for r in PR.histogram(const, bins=3).collect()}
    assert rows[1]["count"] == 2 and rows[2]["count"] == 0 and rows[2].lo == rows[2].hi == 7.0


def test_missing_profile_of_an_empty_table(spark):
    from hubplan.operators.profile import missing_profile
    assert [(r.rows, r.nulls, r.null_pct) for r in missing_profile(spark.createDataFrame([], "a int"), "t").collect()] == [(0, 0, None)]
