"""Plan checks: scalar jobs stay JVM-side, spatial joins are equi-joins, filters reach the scan."""

from __future__ import annotations

import pytest

from hubplan.plans import demand, housing, profile, stores


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


@pytest.mark.parametrize("job", [demand.demand_dataset, demand.demand_dataset_with_visibility,
                                 profile.demand_feature_table, profile.demand_describe, stores.listing_item_extract,
                                 stores.store_directory_build, stores.store_geocode, stores.geocode_work_queue,
                                 housing.address_tokens, housing.housing_geocode_cached],
                         ids=lambda f: f.__name__)
def test_scalar_jobs_have_no_python_udf(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_nearest_neighbour_is_an_equi_join(spark, sf0001):
    plan = _plan(housing.housing_nearest_neighbor(spark, sf0001))
    assert "CartesianProduct" not in plan


def test_feed_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = demand.hourly_demand_totals(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(hour), GreaterThanOrEqual(hour,0), LessThanOrEqual(hour,23)]" in plan


def test_projection_prunes_the_scan(spark, sf0001):
    plan = _plan(housing.address_tokens(spark, sf0001))
    assert "ReadSchema: struct<complex_code:string,address:string>" in plan, plan
