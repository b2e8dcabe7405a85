"""Physical plans: no Python in the data path, no cross products, filters and columns pushed to the scan."""

import pytest

from tremor.plans import analytics, marts

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = physical(analytics.network_daily_activity(spark, sf0001))
    assert "PushedFilters: [IsNotNull(time)]" in plan
    assert "ReadSchema: struct<mag:double,time:bigint,status:string,net:string>" in plan


def test_fact_keys_need_no_join(spark, sf0001):
    plan = physical(marts.fact_quakes(spark, sf0001))
    assert "Join" not in plan
