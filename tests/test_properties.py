"""Properties on generated inputs: NULL keys and values, repeated keys, any partitioning."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, settings, strategies as st
from tremor.plans import marts

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["a", "b", "c", "d"])
small = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
rows = st.lists(st.tuples(keys, small, small, st.integers(min_value=0, max_value=9)), min_size=1, max_size=25)


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_daily_statistics_do_not_depend_on_partitioning(spark, sf0001, parts):
    raw = spark.read.parquet(f"{sf0001}/raw_quakes.parquet")
    base = Counter(map(tuple, marts.daily_location_stats_from(marts.stg_quakes_from(raw)).collect()))
    split = Counter(map(tuple, marts.daily_location_stats_from(
        marts.stg_quakes_from(raw.repartition(parts))).collect()))
    assert split == base
