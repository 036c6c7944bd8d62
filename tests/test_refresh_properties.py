"""Properties of refreshes on random small tables: idempotent, scoped, and equal to a set formula."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemill.plans import load
from tidemill.targets.catalog import CatalogTarget
from tidemill.workspace import scratch_database

SCHEMA = "id bigint, cdate date, part string"
DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3), None]
PARTS = ["20240101", "20240102", "20240103"]

rows_st = st.lists(st.tuples(st.integers(0, 50), st.sampled_from(DAYS), st.sampled_from(PARTS)), max_size=25)
source_st = st.lists(st.integers(100, 150), max_size=8)


def bag(rows):
    return sorted(((i, d, p) for i, d, p in rows), key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_st, source_st, st.sampled_from(["partition", "day"]))
def test_refresh_twice_equals_the_formula(spark, start, source_ids, kind):
    name = f"{scratch_database(spark, 'refresh_prop')}.t"
    spark.createDataFrame(start or [(0, None, "20240103")], SCHEMA).write.format("parquet").partitionBy("part").saveAsTable(name)
    start = start or [(0, None, "20240103")]
    target = CatalogTarget(spark, name)
    day, part = dt.date(2024, 1, 2), "20240102"
    q = [(i, day, part) for i in source_ids]
    scope = load.Scope.whole_partition(part) if kind == "partition" else load.Scope.one_day(part)
    for _ in range(2):
        load.refresh(spark, spark.createDataFrame(q, SCHEMA), target, scope)
        got = bag(tuple(r) for r in target.read().select("id", "cdate", "part").collect())
        if kind == "partition":
            kept = [r for r in start if r[2] != part]
        else:
            kept = [r for r in start if not (r[2] == part and r[1] == day)]
        assert got == bag(kept + q)
