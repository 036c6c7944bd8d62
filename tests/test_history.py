"""Periods of validity do not depend on the order, the grouping or the repetition of loads."""

import datetime as dt
import random

import pytest

from tidemill.plans.history import add_versions, create_history
from tidemill.workspace import scratch_database

SCHEMA = "id long, value string, at timestamp_ntz"
AT = [dt.datetime(2024, 1, day) for day in range(1, 11)]


def expected(rows):
    out = []
    for key in {r[0] for r in rows}:
        own = sorted({(at, value) for k, value, at in rows if k == key})
        out += [(key, value, at, end, end is None) for (at, value), end in zip(own, [at for at, _ in own[1:]] + [None])]
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_loads(spark, seed):
    rng = random.Random(seed)
    rows = [(key, rng.choice(["a", None, "b"]), at) for key in range(12) for at in rng.sample(AT, rng.randint(1, 5))]
    loads = [rng.sample(rows, 15) for _ in range(2)] + [rows]
    target = create_history(spark.createDataFrame(loads[0], SCHEMA), f"{scratch_database(spark, 'periods')}.h", "id", "at", 4)
    for load in loads[1:]:
        add_versions(spark, target, spark.createDataFrame(load, SCHEMA), "id", "at", 4)
    columns = ["id", "value", "valid_from", "valid_to", "is_current"]
    assert sorted(map(tuple, target.read().select(*columns).collect()), key=str) == expected(rows)


def test_late_version_splits_a_period_and_failures_change_nothing(spark):
    frame = lambda *rows: spark.createDataFrame(rows, SCHEMA)
    target = create_history(frame((1, "a", AT[0]), (1, "c", AT[4])), f"{scratch_database(spark, 'late')}.h", "id", "at", 2)
    periods = lambda: [(r.value, r.valid_from, r.valid_to) for r in target.read().orderBy("valid_from").collect()]
    with pytest.raises(Exception, match="no such value"):
        add_versions(spark, target, frame((1, "b", AT[2])).selectExpr("id", "raise_error('no such value') AS value", "at"), "id", "at", 2)
    assert periods() == [("a", AT[0], AT[4]), ("c", AT[4], None)]
    add_versions(spark, target, frame((1, "b", AT[2])), "id", "at", 2)
    assert periods() == [("a", AT[0], AT[2]), ("b", AT[2], AT[4]), ("c", AT[4], None)]
