"""Appends and refreshes of a partitioned target, on the small table worked out by hand.

Partition 20240101 deliberately holds two dates and an undated row, which is
what tells a whole-partition refresh from a one-day refresh.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemill.plans import load
from tidemill.targets.catalog import CatalogTarget
from tidemill.workspace import scratch_database

SCHEMA = "id bigint, cdate date, part string"
START = [
    (1, dt.date(2024, 1, 1), "20240101"),
    (2, dt.date(2024, 1, 2), "20240101"),
    (3, None, "20240101"),
    (4, dt.date(2024, 2, 1), "20240201"),
]
Q = [(10, dt.date(2024, 1, 1), "20240101")]


@pytest.fixture
def target(spark):
    name = f"{scratch_database(spark, 'refresh_test')}.t"
    spark.createDataFrame(START, SCHEMA).write.format("parquet").partitionBy("part").saveAsTable(name)
    return CatalogTarget(spark, name)


def ids(t):
    return sorted(r[0] for r in t.read().select("id").collect())


def q(spark, rows=Q):
    return spark.createDataFrame(rows, SCHEMA)


def test_append_once_and_twice(spark, target):
    assert load.migrate(spark, q(spark), target).rows_written == 1
    assert ids(target) == [1, 2, 3, 4, 10]
    assert load.migrate(spark, q(spark), target).rows_written == 1
    assert ids(target) == [1, 2, 3, 4, 10, 10]


def test_append_matches_columns_by_name(spark, target):
    load.migrate(spark, q(spark).select("part", "id", "cdate"), target)
    assert target.read().where("id = 10").select("cdate", "part").first() == (dt.date(2024, 1, 1), "20240101")


def test_full_refresh(spark, target):
    r = load.refresh(spark, q(spark), target, load.Scope.table())
    assert ids(target) == [10] and r.rows_in_scope == 1
    assert target.read().columns == ["id", "cdate", "part"]


def test_partition_refresh_once_and_twice(spark, target):
    for _ in range(2):
        r = load.refresh(spark, q(spark), target, load.Scope.whole_partition("20240101"))
        assert ids(target) == [4, 10] and r.rows_in_scope == 1


def test_day_refresh_once_and_twice(spark, target):
    for _ in range(2):
        r = load.refresh(spark, q(spark), target, load.Scope.one_day("2024-01-01"))
        assert ids(target) == [2, 3, 4, 10] and r.rows_in_scope == 3


def test_empty_source(spark, target):
    empty = q(spark, [])
    r = load.refresh(spark, empty, target, load.Scope.one_day("20240101"))
    assert ids(target) == [2, 3, 4] and r.rows_in_scope == 2
    r = load.refresh(spark, empty, target, load.Scope.whole_partition("20240101"))
    assert ids(target) == [4] and r.rows_in_scope == 0
    r = load.refresh(spark, empty, target, load.Scope.table())
    assert ids(target) == [] and r.rows_in_scope == 0


@pytest.mark.parametrize("scope", [load.Scope.table(), load.Scope.whole_partition("20240101"), load.Scope.one_day("20240101")])
def test_failing_source_keeps_target(spark, target, scope):
    with pytest.raises(load.LoadError) as err:
        load.refresh(spark, "SELCT 1", target, scope)
    assert err.value.report.status == "error"
    assert ids(target) == [1, 2, 3, 4]


def test_failure_while_reading_source_keeps_target(spark, target):
    # the source fails only when its rows are computed, after planning succeeded
    bad = q(spark).withColumn("id", F.raise_error(F.lit("source broke")).cast("bigint"))
    with pytest.raises(load.LoadError):
        load.refresh(spark, bad, target, load.Scope.whole_partition("20240101"))
    assert ids(target) == [1, 2, 3, 4]


@pytest.mark.parametrize("scope", [load.Scope.whole_partition("20240101"), load.Scope.one_day("20240101")])
def test_rows_outside_scope_fail_the_run(spark, target, scope):
    stray = q(spark, Q + [(11, dt.date(2024, 2, 1), "20240201")])
    with pytest.raises(load.LoadError):
        load.refresh(spark, stray, target, scope)
    assert ids(target) == [1, 2, 3, 4]


def test_rows_outside_scope_can_be_set_aside(spark, target):
    aside = CatalogTarget(spark, target.name + "_aside")
    src = spark.createDataFrame([(10, dt.date(2024, 1, 1)), (11, dt.date(2024, 1, 5)), (12, None)], "id bigint, cdate date")
    r = load.refresh(spark, src, target, load.Scope.one_day("20240101"), set_aside=aside)
    assert r.rows_set_aside == 2
    assert ids(target) == [2, 3, 4, 10]
    assert sorted((x.id, x.reason) for x in aside.read().collect()) == [(11, "other_day"), (12, "null_date")]


def test_truncate_and_delete_day(spark, target):
    load.delete_day(spark, target, "20240101")
    assert ids(target) == [2, 3, 4]
    load.truncate_partition(target, "2024-01-01")
    assert ids(target) == [4]
    load.truncate_partition(target, "20240101")
    target.truncate()
    assert ids(target) == [] and target.read().columns == ["id", "cdate", "part"]


def test_write_modes(spark, target):
    with pytest.raises(Exception, match="already exists"):
        load.write_table(spark, q(spark), target, "error")
    assert load.write_table(spark, q(spark), target, "ignore").rows_written == 0
    assert ids(target) == [1, 2, 3, 4]
    load.write_table(spark, q(spark).select("id", "cdate"), target, "overwrite")
    assert ids(target) == [10] and target.read().columns == ["id", "cdate"]
    fresh = CatalogTarget(spark, target.name + "_new")
    assert load.write_table(spark, q(spark), fresh, "error").rows_written == 1


def test_atomic_append_all_or_nothing(spark, target):
    rows = spark.range(0, 5000, numPartitions=8).select(
        (F.col("id") + 100).alias("id"), F.lit(dt.date(2024, 3, 1)).alias("cdate"), F.lit("20240301").alias("part")
    )
    r = load.atomic_append(spark, rows, target)
    assert r.rows_written == 5000 and target.count() == 5004
    bad = rows.withColumn("id", F.when(F.col("id") == 4000, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).cast("bigint"))
    with pytest.raises(load.LoadError):
        load.atomic_append(spark, bad, target)
    assert target.count() == 5004


def test_backfill_replaces_named_days_only(spark, target):
    src = spark.createDataFrame(
        [(20, dt.date(2024, 2, 1)), (21, dt.date(2024, 3, 1)), (22, None)], "id bigint, cdate date"
    )
    aside = CatalogTarget(spark, target.name + "_undated")
    per_part = {r[0]: r[1] for r in load.replace_day_partitions(spark, src, target, set_aside=aside).collect()}
    assert per_part == {"20240201": 1, "20240301": 1}
    assert ids(target) == [1, 2, 3, 20, 21]
    assert [r.id for r in aside.read().collect()] == [22]


def test_strays_can_be_loaded_as_they_are(spark, target):
    stray = q(spark, Q + [(11, dt.date(2024, 2, 1), "20240201")])
    r = load.refresh(spark, stray, target, load.Scope.whole_partition("20240101"), load_strays=True)
    assert ids(target) == [4, 10, 11] and r.rows_written == 2


def test_incremental_copy_records_its_cutoff(spark):
    from tidemill.plans.incremental import CutoffLedger, copy_since

    db = scratch_database(spark, "incremental_test")
    src = spark.createDataFrame(
        [(1, dt.datetime(2024, 6, 1)), (2, dt.datetime(2024, 6, 2, 8)), (3, None), (4, dt.datetime(2024, 6, 3))],
        "id bigint, created timestamp_ntz",
    )
    target, ledger = CatalogTarget(spark, f"{db}.copied"), CutoffLedger(spark, f"{db}.cutoffs")
    n, nxt = copy_since(spark, src, target, "created", ledger, "orders", dt.datetime(2024, 6, 1))
    assert (n, nxt) == (2, dt.datetime(2024, 6, 3)) and ids(target) == [2, 4]
    assert copy_since(spark, src, target, "created", ledger, "orders", dt.datetime(2024, 6, 1)) == (0, dt.datetime(2024, 6, 3))
    assert ids(target) == [2, 4]
