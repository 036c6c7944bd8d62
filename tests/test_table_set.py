"""Copied tables are proven complete; differences are found exactly."""

import datetime as dt
import decimal
import random

from tidemill.operators.fingerprints import Comparison, compare_tables
from tidemill.plans import table_set
from tidemill.plans.table_set import copy_tables
from tidemill.workspace import scratch_database

SCHEMA = "id long, txt string, amt decimal(18,2), at timestamp_ntz, tags array<string>, `a b` double"


def row(i):
    return (i, f"text {i} ", decimal.Decimal(i) / 100, dt.datetime(2024, 1, 1, microsecond=i), ["x", None], i / 3)


def test_comparison_counts_copies_and_nulls(spark):
    rows = [row(i) for i in range(200)] + [row(1), (None, "a", None, None, None, None), (None, None, None, None, None, None)]
    source = spark.createDataFrame(rows, SCHEMA)
    shuffled = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA).repartition(5)
    assert compare_tables(source, shuffled.select("a b", "txt", "id", "amt", "at", "tags")) == Comparison(203, 203, 0, 0)
    # a copy less, a blank less, a NULL in another column, and two rows more
    changed = [r for r in rows if r != row(1)] + [row(1), (5, "text 5", *row(5)[2:]), row(7), row(7), ("a" and None, None, decimal.Decimal(1), None, None, None)]
    changed.remove(row(5))
    changed.remove((None, "a", None, None, None, None))
    for buckets in (1, 4096):
        assert compare_tables(source, spark.createDataFrame(changed, SCHEMA), buckets) == Comparison(203, 204, 3, 4)
    assert compare_tables(source.limit(0), source.limit(0)) == Comparison(0, 0, 0, 0)


def test_each_table_has_its_own_outcome(spark, monkeypatch):
    here, there = scratch_database(spark, "here"), scratch_database(spark, "there")
    spark.range(10).write.saveAsTable(f"{here}.fine")
    spark.range(10).write.saveAsTable(f"{here}.taken")
    spark.range(10).write.saveAsTable(f"{here}.cut")
    spark.range(3).write.saveAsTable(f"{there}.taken")
    plain = table_set.compare_tables
    monkeypatch.setattr(table_set, "compare_tables", lambda s, t: plain(s, t.where("id > 1")) if t.count() == 10 and s.count() == 10 and "cut" in t.inputFiles()[0] else plain(s, t))
    got = {r.table_name: r for r in copy_tables(spark, lambda n: spark.table(f"{here}.{n}"), ["fine", "taken", "cut", "missing", "fine"], there).collect()}
    assert {n: (r.status, r.source_rows, r.target_rows, r.missing_rows, r.extra_rows) for n, r in got.items()} == {
        "fine": ("success", 10, 10, 0, 0), "taken": ("error", None, None, None, None), "cut": ("error", 10, 8, 2, 0), "missing": ("error", None, None, None, None),
    }
    assert "already exists" in got["taken"].error_message and spark.table(f"{there}.taken").count() == 3
    assert not spark.catalog.tableExists(f"{there}.missing")
