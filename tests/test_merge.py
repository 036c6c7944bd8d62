"""Keyed merges: the latest version wins, re-runs change nothing, untouched buckets are not rewritten."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemill.operators.versions import latest_versions
from tidemill.plans.merge import create_bucketed_table, merge_into
from tidemill.targets.catalog import CatalogTarget
from tidemill.workspace import scratch_database

SCHEMA = "line_id bigint, qty bigint, update_time timestamp_ntz"
T0 = dt.datetime(2024, 4, 1)


def versions(n_lines: int, step: int):
    return [(i, i * 10 + step, T0 + dt.timedelta(hours=step)) for i in range(n_lines)]


def table_files(spark, name):
    loc = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r[0] == "Location"][0][1]
    root = loc.replace("file:", "")
    out = {}
    for d, _, files in os.walk(root):
        for f in files:
            if f.endswith(".parquet"):
                out[os.path.join(d, f)] = os.path.getmtime(os.path.join(d, f))
    return out


def test_bucketed_merge_rewrites_touched_buckets_only(spark):
    base = spark.createDataFrame(versions(200, 0), SCHEMA)
    name = f"{scratch_database(spark, 'merge_test')}.lines"
    target = create_bucketed_table(base, name, "line_id", 8)
    before = table_files(spark, name)
    # two newer versions of line 3, a stale version of line 4, and a new line
    changes = spark.createDataFrame(
        [(3, 1, T0 + dt.timedelta(hours=1)), (3, 2, T0 + dt.timedelta(hours=2)), (4, 99, T0 - dt.timedelta(hours=1)), (500, 5, T0)],
        SCHEMA,
    )
    merge_into(spark, target, changes, buckets=8)
    got = {r.line_id: r.qty for r in target.read().collect()}
    assert len(got) == 201 and got[3] == 2 and got[4] == 40 and got[500] == 5
    after = table_files(spark, name)
    kept = [f for f in before if f in after and after[f] == before[f]]
    assert kept, "every bucket was rewritten"
    merge_into(spark, target, changes, buckets=8)
    assert {r.line_id: r.qty for r in target.read().collect()} == got


def test_merge_in_any_grouping_gives_the_latest_versions(spark):
    all_rows = versions(50, 0) + versions(30, 1) + versions(10, 2) + versions(10, 2)
    name = f"{scratch_database(spark, 'merge_test')}.plain"
    spark.createDataFrame(versions(50, 0), SCHEMA).write.format("parquet").saveAsTable(name)
    target = CatalogTarget(spark, name)
    merge_into(spark, target, spark.createDataFrame(versions(10, 2) + versions(10, 2), SCHEMA))
    merge_into(spark, target, spark.createDataFrame(versions(30, 1), SCHEMA))
    want = latest_versions(spark.createDataFrame(all_rows, SCHEMA))
    got = target.read()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.where(F.col("line_id") == 5).first().qty == 52
