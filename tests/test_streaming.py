"""Streaming loads stopped and restarted as files keep landing; results equal a batch run."""

import datetime as dt
import decimal
import os
import tempfile

from pyspark.sql import functions as F

from tidemill.operators.rollup import day_store_item_rollup
from tidemill.plans.load import load_stamp
from tidemill.streaming import jobs
from tidemill.streaming.queries import late_day_refresh
from tidemill.targets.catalog import CatalogTarget
from tidemill.workspace import scratch_database

LINES = "line_id bigint, cdate date, store_id bigint, item_id bigint, amount decimal(18,2), update_time timestamp_ntz"
D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)


def line(i, day, store=1, item=1, amount="1.00"):
    amt = None if amount is None else decimal.Decimal(amount)
    return (i, day, store, item, amt, dt.datetime(2024, 3, 5, 10, 0, i % 60))


ARRIVALS = [
    [line(1, D1), line(2, D1, item=2), line(3, D2, amount=None), line(3, D2, amount=None)],
    [line(4, D1, amount="-0.50"), line(5, None), line(6, D3, store=2)],  # a late row of D1, an undated row
    [line(7, D2, amount="2.25"), line(1, D1)],  # a late row of D2 and an exact repeat
]


def land(spark, folder, rows):
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(folder)


def test_append_stream_exactly_once_across_restarts(spark):
    run = tempfile.mkdtemp(prefix="stream-append-")
    landing, out, ck = (os.path.join(run, p) for p in ("landing", "out", "ck"))
    schema = spark.createDataFrame([], LINES).schema
    seen = []
    for rows in ARRIVALS:
        land(spark, landing, rows)
        seen += rows
        jobs.run_to_end(jobs.append_stream(jobs.file_stream(spark, landing, schema, 1), out, ck))
        got, want = spark.read.parquet(out), spark.createDataFrame(seen, LINES)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    jobs.run_to_end(jobs.append_stream(jobs.file_stream(spark, landing, schema, 1), out, ck))
    assert spark.read.parquet(out).count() == len(seen)


def test_rollup_stream_counts_late_rows_once(spark):
    run = tempfile.mkdtemp(prefix="stream-rollup-")
    landing, ck = os.path.join(run, "landing"), os.path.join(run, "ck")
    name = f"{scratch_database(spark, 'stream_rollup_test')}.rollup"
    schema = spark.createDataFrame([], LINES).schema
    seen = []
    for rows in ARRIVALS:
        land(spark, landing, rows)
        seen += rows
        jobs.run_to_end(jobs.rollup_stream(spark, jobs.file_stream(spark, landing, schema, 1), name, ck))
        got = spark.table(name).select("cdate", "store_id", "item_id", "amount", "n_rows")
        want = day_store_item_rollup(spark.createDataFrame(seen, LINES), with_rows=True)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_day_refresh_replaces_touched_days_only(spark):
    run = tempfile.mkdtemp(prefix="stream-late-")
    landing, ck = os.path.join(run, "landing"), os.path.join(run, "ck")
    db = scratch_database(spark, "late_refresh_test")
    start = [
        ("20240301", D1, 9, 9, decimal.Decimal("5.00"), "old", dt.datetime(2024, 3, 1)),
        ("20240301", D2, 9, 8, decimal.Decimal("5.00"), "old", dt.datetime(2024, 3, 1)),  # misfiled
        ("20240310", dt.date(2024, 3, 10), 9, 9, decimal.Decimal("5.00"), "old", dt.datetime(2024, 3, 1)),
    ]
    spark.createDataFrame(
        start, "part string, cdate date, store_id bigint, item_id bigint, amount decimal(18,2), load_batch string, loaded_at timestamp_ntz"
    ).write.format("parquet").partitionBy("part").saveAsTable(f"{db}.mart")
    target = CatalogTarget(spark, f"{db}.mart")
    schema = spark.createDataFrame([], LINES).schema
    seen = []
    for rows in ARRIVALS:
        land(spark, landing, rows)
        seen += rows
        q = late_day_refresh(spark, jobs.file_stream(spark, landing, schema, 1), target, load_stamp("t"), ck, f"{db}.running")
        jobs.run_to_end(q)
    got = target.read().select("part", "cdate", "store_id", "item_id", "amount")
    roll = day_store_item_rollup(spark.createDataFrame(seen, LINES)).where(F.col("cdate").isNotNull())
    want = roll.select(F.date_format("cdate", "yyyyMMdd").alias("part"), "cdate", "store_id", "item_id", "amount").unionByName(
        spark.createDataFrame([("20240310", dt.date(2024, 3, 10), 9, 9, decimal.Decimal("5.00"))],
                              "part string, cdate date, store_id bigint, item_id bigint, amount decimal(18,2)")
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_records_stream_lands_each_record_once(spark):
    run = tempfile.mkdtemp(prefix="stream-records-")
    landing = os.path.join(run, "landing")
    schema_ddl = "record_id bigint, batch_id bigint, payload string"
    batches = [
        [(1, 1, '{"id":1,"name":"a","qty":2}'), (2, 1, '{"id": 2,')],  # made-up payloads; the second is cut off
        [(3, 2, '{"id":3,"qty":1.5}'), (4, 2, '{"name":"b"}')],
    ]
    schema = spark.createDataFrame([], schema_ddl).schema
    for rows in batches:
        spark.createDataFrame(rows, schema_ddl).coalesce(1).write.mode("append").parquet(landing)
        for q in jobs.records_stream(jobs.file_stream(spark, landing, schema, 1), os.path.join(run, "ok"),
                                     os.path.join(run, "bad"), os.path.join(run, "ck")):
            jobs.run_to_end(q)
    ok = sorted(tuple(r) for r in spark.read.parquet(os.path.join(run, "ok")).collect())
    bad = sorted(r.record_id for r in spark.read.parquet(os.path.join(run, "bad")).collect())
    assert ok == [(1, 1, 1, "a", 2), (4, 2, None, "b", None)]
    assert bad == [2, 3]


def test_append_stream_keeps_running_with_a_processing_time_trigger(spark):
    run = tempfile.mkdtemp(prefix="stream-running-")
    landing, out, ck = (os.path.join(run, p) for p in ("landing", "out", "ck"))
    schema = spark.createDataFrame([], LINES).schema
    land(spark, landing, ARRIVALS[0])
    q = jobs.append_stream(jobs.file_stream(spark, landing, schema), out, ck, {"processingTime": "1 second"})
    try:
        q.processAllAvailable()
        land(spark, landing, ARRIVALS[1])
        q.processAllAvailable()
        assert q.isActive
    finally:
        q.stop()
    assert spark.read.parquet(out).count() == len(ARRIVALS[0]) + len(ARRIVALS[1])
