"""The streaming jobs run over a folder of tables, each to completion (available-now triggers)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators.rollup import DAILY_SALES_ROLLUP_SQL
from tidemill.streaming import jobs
from tidemill.tables import read_table, table_path
from tidemill.targets.catalog import CatalogTarget
from tidemill.workspace import new_run_folder, scratch_database


def _lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = read_table(spark, tables_dir, "trade_order_lines").schema
    return jobs.file_stream(spark, table_path(tables_dir, "trade_order_lines"), schema)


def stream_append_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving order lines appended to a target folder exactly once."""
    run = new_run_folder(spark, "stream_append")
    folder = os.path.join(run, "order_lines")
    jobs.run_to_end(jobs.append_stream(_lines_stream(spark, tables_dir), folder, os.path.join(run, "checkpoint")))
    return spark.read.parquet(folder)


def stream_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running per-day, store and item totals once every arrived line is processed."""
    run = new_run_folder(spark, "stream_rollup")
    name = f"{scratch_database(spark, 'stream_rollup')}.daily_rollup"
    jobs.run_to_end(jobs.rollup_stream(spark, _lines_stream(spark, tables_dir), name, os.path.join(run, "checkpoint")))
    return spark.table(name).select("cdate", "store_id", "item_id", "amount", "n_rows")


def stream_records_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving JSON records loaded as typed rows, rejected ones quarantined, each exactly once."""
    run = new_run_folder(spark, "stream_records")
    schema = read_table(spark, tables_dir, "record_batches").schema
    stream = jobs.file_stream(spark, table_path(tables_dir, "record_batches"), schema)
    target, rejected = os.path.join(run, "records"), os.path.join(run, "rejected")
    for q in jobs.records_stream(stream, target, rejected, os.path.join(run, "checkpoints")):
        jobs.run_to_end(q)
    return spark.read.parquet(target)


def late_day_refresh(
    spark: SparkSession,
    stream: DataFrame,
    target: CatalogTarget,
    fill: dict,
    checkpoint: str,
    rollup_name: str,
    trigger: dict | None = None,
):
    """Reload every day partition of ``target`` that newly arrived lines touch."""
    rollup = jobs.rollup_table(spark, rollup_name)
    publish = jobs.publish_days(spark, rollup, target, fill)
    return jobs.rollup_stream(spark, stream, rollup_name, checkpoint, publish, trigger)


STREAM_APPEND_ORDER_LINES_SQL = "SELECT * FROM trade_order_lines"
# the maintained totals equal the batch rollup of every arrived line
STREAM_DAILY_ROLLUP_SQL = DAILY_SALES_ROLLUP_SQL
