"""Streaming loads of arriving order lines and record batches.

Progress lives in checkpoint folders in the shared folder, so a stopped job
resumes from its last committed micro-batch.  Each sink is exactly-once:

* appends go to a file sink, whose commit log lists the files of every
  committed batch, so a replayed batch never adds rows twice;
* running totals live in Spark's state store; each micro-batch rewrites only
  the day partitions it touched, from a staged copy, so replaying a batch
  writes the same rows again.

Late rows need no watermark: totals of every day stay open, which keeps one
state entry per (day, store, item), a bound set by the business, not by
the number of rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemill.functions.dates import compact_day
from tidemill.operators.rollup import AMOUNT_TYPE, ROLLUP_KEYS
from tidemill.sources.records import split_records
from tidemill.targets.catalog import CatalogTarget, StageArea

ROLLUP_SCHEMA = "cdate date, store_id bigint, item_id bigint, amount decimal(18,2), n_rows bigint, part string"


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in a folder (or matching a glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        # a single file is watched through a one-file glob, since a plain file path cannot be a stream's base folder
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def _trigger(writer, trigger: dict | None):
    """Process what has arrived and stop (the default), or e.g. ``{"processingTime": "1 minute"}`` to keep running."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- appends

def append_stream(stream: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every arriving row to a Parquet folder exactly once."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


# ---------------------------------------------------------------- running rollup

def rollup_table(spark: SparkSession, name: str) -> CatalogTarget:
    """The running rollup table, partitioned by day (NULL days in one partition of their own)."""
    if not spark.catalog.tableExists(name):
        spark.createDataFrame([], ROLLUP_SCHEMA).write.format("parquet").partitionBy("part").saveAsTable(name)
    return CatalogTarget(spark, name)


def upsert_rollup(spark: SparkSession, rollup: CatalogTarget, updated: DataFrame) -> list[str | None]:
    """Write updated running totals into their day partitions; returns the touched partitions, one value for each day."""
    area = StageArea(spark, "rollup_batch")
    try:
        # a batch is computed once, here
        updated = spark.table(area.stage(updated, "totals").table)
        parts = rollup.touched_by(updated)
        if not parts:
            return parts
        current = rollup.in_partitions(parts)
        cond = None
        for k in ROLLUP_KEYS:
            eq = current[k].eqNullSafe(updated[k])
            cond = eq if cond is None else cond & eq
        kept = current.join(updated, cond, "left_anti")
        staged = area.stage(rollup.align(kept.unionByName(updated.select(*kept.columns))), "days")
        rollup.overwrite_named_partitions_from(staged.table)
        return parts
    finally:
        area.close()


def running_totals(stream: DataFrame) -> DataFrame:
    """Per (day, store, item): exact amount total and row count of every row seen so far."""
    return (
        stream.groupBy(*ROLLUP_KEYS)
        .agg(F.sum("amount").cast(AMOUNT_TYPE).alias("amount"), F.count(F.lit(1)).alias("n_rows"))
        .withColumn("part", compact_day(F.col("cdate")))
    )


def rollup_stream(
    spark: SparkSession, stream: DataFrame, rollup_name: str, checkpoint: str, publish=None, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the running rollup table current; ``publish(batch_parts)`` runs after each batch."""
    rollup = rollup_table(spark, rollup_name)

    def each_batch(updated: DataFrame, batch_id: int) -> None:
        parts = upsert_rollup(spark, rollup, updated)
        if parts and publish is not None:
            publish(parts)
        rollup.clean_up()

    writer = (
        running_totals(stream)
        .writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def publish_days(spark: SparkSession, rollup: CatalogTarget, target: CatalogTarget, fill: dict):
    """A publisher that replaces each touched day partition of ``target`` with the day's running totals.

    Totals of undated rows stay in the rollup table (set aside) and load nowhere.
    """

    def publish(parts: list[str | None]) -> None:
        rows = rollup.in_partitions([part for part in parts if part is not None]).drop("n_rows")
        area = StageArea(spark, "publish_days")
        try:
            staged = area.stage(target.align(rows, fill), "days")
            target.overwrite_named_partitions_from(staged.table)
            target.clean_up()
        finally:
            area.close()

    return publish


# ---------------------------------------------------------------- record batches

def records_stream(
    stream: DataFrame, target_folder: str, quarantine_folder: str, checkpoints: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Typed records to the target and rejected payloads to a quarantine, each exactly once.

    The two outputs are two file-sink queries over the same source, each with
    its own checkpoint, so either can be replayed without touching the other.
    """
    good, bad = split_records(stream, "payload", ["record_id", "batch_id"])
    return [
        append_stream(good, target_folder, os.path.join(checkpoints, "loaded"), trigger),
        append_stream(bad, quarantine_folder, os.path.join(checkpoints, "rejected"), trigger),
    ]
