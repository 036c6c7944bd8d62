"""Copying a large table in bounded, resumable slices, from one scan of the source.

The key range is cut once into slices of about equal row counts.  One job then
reads the source and writes every slice to a folder of its own beside the target.
After that each slice is committed by itself: the target, which is partitioned by
slice number, gets the folder as a partition.  This is one catalog change, so a
slice is in the target as a whole or not at all, and nothing is copied twice.

A ledger table holds the plan, the folder and the committed slices.  A stopped
copy is started again with the same ledger.  If it stopped during the scan, the
scan runs again; after it, only the slices that the target lacks are committed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.slicing import balanced_bounds, slice_index
from tidemill.targets.catalog import CatalogTarget, quote

SLICE_COLUMN = "copy_slice"
LEDGER_SCHEMA = "slice_no int, lower bigint, upper bigint, rows bigint, state string, folder string, at timestamp_ntz"


class SliceLedger:
    """Plan and progress of one sliced copy, kept in a catalog database."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database
        self.table = f"{database}.copy_ledger"

    def entries(self, state: str) -> list:
        """The slices in a state, by number: at most one row for each."""
        if not self.spark.catalog.tableExists(self.table):
            return []
        return self.spark.table(self.table).where(F.col("state") == state).dropDuplicates(["slice_no"]).orderBy("slice_no").collect()

    def record(self, state: str, slices: list[tuple]) -> None:
        """Add ``(slice_no, lower, upper, rows, folder)`` in a state; all of them become visible together."""
        rows = [(*s[:4], state, s[4], dt.datetime.now()) for s in slices]
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.format("parquet").mode("append").saveAsTable(self.table)

    def plan(self) -> list[tuple[int, int, int]]:
        return [(r.slice_no, r.lower, r.upper) for r in self.entries("planned")]

    def done(self) -> dict[int, int]:
        return {r.slice_no: r.rows for r in self.entries("committed")}


def sliced_table(like: DataFrame, name: str) -> CatalogTarget:
    """A new empty table for a sliced copy: the columns of ``like``, partitioned by slice."""
    like.limit(0).withColumn(SLICE_COLUMN, F.lit(0)).write.format("parquet").partitionBy(SLICE_COLUMN).saveAsTable(name)
    return CatalogTarget(like.sparkSession, name, partition_column=SLICE_COLUMN)


def _write_slices(source: DataFrame, target: CatalogTarget, key: str, ledger: SliceLedger) -> None:
    """Read the source once and write each slice apart; the ledger then knows where, and how many rows each has."""
    plan = ledger.plan()
    number = slice_index(F.col(f"`{key}`"), [(lower, upper) for _, lower, upper in plan])
    folder, name = f"{target.folder()}/_loads/{uuid.uuid4().hex[:12]}", f"{target.name}__slices_{uuid.uuid4().hex[:12]}"
    try:
        # a key without a value belongs to the first slice
        written = target.write_like(name, source.withColumn(SLICE_COLUMN, F.coalesce(number, F.lit(0))), folder)
        counts = dict(target.spark.table(name).groupBy(SLICE_COLUMN).count().collect())
        places = {int(value): place for value, place in target.partitions(name).items()}
    finally:
        target.spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    if sum(counts.values()) != written:
        raise RuntimeError(f"{sum(counts.values())} rows are in the slices, but {written} were written")
    ledger.record("written", [(k, lower, upper, counts.get(k, 0), places.get(k)) for k, lower, upper in plan])


def sliced_copy(
    spark: SparkSession, source: DataFrame, target: CatalogTarget, key: str, ledger: SliceLedger, slices: int = 16, max_slices: int | None = None
) -> DataFrame | None:
    """Copy ``source`` into the empty ``target`` (see ``sliced_table``); returns rows per slice once complete.

    ``max_slices`` bounds the slices that this call commits, for example to look at them before the rest follows; the call
    returns None while slices remain.
    """
    if not ledger.plan():
        ledger.record("planned", [(k, lower, upper, None, None) for k, (lower, upper) in enumerate(balanced_bounds(source, key, slices))])
    if not ledger.entries("written"):
        _write_slices(source, target, key, ledger)
    done, committed = ledger.done(), 0
    for s in ledger.entries("written"):
        if s.slice_no in done:
            continue
        if max_slices is not None and committed >= max_slices:
            return None
        if s.folder:  # a slice without rows has none
            target.add_partition(str(s.slice_no), s.folder)
        ledger.record("committed", [(s.slice_no, s.lower, s.upper, s.rows, s.folder)])
        committed += 1
    rows = [(s.slice_no, s.lower, s.upper, s.rows) for s in ledger.entries("committed")]
    return spark.createDataFrame(rows, "slice_no int, lower bigint, upper bigint, n_rows bigint")
