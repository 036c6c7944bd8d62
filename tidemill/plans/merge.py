"""Keyed merges of newly arrived row versions into a target table.

A keyed target may be partitioned by a hash bucket of its key
(``key_bucket(key, buckets)``).  A merge then reads and rewrites only the
buckets its changes touch, so its cost follows the size of the changes and
not the size of the table; without buckets the whole table is rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.versions import merge_versions
from tidemill.targets.catalog import CatalogTarget, StageArea

BUCKET_COLUMN = "key_bucket"


def key_bucket(key: Column, buckets: int) -> Column:
    """A stable bucket number in [0, buckets) for a key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def create_bucketed_table(df: DataFrame, table: str, key: str, buckets: int) -> CatalogTarget:
    """Save rows as a keyed table partitioned by the key's bucket."""
    df.withColumn(BUCKET_COLUMN, key_bucket(F.col(key), buckets)).hint("rebalance", BUCKET_COLUMN).write.format(
        "parquet"
    ).partitionBy(BUCKET_COLUMN).saveAsTable(table)
    return CatalogTarget(df.sparkSession, table, partition_column=BUCKET_COLUMN)


def merge_into(
    spark: SparkSession,
    target: CatalogTarget,
    changes: DataFrame,
    key: str = "line_id",
    version: str = "update_time",
    buckets: int | None = None,
) -> int:
    """Insert new keys and replace rows whose incoming version is later; stale changes are ignored.

    With a bucket-partitioned target (``buckets`` given), only the touched
    buckets are read, merged and replaced, in one statement.  Otherwise the
    merged table is staged in full and replaces the target.  Either way a stop
    leaves the old or the merged rows, and a re-run merges to the same rows.
    Returns the rows written.
    """
    area = StageArea(spark, "merge")
    try:
        with target.alone():
            if buckets is None:
                merged = merge_versions(target.read(), target.align(changes), key, version)
                staged = area.stage(merged, "merged")
                target.overwrite_from(staged)
                return staged.rows
            incoming = changes.withColumn(BUCKET_COLUMN, key_bucket(F.col(key), buckets))
            current = target.in_partitions(target.touched_by(incoming))
            merged = merge_versions(current, target.align(incoming), key, version)
            staged = area.stage(target.align(merged), "merged")
            target.overwrite_named_partitions_from(staged.table)
            return staged.rows
    finally:
        area.close()
