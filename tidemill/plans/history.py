"""A history table: every version of a row with the period in which it was valid.

Versions may arrive in any order and more than once.  A load adds the versions that
are new and works out the periods of the keys it touches again, so a late version
splits the period it falls into.  The table is partitioned by a hash bucket of the
key: a load reads and replaces the buckets it touches, in one catalog change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.plans.merge import BUCKET_COLUMN, create_bucketed_table, key_bucket
from tidemill.targets.catalog import CatalogTarget, StageArea

PERIOD = ["valid_from", "valid_to", "is_current"]


def with_periods(versions: DataFrame, key: str, version: str = "valid_from") -> DataFrame:
    """One row per key and version, valid from its own time until that of the next version.

    Rows equal in both are copies; where they differ all the same, the greatest row stays, so the order of loads has no say.
    """
    rest = [c for c in versions.columns if c not in (key, version, *PERIOD)]
    once = versions.groupBy(key, F.col(version).alias("valid_from")).agg(F.max(F.struct(*rest)).alias("row"))
    valid_to = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return once.withColumn("valid_to", valid_to).select(key, "row.*", *PERIOD[:2], F.col("valid_to").isNull().alias("is_current"))


def create_history(versions: DataFrame, table: str, key: str, version: str, buckets: int = 16) -> CatalogTarget:
    """A new history table of the given versions (their columns, with ``version`` as ``valid_from``)."""
    return create_bucketed_table(with_periods(versions, key, version), table, key, buckets)


def add_versions(spark: SparkSession, history: CatalogTarget, versions: DataFrame, key: str, version: str, buckets: int = 16) -> int:
    """Add versions to a history table of so many buckets; returns the rows written.  A run that fails leaves the table as it was."""
    arriving = versions.withColumnRenamed(version, "valid_from").withColumn(BUCKET_COLUMN, key_bucket(F.col(key), buckets))
    area = StageArea(spark, "history")
    try:
        with history.alone():
            known = history.in_partitions(history.touched_by(arriving)).drop("valid_to", "is_current")
            merged = with_periods(known.unionByName(arriving.select(*known.columns)), key)
            staged = area.stage(history.align(merged), "periods")
            history.overwrite_named_partitions_from(staged.table)
        return staged.rows
    finally:
        area.close()
