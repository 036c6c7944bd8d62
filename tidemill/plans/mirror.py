"""Keeping a copy in line with a source that does not say what changed.

The copy is partitioned by a hash bucket of its key.  Both sides leave a small
fingerprint for each bucket, so only buckets that differ are compared row by row,
and only these are replaced, all in one catalog change.  Rows that are gone from
the source go from the copy too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.fingerprints import bucket_fingerprints
from tidemill.plans.merge import BUCKET_COLUMN, key_bucket
from tidemill.targets.catalog import CatalogTarget, StageArea
from tidemill.workspace import scratch_database


def changed_keys(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """``key, change`` for every key whose rows differ: ``insert``, ``delete`` or ``update``.  Keys are unique on both sides; NULL equals NULL."""
    row = F.struct(*[F.col(f"`{c}`") for c in source.columns])
    s, c = source.select(F.col(key).alias("s_key"), row.alias("s")), copy.select(F.col(key).alias("c_key"), row.alias("c"))
    change = F.when(F.col("c").isNull(), "insert").when(F.col("s").isNull(), "delete").otherwise("update")
    joined = s.join(c, F.col("s_key").eqNullSafe(F.col("c_key")), "full_outer").where("NOT s <=> c")
    return joined.select(F.coalesce("s_key", "c_key").alias(key), change.alias("change"))


def mirror(spark: SparkSession, source: DataFrame, copy: CatalogTarget, key: str, buckets: int = 16) -> DataFrame:
    """Make the copy (see ``merge.create_bucketed_table``) hold exactly the source's rows; returns every change made.

    The new rows are proven equal to the source before they are published.  A run that fails leaves the copy as it was, and one
    without differences changes nothing.
    """
    columns = source.columns
    bucket = key_bucket(F.col(key), buckets)
    prints = lambda rows: {r.bucket: r for r in bucket_fingerprints(rows.select(*columns), bucket).collect()}  # a row for each bucket
    changes = f"{scratch_database(spark, 'mirror')}.changes"
    area = StageArea(spark, "mirror")
    try:
        with copy.alone():
            wanted, present = prints(source), prints(copy.read())
            differing = sorted(b for b in wanted.keys() | present.keys() if wanted.get(b) != present.get(b))
            rows = source.where(bucket.isin(differing)).withColumn(BUCKET_COLUMN, bucket)
            staged = area.stage(copy.align(rows), "rows")
            new = spark.table(staged.table)
            if prints(new) != {b: wanted[b] for b in differing if b in wanted}:
                raise RuntimeError("the source changed while it was read")
            changed_keys(new.select(*columns), copy.in_partitions(differing).select(*columns), key).write.saveAsTable(changes)
            if differing:
                copy.overwrite_named_partitions_from(staged.table, also=[str(b) for b in differing])
        return spark.table(changes)
    finally:
        area.close()
