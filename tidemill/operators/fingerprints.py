"""Proof that two tables hold the same rows, without joining them row by row.

Rows are dealt into buckets by a hash of all their values.  A bucket's fingerprint
is its row count with the sums of two independent 64-bit hashes, so it does not
depend on the order of the rows and a repeated row counts each time.  Each side
is read once and leaves one small row for each bucket; only buckets whose
fingerprints differ are compared row by row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.audit import reconciliation

BUCKETS = 4096
_HALVES = ("a", "b", "c", "d")


@dataclass(frozen=True)
class Comparison:
    source_rows: int
    target_rows: int
    missing_rows: int
    extra_rows: int

    @property
    def equal(self) -> bool:
        return not self.missing_rows and not self.extra_rows


def row_hash(df: DataFrame, seed: int) -> Column:
    """A 64-bit hash of all values; hashing skips NULLs, so which values are NULL is hashed too."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    return F.xxhash64(F.lit(seed), *columns, *[c.isNull() for c in columns])


def bucket_fingerprints(df: DataFrame, bucket: Column) -> DataFrame:
    """For each bucket: ``bucket, n`` and four sums of halves of the hashes, which cannot overflow below two billion rows in a bucket."""
    hashed = df.select(bucket.alias("bucket"), row_hash(df, 1).alias("x"), row_hash(df, 2).alias("y"))
    low = lambda c: F.col(c).bitwiseAND(0xFFFFFFFF)
    halves = (low("x"), F.shiftrightunsigned("x", 32), low("y"), F.shiftrightunsigned("y", 32))
    return hashed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(half).alias(name) for name, half in zip(_HALVES, halves)]
    )


def compare_tables(source: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> Comparison:
    """Rows of each side, and those without a counterpart on the other, repeats counted; NULL matches NULL.

    Both sides need the same column names; their order does not matter.
    """
    target = target.select(*[f"`{c}`" for c in source.columns])
    bucket = lambda df: F.pmod(row_hash(df, 1), F.lit(buckets))
    sides = [{r.bucket: r for r in bucket_fingerprints(side, bucket(side)).collect()} for side in (source, target)]  # a row for each bucket
    counts = [sum(r.n for r in side.values()) for side in sides]
    differing = [b for b in sides[0].keys() | sides[1].keys() if sides[0].get(b) != sides[1].get(b)]
    if not differing:
        return Comparison(*counts, 0, 0)
    within = lambda df: df.where(bucket(df).isin(differing))
    found = reconciliation(within(source), within(target), source.columns).first()
    return Comparison(*counts, found.missing, found.extra)
