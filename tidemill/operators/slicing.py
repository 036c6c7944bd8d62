"""Key-range slices for parallel reads and copies.

A slice is a half-open range ``[lower, upper)`` of an integer key.  Slices are
contiguous and together cover the key range, so every row falls in exactly
one slice.  Equal-width slices follow the key range; balanced slices follow
the key's distribution (approximate quantiles) so that each slice holds about
the same number of rows despite gaps and skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.tables import read_table

SLICES = 16
# Rank error of the quantile sketch, as a fraction of the row count.
QUANTILE_RELATIVE_ERROR = 1e-4


def key_range(df: DataFrame, key: str) -> tuple[int | None, int | None]:
    """Smallest and largest key: one aggregate row, computed from per-partition partial results."""
    r = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    return r["lo"], r["hi"]


def equal_width_bounds(lo: int, hi: int, n: int) -> list[tuple[int, int]]:
    """``n`` slices of width ceil((hi - lo + 1) / n) starting at ``lo``."""
    w = -(-(hi - lo + 1) // n)
    return [(lo + k * w, lo + (k + 1) * w) for k in range(n)]


def balanced_bounds(df: DataFrame, key: str, n: int, relative_error: float = QUANTILE_RELATIVE_ERROR) -> list[tuple[int, int]]:
    """``n`` contiguous slices cut at approximate key quantiles.

    The quantile sketch is merged from per-partition sketches; only the
    ``n - 1`` cut points reach the driver.
    """
    probs = [k / n for k in range(1, n)]
    stats = df.agg(
        F.min(key).alias("lo"),
        F.max(key).alias("hi"),
        F.percentile_approx(key, probs, int(1 / relative_error)).alias("cuts"),
    ).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return [(0, 1)] + [(1, 1)] * (n - 1)
    cuts = [min(max(int(c), lo), hi + 1) for c in stats["cuts"]]
    edges = [lo] + sorted(cuts) + [hi + 1]
    for i in range(1, len(edges)):
        edges[i] = max(edges[i], edges[i - 1])
    return [(edges[i], edges[i + 1]) for i in range(n)]


def slice_index(key: Column, bounds: list[tuple[int, int]]) -> Column:
    """Slice number of a key: how many slice starts after the first lie at or below it."""
    idx = F.lit(0)
    for lower, _ in bounds[1:]:
        idx = idx + F.when(key >= F.lit(lower), 1).otherwise(0)
    return idx.cast("int")


def rows_per_slice(spark: SparkSession, df: DataFrame, key: str, bounds: list[tuple[int, int]]) -> DataFrame:
    """Rows of ``df`` per slice, empty slices included."""
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(slice_index(F.col(key), bounds).alias("slice_no"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    spine = spark.createDataFrame(
        [(i, lo, hi) for i, (lo, hi) in enumerate(bounds)], "slice_no int, lower bigint, upper bigint"
    )
    return spine.join(counts, "slice_no", "left").select(
        "slice_no", "lower", "upper", F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows")
    )


def slice_coverage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per equal-width slice of the order-line key range; an empty table has one slice at 0 and empty ones after it."""
    lines = read_table(spark, tables_dir, "trade_order_lines").select("line_id")
    lo, hi = key_range(lines, "line_id")
    return rows_per_slice(spark, lines, "line_id", equal_width_bounds(lo or 0, hi or 0, SLICES))


SLICE_COVERAGE_CHECK_SQL = """
WITH r AS (SELECT min(line_id) AS lo, max(line_id) AS hi FROM trade_order_lines),
w AS (SELECT lo, CAST(ceil((hi - lo + 1) / 16.0) AS BIGINT) AS w FROM r),
s AS (SELECT CAST(k AS INTEGER) AS slice_no, lo + k * w AS lower, lo + (k + 1) * w AS upper FROM w, range(16) t(k))
SELECT s.slice_no, s.lower, s.upper,
       (SELECT count(*) FROM trade_order_lines l WHERE l.line_id >= s.lower AND l.line_id < s.upper) AS n_rows
FROM s
"""


def slice_bounds_balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen line_id slices holding about equal row counts."""
    lines = read_table(spark, tables_dir, "trade_order_lines").select("line_id")
    return rows_per_slice(spark, lines, "line_id", balanced_bounds(lines, "line_id", SLICES))


def slice_reconciliation(spark: SparkSession, source: DataFrame, target: DataFrame, key: str, bounds: list[tuple[int, int]]) -> DataFrame:
    """Rows per slice on both sides of a copy, so a gap or repeat shows up in the slice it came from."""
    s = rows_per_slice(spark, source, key, bounds).withColumnRenamed("n_rows", "source_rows")
    t = rows_per_slice(spark, target, key, bounds).select("slice_no", F.col("n_rows").alias("target_rows"))
    return s.join(t, "slice_no").withColumn(
        "status", F.when(F.col("source_rows") == F.col("target_rows"), F.lit("match")).otherwise(F.lit("mismatch"))
    )
