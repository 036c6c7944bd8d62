"""Load audits: profiles of a target's partitions, repeats, misfiled rows,
late arrivals, multiset comparison of a source with a target scope, and
order totals that disagree with their lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.dates import compact_day
from tidemill.operators.rollup import AMOUNT_TYPE, day_store_item_rollup, exact_amount_sum
from tidemill.operators.versions import latest_versions
from tidemill.tables import read_table

AUDIT_DAY = dt.date(2024, 3, 15)
AUDIT_PART = "20240315"
RERUN_WATERMARK = "2024-04-01 00:00:00"
COMPARED = ["cdate", "store_id", "item_id", "amount"]


# ---------------------------------------------------------------- target profiles

def misfiled_rows(target: DataFrame) -> DataFrame:
    """Rows whose business date is NULL or does not match the partition they are filed in."""
    reason = F.when(F.col("cdate").isNull(), F.lit("null_date")).when(
        compact_day(F.col("cdate")) != F.col("part"), F.lit("other_date")
    )
    return target.withColumn("reason", reason).where(F.col("reason").isNotNull())


def misfiled_partition_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target rows filed in a partition their date does not name."""
    return misfiled_rows(read_table(spark, tables_dir, "mart_store_item_day"))


MISFILED_PARTITION_ROWS_SQL = """
SELECT *, CASE WHEN cdate IS NULL THEN 'null_date' ELSE 'other_date' END AS reason
FROM mart_store_item_day WHERE cdate IS NULL OR strftime(cdate, '%Y%m%d') <> part
"""


def repeated_rows(df: DataFrame) -> DataFrame:
    """Distinct rows stored two or more times, with their number of copies (NULL matches NULL)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def duplicate_rows_in_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored more than once in the target, as left by a load appended twice."""
    return repeated_rows(read_table(spark, tables_dir, "mart_store_item_day"))


DUPLICATE_ROWS_IN_TARGET_SQL = """
SELECT part, cdate, store_id, item_id, amount, load_batch, loaded_at, count(*) AS copies
FROM mart_store_item_day GROUP BY ALL HAVING count(*) >= 2
"""


def partition_profile(target: DataFrame) -> DataFrame:
    """Per partition: rows, undated rows, rows of other dates and the date range."""
    other = F.col("cdate").isNotNull() & (compact_day(F.col("cdate")) != F.col("part"))
    return target.groupBy("part").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("cdate").isNull()).alias("n_null_cdate"),
        F.count_if(other).alias("n_other_date"),
        F.min("cdate").alias("min_cdate"),
        F.max("cdate").alias("max_cdate"),
    )


def partition_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every partition of the target."""
    return partition_profile(read_table(spark, tables_dir, "mart_store_item_day"))


PARTITION_ROW_COUNTS_SQL = """
SELECT part, count(*) AS n_rows, count(*) FILTER (WHERE cdate IS NULL) AS n_null_cdate,
       count(*) FILTER (WHERE cdate IS NOT NULL AND strftime(cdate, '%Y%m%d') <> part) AS n_other_date,
       min(cdate) AS min_cdate, max(cdate) AS max_cdate
FROM mart_store_item_day GROUP BY part
"""


# ---------------------------------------------------------------- arrivals

def late_arrivals(lines: DataFrame) -> DataFrame:
    """Per business day: rows written at the till after their day, and the largest lag in days."""
    lag = F.datediff(F.to_date("create_time"), F.col("cdate"))
    return (
        lines.where(F.col("cdate").isNotNull())
        .select("cdate", lag.alias("lag"))
        .where(F.col("lag") > 0)
        .groupBy("cdate")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max("lag").cast("int").alias("max_lag_days"))
    )


def late_rows_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many order lines arrived after their day, and how late the latest came."""
    return late_arrivals(read_table(spark, tables_dir, "trade_order_lines"))


LATE_ROWS_BY_DAY_SQL = """
SELECT cdate, count(*) AS late_rows, CAST(max(CAST(create_time AS DATE) - cdate) AS INTEGER) AS max_lag_days
FROM trade_order_lines WHERE cdate IS NOT NULL AND CAST(create_time AS DATE) > cdate GROUP BY cdate
"""


def changed_days(lines: DataFrame, watermark: str) -> DataFrame:
    """Loaded days (before the watermark's day) with rows changed after the watermark."""
    ts = F.lit(watermark).cast("timestamp_ntz")
    return (
        lines.where((F.col("cdate") < F.to_date(ts)) & (F.col("update_time") > ts))
        .groupBy("cdate")
        .agg(F.count(F.lit(1)).alias("changed_rows"))
        .select("cdate", compact_day(F.col("cdate")).alias("part"), "changed_rows")
    )


def days_to_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business days whose partitions must be reloaded because rows changed after the last load."""
    return changed_days(read_table(spark, tables_dir, "trade_order_lines"), RERUN_WATERMARK)


DAYS_TO_RERUN_SQL = """
SELECT cdate, strftime(cdate, '%Y%m%d') AS part, count(*) AS changed_rows FROM trade_order_lines
WHERE cdate < DATE '2024-04-01' AND update_time > TIMESTAMP '2024-04-01 00:00:00' GROUP BY cdate
"""


# ---------------------------------------------------------------- source versus target

def copies_per_row(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def copy_counts(source: DataFrame, target: DataFrame, columns: list[str]) -> DataFrame:
    """Every distinct row of either side with its number of copies on each side (NULL matches NULL).

    Both sides are aggregated before the join, so the join moves one row per
    distinct value, not one per copy.
    """
    s = copies_per_row(source.select(*columns), columns, "in_source").alias("s")
    t = copies_per_row(target.select(*columns), columns, "in_target").alias("t")
    cond = None
    for c in columns:
        eq = F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))
        cond = eq if cond is None else cond & eq
    return s.join(t, cond, "full_outer").select(
        *[F.coalesce(F.col(f"s.{c}"), F.col(f"t.{c}")).alias(c) for c in columns],
        F.coalesce(F.col("in_source"), F.lit(0)).alias("in_source"),
        F.coalesce(F.col("in_target"), F.lit(0)).alias("in_target"),
    )


def multiset_diff(source: DataFrame, target: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows whose number of copies differs between the sides."""
    return copy_counts(source, target, columns).where(F.col("in_source") != F.col("in_target"))


def reconciliation(source: DataFrame, target: DataFrame, columns: list[str]) -> DataFrame:
    """One row: source and target row counts, missing and extra copies, and a status."""
    counts = copy_counts(source, target, columns).agg(
        F.sum("in_source").alias("rows_source"),
        F.sum("in_target").alias("rows_target"),
        F.sum(F.greatest(F.col("in_source") - F.col("in_target"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("in_target") - F.col("in_source"), F.lit(0))).alias("extra"),
    )
    filled = counts.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts.columns])
    return filled.withColumn(
        "status",
        F.when((F.col("missing") == 0) & (F.col("extra") == 0), F.lit("consistent")).otherwise(F.lit("inconsistent")),
    )


def _day_source_and_scope(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, tables_dir, "trade_order_lines")
    source = day_store_item_rollup(lines, AUDIT_DAY)
    scope = read_table(spark, tables_dir, "mart_store_item_day").where(F.col("part") == AUDIT_PART)
    return source, scope


def reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the target partition holds exactly the day's source rows."""
    source, scope = _day_source_and_scope(spark, tables_dir)
    return reconciliation(source, scope, COMPARED)


_DAY_SOURCE_SQL = """
s AS (SELECT cdate, store_id, item_id, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
      FROM trade_order_lines WHERE cdate = DATE '2024-03-15' GROUP BY cdate, store_id, item_id),
sc AS (SELECT cdate, store_id, item_id, amount, count(*) AS n FROM s GROUP BY ALL),
tc AS (SELECT cdate, store_id, item_id, amount, count(*) AS n FROM mart_store_item_day
       WHERE part = '20240315' GROUP BY ALL),
d AS (SELECT coalesce(sc.cdate, tc.cdate) AS cdate, coalesce(sc.store_id, tc.store_id) AS store_id,
             coalesce(sc.item_id, tc.item_id) AS item_id, coalesce(sc.amount, tc.amount) AS amount,
             coalesce(sc.n, 0) AS in_source, coalesce(tc.n, 0) AS in_target
      FROM sc FULL OUTER JOIN tc ON sc.cdate IS NOT DISTINCT FROM tc.cdate
        AND sc.store_id IS NOT DISTINCT FROM tc.store_id AND sc.item_id IS NOT DISTINCT FROM tc.item_id
        AND sc.amount IS NOT DISTINCT FROM tc.amount)
"""

RECONCILE_SQL = (
    "WITH" + _DAY_SOURCE_SQL + """
SELECT (SELECT count(*) FROM s) AS rows_source,
       (SELECT count(*) FROM mart_store_item_day WHERE part = '20240315') AS rows_target,
       CAST(coalesce(sum(greatest(in_source - in_target, 0)), 0) AS BIGINT) AS missing,
       CAST(coalesce(sum(greatest(in_target - in_source, 0)), 0) AS BIGINT) AS extra,
       CASE WHEN coalesce(sum(abs(in_source - in_target)), 0) = 0 THEN 'consistent' ELSE 'inconsistent' END AS status
FROM d
"""
)


def diff_source_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact rows that differ between the day's source and its target partition."""
    source, scope = _day_source_and_scope(spark, tables_dir)
    return multiset_diff(source, scope, COMPARED)


DIFF_SOURCE_TARGET_SQL = "WITH" + _DAY_SOURCE_SQL + "SELECT * FROM d WHERE in_source <> in_target"


def rows_per_partition(source_rollup: DataFrame, target: DataFrame) -> DataFrame:
    """Per day partition: rollup rows the source would load against rows the target holds."""
    s = (
        source_rollup.where(F.col("cdate").isNotNull())
        .groupBy(compact_day(F.col("cdate")).alias("part"))
        .agg(F.count(F.lit(1)).alias("source_rows"))
    )
    t = target.groupBy("part").agg(F.count(F.lit(1)).alias("target_rows"))
    return (
        s.join(t, "part", "full_outer")
        .select(
            "part",
            F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
            F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
        )
        .withColumn("diff", F.col("target_rows") - F.col("source_rows"))
        .withColumn("status", F.when(F.col("diff") == 0, F.lit("match")).otherwise(F.lit("mismatch")))
    )


def reconcile_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rollup rows against target rows for every day partition."""
    rollup = day_store_item_rollup(read_table(spark, tables_dir, "trade_order_lines"))
    return rows_per_partition(rollup, read_table(spark, tables_dir, "mart_store_item_day"))


RECONCILE_BY_PARTITION_SQL = """
WITH s AS (SELECT strftime(cdate, '%Y%m%d') AS part, count(*) AS source_rows FROM
            (SELECT DISTINCT cdate, store_id, item_id FROM trade_order_lines WHERE cdate IS NOT NULL) GROUP BY 1),
t AS (SELECT part, count(*) AS target_rows FROM mart_store_item_day GROUP BY part)
SELECT coalesce(s.part, t.part) AS part, coalesce(source_rows, 0) AS source_rows,
       coalesce(target_rows, 0) AS target_rows, coalesce(target_rows, 0) - coalesce(source_rows, 0) AS diff,
       CASE WHEN coalesce(target_rows, 0) = coalesce(source_rows, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM s FULL OUTER JOIN t ON s.part = t.part
"""


# ---------------------------------------------------------------- orders

def header_line_mismatch(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order headers whose total differs from the sum of their current lines (0 when none)."""
    current = latest_versions(lines.select("line_id", "order_id", "amount", "update_time"))
    sums = current.groupBy("order_id").agg(exact_amount_sum().alias("lines_amount"))
    return (
        orders.where(F.col("total_amount").isNotNull())
        .select("order_id", "total_amount")
        .join(sums, "order_id", "left")
        .withColumn("lines_amount", F.coalesce(F.col("lines_amount"), F.lit(0).cast(AMOUNT_TYPE)))
        .where(F.col("total_amount") != F.col("lines_amount"))
        .withColumn("diff", (F.col("total_amount") - F.col("lines_amount")).cast(AMOUNT_TYPE))
    )


def order_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers whose total disagrees with their current order lines."""
    return header_line_mismatch(
        read_table(spark, tables_dir, "pos_orders"), read_table(spark, tables_dir, "trade_order_lines")
    )


ORDER_TOTAL_MISMATCH_SQL = """
WITH cur AS (SELECT DISTINCT t.line_id, t.order_id, t.amount, t.update_time FROM trade_order_lines t
             JOIN (SELECT line_id, max(update_time) AS mu FROM trade_order_lines GROUP BY line_id) m
             ON t.line_id = m.line_id AND t.update_time = m.mu),
s AS (SELECT order_id, CAST(sum(amount) AS DECIMAL(18,2)) AS lines_amount FROM cur GROUP BY order_id),
j AS (SELECT o.order_id, o.total_amount, CAST(coalesce(s.lines_amount, 0) AS DECIMAL(18,2)) AS lines_amount
      FROM pos_orders o LEFT JOIN s ON o.order_id = s.order_id WHERE o.total_amount IS NOT NULL)
SELECT order_id, total_amount, lines_amount, CAST(total_amount - lines_amount AS DECIMAL(18,2)) AS diff
FROM j WHERE total_amount <> lines_amount
"""


# ---------------------------------------------------------------- freshness

def partition_staleness(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Per target partition: when it was last loaded against when its day's source rows last changed.

    A partition is stale when a source row of its day changed after the
    partition's newest load; such partitions are due for a reload.  Both sides
    are aggregated per day before they are joined.
    """
    changed = (
        lines.where(F.col("cdate").isNotNull())
        .groupBy(compact_day(F.col("cdate")).alias("part"))
        .agg(F.max("update_time").alias("source_changed_at"), F.count(F.lit(1)).alias("source_rows"))
    )
    loaded = target.groupBy("part").agg(F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("target_rows"))
    return loaded.join(changed, "part", "left").select(
        "part",
        "loaded_at",
        "source_changed_at",
        "target_rows",
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce(F.col("source_changed_at") > F.col("loaded_at"), F.lit(False)).alias("is_stale"),
    )


def partition_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which loaded day partitions were loaded before the last change of their source rows."""
    return partition_staleness(
        read_table(spark, tables_dir, "trade_order_lines"), read_table(spark, tables_dir, "mart_store_item_day")
    )


PARTITION_FRESHNESS_SQL = """
WITH c AS (SELECT strftime(cdate, '%Y%m%d') AS part, max(update_time) AS source_changed_at, count(*) AS source_rows
           FROM trade_order_lines WHERE cdate IS NOT NULL GROUP BY 1),
l AS (SELECT part, max(loaded_at) AS loaded_at, count(*) AS target_rows FROM mart_store_item_day GROUP BY part)
SELECT l.part, l.loaded_at, c.source_changed_at, l.target_rows, coalesce(c.source_rows, 0) AS source_rows,
       coalesce(c.source_changed_at > l.loaded_at, false) AS is_stale
FROM l LEFT JOIN c ON l.part = c.part
"""


# ---------------------------------------------------------------- line counts

def header_line_count_mismatch(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order headers whose reported line count differs from the distinct lines that arrived (0 when none)."""
    found = lines.groupBy("order_id").agg(F.countDistinct("line_id").alias("lines_found"))
    joined = orders.select("order_id", "line_count").join(found, "order_id", "left").withColumn(
        "lines_found", F.coalesce(F.col("lines_found"), F.lit(0).cast("bigint"))
    )
    return joined.where(F.col("line_count") != F.col("lines_found")).withColumn(
        "diff", F.col("lines_found") - F.col("line_count")
    )


def order_line_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers whose line count disagrees with the order lines loaded for them."""
    return header_line_count_mismatch(
        read_table(spark, tables_dir, "pos_orders"), read_table(spark, tables_dir, "trade_order_lines")
    )


ORDER_LINE_COUNT_MISMATCH_SQL = """
WITH l AS (SELECT order_id, count(DISTINCT line_id) AS lines_found FROM trade_order_lines GROUP BY order_id)
SELECT o.order_id, o.line_count, coalesce(l.lines_found, 0) AS lines_found,
       coalesce(l.lines_found, 0) - o.line_count AS diff
FROM pos_orders o LEFT JOIN l ON o.order_id = l.order_id
WHERE o.line_count <> coalesce(l.lines_found, 0)
"""
