"""Later changes to the reported sales of past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.operators.rollup import AMOUNT_TYPE
from tidemill.tables import read_table


def sales_restatements(lines: DataFrame) -> DataFrame:
    """One row for each date on which a store's total of an earlier day changed, with the amounts before and after.

    A line counts with its latest version up to the end of a date, for the store and day named there.  So a version takes the
    former amount away from its store and day and adds its own; the changes of a date are summed, and those before it make the
    amount before.  Neither step needs all versions of a day in one place.
    """
    versions = lines.select("line_id", "update_time", "cdate", "store_id", "amount").dropDuplicates(["line_id", "update_time"])
    changed_on = F.to_date("update_time")
    state = F.struct("cdate", "store_id", F.coalesce("amount", F.lit(0)).alias("amount"))
    # the last version of a line on each date
    daily = versions.groupBy("line_id", changed_on.alias("changed_on")).agg(F.max_by(state, "update_time").alias("new"))
    daily = daily.withColumn("old", F.lag("new").over(Window.partitionBy("line_id").orderBy("changed_on")))
    part = lambda side, sign: F.struct(F.col(f"{side}.cdate").alias("cdate"), F.col(f"{side}.store_id").alias("store_id"), (sign * F.col(f"{side}.amount")).alias("amount"))
    moves = daily.select("changed_on", F.inline(F.array(part("new", F.lit(1)), part("old", F.lit(-1))))).where("cdate IS NOT NULL")
    sums = moves.groupBy("cdate", "store_id", "changed_on").agg(F.sum("amount").alias("change")).where("change <> 0")
    after = F.sum("change").over(Window.partitionBy("cdate", "store_id").orderBy("changed_on"))
    return sums.withColumn("after", after).where("changed_on > cdate").select(
        "cdate", "store_id", "changed_on", (F.col("after") - F.col("change")).cast(AMOUNT_TYPE).alias("amount_before"), F.col("after").cast(AMOUNT_TYPE).alias("amount_after")
    )


def sales_restatement_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every later change to a store's sales of a past day, over all order lines."""
    return sales_restatements(read_table(spark, tables_dir, "trade_order_lines"))


# the totals of every store and day are worked out anew for every date on which one of its lines changed, and for the date before
SALES_RESTATEMENT_LOG_SQL = """
WITH v AS (SELECT DISTINCT line_id, update_time, cdate, store_id, amount FROM trade_order_lines),
p AS (SELECT *, lead(update_time) OVER (PARTITION BY line_id ORDER BY update_time) AS until FROM v),
touched AS (
  SELECT DISTINCT cdate, store_id, CAST(t AS DATE) AS changed_on FROM (
    SELECT cdate, store_id, update_time AS t FROM p UNION ALL SELECT cdate, store_id, until FROM p WHERE until IS NOT NULL)
  WHERE cdate IS NOT NULL AND CAST(t AS DATE) > cdate),
totals AS (
  SELECT d.cdate, d.store_id, d.changed_on,
         coalesce(sum(amount) FILTER (CAST(update_time AS DATE) < changed_on AND (until IS NULL OR CAST(until AS DATE) >= changed_on)), 0) AS amount_before,
         coalesce(sum(amount) FILTER (CAST(update_time AS DATE) <= changed_on AND (until IS NULL OR CAST(until AS DATE) > changed_on)), 0) AS amount_after
  FROM touched d JOIN p ON p.cdate = d.cdate AND p.store_id = d.store_id GROUP BY ALL)
SELECT cdate, store_id, changed_on, CAST(amount_before AS DECIMAL(18,2)) AS amount_before, CAST(amount_after AS DECIMAL(18,2)) AS amount_after
FROM totals WHERE amount_before <> amount_after
"""
