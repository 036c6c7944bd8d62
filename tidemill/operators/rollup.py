"""Daily sales rollups of the order-line table.

The amount of a group is the exact decimal sum of its non-NULL amounts, taken
over every row as it stands: exact repeats and every corrected version count,
refunds subtract, and a group whose amounts are all NULL sums to NULL.  The
sum is computed in Spark's wider decimal and narrowed back to decimal(18,2),
so an overflow raises instead of wrapping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.tables import read_table

AMOUNT_TYPE = "decimal(18,2)"
ROLLUP_KEYS = ["cdate", "store_id", "item_id"]


def exact_amount_sum(c: str = "amount") -> F.Column:
    return F.sum(c).cast(AMOUNT_TYPE)


def day_store_item_rollup(lines: DataFrame, day: dt.date | None = None, with_rows: bool = False) -> DataFrame:
    """One row per (cdate, store_id, item_id), optionally for one business day only.

    NULL cdate forms its own groups when no day is given.  The aggregate is
    split into a map-side partial sum and a final sum, so a store holding a
    large share of the rows costs no more than its row count.
    """
    if day is not None:
        lines = lines.where(F.col("cdate") == F.lit(day))
    aggs = [exact_amount_sum().alias("amount")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    return lines.groupBy(*ROLLUP_KEYS).agg(*aggs)


def day_rollup_sql(table: str, day: dt.date) -> str:
    """The day rollup written as Spark SQL text, for jobs that take their source as SQL."""
    return (
        f"SELECT cdate, store_id, item_id, CAST(sum(amount) AS {AMOUNT_TYPE}) AS amount "
        f"FROM {table} WHERE cdate = DATE'{day.isoformat()}' GROUP BY cdate, store_id, item_id"
    )


def daily_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount and row count per business day, store and item over the whole order-line table."""
    lines = read_table(spark, tables_dir, "trade_order_lines")
    return day_store_item_rollup(lines, with_rows=True)


DAILY_SALES_ROLLUP_SQL = """
SELECT cdate, store_id, item_id, CAST(sum(amount) AS DECIMAL(18,2)) AS amount, count(*) AS n_rows
FROM trade_order_lines GROUP BY cdate, store_id, item_id
"""


def enrich_with_masters(rollup: DataFrame, stores: DataFrame, goods: DataFrame) -> DataFrame:
    """Add cleaned store and goods attributes; a missing master row gives NULL attributes."""
    store_attrs = stores.select(
        "store_id",
        F.upper(F.trim("store_code")).alias("store_code"),
        F.trim("store_name").alias("store_name"),
        F.trim("city").alias("city"),
    )
    goods_attrs = goods.select("item_id", F.trim("item_name").alias("item_name"), "category_l1")
    return (
        rollup.join(store_attrs, "store_id", "left")
        .join(goods_attrs, "item_id", "left")
        .select(*ROLLUP_KEYS, "amount", "store_code", "store_name", "city", "item_name", "category_l1")
    )


def store_item_day_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily store/item sales with store and goods attributes, as the source of a reporting load."""
    rollup = day_store_item_rollup(read_table(spark, tables_dir, "trade_order_lines"))
    return enrich_with_masters(
        rollup, read_table(spark, tables_dir, "shop_stores"), read_table(spark, tables_dir, "goods_catalog")
    )


STORE_ITEM_DAY_ENRICHED_SQL = """
WITH r AS (
  SELECT cdate, store_id, item_id, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
  FROM trade_order_lines GROUP BY cdate, store_id, item_id)
SELECT r.cdate, r.store_id, r.item_id, r.amount,
       upper(trim(s.store_code)) AS store_code, trim(s.store_name) AS store_name, trim(s.city) AS city,
       trim(g.item_name) AS item_name, g.category_l1
FROM r LEFT JOIN shop_stores s ON r.store_id = s.store_id
       LEFT JOIN goods_catalog g ON r.item_id = g.item_id
"""


def top_items(lines: DataFrame, k: int = 3) -> DataFrame:
    """Each store's k items with the largest total amount; ties go to the smaller item_id.

    The window runs after the (store, item) aggregate, so each window group
    holds one row per item a store sells, not one per order line.
    """
    totals = (
        lines.groupBy("store_id", "item_id").agg(exact_amount_sum().alias("amount")).where(F.col("amount").isNotNull())
    )
    w = Window.partitionBy("store_id").orderBy(F.col("amount").desc(), F.col("item_id").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("store_id", F.col("rank").cast("int").alias("rank"), "item_id", "amount")
    )


def top_items_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's three best-selling items by total sales amount."""
    return top_items(read_table(spark, tables_dir, "trade_order_lines"), 3)


TOP_ITEMS_PER_STORE_SQL = """
WITH t AS (
  SELECT store_id, item_id, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
  FROM trade_order_lines GROUP BY store_id, item_id HAVING sum(amount) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY amount DESC, item_id ASC) AS rn FROM t)
SELECT store_id, CAST(rn AS INTEGER) AS rank, item_id, amount FROM r WHERE rn <= 3
"""
