"""Extracts of a source table for a load: projections, one business day, changes since a cut-off."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.tables import read_table

EXTRACT_DAY = dt.date(2024, 3, 15)
CHANGED_SINCE = "2024-06-20 00:00:00"


def project(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select and rename columns ({output name: source column}); every row is kept."""
    return df.select(*[F.col(src).alias(out) for out, src in columns.items()])


def one_day(df: DataFrame, day: dt.date, date_column: str = "cdate") -> DataFrame:
    """Rows of one business day; NULL dates belong to no day.  The filter reaches the Parquet scan."""
    return df.where(F.col(date_column) == F.lit(day))


def changed_after(df: DataFrame, cutoff: str, time_column: str = "update_time") -> DataFrame:
    """Rows whose zone-less change time is strictly later than ``cutoff``."""
    return df.where(F.col(time_column) > F.lit(cutoff).cast("timestamp_ntz"))


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers projected and renamed for a load."""
    orders = read_table(spark, tables_dir, "pos_orders")
    return project(orders, {"order_id": "order_id", "shop_id": "store_id", "amt": "total_amount", "create_date": "create_date"})


PROJECT_COLUMNS_SQL = "SELECT order_id, store_id AS shop_id, total_amount AS amt, create_date FROM pos_orders"


def extract_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All order lines of one business day, for reloading that day."""
    return one_day(read_table(spark, tables_dir, "trade_order_lines"), EXTRACT_DAY)


EXTRACT_DAY_SQL = "SELECT * FROM trade_order_lines WHERE cdate = DATE '2024-03-15'"


def extract_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines changed after the cut-off, for an incremental load."""
    lines = read_table(spark, tables_dir, "trade_order_lines")
    return changed_after(lines, CHANGED_SINCE).select("line_id", "cdate", "store_id", "item_id", "amount", "update_time")


EXTRACT_SINCE_SQL = """
SELECT line_id, cdate, store_id, item_id, amount, update_time FROM trade_order_lines
WHERE update_time > TIMESTAMP '2024-06-20 00:00:00'
"""
