"""Tables written to folders split by business day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.tables import read_table
from tidemill.workspace import new_run_folder


def write_day_folders(df: DataFrame, folder: str, date_column: str = "cdate") -> DataFrame:
    """Write every row once into one subfolder per day (NULL days share one); rows per subfolder.

    Rows are rebalanced on the day first, so a day's rows are written by few
    tasks; the per-folder counts are read back from what was committed.
    """
    df.hint("rebalance", date_column).write.mode("errorifexists").partitionBy(date_column).parquet(folder)
    written = df.sparkSession.read.parquet(folder)
    return written.groupBy(F.col(date_column).cast("date").alias(date_column)).agg(F.count(F.lit(1)).alias("n_rows"))


def write_partitioned_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All order lines written to a new folder split by business day, with rows per subfolder."""
    folder = os.path.join(new_run_folder(spark, "day_folders"), "trade_order_lines")
    return write_day_folders(read_table(spark, tables_dir, "trade_order_lines"), folder)


WRITE_PARTITIONED_FOLDERS_SQL = "SELECT cdate, count(*) AS n_rows FROM trade_order_lines GROUP BY cdate"
