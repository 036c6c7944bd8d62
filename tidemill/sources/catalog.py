"""The warehouse catalog as a source and a sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.tables import read_table, register_tables
from tidemill.workspace import scratch_database


def sql_scan(spark: SparkSession, sql: str) -> DataFrame:
    """Any Spark SQL over catalog tables, unchanged; Catalyst plans the whole query."""
    return spark.sql(sql)


PROVINCE_DAY_SQL = """
SELECT s.province, l.cdate, count(*) AS n_lines, CAST(sum(l.amount) AS decimal(18,2)) AS amount
FROM trade_order_lines l JOIN shop_stores s ON l.store_id = s.store_id
GROUP BY s.province, l.cdate
"""


def catalog_sql_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per province and day, written as SQL over the catalog tables."""
    register_tables(spark, tables_dir, ["trade_order_lines", "shop_stores"])
    return sql_scan(spark, PROVINCE_DAY_SQL)


def save_partitioned(df: DataFrame, table: str, partition_column: str) -> DataFrame:
    """Save rows as a new catalog table partitioned by ``partition_column`` and read it back by name.

    Rows are rebalanced on the partition column first, so each partition is
    written by few tasks (few files) while AQE still splits a hot partition.
    """
    df.hint("rebalance", partition_column).write.format("parquet").partitionBy(partition_column).saveAsTable(table)
    return df.sparkSession.table(table).select(*df.columns)


def hive_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines saved as a catalog table partitioned by load batch, then read back by name."""
    db = scratch_database(spark, "catalog_io")
    return save_partitioned(read_table(spark, tables_dir, "trade_order_lines"), f"{db}.trade_order_lines", "dt")


HIVE_IO_SQL = "SELECT * FROM trade_order_lines"
