"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def register_tables(spark: SparkSession, tables_dir: str, names: list[str]) -> None:
    """Expose tables of the folder to Spark SQL under their own names (temporary views)."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
