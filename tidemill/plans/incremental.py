"""Incremental copies driven by a recorded cut-off time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemill.tables import read_table
from tidemill.targets.catalog import CatalogTarget
from tidemill.workspace import scratch_database

CUTOFF_SCHEMA = "job string, cutoff timestamp_ntz, rows bigint, recorded_at timestamp_ntz"


class CutoffLedger:
    """The cut-off of each incremental job, one row per completed run."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table

    def last(self, job: str) -> dt.datetime | None:
        if not self.spark.catalog.tableExists(self.table):
            return None
        return self.spark.table(self.table).where(F.col("job") == job).agg(F.max("cutoff")).first()[0]

    def record(self, job: str, cutoff: dt.datetime, rows: int) -> None:
        df = self.spark.createDataFrame([(job, cutoff, rows, dt.datetime.now())], CUTOFF_SCHEMA)
        df.write.format("parquet").mode("append").saveAsTable(self.table)


def copy_since(
    spark: SparkSession,
    source: DataFrame,
    target: CatalogTarget,
    time_column: str,
    ledger: CutoffLedger,
    job: str,
    initial_cutoff: dt.datetime,
) -> tuple[int, dt.datetime]:
    """Append rows changed strictly after the job's cut-off, then record the next cut-off.

    The rows copied and their largest time are observed during the write; the
    cut-off is recorded only after the write has committed, and stays where
    it was when nothing was copied.
    """
    cutoff = ledger.last(job) or initial_cutoff
    rows = source.where(F.col(time_column) > F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    obs = Observation(f"since_{job}")
    n = target.append(rows.observe(obs, F.count(F.lit(1)).alias("n"), F.max(time_column).alias("hi")))
    got = obs.get
    nxt = got.get("hi") or cutoff
    ledger.record(job, nxt, n)
    return n, nxt


def incremental_extract_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders created after the cut-off copied into a new target; the next cut-off is recorded."""
    orders = read_table(spark, tables_dir, "pos_orders").select(
        "order_id", "store_id", "order_status", "total_amount", "create_date"
    )
    db = scratch_database(spark, "incremental")
    target = CatalogTarget(spark, f"{db}.orders_since")
    copy_since(spark, orders, target, "create_date", CutoffLedger(spark, f"{db}.cutoffs"), "pos_orders", dt.datetime(2024, 6, 1))
    return target.read()


INCREMENTAL_EXTRACT_SINCE_SQL = """
SELECT order_id, store_id, order_status, total_amount, create_date FROM pos_orders
WHERE create_date > TIMESTAMP '2024-06-01 00:00:00'
"""
