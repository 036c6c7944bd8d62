"""Cheap estimates over the order lines: distinct items per day, amount quantiles per store, samples.

All three are single-pass aggregates that merge per-partition sketches, so a
store or day holding a large share of the rows adds no hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.tables import read_table

# HyperLogLog++ relative standard deviation of the distinct-count estimate.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile sketch: rank error about 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def distinct_items_per_day(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (
        lines.where(F.col("cdate").isNotNull())
        .groupBy("cdate")
        .agg(F.approx_count_distinct("item_id", rsd).cast("double").alias("distinct_items"))
    )


def approx_distinct_items_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of different items sold per business day."""
    return distinct_items_per_day(read_table(spark, tables_dir, "trade_order_lines"))


def amount_quantiles_by_store(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], accuracy)
    return (
        lines.where(F.col("amount").isNotNull())
        .groupBy("store_id")
        .agg(q.alias("q"))
        .select("store_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_amount_quantiles_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of line amounts per store."""
    return amount_quantiles_by_store(read_table(spark, tables_dir, "trade_order_lines"))


def spot_sample(lines: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each row of a file-based table kept independently with probability ``fraction``.

    A hash of the seed, the row's file and its position there decides, so the same
    seed and files give the same rows however the files are split into tasks.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 30))
    return lines.where(draw < int(fraction * (1 << 30)))


def sample_spot_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable one-percent sample of order lines for manual spot checks."""
    lines = read_table(spark, tables_dir, "trade_order_lines")
    return spot_sample(lines).select("line_id", "cdate", "store_id", "item_id", "amount", "update_time")
