"""Spark SQL settings sized to the data a job reads.

Shuffle partitions are sized so that each holds about ``target_bytes`` of
input, AQE coalesces small ones and splits skewed ones at run time, and
rebalanced writes are split where one partition value is hot.  All settings
are runtime SQL settings, so they can be applied to an existing session.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def scale_settings(input_bytes: int, cores: int, target_bytes: int = 256 * MB, broadcast_bytes: int = 64 * MB) -> dict[str, str]:
    partitions = max(2 * cores, math.ceil(input_bytes / target_bytes))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.sources.partitionOverwriteMode": "static",
        # a stream keeps the store it started with, so running totals live in RocksDB from the start, not on the JVM heap
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }
    return settings


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for k, v in settings.items():
        spark.conf.set(k, v)
