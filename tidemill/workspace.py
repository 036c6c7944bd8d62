"""Shared working folders for stages, ledgers and stream checkpoints.

Everything a job writes apart from its target lives below the folder the
cluster names in ``spark.checkpoint.dir``: that folder is shared by all
executors, so stages and checkpoints survive the loss of any one machine.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when the session names none."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; tidemill keeps its stages in that shared folder")
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    return folder


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    return os.path.join(shared_folder(spark), "tidemill", f"{safe}-{uuid.uuid4().hex[:12]}")


def scratch_database(spark: SparkSession, label: str) -> str:
    """Create a catalog database whose managed tables are stored in a fresh run folder."""
    folder = new_run_folder(spark, label)
    name = "tm_" + re.sub(r"[^a-z0-9_]+", "_", label.lower()) + "_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{folder}/{name}.db'")
    return name
