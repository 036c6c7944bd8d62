"""Intermediate tables of the text operators, in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Folders written since the innermost ``keep_result`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)
#: The folder of each table that ``keep`` returned.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write a result as Parquet below ``spark.checkpoint.dir`` and read it back.

    The plan above the result then starts from files that outlive any executor,
    and a result that several later steps use is computed once.
    """
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; intermediate tables need that shared folder")
    path = f"{folder.rstrip('/')}/tidemill-llm/{label}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    written = _written.get()
    if written is not None:
        written.append(path)
    kept = spark.read.schema(df.schema).parquet(path)
    _folders[kept] = path
    return kept


def _delete(spark: SparkSession, paths: list[str]) -> None:
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    for path in paths:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(conf).delete(folder, True)


def discard(*kept: DataFrame) -> None:
    """Delete tables that ``keep`` returned and that nothing reads any more."""
    for table in kept:
        _delete(table.sparkSession, [_folders.pop(table)])


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query as soon as it ends, not when the driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def keep_result(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Keep what ``build`` returns, then delete the tables that it kept on the way.

    Nothing else may read those tables afterwards.
    """
    passing: list[str] = []
    outer = _written.set(passing)
    try:
        result = build()
    finally:
        _written.reset(outer)
    kept = keep(result, label)
    _delete(result.sparkSession, passing)
    return kept
