"""Copying a list of tables in one run, with a proof for each that the copy is complete."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators.fingerprints import compare_tables
from tidemill.targets.catalog import quote

OUTCOME_SCHEMA = (
    "table_name string, status string, source_rows bigint, target_rows bigint, missing_rows bigint, extra_rows bigint, error_message string"
)
#: Tables that are copied at the same time, so that small ones do not wait for large ones.
AT_ONCE = 4


def copy_table(spark: SparkSession, read: Callable[[str], DataFrame], name: str, database: str) -> tuple:
    """Copy one table into a new table of the same name in ``database``; returns its outcome.

    The copy is read back and compared with the source.  A table that cannot be read or written leaves no target; a copy
    whose rows differ stays, so that they can be looked into.
    """
    target, created = f"{database}.{name}", False
    try:
        source = read(name)
        if spark.catalog.tableExists(target):
            raise RuntimeError(f"table {target} already exists")
        created = True
        source.write.format("parquet").saveAsTable(target)
        found = compare_tables(source, spark.table(target))
    except Exception as exc:
        if created:
            spark.sql(f"DROP TABLE IF EXISTS {quote(target)}")
        return name, "error", None, None, None, None, str(exc)
    message = None if found.equal else f"{found.missing_rows} rows are missing and {found.extra_rows} are extra"
    return name, "success" if found.equal else "error", found.source_rows, found.target_rows, found.missing_rows, found.extra_rows, message


def copy_tables(spark: SparkSession, read: Callable[[str], DataFrame], names: Iterable[str], database: str) -> DataFrame:
    """Copy tables into another database; one row for each with its outcome.  One that fails does not stop the others.

    ``read`` gives the source of a name: ``spark.table``, or a function that reads it from a database over JDBC.
    A name that is listed twice is copied once.
    """
    with ThreadPoolExecutor(AT_ONCE) as pool:
        outcomes = list(pool.map(lambda name: copy_table(spark, read, name, database), dict.fromkeys(names)))
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)
