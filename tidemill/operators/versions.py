"""Row versions of the order-line table: exact repeats, latest versions and keyed merges.

A line (``line_id``) may arrive several times: as an exact repeat of a load,
or as a corrected version with a later ``update_time``.  Rows of one line with
the same ``update_time`` are copies of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.tables import read_table

UPSERT_CUTOFF = "2024-04-01 00:00:00"


def exact_distinct(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL matches NULL and text compares exactly.

    Spark de-duplicates with a partial aggregate on every column before the
    shuffle, so a table full of repeats shrinks before it moves.
    """
    return df.dropDuplicates()


def latest_versions(df: DataFrame, key: str = "line_id", version: str = "update_time") -> DataFrame:
    """One row per key: the row with the greatest version.

    ``max_by`` is an ordinary aggregate, so it combines map-side and needs no
    sort of the whole table, unlike a row_number window.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        df.groupBy(key)
        .agg(F.max_by(packed, F.col(version)).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
        .select(*df.columns)
    )


def merge_versions(target: DataFrame, changes: DataFrame, key: str = "line_id", version: str = "update_time") -> DataFrame:
    """Keyed merge: new keys are inserted, a change replaces a row only when its version is later.

    The result depends only on the union of target and changes, so merging the
    same changes again, or in any order or grouping, gives the same table.
    """
    return latest_versions(target.unionByName(changes), key, version)


def dedupe_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with exact repeats removed; corrected versions all stay."""
    return exact_distinct(read_table(spark, tables_dir, "trade_order_lines"))


DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM trade_order_lines"


def latest_line_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every order line."""
    return latest_versions(read_table(spark, tables_dir, "trade_order_lines"))


LATEST_LINE_VERSION_SQL = """
SELECT DISTINCT t.* FROM trade_order_lines t
JOIN (SELECT line_id, max(update_time) AS mu FROM trade_order_lines GROUP BY line_id) m
  ON t.line_id = m.line_id AND t.update_time = m.mu
"""


def split_at(df: DataFrame, cutoff: str, version: str = "update_time") -> tuple[DataFrame, DataFrame]:
    """Rows at or before the cut-off, and rows after it."""
    ts = F.lit(cutoff).cast("timestamp_ntz")
    return df.where(F.col(version) <= ts), df.where(F.col(version) > ts)
