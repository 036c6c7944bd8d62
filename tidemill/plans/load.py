"""Loading a source into a catalog target.

``migrate`` appends a source to a target.  ``refresh`` replaces a scope of
the target (the whole table, one partition, or one business day inside its
partition) with a source, in this order:

1. the source is read and staged in full, counting its rows and any rows
   outside the scope in the same pass;
2. rows outside the scope fail the run (or are set aside on request);
3. the scope's new files are written beside the old ones and exchanged for them;
4. the scope is counted and the stage dropped.

A source that fails to parse or run stops the run at step 1, before the
target is touched.  Running a refresh twice gives the same target.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.dates import parse_partition_value
from tidemill.tables import read_table
from tidemill.targets.catalog import CatalogTarget, StageArea, TableExistsError
from tidemill.workspace import scratch_database

WRITE_MODES = ("append", "overwrite", "error", "ignore")

REPORT_SCHEMA = (
    "status string, target string, partition_value string, rows_read bigint, rows_written bigint, "
    "rows_in_target bigint, error_message string"
)


class LoadError(RuntimeError):
    """A load failed; ``report`` holds the status row."""

    def __init__(self, report: "LoadReport"):
        super().__init__(report.error_message)
        self.report = report


@dataclass
class LoadReport:
    status: str
    target: str
    partition_value: str | None = None
    rows_read: int | None = None
    rows_written: int | None = None
    rows_in_target: int | None = None
    rows_in_scope: int | None = None
    rows_set_aside: int | None = None
    error_message: str | None = None

    def as_row(self) -> tuple:
        return (self.status, self.target, self.partition_value, self.rows_read, self.rows_written,
                self.rows_in_target, self.error_message)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([self.as_row()], REPORT_SCHEMA)

    def as_dict(self) -> dict:
        return asdict(self)


def source_frame(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """A source given as SQL text runs on the session catalog, unchanged."""
    return spark.sql(source) if isinstance(source, str) else source


def load_stamp(batch: str) -> dict[str, Column]:
    """Bookkeeping columns of newly loaded reporting rows."""
    return {"load_batch": F.lit(batch), "loaded_at": F.localtimestamp()}


# ---------------------------------------------------------------- append and write modes

def migrate(spark: SparkSession, source: DataFrame | str, target: CatalogTarget, fill: dict | None = None) -> LoadReport:
    """Append the source rows to the target by column name, creating it when missing.

    Rows read and rows written are the same observed count: the source is
    read once, by the write itself.
    """
    try:
        df = source_frame(spark, source)
        n = target.append(df, fill)
    except Exception as exc:
        raise LoadError(LoadReport("error", target.name, error_message=str(exc))) from exc
    return LoadReport("success", target.name, rows_read=n, rows_written=n)


def write_table(spark: SparkSession, df: DataFrame, target: CatalogTarget, mode: str = "append", fill: dict | None = None) -> LoadReport:
    """Write with a table-level mode: append, overwrite (drop and recreate), error or ignore."""
    mode = (mode or "append").strip().lower()
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    if mode == "append":
        return migrate(spark, df, target, fill)
    if target.exists():
        if mode == "error":
            raise TableExistsError(f"table {target.name} already exists")
        if mode == "ignore":
            return LoadReport("success", target.name, rows_read=0, rows_written=0)
    if mode == "overwrite" and target.exists():
        area = StageArea(spark, "replace")
        try:
            staged = area.stage(df, "rows")
            target.replace(spark.table(staged.table))
        finally:
            area.close()
        return LoadReport("success", target.name, rows_read=staged.rows, rows_written=staged.rows)
    obs = Observation("create")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    target.replace(counted)
    n = int(obs.get.get("rows", 0) or 0)
    return LoadReport("success", target.name, rows_read=n, rows_written=n)


def atomic_append(spark: SparkSession, source: DataFrame | str, target: CatalogTarget, fill: dict | None = None) -> LoadReport:
    """Append so that all rows become visible together or none do.

    The rows are written in parallel to a stage, which is read back and counted
    against the rows observed while reading the source; only then are they
    published (see ``CatalogTarget.insert_from``).  A retried task neither loses
    nor repeats rows, because Spark commits each task's files exactly once.
    """
    area = StageArea(spark, "atomic")
    try:
        df = target.align(source_frame(spark, source), fill)
        staged = area.stage(df, "rows")
        written = spark.table(staged.table).count()
        if written != staged.rows:
            raise RuntimeError(f"staged {written} rows but read {staged.rows}")
        target.insert_from(staged)
        return LoadReport("success", target.name, rows_read=staged.rows, rows_written=written,
                          rows_in_target=target.count())
    except Exception as exc:
        raise LoadError(LoadReport("error", target.name, error_message=str(exc))) from exc
    finally:
        area.close()


# ---------------------------------------------------------------- refresh

@dataclass(frozen=True)
class Scope:
    """What a refresh replaces: everything, one partition, or one day inside its partition."""

    kind: str  # "table", "partition" or "day"
    partition: str | None = None
    day: dt.date | None = None

    @staticmethod
    def table() -> "Scope":
        return Scope("table")

    @staticmethod
    def whole_partition(value: str) -> "Scope":
        pv = parse_partition_value(value)
        return Scope("partition", pv.compact, pv.day)

    @staticmethod
    def one_day(value: str) -> "Scope":
        pv = parse_partition_value(value)
        return Scope("day", pv.compact, pv.day)


def _in_scope(scope: Scope, target: CatalogTarget) -> Column:
    part = F.col(target.partition_column)
    if scope.kind == "partition":
        return F.coalesce(part == F.lit(scope.partition), F.lit(False))
    if scope.kind == "day":
        return F.coalesce((part == F.lit(scope.partition)) & (F.col(target.date_column) == F.lit(scope.day)), F.lit(False))
    return F.lit(True)


def refresh(
    spark: SparkSession,
    source: DataFrame | str,
    target: CatalogTarget,
    scope: Scope,
    fill: dict | None = None,
    set_aside: CatalogTarget | None = None,
    count_table: bool = False,
    load_strays: bool = False,
) -> LoadReport:
    """Replace a scope of the target with the source rows (see the module notes).

    Source rows outside the scope fail the run and leave the target as it
    was; with ``set_aside`` they are written there instead, with a reason, and
    with ``load_strays`` they are appended outside the scope as they are (they
    then repeat on every re-run, so this is off by default).

    The scope is counted after the load; the whole table only with
    ``count_table``, since that reads the footers of every file of the table.
    If the final overwrite itself fails, the staged rows are kept and named in
    the error, so the scope can be published again from them.
    """
    area = StageArea(spark, "refresh")
    report = LoadReport("error", target.name, scope.partition)
    publishing = None
    lock = contextlib.ExitStack()
    try:
        if scope.kind == "day":  # the partition's other days are read and written again
            lock.enter_context(target.alone())
        # a source without the partition column is filed by its own dates, so rows of
        # another day show up as outside the scope instead of being loaded into it
        aligned = target.align(source_frame(spark, source), fill)
        inside = _in_scope(scope, target)
        if set_aside is not None:
            flagged = aligned.withColumn("__in", inside)
            staged_all = area.stage(flagged, "flagged", strays=F.count_if(~F.col("__in")))
            flagged = spark.table(staged_all.table)
            strays = int(staged_all.metrics["strays"] or 0)
            # without strays this leaves an empty table, so that its readers need not ask whether there is one
            set_aside.append(_stray_reason(flagged.where(~F.col("__in")).drop("__in"), target))
            new_rows = flagged.where(F.col("__in")).drop("__in")
            report.rows_read = staged_all.rows
            report.rows_set_aside = strays
        else:
            new_rows = aligned
        if scope.kind == "day":
            keep = target.scope(scope.partition).where(~F.col(target.date_column).eqNullSafe(F.lit(scope.day)))
            obs = Observation("day_rows")
            counted = new_rows.observe(obs, F.count(F.lit(1)).alias("n"), F.count_if(~inside).alias("strays"))
            staged = area.stage(target.align(keep).unionByName(counted), "partition")
            got = obs.get
            n_new, strays = int(got.get("n", 0) or 0), int(got.get("strays", 0) or 0)
        else:
            staged = area.stage(new_rows, "rows", strays=F.count_if(~inside))
            n_new, strays = staged.rows, int(staged.metrics["strays"] or 0)
        if report.rows_read is None:
            report.rows_read = n_new
        if strays and not load_strays:
            raise ValueError(f"{strays} source rows lie outside {scope.kind} {scope.partition or ''}".strip())
        publishing = staged.table
        if strays:
            # rows filed in the refreshed partition replace it; the others are appended as they are
            part = F.coalesce(F.col(target.partition_column) == F.lit(scope.partition), F.lit(False))
            scoped = area.stage(spark.table(staged.table).where(part), "scoped")
            outside = area.stage(spark.table(staged.table).where(~part), "outside")
            target.overwrite_from(scoped, scope.partition)
            if outside.rows:
                target.insert_from(outside)
        else:
            target.overwrite_from(staged, None if scope.kind == "table" else scope.partition)
        publishing = None
        report.status = "success"
        report.rows_written = n_new
        report.rows_in_scope = target.count(None if scope.kind == "table" else scope.partition)
        if count_table or scope.kind == "table":
            report.rows_in_target = report.rows_in_scope if scope.kind == "table" else target.count()
        return report
    except Exception as exc:
        report.status = "error"
        report.error_message = str(exc) if publishing is None else f"{exc} (staged rows kept in {publishing})"
        report.rows_read = report.rows_written = report.rows_in_target = report.rows_in_scope = None
        raise LoadError(report) from exc
    finally:
        lock.close()
        if publishing is None:
            area.close()


def _stray_reason(rows: DataFrame, target: CatalogTarget) -> DataFrame:
    d = F.col(target.date_column)
    return rows.withColumn("reason", F.when(d.isNull(), F.lit("null_date")).otherwise(F.lit("other_day")))


def delete_day(spark: SparkSession, target: CatalogTarget, value: str) -> LoadReport:
    """Remove one business day's rows from its partition; other dates and undated rows stay."""
    scope = Scope.one_day(value)
    empty = target.read().where(F.lit(False))
    return refresh(spark, empty, target, scope)


def truncate_partition(target: CatalogTarget, value: str) -> None:
    """Remove every row of the partition the value names, whatever dates it holds."""
    target.truncate(parse_partition_value(value).compact)


# ---------------------------------------------------------------- backfill

def replace_day_partitions(
    spark: SparkSession,
    rows: DataFrame,
    target: CatalogTarget,
    fill: dict | None = None,
    set_aside: CatalogTarget | None = None,
) -> DataFrame:
    """Replace, in one statement, every partition that a source day names; other partitions stay.

    Rows with a NULL day load nowhere; with ``set_aside`` they are written
    there.  All new rows are staged before any partition is replaced.
    Returns the rows loaded per partition.
    """
    area = StageArea(spark, "backfill")
    try:
        day = F.col(target.date_column)
        staged = area.stage(target.align(rows.where(day.isNotNull()), fill), "rows")
        if set_aside is not None:
            set_aside.append(rows.where(day.isNull()))
        target.overwrite_named_partitions_from(staged.table)
        # one row per loaded day: small enough to keep after the stage is dropped
        counts = spark.table(staged.table).groupBy(target.partition_column).agg(F.count(F.lit(1)).alias("n_rows"))
        return spark.createDataFrame(counts.collect(), f"{target.partition_column} string, n_rows bigint")
    finally:
        area.close()


# ---------------------------------------------------------------- load counts

COUNTED_DAY = dt.date(2024, 3, 15)


def _copy_day_lines(spark: SparkSession, tables_dir: str, label: str) -> LoadReport:
    lines = read_table(spark, tables_dir, "trade_order_lines")
    target = CatalogTarget(spark, f"{scratch_database(spark, label)}.day_lines")
    return migrate(spark, lines.where(F.col("cdate") == F.lit(COUNTED_DAY)), target)


def count_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows one day's source query returned, counted by the load that read them."""
    report = _copy_day_lines(spark, tables_dir, "count_source")
    return spark.createDataFrame([(report.rows_read,)], "rows_source bigint")


COUNT_SOURCE_SQL = "SELECT count(*) AS rows_source FROM trade_order_lines WHERE cdate = DATE '2024-03-15'"


def count_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a write handed to a new target, counted in the same pass as the write."""
    report = _copy_day_lines(spark, tables_dir, "count_written")
    return spark.createDataFrame([(report.rows_written,)], "rows_written bigint")


COUNT_WRITTEN_SQL = "SELECT count(*) AS rows_written FROM trade_order_lines WHERE cdate = DATE '2024-03-15'"
