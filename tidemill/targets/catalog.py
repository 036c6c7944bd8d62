"""Catalog tables as load targets.

A target is a table of the session catalog (the Hive metastore on a cluster),
usually partitioned by a ``part`` column that names a business day
(``yyyyMMdd``).  New rows are written in full to a folder of their own inside
the table's folder; then all partitions they replace are pointed at the new
files in one catalog change, so readers see the table before or after it and
nothing between.  A write that fails leaves the target as it was.  A table
without partitions is rebuilt under another name and the names are exchanged.

Loads that read what they replace, and appends, hold the table's lock (a catalog
table named ``<table>__lock``), so none of them loses the rows of another.

Replaced files stay, so that queries which still read them can finish.  They
become the table ``<table>__replaced``, one partition for every replaced one, until
``clean_up`` drops those of a given age.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import re
import threading
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemill.workspace import scratch_database


#: The folder name that Spark and Hive give the partition of rows without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: A lock that a stopped job left behind is broken after so many hours.
LOCK_HOURS = 12
#: How often an append starts again because others changed the same partitions.
ATTEMPTS = 5


class TableExistsError(RuntimeError):
    """A write with mode ``error`` found its table already there."""


def quote(name: str) -> str:
    """Backtick-quote a possibly qualified table name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class Staged:
    """Rows materialised in a staging table, with the count observed while writing them."""

    table: str
    rows: int
    metrics: dict


class StageArea:
    """Staging tables of one run, kept in a scratch database in the shared folder."""

    def __init__(self, spark: SparkSession, label: str = "stage"):
        self.spark = spark
        self.database = scratch_database(spark, label)

    def stage(self, df: DataFrame, label: str, **metrics) -> Staged:
        """Write ``df`` into a new staging table, counting its rows (and any extra metrics) in the same pass."""
        name = f"{self.database}.{re.sub(r'[^A-Za-z0-9_]', '_', label)}_{uuid.uuid4().hex[:8]}"
        obs = Observation(f"stage_{uuid.uuid4().hex[:8]}")
        exprs = [F.count(F.lit(1)).alias("rows")] + [e.alias(k) for k, e in metrics.items()]
        df.observe(obs, *exprs).write.format("parquet").saveAsTable(name)
        got = obs.get
        return Staged(name, int(got.get("rows", 0) or 0), {k: got.get(k) for k in metrics})

    def drop(self, staged: Staged) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {quote(staged.table)}")

    def close(self) -> None:
        """Remove the scratch database this area created, with any tables left in it."""
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")


_held = threading.local()


class CatalogTarget:
    """A catalog table, optionally partitioned by a day-named column."""

    def __init__(self, spark: SparkSession, name: str, partition_column: str = "part", date_column: str = "cdate"):
        self.spark = spark
        self.name = name
        self.partition_column = partition_column
        self.date_column = date_column

    # ------------------------------------------------------------ inspection
    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def columns(self) -> list[str]:
        return self.read().columns

    def is_partitioned(self) -> bool:
        return self.partition_column in self.partition_columns()

    def partition_columns(self) -> list[str]:
        return self._partition_columns(self.name)

    def scope(self, partition: str | None = None) -> DataFrame:
        df = self.read()
        return df if partition is None else df.where(F.col(self.partition_column) == F.lit(partition))

    def touched_by(self, rows: DataFrame) -> list:
        """Partition values that rows name: one for each day or bucket."""
        return [r[0] for r in rows.select(self.partition_column).distinct().collect()]

    def in_partitions(self, values: list) -> DataFrame:
        """The rows of some partitions; the scan skips all others."""
        part = F.col(self.partition_column)
        named = part.isin([v for v in values if v is not None])
        return self.read().where(named | part.isNull() if None in values else named)

    def count(self, partition: str | None = None) -> int:
        return self.scope(partition).count()

    # ------------------------------------------------------------ shaping rows
    def align(self, df: DataFrame, fill: dict | None = None) -> DataFrame:
        """Columns in table order, matched by name (case-insensitive) and cast to the table's types.

        Columns the rows lack are taken from ``fill`` (column expressions); a
        missing partition column is derived from the date column as yyyyMMdd.
        """
        fill = dict(fill or {})
        have = {c.lower(): c for c in df.columns}
        out = []
        for f in self.read().schema.fields:
            key = f.name.lower()
            if key in have:
                col = F.col(have[key])
            elif f.name in fill:
                col = fill[f.name]
            elif f.name == self.partition_column and self.date_column.lower() in have:
                col = F.date_format(F.col(have[self.date_column.lower()]), "yyyyMMdd")
            else:
                raise ValueError(f"rows for {self.name} lack column {f.name}")
            out.append(col.cast(f.dataType).alias(f.name))
        return df.select(*out)

    # ------------------------------------------------------------ writes
    def append(self, df: DataFrame, fill: dict | None = None) -> int:
        """Append rows matched by column name; creates the table from the rows when it is missing.

        Returns the rows written, counted in the same pass as the write.
        """
        with self.alone():
            return self._append(df, fill)

    def _append(self, df: DataFrame, fill: dict | None) -> int:
        obs = Observation(f"append_{uuid.uuid4().hex[:8]}")
        if not self.exists():
            counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
            writer = counted.write.format("parquet")
            if self.partition_column in df.columns:
                counted = counted.hint("rebalance", self.partition_column)
                writer = counted.write.format("parquet").partitionBy(self.partition_column)
            writer.saveAsTable(self.name)
        else:
            aligned = self.align(df, fill)
            if self.is_partitioned():
                aligned = aligned.hint("rebalance", self.partition_column)
            aligned.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(self.name)
        return int(obs.get.get("rows", 0) or 0)

    def overwrite_from(self, staged: Staged, partition: str | None = None) -> None:
        """Replace the whole table, or one partition, with the staged rows."""
        rows = self.spark.table(staged.table)
        with self.alone():
            if self.is_partitioned():
                self._publish(rows, lambda: set(self.partitions(self.name)) if partition is None else {partition})
            else:
                self._exchange(lambda name: self.write_like(name, rows))

    def overwrite_named_partitions_from(self, staged_table: str, also: Iterable[str] = ()) -> None:
        """Replace exactly the partitions the staged rows name, and those in ``also``, which become empty without rows."""
        with self.alone():
            self._publish(self.spark.table(staged_table), lambda: set(also))

    def insert_from(self, staged: Staged) -> None:
        """Append the staged rows.

        Partitions that get rows are written anew with their old rows and then
        exchanged, all at once.  If a job that does not know the lock changed them
        meanwhile, they are written again.  A table without partitions gets the
        rows in one job commit.
        """
        rows = self.spark.table(staged.table).select(*self.columns())
        with self.alone():
            if not self.is_partitioned():
                rows.write.insertInto(self.name)
                return
            touched = self.touched_by(rows)
            for _ in range(ATTEMPTS):
                before = self._files(touched)
                if self._publish(self.in_partitions(touched).unionByName(rows), unless=lambda: self._files(touched) != before):
                    return
        raise RuntimeError(f"partitions of {self.name} changed during each of {ATTEMPTS} attempts to append to them")

    @contextlib.contextmanager
    def alone(self):
        """Hold the table's lock; other loads of this library wait for it, whichever session they run in."""
        lock, held = f"{self.name}__lock", _held.__dict__.setdefault("names", set())
        if lock in held:
            yield
            return
        while True:
            try:
                self.spark.sql(f"CREATE TABLE {quote(lock)} (since STRING) USING parquet TBLPROPERTIES ('since' = '{time.time():.0f}')")
                break
            except AnalysisException as exc:
                if "ALREADY_EXISTS" not in (exc.getCondition() or ""):
                    raise
            with contextlib.suppress(AnalysisException):  # it may be released just now
                since = self.spark.sql(f"SHOW TBLPROPERTIES {quote(lock)} ('since')").first()["value"]
                if since.isdigit() and time.time() - int(since) > LOCK_HOURS * 3600:
                    self.spark.sql(f"DROP TABLE IF EXISTS {quote(lock)}")
            time.sleep(0.2)
        held.add(lock)
        try:
            yield
        finally:
            held.discard(lock)
            self.spark.sql(f"DROP TABLE IF EXISTS {quote(lock)}")

    # ------------------------------------------------------------ publishing
    def _files(self, values: list) -> list[str]:
        self.spark.catalog.refreshTable(self.name)
        return sorted(self.in_partitions(values).inputFiles())

    def _catalog(self):
        """The session's catalog.  SQL changes the places of partitions one by one; the catalog takes a list of them at once."""
        return self.spark._jsparkSession.sharedState().externalCatalog()

    def _in_catalog(self, table: str) -> tuple[str, str]:
        database, _, name = table.rpartition(".")
        return (database or self.spark.catalog.currentDatabase()).lower(), name.lower()

    def _entry(self, table: str):
        """A table's catalog entry; asking for it runs no Spark job, as listing its columns would."""
        return self._catalog().getTable(*self._in_catalog(table))

    def _partition_columns(self, table: str) -> list[str]:
        names = self._entry(table).partitionColumnNames()
        return [names.apply(i) for i in range(names.size())]

    def _listed(self, table: str):
        return self._catalog().listPartitions(*self._in_catalog(table), self.spark._jvm.scala.Option.empty())

    def partitions(self, table: str) -> dict[str | None, str]:
        """Partition values of a table with their folders; None is the partition of rows without a value."""
        listed, path = self._listed(table), self.spark._jvm.org.apache.hadoop.fs.Path
        entries = [listed.apply(i) for i in range(listed.size())]
        values = [e.spec().head()._2() for e in entries]
        return {None if v == NO_VALUE else v: path(e.location()).toString() for v, e in zip(values, entries)}

    def _spec(self, value: str | None, **more: str) -> str:
        pairs = [*[(k, sql_string(v)) for k, v in more.items()], (self.partition_column, "NULL" if value is None else sql_string(value))]
        return f"PARTITION ({', '.join(f'{quote(k)} = {v}' for k, v in pairs)})"

    def folder(self) -> str:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self._entry(self.name).location()).toString()

    def write_like(self, name: str, rows: DataFrame, location: str | None = None) -> int:
        """A new table with this one's definition and the given rows, a few files for each partition; returns the rows written."""
        place = f" LOCATION {sql_string(location)}" if location else ""
        self.spark.sql(f"CREATE TABLE {quote(name)} LIKE {quote(self.name)}{place}")
        keys = [self.partition_column] if self.is_partitioned() else []
        written = Observation(f"written_{uuid.uuid4().hex[:8]}")
        dealt = rows.select(*self.columns()).hint("rebalance", *keys)
        dealt.observe(written, F.count(F.lit(1)).alias("rows")).write.insertInto(name)
        return int(written.get.get("rows", 0) or 0)

    def _publish(self, rows: DataFrame, replaced: Callable[[], set] = set, unless: Callable[[], bool] = lambda: False) -> bool:
        """Write rows apart and exchange them, in one catalog change, for the partitions they name and those in ``replaced()``.

        Nothing is exchanged if ``unless()`` is true by then.  A wrong row count afterwards takes the change back.
        """
        run = uuid.uuid4().hex[:12]
        folder, name = f"{self.folder()}/_loads/{run}", f"{self.name}__load_{run}"
        done = False
        try:
            written = self.write_like(name, rows, folder)
            # a partition without new rows gets a folder without files
            new, before = self.partitions(name), self.partitions(self.name)
            self._add_partitions(name, {v: f"{folder}/none" for v in replaced() - set(new)})
            if unless():
                return False
            changed = self._listed(name)
            values = list(self.partitions(name))
            former = self._listed(self.name)
            self._add_partitions(self.name, {v: f"{folder}/none" for v in values if v not in before})
            self._change(changed)
            if (found := self.in_partitions(values).count() if values else 0) != written:
                self._change(former)
                empty = [self._spec(v) for v in values if v not in before]
                if empty:
                    self._alter(f"DROP {', '.join(empty)}")
                raise RuntimeError(f"{self.name} shows {found} rows after {written} were published; the former rows are back")
            done = True
        finally:
            # a table with a location of its own leaves its files when it is dropped
            self.spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
            if not done:
                self._discard(folder)
        self._retire({v: place for v, place in before.items() if v in values})
        return True

    def add_partition(self, value: str, folder: str) -> None:
        """Make a folder of files a partition, in one catalog change; nothing happens if there is one of that value."""
        with self.alone():
            self._add_partitions(self.name, {value: folder})

    def _discard(self, folder: str) -> None:
        """Delete the folder of a load that was not published."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)

    def _change(self, partitions) -> None:
        """Point all these partitions at their files in one catalog change."""
        self._catalog().alterPartitions(*self._in_catalog(self.name), partitions)
        self.spark.catalog.refreshTable(self.name)

    def _add_partitions(self, table: str, places: dict[str | None, str], **more: str) -> None:
        if places:
            added = " ".join(f"{self._spec(v, **more)} LOCATION {sql_string(place)}" for v, place in places.items())
            self.spark.sql(f"ALTER TABLE {quote(table)} ADD IF NOT EXISTS {added}")

    # ------------------------------------------------------------ replaced rows
    def replaced(self) -> str:
        """The table of replaced rows: this one's columns, and ``replaced_at`` (UTC) with the load's number."""
        return f"{self.name}__replaced"

    def _retire(self, places: dict[str | None, str]) -> None:
        if not places:
            return
        fields = [f"{quote(f.name)} {f.dataType.simpleString()}" for f in self.read().schema.fields if f.name != self.partition_column]
        kind = self.read().schema[self.partition_column].dataType.simpleString()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote(self.replaced())} ({', '.join([*fields, 'replaced_at STRING', f'{quote(self.partition_column)} {kind}'])}) "
            f"USING parquet PARTITIONED BY (replaced_at, {quote(self.partition_column)})"
        )
        at = f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%d %H:%M:%S} {uuid.uuid4().hex[:6]}"
        self._add_partitions(self.replaced(), places, replaced_at=at)

    def clean_up(self, age: dt.timedelta = dt.timedelta(days=1)) -> int:
        """Delete the files of partitions that were replaced at least ``age`` ago; returns how many files.

        Take an age that no running query exceeds.  Files of the present content are never deleted.
        """
        if not self.spark.catalog.tableExists(self.replaced()):
            return 0
        with self.alone():
            limit = f"{dt.datetime.now(dt.timezone.utc) - age:%Y-%m-%d %H:%M:%S} ~"
            old, in_use = self.spark.table(self.replaced()), set(self.partitions(self.name).values())
            listed, path = self._listed(self.replaced()), self.spark._jvm.org.apache.hadoop.fs.Path
            gone = []
            for entry in (listed.apply(i) for i in range(listed.size())):
                at, value = entry.spec().apply("replaced_at"), entry.spec().apply(self.partition_column)
                if at <= limit and path(entry.location()).toString() not in in_use:
                    gone.append((at, None if value == NO_VALUE else value))
            if not gone:
                return 0
            deleted = len(old.where(F.col("replaced_at").isin([at for at, _ in gone])).inputFiles())
            # the table is a managed one, so its partitions take their files with them
            self.spark.sql(f"ALTER TABLE {quote(self.replaced())} DROP {', '.join(self._spec(v, replaced_at=at) for at, v in gone)}")
            return deleted

    def unused_files(self) -> int:
        """Data files stored for the table that are neither its content nor that of the table of replaced rows: what a killed load left."""
        place, stored = self.folder(), set()
        for folder in (place, f"{place}/_loads/*"):
            with contextlib.suppress(AnalysisException):  # there is no folder of loads yet
                files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(folder)
                stored |= set(files.inputFiles())
        self.spark.catalog.refreshTable(self.name)
        used = set(self.read().inputFiles())
        if self.spark.catalog.tableExists(self.replaced()):
            used |= set(self.spark.table(self.replaced()).inputFiles())
        return len(stored - used)

    def _alter(self, change: str) -> None:
        self.spark.sql(f"ALTER TABLE {quote(self.name)} {change}")

    def _exchange(self, build: Callable[[str], None]) -> None:
        """Build a table under a new name and give it this one's name; the former table is dropped last."""
        run = uuid.uuid4().hex[:12]
        new, old = f"{self.name}__new_{run}", f"{self.name}__old_{run}"
        rename = lambda a, b: self.spark.sql(f"ALTER TABLE {quote(a)} RENAME TO {quote(b)}")
        try:
            build(new)
            folders = self._folders(new)
            # its files lie in the folder that is about to change hands
            self.spark.sql(f"DROP TABLE IF EXISTS {quote(self.replaced())}")
            rename(self.name, old)
            try:
                rename(new, self.name)
                self._settle(folders)
            except Exception:
                if self.exists():
                    rename(self.name, new)
                rename(old, self.name)
                raise
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {quote(new)}")
            raise
        # dropping a table deletes its partitions' folders, which must not be those of the new table
        former = CatalogTarget(self.spark, old, self.partition_column)
        former._settle(self._folders(old))
        self.spark.sql(f"DROP TABLE {quote(old)}")

    def _folders(self, table: str) -> dict[str | None, str]:
        """The last part of each partition's folder; none without partitions."""
        return {v: place.rsplit("/", 1)[1] for v, place in self.partitions(table).items()} if self._partition_columns(table) else {}

    def _settle(self, folders: dict[str | None, str]) -> None:
        """Look for the partitions of a renamed table below its present folder; not every catalog does so by itself, or right."""
        place = self.folder()
        move = lambda v: self._alter(f"{self._spec(v)} SET LOCATION {sql_string(f'{place}/{folders[v]}')}")
        # catalog calls wait for the catalog, so several run at once
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(move, folders))

    def truncate(self, partition: str | None = None) -> None:
        """Remove all rows, or all rows of one partition, keeping the table definition."""
        with self.alone():
            if partition is None:
                self.spark.sql(f"TRUNCATE TABLE {quote(self.name)}")
            elif partition in self.partitions(self.name):
                self.spark.sql(f"TRUNCATE TABLE {quote(self.name)} {self._spec(partition)}")

    def replace(self, df: DataFrame) -> None:
        """Drop the table, if there is one, and recreate it from the rows and their schema."""
        keys = [self.partition_column] if self.partition_column in df.columns else []

        def build(name: str) -> None:
            writer = df.hint("rebalance", *keys).write.format("parquet")
            (writer.partitionBy(*keys) if keys else writer).saveAsTable(name)

        with self.alone():
            if self.exists():
                self._exchange(build)
            else:
                build(self.name)
