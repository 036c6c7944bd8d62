"""A load that fails while it publishes leaves its target as it was."""

import datetime as dt
import glob
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tidemill.plans.load import LoadError, Scope, atomic_append, refresh, replace_day_partitions, write_table
from tidemill.targets.catalog import CatalogTarget
from tidemill.workspace import scratch_database

SCHEMA = "cdate date, store_id bigint, part string"
OLD = "VALUES (DATE'2024-03-14', 1L, '20240314'), (DATE'2024-03-15', 2L, '20240315'), (DATE'2024-03-16', 3L, '20240315'), (CAST(NULL AS DATE), 4L, NULL)"
NEW = "SELECT DATE'2024-03-15' AS cdate, 9L AS store_id"


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def target(spark):
    name = f"{scratch_database(spark, 'publish')}.days"
    spark.sql(f"SELECT * FROM {OLD} AS t(cdate, store_id, part)").write.partitionBy("part").saveAsTable(name)
    return CatalogTarget(spark, name)


def loads(spark, target):
    two_days = spark.sql(f"{NEW} UNION ALL SELECT DATE'2024-03-14', 8L UNION ALL SELECT DATE'2024-03-17', 7L")
    return {
        "table": lambda: refresh(spark, NEW, target, Scope.table()),
        "partition": lambda: refresh(spark, NEW, target, Scope.whole_partition("20240315")),
        "day": lambda: refresh(spark, NEW, target, Scope.one_day("20240315")),
        "append": lambda: atomic_append(spark, two_days, target),
        "named days": lambda: replace_day_partitions(spark, two_days, target),
        "replace": lambda: write_table(spark, spark.sql(NEW), target, "overwrite"),
    }


EXPECTED = {
    "table": {9}, "partition": {1, 4, 9}, "day": {1, 3, 4, 9}, "append": {1, 2, 3, 4, 7, 8, 9}, "named days": {4, 7, 8, 9}, "replace": {9},
}


@pytest.mark.parametrize("kind", EXPECTED)
def test_failed_publish_keeps_target(spark, target, kind, monkeypatch):
    before = rows(target.read())
    plain_sql, changes = type(spark).sql, []

    def away(*_):
        raise RuntimeError("catalog is away")

    def failing_sql(self, text, *args, **kwargs):
        """Lets one table be renamed, and fails the next time."""
        if "RENAME TO" in text:
            changes.append(text)
            if len(changes) == 2:
                away()
        return plain_sql(self, text, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(CatalogTarget, "_change", away)
        patch.setattr(type(spark), "sql", failing_sql)
        with pytest.raises((LoadError, RuntimeError), match="catalog is away"):
            loads(spark, target)[kind]()
    assert rows(target.read()) == before and target.unused_files() == 0
    loads(spark, target)[kind]()
    assert {r.store_id for r in target.read().collect()} == EXPECTED[kind]


ODD_VALUES = ["north west", "广东", "a+b", "a/b", "null", "x=y%", "20240315", None]


@pytest.mark.parametrize("kind", ["append", "replace", "refresh", "partition"])
def test_any_partition_value_is_kept(spark, kind):
    name = f"{scratch_database(spark, 'odd_values')}.t"
    old = spark.createDataFrame([(i, v) for i, v in enumerate(ODD_VALUES)], "id long, part string")
    new = old.withColumn("id", F.col("id") + 100)
    old.write.partitionBy("part").saveAsTable(name)
    target = CatalogTarget(spark, name)
    if kind == "append":
        atomic_append(spark, new, target)
        expected = old.unionByName(new)
    elif kind == "replace":
        write_table(spark, new, target, "overwrite")
        expected = new
    elif kind == "refresh":
        refresh(spark, new, target, Scope.table())
        expected = new
    else:
        expected = new
        for value in ODD_VALUES[:-1]:
            refresh(spark, new.where(F.col("part") == value), target, Scope("partition", value))
        expected = new.where("part IS NOT NULL").unionByName(old.where("part IS NULL"))
    assert rows(target.read().select("id", "part")) == rows(expected)
    if kind != "replace":
        target.clean_up(dt.timedelta(0))
        assert rows(target.read().select("id", "part")) == rows(expected)
    target.append(new)
    assert target.count() == expected.count() + len(ODD_VALUES)


def days(spark, n, first=0):
    return spark.range(first, first + n).select(F.expr("date_add(DATE'2024-01-01', CAST(id % 40 AS INT))").alias("cdate"), F.col("id").alias("store_id"))


def test_readers_see_all_new_rows_or_none(spark, target):
    atomic_append(spark, days(spark, 80), target)
    seen, over = set(), threading.Event()

    def watch():
        while not over.is_set():
            seen.add(spark.table(target.name).count())

    reader = threading.Thread(target=watch)
    reader.start()
    for first in (100, 200):
        atomic_append(spark, days(spark, 80, first), target)
    over.set()
    reader.join()
    assert seen <= {84, 164, 244} and len(seen) > 1


def test_rows_that_others_append_meanwhile_are_kept(spark, target, monkeypatch):
    plain, inserted = CatalogTarget.write_like, []

    def write_and_be_overtaken(self, *args):
        written = plain(self, *args)
        if not inserted:
            # a job that knows no lock
            inserted.append(spark.sql("SELECT DATE'2024-03-15', 50L, '20240315'").write.insertInto(target.name))
        return written

    monkeypatch.setattr(CatalogTarget, "write_like", write_and_be_overtaken)
    atomic_append(spark, spark.sql(NEW), target)
    assert {r.store_id for r in target.read().collect()} == {1, 2, 3, 4, 9, 50} and target.count() == 6


def test_loads_of_one_table_wait_for_each_other(spark, target):
    jobs = [lambda i=i: atomic_append(spark, days(spark, 40, 100 * i), target) if i % 2 else target.append(days(spark, 40, 100 * i)) for i in range(4)]
    with ThreadPoolExecutor(4) as pool:
        for job in [pool.submit(job) for job in jobs]:
            job.result()
    assert target.count() == 4 + 160


def test_lock_of_a_stopped_job_is_broken(spark, target):
    spark.sql(f"CREATE TABLE {target.name}__lock (since STRING) USING parquet TBLPROPERTIES ('since' = '1000')")
    target.append(spark.sql(NEW))
    assert target.count() == 5 and not spark.catalog.tableExists(f"{target.name}__lock")


def test_wrong_count_takes_the_change_back(spark, target, monkeypatch):
    before = rows(target.read())
    plain = CatalogTarget.write_like
    with monkeypatch.context() as patch:
        patch.setattr(CatalogTarget, "write_like", lambda *a: plain(*a) + 1)
        with pytest.raises(LoadError, match="former rows are back"):
            atomic_append(spark, days(spark, 50), target)
    assert rows(target.read()) == before and len(target.partitions(target.name)) == 3


def test_clean_up_keeps_storage_level(spark, target):
    sizes = set()
    for run in range(10):
        refresh(spark, NEW, target, Scope.whole_partition("20240315"))
        assert target.clean_up() == 0
        assert {r.store_id for r in spark.table(target.replaced()).collect()} == ({2, 3} if run == 0 else {9})
        assert target.clean_up(dt.timedelta(0)) >= 1
        folder = target.folder().removeprefix("file:")
        sizes.add(len(glob.glob(f"{folder}/**/*.parquet", recursive=True)))
        assert target.unused_files() == 0 and target.count() == 3
    assert len(sizes) == 1


def test_failed_write_keeps_target(spark, target, monkeypatch):
    before = rows(target.read())
    for kind, load in loads(spark, target).items():
        with monkeypatch.context() as patch:
            patch.setattr("pyspark.sql.readwriter.DataFrameWriter.insertInto", lambda *a, **k: 1 / 0)
            if kind == "replace":
                patch.setattr(CatalogTarget, "_exchange", lambda *a: 1 / 0)
            with pytest.raises((LoadError, ZeroDivisionError)):
                load()
        assert rows(target.read()) == before, kind


def test_loads_of_two_tables_write_at_the_same_time(spark, tmp_path):
    meeting = str(tmp_path)

    def meet(batches):
        """Lets rows pass once the other load's rows are being written too."""
        import pathlib
        import time

        for batch in batches:
            own = batch.column("id")[0].as_py()
            pathlib.Path(meeting, str(own)).touch()
            until = time.time() + 30
            while not pathlib.Path(meeting, str(1 - own)).exists():
                if time.time() > until:
                    raise TimeoutError("the other load does not write")
                time.sleep(0.05)
            yield batch

    db = scratch_database(spark, "meeting")

    def load(i):
        spark.sql(f"CREATE TABLE {db}.t{i} (id BIGINT, part STRING) USING parquet PARTITIONED BY (part)")
        met = spark.range(i, i + 1, 1, 1).mapInArrow(meet, "id long").withColumn("part", F.lit("20240315"))
        return CatalogTarget(spark, f"{db}.t{i}").write_like(f"{db}.new{i}", met)

    with ThreadPoolExecutor(2) as pool:
        assert list(pool.map(load, range(2))) == [1, 1]


def test_files_do_not_grow_with_tasks(spark, target):
    many = spark.range(0, 4000, 1, 16).select(F.expr("date_add(DATE'2024-03-01', CAST(id % 20 AS INT))").alias("cdate"), F.col("id").alias("store_id"))
    replace_day_partitions(spark, many, target)
    folder = target.folder().removeprefix("file:")
    assert len(glob.glob(f"{folder}/_loads/*/part=*/*.parquet")) <= 40


def test_partitioned_replacement_can_be_read_and_appended(spark, target):
    new = spark.sql(f"SELECT 'x' AS note, cdate, part FROM {OLD} AS t(cdate, store_id, part)")
    write_table(spark, new, target, "overwrite")
    assert target.columns() == ["note", "cdate", "part"] and target.count() == 4 and target.count("20240315") == 2
    target.append(new)
    assert target.count() == 8
