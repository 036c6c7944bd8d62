"""One query over many SQLite files: types agreed over all files, and failures that name the file."""

import os
import sqlite3
import tempfile
from contextlib import closing

import pytest

from tidemill.plans.extracts import load_extracts
from tidemill.plans.load import LoadError
from tidemill.targets.catalog import CatalogTarget
from tidemill.workspace import scratch_database


@pytest.fixture
def files():
    folder = tempfile.mkdtemp(prefix="store extracts-")
    contents = [[(1, 1, None, "x")], [(2, 2.5, None, 3), (3, None, None, 4.5)], [], [(i, i, None, b"\xff") for i in range(10, 25_000)]]
    paths = []
    for i, rows in enumerate(contents):
        paths.append(os.path.join(folder, f"shop {i}#.db"))
        with closing(sqlite3.connect(paths[-1])) as con:
            con.execute("CREATE TABLE sales (id INTEGER, price, blank, mixed)")
            con.executemany("INSERT INTO sales VALUES (?, ?, ?, ?)", rows)
            con.commit()
    return paths


def target_table(spark):
    return CatalogTarget(spark, f"{scratch_database(spark, 'all_stores')}.sales")


def test_types_hold_the_values_of_all_files(spark, files):
    target = target_table(spark)
    report = load_extracts(spark, files, "WITH s AS (SELECT * FROM sales) SELECT *, id AS id FROM s;", target, lambda rows: rows.drop("id:1"))
    assert report.rows_written == 24_993
    assert target.read().dtypes == [("id", "bigint"), ("price", "double"), ("blank", "string"), ("mixed", "binary")]
    got = {r.id: (r.price, r.blank, bytes(r.mixed)) for r in target.read().where("id < 11").collect()}
    assert got == {1: (1.0, None, b"x"), 2: (2.5, None, b"3"), 3: (None, None, b"4.5"), 10: (10.0, None, b"\xff")}


@pytest.mark.parametrize("fault", ["damaged", "missing", "no such table", "other columns", "rejected"])
def test_a_failure_names_the_file_and_leaves_no_table(spark, files, fault):
    query, target = "SELECT * FROM sales", target_table(spark)
    if fault == "damaged":
        with open(files[1], "wb") as fh:
            fh.write(b"made up: not a database" * 100)
    elif fault == "missing":
        files[1] = files[1] + ".gone"
    elif fault == "rejected":
        query = "SELCT 1"
    else:
        with closing(sqlite3.connect(files[1])) as con:
            con.execute("ALTER TABLE sales " + ("RENAME TO other" if fault == "no such table" else "ADD COLUMN more"))
    with pytest.raises(LoadError) as failed:
        load_extracts(spark, files, query, target)
    assert os.path.basename(files[1]) in str(failed.value) or fault == "rejected" and "shop " in str(failed.value)
    assert not target.exists()
