"""One query over many SQLite files, such as the extracts of a chain's stores.

Each file is a partition of its own: a task opens it, runs the query inside and
passes the result on in batches.  SQLite gives types to values and not to
columns, so the result is first kept by kinds of values; the columns then get the
narrowest type that holds what all files returned.  The query runs once in each
file.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Callable, Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.plans.load import LoadError, LoadReport, write_table
from tidemill.targets.catalog import CatalogTarget, StageArea

#: Rows that leave a file's task at once.
BATCH = 10_000
#: The kinds of SQLite values, from the narrowest to the one that holds all others, with Spark's types.
KINDS = {"whole": (int, "bigint"), "real": (float, "double"), "text": (str, "string"), "blob": (bytes, "binary")}
_KIND_STRUCT = "struct<" + ", ".join(f"{kind}: {spark_type}" for kind, (_, spark_type) in KINDS.items()) + ">"


def _in_file(path: str, query: str) -> Iterator[tuple]:
    """The rows of a query on a database file; an error names the file."""
    try:
        with closing(sqlite3.connect(Path(path).absolute().as_uri() + "?mode=ro", uri=True)) as con:
            con.text_factory = lambda text: text.decode(errors="replace")
            yield from con.execute(query)
    except (sqlite3.Error, sqlite3.Warning) as exc:
        raise RuntimeError(f"SQLite file {path}: {exc}") from exc


def _columns(path: str, query: str) -> list[str]:
    try:
        with closing(sqlite3.connect(Path(path).absolute().as_uri() + "?mode=ro", uri=True)) as con:
            return [d[0] for d in con.execute(f"SELECT * FROM ({query}) LIMIT 0").description]
    except (sqlite3.Error, sqlite3.Warning) as exc:
        raise RuntimeError(f"SQLite file {path}: {exc}") from exc


def _by_kind(values: tuple) -> pa.StructArray:
    types = (pa.int64(), pa.float64(), pa.string(), pa.binary())
    return pa.StructArray.from_arrays(
        [pa.array([v if type(v) is kind else None for v in values], t) for (kind, _), t in zip(KINDS.values(), types)], names=list(KINDS)
    )


def query_extracts(spark: SparkSession, files: list[str], query: str, area: StageArea) -> DataFrame:
    """The rows that a query returns in all files, kept as a table of ``area``.

    Columns are bigint, double, string or binary, whichever holds all values.  Files whose result columns differ, a missing or
    damaged file and a query that SQLite rejects raise an error with the file's name.
    """
    if not files:
        raise ValueError("there are no files to query")
    query = query.strip().rstrip(";")
    paths = spark.createDataFrame([(i, str(f)) for i, f in enumerate(files)], "no int, path string").repartitionByRange(len(files), "no")

    def describe(batches):
        for batch in batches:
            found = [_columns(path, query) for path in batch.column("path").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(found, pa.list_(pa.string()))], names=["path", "names"])

    shapes = paths.mapInArrow(describe, "path string, names array<string>").groupBy("names").agg(F.min("path").alias("path")).limit(2).collect()
    if len(shapes) > 1:
        raise ValueError(f"SQLite files {shapes[0].path} and {shapes[1].path} return different columns: {shapes[0].names} and {shapes[1].names}")
    names = shapes[0].names
    held = [f"c{i}" for i in range(len(names))]

    def run(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                for row in _in_file(path, query):
                    rows.append(row)
                    if len(rows) == BATCH:
                        yield pa.RecordBatch.from_arrays([_by_kind(v) for v in zip(*rows)], names=held)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([_by_kind(v) for v in zip(*rows)], names=held)

    results = paths.mapInArrow(run, ", ".join(f"{c} {_KIND_STRUCT}" for c in held))
    staged = area.stage(results, "results", **{f"{c}_{kind}": F.count(f"{c}.{kind}") for c in held for kind in KINDS})

    def column(c: str):
        some = [kind for kind in KINDS if staged.metrics[f"{c}_{kind}"]]
        widest = KINDS[some[-1]][1] if some else "string"
        # a number among blobs goes by its text
        to = lambda kind: F.col(f"{c}.{kind}").cast("string").cast("binary") if widest == "binary" and kind != "blob" else F.col(f"{c}.{kind}").cast(widest)
        return F.coalesce(*map(to, some)) if some else F.lit(None).cast("string")

    return spark.table(staged.table).select(*[column(c).alias(name) for c, name in zip(held, names)])


def load_extracts(
    spark: SparkSession, files: list[str], query: str, target: CatalogTarget, shape: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> LoadReport:
    """Run a query in every file and write all results into a new table; reports the rows written.

    ``shape`` may rename or convert the result's columns.  If any file fails, there is no table, and the error names the file.
    """
    area = StageArea(spark, "extracts")
    try:
        return write_table(spark, shape(query_extracts(spark, files, query, area)), target, "error")
    except Exception as exc:
        raise LoadError(LoadReport("error", target.name, error_message=str(exc))) from exc
    finally:
        area.close()
