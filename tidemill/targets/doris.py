"""Doris tables as load targets.

Rows are bulk-loaded by the Doris Spark connector over the front end's HTTP
port, in parallel from the executors; counts and clearing statements go to
the query port, which speaks the MySQL protocol.  The connector and a MySQL
JDBC driver must be on the cluster's classpath.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemill.sources.endpoints import Endpoint, MissingEndpointField, UnsupportedEndpoint
from tidemill.targets.catalog import StageArea


def _check(ep: Endpoint) -> None:
    if ep.kind != "doris":
        raise UnsupportedEndpoint(f"endpoint {ep.name or ''} is of kind {ep.kind!r}, not doris")
    for f in ("host", "http_port"):
        if getattr(ep, f) in (None, ""):
            raise MissingEndpointField(f"doris endpoint {ep.name or ''} lacks {f}")


def load_options(ep: Endpoint, table: str) -> dict[str, str]:
    """Options of the connector's bulk load into ``table``."""
    _check(ep)
    opts = {"doris.table.identifier": table, "doris.fenodes": f"{ep.host}:{ep.http_port}"}
    if ep.user is not None:
        opts["user"] = ep.user
    if ep.password is not None:
        opts["password"] = ep.password
    return opts


def query_options(ep: Endpoint, query: str) -> dict[str, str]:
    """JDBC options that run ``query`` over the query port."""
    _check(ep)
    port = ep.query_port if ep.query_port is not None else 9030
    opts = {"url": f"jdbc:mysql://{ep.host}:{port}/", "driver": "com.mysql.cj.jdbc.Driver", "query": query}
    if ep.user is not None:
        opts["user"] = ep.user
    if ep.password is not None:
        opts["password"] = ep.password
    return opts


def count_query(table: str, partition_name: str | None = None) -> str:
    scope = f" PARTITION {partition_name}" if partition_name else ""
    return f"SELECT count(*) AS n FROM {table}{scope}"


def clear_statement(table: str, partition_name: str | None = None, day: dt.date | None = None, date_column: str = "cdate") -> str:
    """The statement that empties a table, one partition, or one day inside a partition."""
    scope = f" PARTITION {partition_name}" if partition_name else ""
    if day is not None:
        return f"DELETE FROM {table}{scope} WHERE {date_column} = '{day:%Y-%m-%d}'"
    return f"TRUNCATE TABLE {table}{scope}"


class DorisTarget:
    """An existing Doris table: append through the loader, clear and count through the query port."""

    def __init__(self, spark: SparkSession, endpoint: Endpoint, table: str):
        _check(endpoint)
        self.spark, self.endpoint, self.name = spark, endpoint, table

    def append(self, df: DataFrame) -> None:
        df.write.format("doris").options(**load_options(self.endpoint, self.name)).mode("append").save()

    def clear(self, partition_name: str | None = None, day: dt.date | None = None) -> None:
        """Empty a scope; the statement runs as the session's first, before a query of one row."""
        options = query_options(self.endpoint, "SELECT 1 AS done")
        options["sessionInitStatement"] = clear_statement(self.name, partition_name, day)
        self.spark.read.format("jdbc").options(**options).load().collect()

    def reload(self, rows: DataFrame, partition_name: str | None = None, day: dt.date | None = None) -> int:
        """Replace a scope with rows and count it afterwards; a source that fails does so before anything is cleared."""
        area = StageArea(self.spark, "doris")
        try:
            staged = area.stage(rows, "rows")
            self.clear(partition_name, day)
            self.append(self.spark.table(staged.table))
        finally:
            area.close()
        return self.count(partition_name)

    def count(self, partition_name: str | None = None) -> int:
        q = count_query(self.name, partition_name)
        return int(self.spark.read.format("jdbc").options(**query_options(self.endpoint, q)).load().first()[0])
