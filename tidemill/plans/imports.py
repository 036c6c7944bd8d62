"""Command-line imports of a warehouse query into a reporting table.

    spark-submit -m tidemill.plans.imports -source "SQL" -target TABLE [-partition V] [-target_db NAME]

Without ``-partition`` the whole table is replaced.  With it, the day the
value names is reloaded inside its partition (the partition's other dates
and undated rows stay).  With ``-target_db`` the table is on the Doris endpoint
of that name, and the whole partition is replaced.  The source rows are staged before the target is touched.  The job
prints ``success <rows in scope>`` or ``error <message>`` and exits non-zero
on any failure.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.load import LoadError, Scope, load_stamp, refresh
from tidemill.sources.endpoints import Endpoint, lookup_endpoint
from tidemill.targets.catalog import CatalogTarget
from tidemill.targets.doris import DorisTarget

#: Names the catalog table with the connection entries that ``-target_db`` picks from.
ENDPOINTS_SETTING = "spark.tidemill.endpoints"

IMPORT_REPORT_SCHEMA = "status string, target string, partition_value string, rows_in_scope bigint"
BY_NAME_REPORT_SCHEMA = (
    "status string, target string, endpoint_name string, partition_value string, rows_in_scope bigint"
)


class UsageError(ValueError):
    """The command line lacks a required flag or a flag's value."""


@dataclass
class ImportArgs:
    source: str
    target: str
    partition: str | None = None
    target_db: str | None = None


def parse_args(argv: list[str], require_target_db: bool = False) -> ImportArgs:
    """Flags in any order, each followed by its value."""
    values: dict[str, str] = {}
    i = 0
    while i < len(argv):
        tok = argv[i]
        if tok in ("-source", "-target", "-partition", "-target_db"):
            if i + 1 >= len(argv) or argv[i + 1] in ("-source", "-target", "-partition", "-target_db"):
                raise UsageError(f"flag {tok} has no value")
            values.setdefault(tok[1:], argv[i + 1])
            i += 2
        else:
            i += 1
    if "source" not in values or "target" not in values:
        raise UsageError("-source and -target are required")
    if require_target_db and "target_db" not in values:
        raise UsageError("-target_db is required")
    return ImportArgs(values["source"], values["target"], values.get("partition"), values.get("target_db"))


@dataclass
class ImportOutcome:
    status: str
    target: str | None
    partition_value: str | None
    rows_in_scope: int | None
    endpoint_name: str | None = None
    error_message: str | None = None

    def exit_code(self) -> int:
        return 0 if self.status == "success" else 1

    def line(self) -> str:
        return f"success {self.rows_in_scope}" if self.status == "success" else f"error {self.error_message}"

    def to_frame(self, spark: SparkSession, by_name: bool = False) -> DataFrame:
        if by_name:
            row = (self.status, self.target, self.endpoint_name, self.partition_value, self.rows_in_scope)
            return spark.createDataFrame([row], BY_NAME_REPORT_SCHEMA)
        return spark.createDataFrame([(self.status, self.target, self.partition_value, self.rows_in_scope)], IMPORT_REPORT_SCHEMA)


def import_day(spark: SparkSession, argv: list[str], batch: str = "import") -> ImportOutcome:
    """Full refresh without ``-partition``; reload of one day inside its partition with it."""
    try:
        args = parse_args(argv)
    except UsageError as exc:
        return ImportOutcome("error", None, None, None, error_message=str(exc))
    try:
        scope = Scope.one_day(args.partition) if args.partition is not None else Scope.table()
        report = refresh(spark, args.source, CatalogTarget(spark, args.target), scope, fill=load_stamp(batch))
        return ImportOutcome("success", args.target, scope.partition, report.rows_in_scope)
    except (LoadError, ValueError) as exc:
        return ImportOutcome("error", args.target, args.partition, None, error_message=str(exc))


def import_by_name(
    spark: SparkSession,
    argv: list[str],
    endpoints: DataFrame,
    target_for: Callable[[Endpoint, str], CatalogTarget | DorisTarget],
    batch: str = "import",
) -> ImportOutcome:
    """Look the target connection up by name, then replace a whole partition (or the table).

    ``target_for`` opens the target table on the resolved Doris endpoint.
    """
    try:
        args = parse_args(argv, require_target_db=True)
    except UsageError as exc:
        return ImportOutcome("error", None, None, None, error_message=str(exc))
    try:
        ep = lookup_endpoint(endpoints, args.target_db)
        if ep.kind != "doris":
            raise ValueError(f"endpoint {args.target_db} is not a doris endpoint")
        scope = Scope.whole_partition(args.partition) if args.partition is not None else Scope.table()
        target = target_for(ep, args.target)
        if isinstance(target, DorisTarget):
            loaded = target.reload(spark.sql(args.source), f"p{scope.partition}" if scope.partition else None)
        else:
            loaded = refresh(spark, args.source, target, scope, fill=load_stamp(batch)).rows_in_scope
        return ImportOutcome("success", args.target, scope.partition, loaded, args.target_db)
    except (LoadError, ValueError, KeyError, PySparkException, Py4JJavaError) as exc:
        return ImportOutcome("error", args.target, args.partition, None, args.target_db, error_message=str(exc))


def main(argv: list[str] | None = None) -> int:
    spark = SparkSession.builder.appName("tidemill-import").enableHiveSupport().getOrCreate()
    argv = list(sys.argv[1:] if argv is None else argv)
    if "-target_db" not in argv:
        outcome = import_day(spark, argv)
    elif not (table := spark.conf.get(ENDPOINTS_SETTING, None)):
        outcome = ImportOutcome("error", None, None, None, error_message=f"-target_db needs the setting {ENDPOINTS_SETTING}")
    else:
        outcome = import_by_name(spark, argv, spark.table(table), lambda ep, name: DorisTarget(spark, ep, name))
    print(outcome.line())
    return outcome.exit_code()


if __name__ == "__main__":
    sys.exit(main())
