"""Column profiles before a load: NULL counts and source/target column matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.tables import read_table


def null_profile(df: DataFrame) -> DataFrame:
    """Rows and NULLs per column, in one scan: one aggregate row, then unpivoted."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    long = wide.unpivot("__rows", df.columns, "column_name", "n_null")
    return long.select("column_name", F.col("__rows").alias("n_rows"), "n_null")


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per column of the order-line table."""
    return null_profile(read_table(spark, tables_dir, "trade_order_lines"))


# The order-line columns, in table order.
ORDER_LINE_COLUMNS = [
    "line_id", "order_id", "line_no", "cdate", "store_id", "item_id", "qty", "unit_price",
    "discount_amt", "amount", "pay_channel", "create_time", "update_time", "src_system", "remark", "dt",
]

COLUMN_NULL_PROFILE_SQL = (
    "SELECT column_name, n_rows, n_null FROM (UNPIVOT (SELECT count(*) AS n_rows, "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in ORDER_LINE_COLUMNS)
    + " FROM trade_order_lines) ON "
    + ", ".join(ORDER_LINE_COLUMNS)
    + " INTO NAME column_name VALUE n_null)"
)



def column_match(source: StructType, target: StructType) -> list[tuple]:
    """Compare columns by lower-cased name and Spark type name."""
    s = {f.name.lower(): f.dataType.simpleString() for f in source.fields}
    t = {f.name.lower(): f.dataType.simpleString() for f in target.fields}
    rows = []
    for name in sorted(set(s) | set(t)):
        a, b = s.get(name), t.get(name)
        if a is None:
            status = "missing_in_source"
        elif b is None:
            status = "missing_in_target"
        else:
            status = "match" if a == b else "type_differs"
        rows.append((name, a, b, status))
    return rows


def column_match_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the order-line columns line up with the reporting target's columns."""
    src = read_table(spark, tables_dir, "trade_order_lines").schema
    tgt = read_table(spark, tables_dir, "mart_store_item_day").schema
    return spark.createDataFrame(
        column_match(src, tgt), "column_name string, source_type string, target_type string, status string"
    )


def _spark_type_sql(col: str) -> str:
    # DuckDB type names written as Spark names; zone-less timestamps are timestamp_ntz in Spark
    return (
        f"CASE {col} WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' "
        f"WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'BOOLEAN' THEN 'boolean' "
        f"WHEN 'DOUBLE' THEN 'double' ELSE lower({col}) END"
    )


COLUMN_MATCH_CHECK_SQL = f"""
WITH s AS (SELECT lower(column_name) AS c, {_spark_type_sql('column_type')} AS t FROM (DESCRIBE trade_order_lines)),
g AS (SELECT lower(column_name) AS c, {_spark_type_sql('column_type')} AS t FROM (DESCRIBE mart_store_item_day))
SELECT coalesce(s.c, g.c) AS column_name, s.t AS source_type, g.t AS target_type,
       CASE WHEN s.c IS NULL THEN 'missing_in_source' WHEN g.c IS NULL THEN 'missing_in_target'
            WHEN s.t = g.t THEN 'match' ELSE 'type_differs' END AS status
FROM s FULL OUTER JOIN g ON s.c = g.c
"""
