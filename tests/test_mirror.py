"""A mirrored copy equals its source; rows that do not fit a strict table are set aside whole."""

import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, VarcharType

from tidemill.plans.merge import create_bucketed_table
from tidemill.plans.mirror import mirror
from tidemill.plans.strict import load_strict
from tidemill.targets.catalog import CatalogTarget
from tidemill.workspace import scratch_database

SCHEMA = "id long, txt string, n int"


def test_mirror_applies_and_lists_every_change(spark, monkeypatch):
    old = spark.createDataFrame([(i, f"t{i}", None if i % 3 else i) for i in range(40)], SCHEMA)
    # 1 loses a blank, 2 gets a NULL, 3 and all of a bucket's rows go, 100 is new
    copy = create_bucketed_table(old.withColumn("txt", F.when(F.col("id") == 1, "t1 ").otherwise(F.col("txt"))), f"{scratch_database(spark, 'mirror_test')}.t", "id", 4)
    bucket = copy.read().where("id = 3").first().key_bucket
    gone = {r.id for r in copy.read().where(F.col("key_bucket") == bucket).collect()}
    source = old.where(~F.col("id").isin(*gone)).withColumn("txt", F.when(F.col("id") != 2, F.col("txt")))
    source = source.unionByName(spark.createDataFrame([(100, None, None)], SCHEMA)).repartition(3)
    before = sorted(map(tuple, copy.read().collect()), key=str)
    with monkeypatch.context() as patch:
        patch.setattr(CatalogTarget, "_change", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            mirror(spark, source, copy, "id", 4)
    assert sorted(map(tuple, copy.read().collect()), key=str) == before
    expected = {(i, "delete") for i in gone} | {(i, "update") for i in {1, 2} - gone} | {(100, "insert")}
    assert {tuple(r) for r in mirror(spark, source, copy, "id", 4).collect()} == expected
    assert sorted(map(tuple, copy.read().select("id", "txt", "n").collect()), key=str) == sorted(map(tuple, source.collect()), key=str)
    assert mirror(spark, source, copy, "id", 4).count() == 0


def test_rows_that_do_not_fit_are_set_aside(spark):
    rows = [(1, "漢字éa", decimal.Decimal("1.10"), None), (2, "漢字éab", decimal.Decimal("1.11"), "x"), (None, "", None, None), (4, None, decimal.Decimal("100.00"), "x")] * 2
    columns = StructType([StructField("id", LongType(), False), StructField("txt", VarcharType(4), False), StructField("amt", DecimalType(3, 1)), StructField("more", StringType())])
    database = scratch_database(spark, "strict_test")
    target, aside = CatalogTarget(spark, f"{database}.t"), CatalogTarget(spark, f"{database}.aside")
    assert load_strict(spark.createDataFrame(rows, "id long, txt string, amt decimal(18,2), more string"), columns, target, aside) == (2, 6)
    assert [tuple(r) for r in target.read().collect()] == [(1, "漢字éa", decimal.Decimal("1.1"), None)] * 2
    assert {str(r.id): r.faults for r in aside.read().collect()} == {"2": ["amt", "txt"], "None": ["id"], "4": ["amt", "txt"]}
