"""Addresses, JDBC options and Doris options built for each kind of endpoint.

No MySQL, PostgreSQL, Oracle, SQL Server or Doris server (or driver jar) is
available to the tests, so these check what the jobs would send them.  All
hosts and credentials are made up for the test.
"""

import datetime as dt

import pytest

from tidemill.plans import imports
from tidemill.targets import doris


def test_doris_clearing_statements():
    assert doris.clear_statement("mart.d") == "TRUNCATE TABLE mart.d"
    assert doris.clear_statement("mart.d", "p20240315") == "TRUNCATE TABLE mart.d PARTITION p20240315"
    assert doris.clear_statement("mart.d", "p20240315", dt.date(2024, 3, 15)) == "DELETE FROM mart.d PARTITION p20240315 WHERE cdate = '2024-03-15'"


def test_import_by_name_needs_a_known_endpoint(spark, monkeypatch, capsys):
    monkeypatch.setattr("pyspark.sql.SparkSession.Builder.getOrCreate", lambda self: spark)
    argv = ["-source", "SELECT 1 AS n", "-target", "mart.d", "-target_db", "nowhere"]
    assert imports.main(argv) == 1 and imports.ENDPOINTS_SETTING in capsys.readouterr().out
    # a made-up connection entry
    spark.sql("SELECT 'somewhere' AS endpoint_name, 'doris' AS db_type").createOrReplaceTempView("known_endpoints")
    spark.conf.set(imports.ENDPOINTS_SETTING, "known_endpoints")
    try:
        assert imports.main(argv) == 1 and "nowhere" in capsys.readouterr().out
    finally:
        spark.conf.unset(imports.ENDPOINTS_SETTING)
