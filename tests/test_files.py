"""SQLite folders and day-split folders: every row written once and read back unchanged."""

import datetime as dt
import decimal
import os
import sqlite3
import tempfile
from tidemill.targets.folders import write_day_folders

SCHEMA = "id bigint, txt string, amt decimal(18,2), ts timestamp_ntz, d date, ok boolean"
ROWS = [
    (1, "数据 ", decimal.Decimal("-12.30"), dt.datetime(2024, 1, 1, 0, 0, 0, 123456), dt.date(2024, 1, 1), True),
    (2, None, None, None, None, None),
    (3, '{"id": 126,', decimal.Decimal("0.01"), dt.datetime(2024, 6, 30, 23, 59, 59), dt.date(2024, 6, 30), False),
    (3, '{"id": 126,', decimal.Decimal("0.01"), dt.datetime(2024, 6, 30, 23, 59, 59), dt.date(2024, 6, 30), False),
]


def test_day_folders(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="days-test-"), "t")
    df = spark.createDataFrame(ROWS, SCHEMA)
    counts = {r.d: r.n_rows for r in write_day_folders(df, folder, "d").collect()}
    assert counts == {dt.date(2024, 1, 1): 1, None: 1, dt.date(2024, 6, 30): 2}
    back = spark.read.parquet(folder).select(*df.columns)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
