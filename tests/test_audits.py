"""Audits, extracts and rollups on small made-up tables, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tidemill.operators import audit, extract, rollup, versions

LINES = (
    "line_id bigint, order_id bigint, cdate date, store_id bigint, item_id bigint, amount decimal(18,2), "
    "create_time timestamp_ntz, update_time timestamp_ntz"
)
TARGET = "part string, cdate date, store_id bigint, item_id bigint, amount decimal(18,2), loaded_at timestamp_ntz"
DAY5, DAY6 = dt.date(2024, 1, 5), dt.date(2024, 1, 6)


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (101, 1, DAY5, 1, 10, D("3.00"), at(5, 10), at(5, 10)),
        (101, 1, DAY5, 1, 10, D("3.00"), at(5, 10), at(5, 10)),  # an exact repeat
        (101, 1, DAY5, 1, 10, D("4.00"), at(5, 10), at(7, 9)),  # the corrected version
        (102, 1, DAY5, 1, 11, None, at(8, 8), at(8, 8)),  # three days late, without an amount
        (201, 2, DAY6, 2, 10, D("-1.50"), at(6, 12), at(6, 12)),
        (301, 3, None, 1, 10, D("7.00"), at(6, 9), at(6, 9)),
    ]
    return spark.createDataFrame(rows, LINES)


@pytest.fixture(scope="module")
def target(spark):
    rows = [
        ("20240105", DAY5, 1, 10, D("5.00"), at(6)),
        ("20240105", DAY5, 1, 10, D("5.00"), at(6)),
        ("20240105", DAY6, 1, 11, D("2.00"), at(6)),
        ("20240105", None, 2, 10, None, at(6)),
        ("20240106", DAY6, 2, 10, D("-1.50"), at(9)),
    ]
    return spark.createDataFrame(rows, TARGET)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, expected):
    assert rows(df) == sorted(expected, key=repr)


def test_rollup(lines):
    found = rollup.day_store_item_rollup(lines, with_rows=True)
    assert found.dtypes == [("cdate", "date"), ("store_id", "bigint"), ("item_id", "bigint"), ("amount", "decimal(18,2)"), ("n_rows", "bigint")]
    same(found, [(DAY5, 1, 10, D("10.00"), 3), (DAY5, 1, 11, None, 1), (DAY6, 2, 10, D("-1.50"), 1), (None, 1, 10, D("7.00"), 1)])
    same(rollup.day_store_item_rollup(lines, DAY6), [(DAY6, 2, 10, D("-1.50"))])
    top = rollup.top_items(lines, 1)
    assert top.dtypes == [("store_id", "bigint"), ("rank", "int"), ("item_id", "bigint"), ("amount", "decimal(18,2)")]
    same(top, [(1, 1, 10, D("17.00")), (2, 1, 10, D("-1.50"))])


def test_masters_are_cleaned_and_may_lack_rows(spark, lines):
    stores = spark.createDataFrame([(1, "st1 ", " Nord", None)], "store_id bigint, store_code string, store_name string, city string")
    goods = spark.createDataFrame([(10, " tea ", "drinks")], "item_id bigint, item_name string, category_l1 string")
    found = rollup.enrich_with_masters(rollup.day_store_item_rollup(lines.where("cdate IS NOT NULL")), stores, goods)
    same(found, [
        (DAY5, 1, 10, D("10.00"), "ST1", "Nord", None, "tea", "drinks"), (DAY5, 1, 11, None, "ST1", "Nord", None, None, None),
        (DAY6, 2, 10, D("-1.50"), None, None, None, "tea", "drinks"),
    ])


def test_extracts_and_versions(lines):
    assert extract.one_day(lines, DAY5).count() == 4
    same(extract.changed_after(lines, "2024-01-07 09:00:00").select("line_id"), [(102,)])
    renamed = extract.project(lines, {"shop": "store_id", "amt": "amount"})
    assert renamed.dtypes == [("shop", "bigint"), ("amt", "decimal(18,2)")] and renamed.count() == 6
    assert versions.exact_distinct(lines).count() == 5
    same(versions.latest_versions(lines).select("line_id", "amount"), [(101, D("4.00")), (102, None), (201, D("-1.50")), (301, D("7.00"))])


def test_target_profiles(target):
    same(audit.misfiled_rows(target).select("item_id", "reason"), [(11, "other_date"), (10, "null_date")])
    same(audit.repeated_rows(target), [("20240105", DAY5, 1, 10, D("5.00"), at(6), 2)])
    same(audit.partition_profile(target), [("20240105", 4, 1, 1, DAY5, DAY6), ("20240106", 1, 0, 0, DAY6, DAY6)])


def test_arrivals(lines, target):
    late = audit.late_arrivals(lines)
    assert late.dtypes == [("cdate", "date"), ("late_rows", "bigint"), ("max_lag_days", "int")]
    same(late, [(DAY5, 1, 3)])
    same(audit.changed_days(lines, "2024-01-07 00:00:00"), [(DAY5, "20240105", 2)])
    same(audit.partition_staleness(lines, target), [("20240105", at(6), at(8, 8), 4, 4, True), ("20240106", at(9), at(6, 12), 1, 1, False)])


def test_reconciliation(lines, target):
    source, scope = rollup.day_store_item_rollup(lines, DAY5), target.where("part = '20240105'")
    same(audit.multiset_diff(source, scope, audit.COMPARED), [
        (DAY5, 1, 10, D("10.00"), 1, 0), (DAY5, 1, 11, None, 1, 0), (DAY5, 1, 10, D("5.00"), 0, 2), (DAY6, 1, 11, D("2.00"), 0, 1), (None, 2, 10, None, 0, 1),
    ])
    found = audit.reconciliation(source, scope, audit.COMPARED)
    assert found.dtypes == [(c, "bigint") for c in ("rows_source", "rows_target", "missing", "extra")] + [("status", "string")]
    same(found, [(2, 4, 2, 4, "inconsistent")])
    same(audit.reconciliation(scope, scope, audit.COMPARED), [(4, 4, 0, 0, "consistent")])
    same(audit.reconciliation(scope.limit(0), scope.limit(0), audit.COMPARED), [(0, 0, 0, 0, "consistent")])
    same(audit.rows_per_partition(rollup.day_store_item_rollup(lines), target), [("20240105", 2, 4, 2, "mismatch"), ("20240106", 1, 1, 0, "match")])


def test_orders_against_their_lines(spark, lines):
    orders = spark.createDataFrame(
        [(1, D("4.00"), 2), (2, D("1.50"), 1), (3, None, 1), (4, D("2.00"), 1)], "order_id bigint, total_amount decimal(18,2), line_count int"
    )
    totals = audit.header_line_mismatch(orders, lines)
    assert [t for _, t in totals.dtypes] == ["bigint"] + ["decimal(18,2)"] * 3
    same(totals, [(2, D("1.50"), D("-1.50"), D("3.00")), (4, D("2.00"), D("0.00"), D("2.00"))])
    same(audit.header_line_count_mismatch(orders, lines), [(4, 1, 0, -1)])
