"""Business dates and partition values.

A partition value names both a partition (``p`` + ``yyyyMMdd``) and a
business day.  It may be written compactly (``20240315``) or in ISO form
(``2024-03-15``); the two are parsed separately and only real calendar dates
are accepted.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_DAY = "yyyyMMdd"


@dataclass(frozen=True)
class PartitionValue:
    raw: str
    day: dt.date

    @property
    def compact(self) -> str:
        return self.day.strftime("%Y%m%d")

    @property
    def partition_name(self) -> str:
        return "p" + self.compact


def parse_partition_value(value: str) -> PartitionValue:
    """Parse ``yyyyMMdd`` or ``yyyy-MM-dd`` (surrounding blanks ignored); ValueError otherwise."""
    if value is None:
        raise ValueError("partition value is missing")
    text = value.strip()
    if re.fullmatch(r"\d{8}", text):
        fmt = "%Y%m%d"
    elif re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        fmt = "%Y-%m-%d"
    else:
        raise ValueError(f"partition value {value!r} is not a date written yyyyMMdd or yyyy-MM-dd")
    try:
        day = dt.datetime.strptime(text, fmt).date()
    except ValueError as exc:
        raise ValueError(f"partition value {value!r} is not a calendar date") from exc
    return PartitionValue(raw=value, day=day)


def compact_day(c: Column) -> Column:
    """A date column written ``yyyyMMdd``."""
    return F.date_format(c, COMPACT_DAY)


def partition_day(value: Column) -> Column:
    """The business day a partition value names, NULL unless it is a real date in either form."""
    text = F.trim(value)
    compact = F.try_to_date(text, "yyyyMMdd")
    iso = F.try_to_date(text, "yyyy-MM-dd")
    return (
        F.when(text.rlike(r"^\d{8}$") & (F.date_format(compact, "yyyyMMdd") == text), compact)
        .when(text.rlike(r"^\d{4}-\d{2}-\d{2}$") & (F.date_format(iso, "yyyy-MM-dd") == text), iso)
    )
