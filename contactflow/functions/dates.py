"""Date and time expressions: run windows, spreadsheet serials and the reporting calendar.

Bounds are built as TIMESTAMP_NTZ literals so that comparisons stay on naive time and
Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from contactflow.settings import SPREADSHEET_EPOCH


def ntz(value: datetime | date | str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def as_date(value: date | str) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(value)


@dataclass(frozen=True)
class Window:
    """A trailing activity window: midnight `days` before the run date up to the next midnight."""

    start: datetime
    end: datetime

    @classmethod
    def trailing(cls, as_of: date | str, days: int) -> "Window":
        d = as_date(as_of)
        start = datetime.combine(d - timedelta(days=days), datetime.min.time())
        end = datetime.combine(d + timedelta(days=1), datetime.min.time())
        return cls(start, end)

    def contains(self, ts: Column) -> Column:
        """True for times in [start, end); NULL times are outside."""
        return (ts >= ntz(self.start)) & (ts < ntz(self.end))

    def covers_day(self, day: Column) -> Column:
        """True for calendar days holding some time of the window: a predicate on a date
        partition column, so the scan skips whole day folders."""
        last = (self.end - timedelta(microseconds=1)).date()
        return (day >= F.lit(self.start.date())) & (day <= F.lit(last))


def day_bounds(as_of: date | str) -> Window:
    """The calendar day of `as_of` as a half-open window."""
    return Window.trailing(as_of, 0)


def month_start(as_of: date | str) -> date:
    d = as_date(as_of)
    return d.replace(day=1)


NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A date, or a date and time with or without seconds and a fraction of them.
ISO_DATETIME_PATTERN = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\s*$"


def from_serial(days: Column) -> Column:
    """Spreadsheet day serial (days since 1899-12-30, fraction = time of day) to a timestamp,
    rounded to the millisecond."""
    millis = F.round(days * F.lit(86_400_000)).cast("bigint")
    return F.timestamp_add("MILLISECOND", millis, ntz(SPREADSHEET_EPOCH))


def parse_sale_time(cell: Column, strict: bool = True) -> Column:
    """Read a sales-report date cell per value: a number is a day serial, ISO text is a
    timestamp, NULL or blank is NULL, anything else raises (or is NULL when not strict)."""
    number = F.when(cell.rlike(NUMBER_PATTERN), F.trim(cell).cast("double"))
    iso = F.when(cell.rlike(ISO_DATETIME_PATTERN), F.trim(cell).try_cast("timestamp_ntz"))
    blank = cell.isNull() | (F.trim(cell) == "")
    bad = F.raise_error(F.concat(F.lit("unreadable sale date cell: "), cell)).cast("timestamp_ntz")
    return (
        F.when(blank, F.lit(None).cast("timestamp_ntz"))
        .when(cell.rlike(NUMBER_PATTERN), from_serial(number))
        .when(iso.isNotNull(), iso)
        .otherwise(bad if strict else F.lit(None).cast("timestamp_ntz"))
    )
