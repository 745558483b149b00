"""Calendar of the weekly report and date column helpers.

The report week runs Sunday to Saturday and ends on the last Saturday strictly before the run
date. All run dates are explicit arguments; nothing reads the clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spreadsheet day serials count days from this date.
SPREADSHEET_EPOCH = dt.date(1899, 12, 30)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_key(day: dt.date) -> int:
    """A date as its ``yyyyMMdd`` integer key."""
    return day.year * 10000 + day.month * 100 + day.day


def day_serial(day: dt.date) -> int:
    """A date as its spreadsheet day serial."""
    return (day - SPREADSHEET_EPOCH).days


def block_week_number(day: dt.date) -> int:
    """Week number counted in seven-day blocks from 1 January (not ISO)."""
    return (day.timetuple().tm_yday - 1) // 7 + 1


@dataclass(frozen=True)
class ReportWeek:
    """The dates one weekly waterfall run depends on."""

    as_of: dt.date
    start: dt.date
    end: dt.date

    @property
    def open_order_horizon(self) -> dt.date:
        """Earliest due date of an approved purchase-order line still counted as overdue."""
        return self.start - dt.timedelta(days=70)

    @property
    def depth_after(self) -> dt.date:
        """Sales-depth window is ``(depth_after, end]``: the four weeks up to ``end``."""
        return self.end - dt.timedelta(days=28)

    @property
    def newest_snapshot(self) -> dt.date:
        """The Tuesday recommendation file closest before the week."""
        return self.start - dt.timedelta(days=5)

    def snapshot_dates(self, count: int = 8) -> list[dt.date]:
        return [self.newest_snapshot - dt.timedelta(days=7 * k) for k in range(count)]

    @property
    def start_key(self) -> int:
        return date_key(self.start)

    @property
    def end_key(self) -> int:
        return date_key(self.end)

    @property
    def week_number(self) -> int:
        return block_week_number(self.end)


def report_week(as_of) -> ReportWeek:
    """The Sunday-to-Saturday week ending on the last Saturday strictly before ``as_of``."""
    as_of = as_date(as_of)
    days_back = (as_of.weekday() - 5) % 7 or 7  # Python weekday: Saturday is 5
    end = as_of - dt.timedelta(days=days_back)
    return ReportWeek(as_of=as_of, start=end - dt.timedelta(days=6), end=end)


def week_of_day(day) -> ReportWeek:
    """The report week that contains ``day``."""
    day = as_date(day)
    start = day - dt.timedelta(days=(day.weekday() + 1) % 7)
    return ReportWeek(as_of=start + dt.timedelta(days=7), start=start,
                      end=start + dt.timedelta(days=6))


# Tables that cover several weeks -----------------------------------------------------------------

# The column that tells the weeks of such a table apart. A table of one week doesn't have it.
WEEK = "week_start"


def weeks_of(week: ReportWeek | list[ReportWeek]) -> list[ReportWeek]:
    """The weeks in order, also of a single one."""
    return [week] if isinstance(week, ReportWeek) else sorted(week, key=lambda w: w.start)


def by_week(df: DataFrame, *keys: str) -> list[str]:
    """``keys``, led by the week if ``df`` covers several."""
    return [*(c for c in df.columns if c == WEEK), *keys]


def in_each_week(df: DataFrame, week: ReportWeek | list[ReportWeek]) -> DataFrame:
    """Each row once for every week of a list; for a single week, ``df`` as it is."""
    if isinstance(week, ReportWeek):
        return df
    return df.withColumn(WEEK, F.explode(F.array(*(F.lit(w.start) for w in week))))


def week_begin(week: ReportWeek | list[ReportWeek]) -> Column:
    """The first day of a row's week."""
    return F.lit(week.start) if isinstance(week, ReportWeek) else F.col(WEEK)


# Column helpers -------------------------------------------------------------------------------

def midnight(day: dt.date) -> Column:
    """The start of a day, to compare with the tables' timestamps."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def week_sunday(day: Column) -> Column:
    """The Sunday on or before a date (Spark's dayofweek has Sunday = 1)."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def block_week(day: Column) -> Column:
    """Seven-day blocks from 1 January: ``floor((day of year - 1) / 7) + 1``."""
    return (F.floor((F.dayofyear(day) - 1) / 7) + 1).cast("int")


def key_to_date(key: Column) -> Column:
    """A ``yyyyMMdd`` integer key as a date; unreadable keys give NULL."""
    return F.try_to_date(key.cast("string"), "yyyyMMdd")


def date_to_key(day: Column) -> Column:
    return F.date_format(day, "yyyyMMdd").cast("int")


def serial_to_date(serial: Column) -> Column:
    """A spreadsheet day serial (days since 1899-12-30) as a date."""
    return F.date_add(F.lit(SPREADSHEET_EPOCH), serial)


def parse_day_month_year(text: Column) -> Column:
    """Text ``d/m/yyyy`` with optional zero padding as a date; unreadable text gives NULL."""
    return F.try_to_date(text, "d/M/yyyy")


def month_name(day: Column) -> Column:
    """English month name, e.g. ``March``."""
    return F.date_format(day, "MMMM")
