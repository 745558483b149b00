"""The report calendar and the date decoders."""

import datetime as dt

from pyspark.sql import functions as F

from lossfall.functions import dates

D = dt.date


def test_saturday_run_reports_the_previous_week():
    week = dates.report_week(D(2017, 6, 3))
    assert (week.start, week.end) == (D(2017, 5, 21), D(2017, 5, 27))
    assert week.newest_snapshot == D(2017, 5, 16)


def test_sunday_and_monday_runs_report_the_same_week():
    for as_of in (D(2017, 6, 4), D(2017, 6, 5)):
        week = dates.report_week(as_of)
        assert (week.start, week.end) == (D(2017, 5, 28), D(2017, 6, 3))
        assert week.week_number == 22
        assert week.newest_snapshot == D(2017, 5, 23)
        assert week.open_order_horizon == D(2017, 3, 19)
        assert week.depth_after == D(2017, 5, 6)


def test_snapshot_dates_are_eight_tuesdays():
    week = dates.report_week(D(2025, 6, 4))
    snaps = week.snapshot_dates()
    assert len(snaps) == 8 and all(d.weekday() == 1 for d in snaps)
    assert snaps[0] == D(2025, 5, 20) and snaps[-1] == D(2025, 4, 1)


def test_column_decoders(spark):
    row = spark.createDataFrame(
        [(42883, 20170528, "1/4/2025", "01/04/2025", "31/02/2025", D(2025, 5, 31))],
        "serial int, key int, short string, padded string, bad string, day date",
    ).select(
        dates.serial_to_date(F.col("serial")).alias("serial"),
        dates.key_to_date(F.col("key")).alias("key"),
        dates.parse_day_month_year(F.col("short")).alias("short"),
        dates.parse_day_month_year(F.col("padded")).alias("padded"),
        dates.parse_day_month_year(F.col("bad")).alias("bad"),
        dates.week_sunday(F.col("day")).alias("sunday"),
        dates.block_week(F.col("day")).alias("week"),
    ).first()
    assert row["serial"] == D(2017, 5, 28)
    assert row["key"] == D(2017, 5, 28)
    assert row["short"] == row["padded"] == D(2025, 4, 1)
    assert row["bad"] is None
    assert row["sunday"] == D(2025, 5, 25)
    assert row["week"] == dates.block_week_number(D(2025, 5, 31))
