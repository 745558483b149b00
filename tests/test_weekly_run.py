"""The weekly routine: stored recommendations, finished weeks, and weeks that run again."""

from __future__ import annotations

import datetime as dt
import os
import threading

from pyspark.sql import functions as F

from lossfall.plans import waterfall
from lossfall.sources.tables import Tables

from compare import differences, spark_rows


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_a_week_that_runs_again_changes_nothing(spark, small_tables, tmp_path):
    first, last, out = dt.date(2025, 5, 24), dt.date(2025, 5, 31), str(tmp_path / "run")
    totals = waterfall.weekly_waterfall_run(spark, small_tables, out, first, last)
    before = rows(totals)
    detail = waterfall.read_backfill(spark, small_tables, f"{out}/weeks")
    assert totals.agg(F.sum("national_units")).first() == detail.agg(F.sum("national_units")).first()
    assert {r[0] for r in totals.select("week_start").distinct().collect()} == {dt.date(2025, 5, 18), dt.date(2025, 5, 25)}
    assert rows(waterfall.weekly_waterfall_run(spark, small_tables, out, last, last, again=True)) == before


def test_a_new_week_takes_in_only_new_reports(spark, small_tables, tmp_path):
    """The first weeks' files, then all: the second run reads what is new and equals a run over everything."""
    store, out = tmp_path / "store", str(tmp_path / "run")
    store.mkdir()
    for name in os.listdir(small_tables):
        if name != "fulfill_units.parquet":
            os.symlink(os.path.join(small_tables, name), store / name)
    feed = Tables(spark, small_tables).fulfill_units
    new = F.col("ingest_ts") >= F.lit("2025-06-01").cast("timestamp_ntz")
    first, last = dt.date(2025, 5, 24), dt.date(2025, 5, 31)
    for part, end in ((~new, first), (new, last)):
        feed.where(part).write.mode("append").parquet(str(store / "fulfill_units.parquet"))
        totals = waterfall.weekly_waterfall_run(spark, str(store), out, first, end)
    ledger = spark.read.parquet(f"{out}/weeks/unit_state/_ledger")
    months = {r["month"] for r in ledger.where("version = 1").collect()}
    assert "2025-03" not in months and months
    whole = waterfall.weekly_waterfall_run(spark, small_tables, str(tmp_path / "whole"), first, last)
    assert rows(totals.where("week_start = '2025-05-25'")) == rows(whole.where("week_start = '2025-05-25'"))


def test_due_weeks_run_together_with_the_same_totals(spark, small_tables, tmp_path, monkeypatch):
    """Two weeks in one run, each of which waits for the other before it begins, equal two runs of one week."""
    first, last = dt.date(2025, 5, 24), dt.date(2025, 5, 31)
    for end in (first, last):
        apart = waterfall.weekly_waterfall_run(spark, small_tables, str(tmp_path / "apart"), end, end)
    both, detail = threading.Barrier(2, timeout=60), waterfall._detail

    def detail_of_both(*args, **options):
        both.wait()
        return detail(*args, **options)

    monkeypatch.setattr(waterfall, "_detail", detail_of_both)
    together = waterfall.weekly_waterfall_run(spark, small_tables, str(tmp_path / "together"), first, last)
    assert rows(together) == rows(apart)


def test_weeks_of_a_group_pass_through_the_waterfall_once(spark, small_tables, tmp_path, monkeypatch):
    """Three weeks in one group are worked out together, and each equals the week on its own."""
    detail, groups = waterfall._detail, []

    def counted(*args, **options):
        groups.append(args[2])
        return detail(*args, **options)

    monkeypatch.setattr(waterfall, "_detail", counted)
    ends = [dt.date(2025, 5, 17), dt.date(2025, 5, 24), dt.date(2025, 5, 31)]
    together = waterfall.waterfall_backfill(spark, small_tables, str(tmp_path / "run"), ends[0], ends[-1], at_once=1)
    assert [[week.end for week in group] for group in groups] == [ends]
    for week in groups[0]:
        apart = detail(spark, small_tables, week)
        mine = together.where(F.col("week_end") == week.end).select(*apart.columns)
        assert mine.count() and not differences(spark_rows(mine), spark_rows(apart))
