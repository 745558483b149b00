"""Which reports of the unit feed a bounded report reads, on reports made up for the tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from lossfall.operators import units
from lossfall.plans import waterfall
from lossfall.plans.reports import fulfillment_flows
from lossfall.sources.schemas import FULFILL_UNITS


def feed(spark, rows):
    """Reports (unit_id, reserved, status, arrived) with all other columns empty."""
    short = spark.createDataFrame([(u, dt.datetime(*r), s, dt.datetime(*i)) for u, r, s, i in rows],
                                  "unit_id long, reserve_ts timestamp_ntz, status string, ingest_ts timestamp_ntz")
    return short.select(*(F.col(f.name) if f.name in short.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in FULFILL_UNITS))


def test_a_unit_reported_before_its_reservation_and_then_cancelled_is_not_shipped(spark):
    reports = feed(spark, [
        (1, (2025, 5, 30), "reserved", (2025, 4, 20)), (1, (2025, 4, 1), "customer_cancelled", (2025, 4, 25)),
        (2, (2025, 5, 30), "reserved", (2025, 5, 30)), (2, (2025, 4, 2), "delivered", (2025, 6, 1)),
        (3, (2025, 4, 1), "reserved", (2025, 4, 1)), (3, (2025, 5, 5), "delivered", (2025, 5, 6))])
    found = units.shipped_units(reports, ["fc"], since=dt.date(2025, 5, 4)).collect()
    assert [(r["unit_id"], r["status"]) for r in found] == [(3, "delivered")]
    assert units.shipped_units(reports, ["fc"], since=dt.date(2025, 7, 1)).count() == 0


def test_the_bound_reaches_the_scan(spark, small_tables):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        waterfall.weekly_lane_units(spark, small_tables).explain("formatted")
    assert "GreaterThanOrEqual(ingest_ts,ScalarSubquery" in text.getvalue()


def test_flows_group_units_without_titles(spark, small_tables):
    """Titles and other attributes join finished groups, so that what a task keeps of a unit stays short."""
    plan = fulfillment_flows(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line and "revenue" in line]
    assert grouped and not any("title" in line for line in grouped)
