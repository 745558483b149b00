"""Lead-time alignment of recommendation snapshots and the evidence caps."""

from __future__ import annotations

import datetime as dt

import pytest

from lossfall.functions.dates import report_week
from lossfall.operators import supply

WEEK = report_week(dt.date(2017, 6, 5))  # start 2017-05-28


@pytest.fixture(scope="module")
def aligned(spark):
    leads = spark.createDataFrame(
        [("P", f"F{lead}", float(lead)) for lead in (0, 1, 7, 8, 28, 29, 56, 57)],
        "product_id string, fc string, policy_lead_days double")
    # Made-up snapshots: one row per snapshot date and FC, forecast week j holds 10 * j.
    snaps = spark.createDataFrame(
        [("P", f"F{lead}", d, 5, 3, 10.0, 20.0, 30.0, 40.0)
         for lead in (0, 1, 7, 8, 28, 29, 56, 57) for d in WEEK.snapshot_dates()],
        "product_id string, fc string, snapshot_date date, generated long, recommended long, "
        "forecast_1 double, forecast_2 double, forecast_3 double, forecast_4 double")
    out = supply.horizon_forecast(leads, snaps, WEEK)
    return {r["fc"]: r for r in out.collect()}


@pytest.mark.parametrize("lead,sunday,forecast", [
    (1, dt.date(2017, 5, 21), 10.0), (7, dt.date(2017, 5, 21), 10.0),
    (8, dt.date(2017, 5, 14), 20.0), (28, dt.date(2017, 4, 30), 40.0),
    (29, dt.date(2017, 4, 23), 25.0), (56, dt.date(2017, 4, 2), 25.0)])
def test_lead_points_to_snapshot_week(aligned, lead, sunday, forecast):
    row = aligned[f"F{lead}"]
    assert sunday <= row["snapshot_date"] <= sunday + dt.timedelta(days=6)
    assert row["forecast_qty"] == forecast


@pytest.mark.parametrize("lead", [0, 57])
def test_leads_outside_history_match_nothing(aligned, lead):
    assert f"F{lead}" not in aligned


def test_ndoh_gap_may_be_negative(spark):
    horizon = spark.createDataFrame(
        [("P", "F", dt.date(2017, 5, 23), 1.0, 9, 4), ("P", "F", dt.date(2017, 5, 16), 1.0, None, 2)],
        "product_id string, fc string, snapshot_date date, forecast_qty double, "
        "recommended long, generated long")
    assert supply.ndoh_gap(horizon).first()["ndoh_gap"] == -3


def test_promise_excess_counts_repeated_stock_rows_once_per_day(spark):
    daily = spark.createDataFrame([("P", "F", dt.date(2017, 5, 28), 10, 4, 6)],
                                  "product_id string, fc string, day date, units long, "
                                  "regional_units long, national_units long")
    # Made-up stock file: the same product, FC and day listed twice, to be summed.
    stock_file = spark.createDataFrame([("bu", "P", "F", 42883, 3), ("bu", "P", "F", 42883, 4)],
                                       "bu string, product_id string, fc string, "
                                       "day_serial int, on_hand long")
    out = supply.promise_excess(daily, supply.daily_stock(stock_file)).first()
    assert out["promise_excess"] == 3  # min(max(7 - 4, 0), 6)
