"""Hand-worked attribution cases for gate priority, cascade order and the low-depth override.

All rows here are made up for the test: destination D1 is served by FCs A and B, D2 has only
empty slots and D3 is missing from the pincode map.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lossfall.functions.dates import report_week
from lossfall.operators import lanes, placement
from lossfall.operators.waterfall import (
    BUCKETS, WaterfallInputs, WaterfallParts, waterfall_by_bu, waterfall_detail,
)
from lossfall.sources.schemas import PINCODES, PRODUCTS, WIDE_TABLES

WEEK = report_week(dt.date(2017, 6, 5))

PAIRS = [("P1", "D1", 100), ("P1", "D2", 9), ("P1", "D3", 4), ("P2", "D1", 10),
         ("P3", "D1", 10), ("P4", "D1", 10), ("P5", "D1", 10), ("P6", "D1", 10),
         ("P7", "D1", 10)]
# (product, fc, tax_ok, vendor_ok, u2s_ok) for destination D1.
GATES = [("P1", "A", True, True, True), ("P1", "B", True, True, True),
         ("P2", "A", False, True, True), ("P2", "B", False, False, False),
         ("P3", "A", False, True, True), ("P3", "B", True, True, False),
         ("P4", "A", True, True, False), ("P4", "B", True, False, True),
         ("P5", "A", True, True, True), ("P5", "B", False, True, True),
         ("P6", "A", True, False, True), ("P6", "B", True, False, True),
         ("P7", "A", False, True, True), ("P7", "B", False, True, True)]


@pytest.fixture(scope="module")
def detail(spark):
    slots = {s: "" for s in ("L1_1", "L1_2", "L2_1", "Z1_1", "Z1_2", "Z1_3", "Z2_1", "Z2_2",
                             "N1_1", "N1_2")}
    d1 = dict(slots, L1_1="A", Z1_1="B", Z2_1="0", N1_1="C")
    d2 = dict(slots, L1_2="0", N1_1="C")
    pin_rows = [("D1", "c", "s", "north", 1, [], *d1.values()),
                ("D2", "c", "s", "south", 2, [], *d2.values())]
    wide = StructType([*PINCODES.fields, *(StructField(s, WIDE_TABLES["pincodes"]) for s in slots)])
    pincodes = spark.createDataFrame(pin_rows, wide)
    products = spark.createDataFrame(
        [(i, p, "bu1", "sc", "cat", "sub", "v", "cv", "brand", f"title {p}", 1,
          1 if p == "P5" else 0) for i, p in enumerate(["P1", "P2", "P3", "P4", "P5", "P6", "P7"])],
        PRODUCTS)
    pairs = spark.createDataFrame(
        [(p, d, n, 0, n) for p, d, n in PAIRS],
        "product_id string, dest_pincode string, units long, regional_units long, "
        "national_units long")
    gated = (spark.createDataFrame(GATES, "product_id string, fc string, tax_ok boolean, "
                                          "vendor_ok boolean, u2s_ok boolean")
             .withColumn("dest_pincode", F.lit("D1"))
             .withColumn("placeable", F.col("tax_ok") & F.col("vendor_ok") & F.col("u2s_ok")))
    shares = placement.placement_shares(gated)
    reasons = placement.blocking_reason(gated)
    structural = placement.structural_losses(
        pairs, lanes.destination_serviceability(pincodes), reasons)

    def caps(name, rows):
        return spark.createDataFrame(rows, f"product_id string, fc string, {name} double")

    parts = WaterfallParts(
        week=WEEK, units=None, day_lanes=None, lanes=None, pairs=pairs,
        products=products.select("product_id", "bu", "super_category", "category",
                                 "sub_category", "vertical", "brand", "title"),
        serviceability=None, candidates=None, gated=gated, shares=shares, reasons=reasons,
        structural=structural, allocated=placement.allocate_loss(pairs, shares),
        lead_times=None, horizon=None,
        promise_excess=caps("promise_excess", [("P1", "A", 5.0), ("P1", "B", 0.0),
                                                ("P5", "A", 2.0)]),
        forecast_gap=caps("forecast_gap", [("P1", "A", 10.0)]),
        ndoh_gap=caps("ndoh_gap", [("P1", "A", 8.0), ("P1", "B", -4.0)]),
        adherence_gap=caps("adherence_gap", [("P1", "A", 7.0)]),
        lead_time_gap=caps("lead_time_gap", [("P1", "A", 6.0), ("P1", "B", 60.0)]),
        promotions=spark.createDataFrame([("P1", 3)], "product_id string, offer_units long"),
        low_depth=spark.createDataFrame([("P6", 3, 9), ("P7", 3, 9)],
                                        "product_id string, depth_units long, min_sales_depth int"),
    )
    inputs = WaterfallInputs(fulfill_units=None, products=products, sellers=None,
                             pincodes=pincodes, brand_gates=None, product_fc_policy=None,
                             category_policy=None, reco_snapshots=None, purchase_orders=None,
                             fc_inventory=None, offer_sales=None)
    out = waterfall_detail(inputs, WEEK, parts=parts)
    return {(r["product_id"], r["dest_pincode"]): r.asDict() for r in out.collect()}


EXPECTED = {
    ("P1", "D1"): {"promise_loss": 5, "forecast_loss": 10, "ndoh_loss": 4, "adherence_loss": 7,
                   "lead_time_loss": 60, "promotions_loss": 3, "residual": 11},
    ("P1", "D2"): {"serviceability_loss": 9},
    ("P1", "D3"): {"residual": 4},
    ("P2", "D1"): {"tax_loss": 10},
    ("P3", "D1"): {"u2s_loss": 10},
    ("P4", "D1"): {"vendor_loss": 10},
    ("P5", "D1"): {"promise_loss": 2, "exclusion_loss": 8},
    ("P6", "D1"): {"low_depth_loss": 10},
    ("P7", "D1"): {"tax_loss": 10},
}


@pytest.mark.parametrize("pair", list(EXPECTED))
def test_hand_worked_case(detail, pair):
    row = detail[pair]
    for measure in [*BUCKETS, "residual"]:
        assert row[measure] == pytest.approx(EXPECTED[pair].get(measure, 0.0)), measure


def test_one_row_per_pair(detail):
    assert set(detail) == {(p, d) for p, d, _ in PAIRS}


def test_enrichment(detail):
    assert detail[("P1", "D1")]["local_fcs"] == "A"
    assert detail[("P1", "D1")]["dest_zone"] == "north"
    assert detail[("P1", "D3")]["dest_zone"] is None
    assert detail[("P1", "D1")]["title"] == "title P1"


def test_summary_adds_up(spark, detail):
    rows = spark.createDataFrame([dict(r, week_start=WEEK.start, week_end=WEEK.end)
                                  for r in detail.values()])
    total = waterfall_by_bu(rows).first()
    assert total["national_units"] == sum(n for *_, n in PAIRS)
    assert total["residual"] == pytest.approx(15.0)
