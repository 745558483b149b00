"""Laws the waterfall must keep on real tables, and independence from partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lossfall.functions.dates import report_week
from lossfall.operators.waterfall import BUCKETS, waterfall_by_bu
from lossfall.plans import waterfall as jobs


@pytest.fixture(scope="module")
def detail(spark, small_tables):
    return jobs.loss_waterfall_weekly(spark, small_tables).cache()


def test_one_row_per_pair(detail):
    assert detail.count() == detail.select("product_id", "dest_pincode").distinct().count()


def test_pairs_are_the_weeks_pairs(spark, small_tables, detail):
    lanes = jobs.weekly_lane_units(spark, small_tables)
    pairs = lanes.select("product_id", "dest_pincode").distinct()
    assert pairs.exceptAll(detail.select("product_id", "dest_pincode")).count() == 0
    assert detail.agg(F.sum("national_units")).first()[0] == lanes.agg(
        F.sum("national_units")).first()[0]


def test_buckets_and_residual_explain_national_units(detail):
    explained = sum((F.col(b) for b in BUCKETS[1:]), F.col(BUCKETS[0])) + F.col("residual")
    bad = detail.where(
        (F.col("ndoh_loss") >= 0) & (F.abs(explained - F.col("national_units")) > 1e-6))
    assert bad.count() == 0


def test_only_ndoh_may_be_negative(detail):
    for bucket in [b for b in BUCKETS if b != "ndoh_loss"] + ["residual"]:
        assert detail.where(F.col(bucket) < -1e-9).count() == 0, bucket


def test_shares_sum_to_one(spark, small_tables):
    shares = jobs.placement_shares(spark, small_tables)
    sums = shares.groupBy("product_id", "dest_pincode").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_allocations_sum_to_pair_national(spark, small_tables):
    allocated = jobs.allocate_loss(spark, small_tables)
    pairs = (jobs.weekly_lane_units(spark, small_tables)
             .groupBy("product_id", "dest_pincode").agg(F.sum("national_units").alias("n")))
    joined = (allocated.groupBy("product_id", "dest_pincode").agg(F.sum("allocated_loss").alias("a"))
              .join(pairs, ["product_id", "dest_pincode"]))
    assert joined.where(F.abs(F.col("a") - F.col("n")) > 1e-6).count() == 0


def test_summary_equals_detail(detail):
    summary = waterfall_by_bu(detail)
    total = summary.agg(F.sum("national_units")).first()[0]
    assert total == detail.agg(F.sum("national_units")).first()[0]


def test_result_does_not_depend_on_partitioning(spark, small_tables):
    week = report_week(jobs.DEFAULT_AS_OF)
    runs = []
    for partitions in ("2", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        df = jobs._detail(spark, small_tables, week)
        runs.append(sorted((r["product_id"], r["dest_pincode"], round(r["residual"], 6),
                            round(r["ndoh_loss"], 6)) for r in df.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert runs[0] == runs[1]


def test_percentages(spark, small_tables):
    pct = jobs.waterfall_percent_report(spark, small_tables).collect()
    for row in pct:
        assert row["regional_units_pct"] + row["national_units_pct"] == pytest.approx(100, abs=0.02)


def test_allocations_without_blocked_sources(spark, data_root):
    """With the option on, each pair splits only units not shipped from a blocked candidate FC.

    The sf0.01 tables hold pairs with sales from blocked candidate FCs, so the option matters.
    """
    small_tables = os.path.join(data_root, "sf0.01")
    allocated = jobs.allocate_loss(spark, small_tables, drop_blocked_sources=True)
    got = {(r["product_id"], r["dest_pincode"]): r["a"] for r in
           allocated.groupBy("product_id", "dest_pincode").agg(F.sum("allocated_loss").alias("a"))
           .collect()}
    blocked = {(r["product_id"], r["dest_pincode"], r["fc"])
               for r in jobs.placement_gates(spark, small_tables).collect() if not r["placeable"]}
    placeable_pairs = {(r["product_id"], r["dest_pincode"])
                       for r in jobs.placement_shares(spark, small_tables).collect()}
    expected = {}
    for r in jobs.weekly_lane_units(spark, small_tables).collect():
        pair = (r["product_id"], r["dest_pincode"])
        if pair in placeable_pairs and (*pair, r["fc"]) not in blocked:
            expected[pair] = expected.get(pair, 0) + r["national_units"]
    assert got.keys() == expected.keys()
    assert all(abs(got[p] - expected[p]) < 1e-6 for p in got)
    whole = jobs.allocate_loss(spark, small_tables).agg(F.sum("allocated_loss")).first()[0]
    assert sum(got.values()) < whole - 1e-6
