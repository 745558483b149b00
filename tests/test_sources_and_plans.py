"""Round trips through the file sinks, and checks on the physical plans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from lossfall.functions.dates import report_week
from lossfall.plans import reports
from lossfall.plans import waterfall as jobs
from lossfall.sources.files import read_csv, read_dated_snapshots, write_csv
from lossfall.sources.jdbc import extract_from_header_and_items, purchase_order_extract
from lossfall.sources.schemas import RECO_SNAPSHOTS
from lossfall.sources.tables import Tables


def test_csv_round_trip_keeps_types(spark, small_tables, tmp_path):
    df = jobs.weekly_lane_units(spark, small_tables)
    path = str(tmp_path / "lanes")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())


def test_written_report_has_header_and_no_row_labels(spark, small_tables, tmp_path):
    out = str(tmp_path / "sales")
    reports.weekly_product_sales(spark, small_tables, out=out)
    part = next(f for f in os.listdir(os.path.join(out, "sales")) if f.endswith(".csv"))
    with open(os.path.join(out, "sales", part)) as handle:
        header = handle.readline().strip().split(",")
    assert header[0] == "bu" and header[-1] == "fsp_sales"


def test_dated_snapshot_files_stack_with_their_dates(spark, small_tables, tmp_path):
    reco = Tables(spark, small_tables).reco_snapshots.limit(20)
    paths = []
    for day in (dt.date(2025, 5, 20), dt.date(2025, 5, 13)):
        path = str(tmp_path / f"reco_{day.isoformat()}.csv")
        reco.coalesce(1).write.option("header", True).csv(path)
        paths.append(path)
    stacked = read_dated_snapshots(spark, paths, RECO_SNAPSHOTS)
    dates = {r["file_date"] for r in stacked.select("file_date").distinct().collect()}
    assert dates == {dt.date(2025, 5, 20), dt.date(2025, 5, 13)}
    assert stacked.count() == 40


def test_database_extract_shapes_agree(spark, small_tables):
    orders = Tables(spark, small_tables).purchase_orders
    since = dt.date(2025, 3, 1)
    nested = purchase_order_extract(orders, since)
    header = orders.dropDuplicates(["po_id"]).drop("lines")
    items = (orders.dropDuplicates(["po_id"]).select("po_id", F.explode("lines").alias("l"))
             .select("po_id", "l.product_id", "l.quantity", "l.received_quantity",
                     "l.cancel_quantity"))
    flat = extract_from_header_and_items(header, items, since)
    assert sorted(nested.collect()) == sorted(flat.collect())
    assert nested.where(F.to_date("created_at") < F.lit(since)).count() == 0


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


@pytest.mark.parametrize("build", [
    lambda s, d: jobs._detail(s, d, report_week(jobs.DEFAULT_AS_OF)),
    reports.fulfillment_flows, reports.returns_extract,
])
def test_no_python_or_cartesian_in_batch_plans(spark, small_tables, build):
    plan = _plan(build(spark, small_tables))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan


def test_date_filters_reach_the_scan(spark, small_tables):
    plan = _plan(jobs.promotion_units(spark, small_tables))
    assert "GreaterThanOrEqual(date_key,20250525)" in plan
    plan = _plan(reports.returns_extract(spark, small_tables))
    assert "GreaterThanOrEqual(approve_max_date_key,20250301)" in plan
    plan = _plan(jobs.promise_excess(spark, small_tables))
    assert "GreaterThanOrEqual(day_serial,45802)" in plan and "LessThanOrEqual(day_serial,45808)" in plan
    plan = _plan(jobs.po_adherence_gap(spark, small_tables))
    assert "GreaterThanOrEqual(created_at,2025-03-30T00:00)" in plan and "LessThan(created_at,2025-05-25T00:00)" in plan
    plan = _plan(jobs.weekly_lane_units(spark, small_tables))
    assert ("ReadSchema: struct<unit_id:bigint,product_id:string,fc:string,dest_pincode:string,"
            "reserve_ts:timestamp_ntz,status:string,movement_type:string,ingest_ts:timestamp_ntz>"
            in plan)
