"""Jobs of the weekly loss waterfall and of each of its parts.

Every job takes the Spark session and the folder that holds the store's tables, plus keyword
parameters with the defaults of the weekly run. Intermediate parts are jobs of their own so
each can be inspected and tested alone; they are built lazily, so asking for one part runs
only what it needs.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from lossfall.functions.dates import ReportWeek, report_week, week_of_day, weeks_of
from lossfall.operators import lanes as lanes_ops
from lossfall.operators import supply, units as unit_ops
from lossfall.operators.dims import latest_products
from lossfall.operators.waterfall import (
    CASCADE_BUCKETS, STRUCTURAL_BUCKETS, UNIT_MEASURES, StandingTables, WaterfallInputs, recent_units,
    standing_tables, waterfall_by_bu, waterfall_detail, waterfall_parts, waterfall_percent,
)
from lossfall.plans.ingest import current_state, merge_by_arrival, take_in_new_reports
from lossfall.plans.supply_reports import add_reco_files
from lossfall.session import run_folder
from lossfall.sources.files import publish, read_if_there, write_parquet
from lossfall.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2025, 6, 4)
GROUPS_AT_ONCE = 3
LOSSES = [*STRUCTURAL_BUCKETS, "low_depth_loss", *CASCADE_BUCKETS, "residual"]


def _parts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, limit: int = 30):
    inputs = WaterfallInputs.from_tables(Tables(spark, folder))
    return waterfall_parts(inputs, report_week(as_of), limit)


# Lanes and units -----------------------------------------------------------------------------

def weekly_lane_units(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Units shipped in the report week per product, destination and source FC."""
    week = report_week(as_of)
    reports = Tables(spark, folder).fulfill_units
    return unit_ops.lane_units(unit_ops.unit_day_lanes(reports, week.start, week.end))


def daily_fc_units(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Units per product, source FC and reserve day of the report week."""
    week = report_week(as_of)
    reports = Tables(spark, folder).fulfill_units
    return unit_ops.daily_fc_units(unit_ops.unit_day_lanes(reports, week.start, week.end))


def destination_lanes(spark: SparkSession, folder: str) -> DataFrame:
    return lanes_ops.destination_lanes(Tables(spark, folder).pincodes)


def destination_serviceability(spark: SparkSession, folder: str) -> DataFrame:
    return lanes_ops.destination_serviceability(Tables(spark, folder).pincodes)


def destination_labels(spark: SparkSession, folder: str) -> DataFrame:
    return lanes_ops.destination_labels(Tables(spark, folder).pincodes)


def lane_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return lanes_ops.lane_coverage(Tables(spark, folder).pincodes)


# Placement -----------------------------------------------------------------------------------

def candidate_lanes(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _parts(spark, folder, as_of).candidates


def placement_gates(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _parts(spark, folder, as_of).gated


def placement_shares(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _parts(spark, folder, as_of).shares


def blocking_reason(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _parts(spark, folder, as_of).reasons


def structural_losses(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _parts(spark, folder, as_of).structural


def allocate_loss(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                  drop_blocked_sources: bool = False, enrich: bool = True) -> DataFrame:
    inputs = WaterfallInputs.from_tables(Tables(spark, folder))
    return waterfall_parts(inputs, report_week(as_of),
                           drop_blocked_sources=drop_blocked_sources).allocated


# Evidence ------------------------------------------------------------------------------------

def low_sales_depth(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                    limit: int = 30) -> DataFrame:
    return _parts(spark, folder, as_of, limit).low_depth


def policy_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return supply.policy_lead_time(t.product_fc_policy, latest_products(t.products),
                                   t.category_policy)


def horizon_forecast(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _parts(spark, folder, as_of).horizon


def forecast_gap(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _parts(spark, folder, as_of).forecast_gap


def ndoh_gap(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _parts(spark, folder, as_of).ndoh_gap


def po_adherence_gap(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _parts(spark, folder, as_of).adherence_gap


def overdue_receipts_gap(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _parts(spark, folder, as_of).lead_time_gap


def promise_excess(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    week = report_week(as_of)
    t = Tables(spark, folder)
    daily = unit_ops.daily_fc_units(unit_ops.unit_day_lanes(t.fulfill_units, week.start, week.end))
    stock = supply.stock_between(t.fc_inventory, week.start, week.end)
    return supply.promise_excess(daily, supply.daily_stock(stock))


def promotion_units(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return supply.promotion_units(Tables(spark, folder).offer_sales, report_week(as_of))


def weekly_ndoh(spark: SparkSession, folder: str) -> DataFrame:
    return supply.weekly_ndoh(supply.reco_snapshots(Tables(spark, folder).reco_snapshots))


# The waterfall -------------------------------------------------------------------------------

def _detail(spark: SparkSession, folder: str, week: ReportWeek | list[ReportWeek], limit: int = 30,
            clamp_caps: bool = False, units: DataFrame | None = None,
            drop_blocked_sources: bool = False, enrich: bool = True,
            inputs: WaterfallInputs | None = None,
            standing: StandingTables | None = None) -> DataFrame:
    """The week's detail, with its shared intermediate tables written to this run's folder.

    The deduplicated units of the four weeks feed a dozen branches; writing them once runs the
    one shuffle of the unit feed once. The other kept tables (products, lane days, gated lanes,
    lead times, horizon, caps, cascade) are written at their own grain, so every
    plan stays small and a lost executor never sends Spark back to the raw feed. A run over several
    weeks passes the ``inputs`` that it has opened, its ``standing`` tables and its ``units``; ``week`` may then be a list.
    """
    inputs = inputs or WaterfallInputs.from_tables(Tables(spark, folder))
    run = run_folder(spark, "waterfall")

    def keep(df: DataFrame, name: str) -> DataFrame:
        return materialised(spark, df, name, run)

    if units is None:
        units = keep(recent_units(inputs.fulfill_units, week), "units")
    parts = waterfall_parts(inputs, week, limit, units=units, keep=keep,
                            drop_blocked_sources=drop_blocked_sources, standing=standing)
    return waterfall_detail(inputs, week, limit, clamp_caps, parts=parts, keep=keep,
                            enrich=enrich)


def materialised(spark: SparkSession, df: DataFrame, name: str, run: str | None = None
                 ) -> DataFrame:
    """``df`` written as a Parquet table ``name`` in a run folder and read back."""
    path = os.path.join(run or run_folder(spark, name), name)
    schema = df.schema
    write_parquet(df, path)
    return spark.read.schema(schema).parquet(path)


def _state_units(spark: SparkSession, unit_state: str | None, week: ReportWeek | list[ReportWeek]
                 ) -> DataFrame | None:
    """The shipped units of the four weeks up to each week's end from a unit-state table, or None without one."""
    if unit_state is None:
        return None
    since, until = weeks_of(week)[0].depth_after + dt.timedelta(days=1), weeks_of(week)[-1].end
    states = current_state(spark, unit_state, since, until)
    if states is None:
        raise ValueError(f"no committed version in {unit_state}")
    return unit_ops.shipped_units_from_state(states, since, until)


def loss_waterfall_weekly(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                          out: str | None = None, limit: int = 30,
                          clamp_caps: bool = False, drop_blocked_sources: bool = False,
                          unit_state: str | None = None) -> DataFrame:
    """The week's waterfall detail, written as CSV under ``out`` partitioned by week end.

    ``drop_blocked_sources`` leaves units shipped from a pair's blocked candidate FCs out of
    the loss split over its placeable FCs. ``unit_state`` names a current-state table kept by
    :func:`lossfall.plans.ingest.upsert_unit_states`; the week's units are then read from it
    (one row per unit, no shuffle) instead of deduplicating the whole report feed.
    """
    week = report_week(as_of)
    out = out or run_folder(spark, "loss_waterfall_weekly")
    detail = _detail(spark, folder, week, limit, clamp_caps,
                     units=_state_units(spark, unit_state, week),
                     drop_blocked_sources=drop_blocked_sources)
    return publish(detail, os.path.join(out, "detail"), ["week_end"])


def waterfall_bu_summary(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                         out: str | None = None, unit_state: str | None = None) -> DataFrame:
    """Per business unit totals of the week, written as a week-stamped CSV folder.

    ``unit_state`` is as in :func:`loss_waterfall_weekly`.
    """
    week = report_week(as_of)
    out = out or run_folder(spark, "waterfall_bu_summary")
    summary = waterfall_by_bu(_detail(spark, folder, week, enrich=False,
                                      units=_state_units(spark, unit_state, week)))
    return publish(summary, os.path.join(out, "summary"), ["week_end"])


def waterfall_percent_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per business unit measures as percentages of regional plus national units."""
    return waterfall_percent(waterfall_by_bu(_detail(spark, folder, report_week(as_of),
                                                     enrich=False)))


LEDGER_SCHEMA = "week_end date, attempt string"


def _done_weeks(spark: SparkSession, ledger: str) -> DataFrame | None:
    return read_if_there(spark, ledger, LEDGER_SCHEMA)


def completed_weeks(reports: DataFrame) -> list[ReportWeek]:
    """Every Sunday-to-Saturday week that lies wholly inside the feed's reserve dates, in order."""
    first, last = reports.agg(F.min(F.to_date("reserve_ts")), F.max(F.to_date("reserve_ts"))).first()
    weeks = []
    while first is not None and (week := week_of_day(first + dt.timedelta(days=6))).end <= last:
        weeks.append(week)
        first = week.end + dt.timedelta(days=1)
    return weeks


def waterfall_backfill(spark: SparkSession, folder: str, out: str | None = None,
                       first_end: dt.date | None = None, last_end: dt.date | None = None,
                       again: bool = False, series: DataFrame | None = None,
                       at_once: int = GROUPS_AT_ONCE) -> DataFrame:
    """Run the waterfall for every completed week, skipping weeks already written.

    The latest report of every unit is kept in ``out/unit_state`` from one run to the next. A run takes in only
    the reports that have arrived since the last one, and each week reads only its own four weeks. Each week's detail goes to a new attempt folder under
    ``out/week_end=YYYY-MM-DD``; only after it is fully written is the attempt recorded in the
    ``out/_ledger`` table. A rerun after a stop skips the weeks in the ledger, and readers see
    only recorded attempts, so a half-written week is never read. The week range defaults to
    every Sunday-to-Saturday week inside the feed's reserve dates. With ``again``, finished weeks run
    once more, and their newest attempt counts. Each week's totals per business unit are written from
    its detail to ``out/summary``. ``series`` is a stored series of recommendations, of which a week reads
    the files dated up to its end; without one, the run divides the recommendations by date itself.

    Weeks don't depend on each other, and the waterfall is a chain of some fifty short stages. So the weeks are divided into
    ``at_once`` groups of consecutive ones that run side by side. A group passes through the chain once, with the week as a
    part of every key; and the tables that are the same for all weeks are written once.
    """
    out = out or run_folder(spark, "waterfall_backfill")
    ledger = os.path.join(out, "_ledger")
    state = os.path.join(out, "unit_state")
    units = take_in_new_reports(spark, Tables(spark, folder).fulfill_units, state)
    if first_end is None or last_end is None:
        weeks = completed_weeks(units)
        if not weeks:
            raise ValueError("the unit feed covers no whole week")
        first_end = first_end or weeks[0].end
        last_end = last_end or weeks[-1].end
    done = _done_weeks(spark, ledger)
    finished = set() if done is None or again else {r["week_end"] for r in done.select("week_end").collect()}
    ends = [first_end + dt.timedelta(days=n) for n in range(0, (last_end - first_end).days + 1, 7)]
    due = [report_week(end + dt.timedelta(days=1)) for end in ends if end not in finished]
    if due:
        _run_weeks(spark, folder, out, due, state, series, at_once)
    return read_backfill(spark, folder, out)


def _run_weeks(spark: SparkSession, folder: str, out: str, weeks: list[ReportWeek], state: str,
               series: DataFrame | None, at_once: int) -> None:
    """Write and record the detail and the totals of every given week."""
    run = run_folder(spark, "standing")
    inputs = WaterfallInputs.from_tables(Tables(spark, folder))
    if series is None:
        series = add_reco_files(spark, inputs.reco_snapshots, os.path.join(run, "recommendations"))
    standing = standing_tables(inputs, lambda df, name: materialised(spark, df, name, run))
    standing = dataclasses.replace(standing, started_orders=materialised(spark, standing.started_orders, "started_orders", run))
    recording = threading.Lock()

    def run_group(group: list[ReportWeek]) -> None:
        known = dataclasses.replace(inputs, reco_snapshots=series.where(F.col("snapshot_date") <= F.lit(group[-1].end)))
        details = _detail(spark, folder, group, units=_state_units(spark, state, group), inputs=known, standing=standing)
        path = os.path.join(run_folder(spark, "details"), "details")
        write_parquet(details, path, ["week_end"])
        details = spark.read.schema(details.schema).parquet(path)
        for week in group:
            record_week(week, details.where(F.col("week_end") == F.lit(week.end)).drop("week_end"))

    def record_week(week: ReportWeek, detail: DataFrame) -> None:
        attempt = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        target = os.path.join(out, f"week_end={week.end.isoformat()}", f"attempt={attempt}")
        write_parquet(detail, target)
        write_parquet(summary_of(spark.read.schema(detail.schema).parquet(target)),
                      os.path.join(out, "summary", f"attempt={attempt}"))
        record = spark.range(0, 1, 1, 1).select(F.lit(week.end).alias("week_end"), F.lit(attempt).alias("attempt"))
        with recording:  # two writers to one folder would delete each other's unfinished files
            write_parquet(record, os.path.join(out, "_ledger"), mode="append")

    with ThreadPoolExecutor(at_once) as pool:
        # Each group gets its own copy of the caller's job properties.
        size = -(-len(weeks) // at_once)
        runs = [pool.submit(inheritable_thread_target(spark)(run_group), weeks[at:at + size]) for at in range(0, len(weeks), size)]
        try:
            for done in as_completed(runs):
                done.result()
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise


def read_backfill(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The recorded weeks of a backfill folder, the newest attempt of each week."""
    done = _done_weeks(spark, os.path.join(out, "_ledger"))
    if done is None:
        raise ValueError(f"no finished week in {out}")
    recorded = done.groupBy("week_end").agg(F.max("attempt").alias("attempt"))
    paths = [os.path.join(out, f"week_end={r['week_end'].isoformat()}", f"attempt={r['attempt']}")
             for r in recorded.collect()]
    schema = detail_schema(spark, folder)
    columns = [*schema.fieldNames(), "week_end"]
    full = StructType([*schema.fields, StructField("week_end", DateType()),
                       StructField("attempt", StringType())])
    back = spark.read.schema(full).option("basePath", out).parquet(*paths)
    return back.select(*columns)


def detail_schema(spark: SparkSession, folder: str) -> StructType:
    """Schema of a weekly detail without its ``week_end`` column (analysis only, no job)."""
    inputs = WaterfallInputs.from_tables(Tables(spark, folder))
    week = report_week(DEFAULT_AS_OF)
    detail = waterfall_detail(inputs, week, parts=waterfall_parts(inputs, week))
    return detail.drop("week_end").schema


def summary_of(detail: DataFrame) -> DataFrame:
    """Totals per week and business unit, rounded to six places after adding up."""
    return detail.groupBy("week_start", "bu").agg(
        *(F.sum(m).alias(m) for m in UNIT_MEASURES[1:]), *(F.round(F.sum(m), 6).alias(m) for m in LOSSES))


def weekly_waterfall_run(spark: SparkSession, folder: str, out: str | None = None,
                         first_end: dt.date | None = None, last_end: dt.date | None = None,
                         again: bool = False) -> DataFrame:
    """The weekly routine: take in new recommendation files, run the weeks that are due, and return all
    weeks' totals per business unit.

    ``out`` keeps the series of recommendations, each week's detail and each week's totals from one run to
    the next. Finished weeks are skipped, or replaced with ``again``; a file taken in twice counts once.
    """
    out = out or run_folder(spark, "weekly_waterfall_run")
    series = add_reco_files(spark, Tables(spark, folder).reco_snapshots, os.path.join(out, "recommendations"))
    weeks = os.path.join(out, "weeks")
    waterfall_backfill(spark, folder, weeks, first_end, last_end, again, series)
    newest = _done_weeks(spark, os.path.join(weeks, "_ledger")).groupBy("week_end").agg(F.max("attempt")).collect()
    return spark.read.parquet(*(os.path.join(weeks, "summary", f"attempt={attempt}") for _, attempt in newest))


def waterfall_from_state(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, out: str | None = None,
                         batches: int | None = None) -> DataFrame:
    """The week's detail computed from a current-state table of units that is merged day by day.

    The feed is merged in order of arrival, each date on its own. ``batches`` merges as many ranges of dates instead; the result
    is the same.
    """
    out = out or run_folder(spark, "waterfall_from_state")
    state = os.path.join(out, "unit_state")
    merge_by_arrival(spark, Tables(spark, folder).fulfill_units, state, batches)
    detail = loss_waterfall_weekly(spark, folder, as_of, out=out, unit_state=state)
    leading = ["product_id", "dest_pincode", *UNIT_MEASURES, *LOSSES]
    return detail.select(*leading, *(c for c in detail.columns if c not in (*leading, "week_start", "week_end")))


# Ranked report -------------------------------------------------------------------------------

def top_national_loss_products(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                               top: int = 100) -> DataFrame:
    """The ``top`` products with the most nationally shipped units in the report week.

    Top-k is the feature here: Spark keeps the best ``top`` rows per partition and merges
    them, so no partition ever holds more than ``top`` candidates.
    """
    t = Tables(spark, folder)
    lanes = weekly_lane_units(spark, folder, as_of)
    per_product = lanes.groupBy("product_id").agg(
        F.sum("units").alias("units"), F.sum("national_units").alias("national_units"))
    best = per_product.orderBy(F.desc("national_units"), F.asc("product_id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("national_units"), F.asc("product_id")))
    titles = latest_products(t.products, ["title"]).select("product_id", "title")
    return (best.withColumn("loss_rank", rank.cast("int"))
            .join(titles, "product_id", "left")
            .select("loss_rank", "product_id", "title", "units", "national_units",
                    F.try_divide(F.col("national_units").cast("double"),
                                 F.col("units").cast("double")).alias("national_share")))
