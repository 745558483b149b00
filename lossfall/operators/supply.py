"""Supply evidence: lead times, recommendations, purchase orders, stock and promotions.

Every measure here is keyed by product x FC (or product) and caps one step of the waterfall
cascade. Each one aggregates its own source before it is joined to anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossfall.functions.dates import (
    WEEK, ReportWeek, by_week, day_serial, in_each_week, key_to_date, midnight, parse_day_month_year,
    serial_to_date, week_begin, week_of_day, week_sunday, weeks_of,
)
from lossfall.operators.dims import category_policy_by_category

DEFAULT_LEAD_DAYS = 7.0
RECO_MEASURES = ("generated", "recommended", "forecast_1", "forecast_2", "forecast_3",
                 "forecast_4")


# Stock ---------------------------------------------------------------------------------------

def stock_between(fc_inventory: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of the stock file from ``first`` to ``last``; a filter on the stored serial, so that it reaches the scan."""
    return fc_inventory.where(F.col("day_serial").between(day_serial(first), day_serial(last)))


def daily_stock(fc_inventory: DataFrame) -> DataFrame:
    """Stock per (product_id, fc, day), repeated keys summed; days from spreadsheet serials."""
    return (fc_inventory
            .groupBy("product_id", "fc", serial_to_date(F.col("day_serial")).alias("day"))
            .agg(F.coalesce(F.sum("on_hand"), F.lit(0)).cast("long").alias("on_hand"),
                 F.count(F.lit(1)).alias("source_rows")))


def promise_excess(daily_units: DataFrame, stock: DataFrame) -> DataFrame:
    """National units that stock already at the shipping FC could have served regionally.

    Per product, FC and day: ``min(max(stock - regional, 0), national)``, summed over days.
    ``daily_units`` has one row per (product_id, fc, day); ``stock`` is summed per key, so a
    repeated stock row never counts a day's sales twice.
    """
    on_hand = F.coalesce(F.col("on_hand"), F.lit(0))
    excess = F.least(F.greatest(on_hand - F.col("regional_units"), F.lit(0)),
                     F.col("national_units"))
    return (daily_units.join(stock.select("product_id", "fc", "day", "on_hand"),
                             ["product_id", "fc", "day"], "left")
            .groupBy(*by_week(daily_units, "product_id", "fc"))
            .agg(F.sum(excess).cast("long").alias("promise_excess")))


# Lead times ----------------------------------------------------------------------------------

def policy_lead_time(product_fc_policy: DataFrame, product_attributes: DataFrame,
                     category_policy: DataFrame) -> DataFrame:
    """Resolved lead time per policy row: NULL -> 7 days, 0 -> the category floor.

    Other values are kept as they are, fractional or below the floor. A zero whose category has
    no floor stays NULL. One row per distinct (product_id, fc, policy_lead_days).
    """
    floors = category_policy_by_category(category_policy).select("category", "lead_time_floor")
    lead = F.col("lead_days")
    resolved = (F.when(lead.isNull(), F.lit(DEFAULT_LEAD_DAYS))
                .when(lead == 0, F.col("lead_time_floor").cast("double"))
                .otherwise(lead))
    return (product_fc_policy
            .join(product_attributes.select("product_id", "category"), "product_id", "left")
            .join(floors, "category", "left")
            .select("product_id", "fc", resolved.alias("policy_lead_days"))
            .distinct())


# Recommendation snapshots --------------------------------------------------------------------

def reco_snapshots(reco: DataFrame) -> DataFrame:
    """Recommendation rows with ``snapshot_date`` read from their ``d/m/yyyy`` text, unless they have it already."""
    if "snapshot_date" in reco.columns:
        return reco
    return reco.withColumn("snapshot_date", parse_day_month_year(F.col("reco_date")))


def horizon_forecast(lead_times: DataFrame, snapshots: DataFrame, week: ReportWeek | list[ReportWeek],
                     snapshot_count: int = 8) -> DataFrame:
    """For each product and FC, the snapshot its lead time points to, with its forecast.

    A lead of L days points to the week beginning on the Sunday on or before
    ``start - ceil(L)``; the snapshot dated in that week is joined on (product_id, fc,
    week). The horizon ``ceil(L / 7)`` picks forecast week 1 to 4, else their mean.
    """
    weeks = weeks_of(week)
    used = [F.lit(d) for d in sorted({d for w in weeks for d in w.snapshot_dates(snapshot_count)})]
    snaps = (snapshots.where(F.col("snapshot_date").isin(*used))
             .withColumn("target_sunday", week_sunday(F.col("snapshot_date"))))
    lag = F.ceil(F.col("policy_lead_days")).cast("int")
    leads = (in_each_week(lead_times.where(F.col("policy_lead_days").isNotNull()), week)
             .withColumn("target_sunday", week_sunday(F.date_sub(week_begin(week), lag)))
             .withColumn("horizon", F.ceil(F.col("policy_lead_days") / 7)))
    mean4 = (F.col("forecast_1") + F.col("forecast_2") + F.col("forecast_3")
             + F.col("forecast_4")) / 4
    h = F.col("horizon")
    forecast = (F.when(h == 1, F.col("forecast_1")).when(h == 2, F.col("forecast_2"))
                .when(h == 3, F.col("forecast_3")).when(h == 4, F.col("forecast_4"))
                .otherwise(mean4))
    matched = leads.join(snaps, ["product_id", "fc", "target_sunday"])
    if len(weeks) > 1:  # a file that one week uses may be too old or too new for another
        newest, oldest = ((weeks[0].start - weeks[0].snapshot_dates(snapshot_count)[k]).days for k in (0, -1))
        matched = matched.where(F.datediff(week_begin(week), "snapshot_date").between(newest, oldest))
    return (matched.groupBy(*by_week(matched, "product_id", "fc", "snapshot_date"))
            .agg(F.sum(forecast).alias("forecast_qty"),
                 F.sum("recommended").cast("long").alias("recommended"),
                 F.sum("generated").cast("long").alias("generated")))


def forecast_gap(lanes: DataFrame, horizon: DataFrame) -> DataFrame:
    """Units sold above the lead-time forecast per product and shipping FC (never below 0)."""
    key = by_week(lanes, "product_id", "fc")
    sold = lanes.groupBy(*key).agg(F.sum("units").alias("units"))
    planned = horizon.groupBy(*key).agg(F.sum("forecast_qty").alias("forecast"))
    forecast = F.coalesce(F.col("forecast"), F.lit(0.0))
    return (sold.join(planned, key, "left")
            .select(*key, "units",
                    F.greatest(F.col("units") - forecast, F.lit(0.0)).alias("forecast_gap")))


def ndoh_gap(horizon: DataFrame) -> DataFrame:
    """Generated minus recommended at the lead-time snapshot; negative values are kept."""
    return (horizon.groupBy(*by_week(horizon, "product_id", "fc"))
            .agg((F.coalesce(F.sum("generated"), F.lit(0))
                  - F.coalesce(F.sum("recommended"), F.lit(0))).cast("long").alias("ndoh_gap")))


def weekly_ndoh(snapshots: DataFrame) -> DataFrame:
    """Generated minus recommended per product, FC and snapshot date, without lead alignment."""
    return (snapshots.where(F.col("snapshot_date").isNotNull())
            .groupBy("product_id", "fc", "snapshot_date")
            .agg(F.sum("generated").alias("generated"),
                 F.coalesce(F.sum("recommended"), F.lit(0)).alias("recommended"))
            .withColumn("ndoh", F.col("generated") - F.col("recommended")))


# Purchase orders -----------------------------------------------------------------------------

def unique_orders(purchase_orders: DataFrame) -> DataFrame:
    """One row per po_id (repeated order rows are copies)."""
    return purchase_orders.dropDuplicates(["po_id"])


def raised_in_snapshot_weeks(purchase_orders: DataFrame, week: ReportWeek | list[ReportWeek]) -> DataFrame:
    """Orders created in the weeks of the recommendation files that a report for ``week`` uses.

    Repeated orders are copies, so they can be told apart from others by their date before they are dropped.
    """
    dates = [date for w in weeks_of(week) for date in w.snapshot_dates()]
    first, last = week_of_day(min(dates)).start, week_of_day(max(dates)).end + dt.timedelta(days=1)
    created = F.col("created_at")
    return purchase_orders.where((created >= midnight(first)) & (created < midnight(last)))


def purchase_order_lines(purchase_orders: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per order line with its header fields and decoded dates.

    With ``keep_empty`` an order without lines keeps one row whose line fields are NULL.
    """
    orders = unique_orders(purchase_orders)
    explode = F.posexplode_outer if keep_empty else F.posexplode
    lines = orders.select("po_id", "fc", "status", "created_at",
                          explode("lines").alias("pos", "line"))
    return lines.select(
        "po_id", (F.col("pos") + 1).cast("int").alias("line_no"), "fc", "status",
        F.to_date("created_at").alias("created_date"),
        F.col("line.product_id").alias("product_id"), F.col("line.quantity").alias("quantity"),
        F.col("line.cancel_quantity").alias("cancel_quantity"),
        F.col("line.received_quantity").alias("received_quantity"),
        F.col("line.line_status").alias("line_status"),
        key_to_date(F.col("line.initiated_date_key")).alias("initiated_date"),
        key_to_date(F.col("line.updated_date_key")).alias("updated_date"))


def raised_by_week(lines: DataFrame) -> DataFrame:
    """Quantity raised on orders that are not cancelled, per product, FC and creation week."""
    raised = F.col("quantity") - F.coalesce(F.col("cancel_quantity"), F.lit(0))
    return (lines.where(F.col("status") != "cancelled")
            .groupBy("product_id", "fc", week_sunday(F.col("created_date")).alias("week_sunday"))
            .agg(F.sum(raised).alias("raised")))


def po_adherence_gap(horizon: DataFrame, lines: DataFrame) -> DataFrame:
    """Recommended quantity not raised as purchase orders in the recommendation's week."""
    key = by_week(horizon, "product_id", "fc")
    recommended = (horizon.groupBy(*key)
                   .agg(F.coalesce(F.sum("recommended"), F.lit(0)).alias("recommended")))
    weeks = (horizon.select(*key,
                            week_sunday(F.col("snapshot_date")).alias("week_sunday"))
             .distinct())
    raised = (weeks.join(raised_by_week(lines), ["product_id", "fc", "week_sunday"])
              .groupBy(*key).agg(F.sum("raised").alias("raised")))
    got = F.coalesce(F.col("raised"), F.lit(0))
    return (recommended.join(raised, key, "left")
            .select(*key, F.col("recommended").cast("long").alias("recommended"),
                    got.cast("long").alias("raised"),
                    F.greatest(F.col("recommended") - got, F.lit(0)).cast("long")
                    .alias("adherence_gap")))


def overdue_receipts_gap(lines: DataFrame, lead_times: DataFrame, week: ReportWeek | list[ReportWeek]) -> DataFrame:
    """Quantity ordered but not received on lines that fell due.

    Due = initiated date + lead (7 days when the product and FC has none). Approved lines due
    in ``[start - 70, end]`` and completed lines due in ``[start, end]`` are kept. Due dates
    are compared as day offsets from ``start`` because leads may be fractional. ``lines`` may also
    hold quantities that :func:`started_quantities` has added up.
    """
    lead = F.coalesce(F.col("policy_lead_days"), F.lit(DEFAULT_LEAD_DAYS))
    due = F.datediff(F.col("initiated_date"), week_begin(week)).cast("double") + lead
    any_week = weeks_of(week)[0]
    horizon = float((any_week.open_order_horizon - any_week.start).days)
    last = float((any_week.end - any_week.start).days)
    kept = ((F.col("line_status") == "approved") & due.between(horizon, last)) | (
        (F.col("line_status") == "completed") & due.between(0.0, last))
    started = in_each_week(started_quantities(lines).join(lead_times, ["product_id", "fc"], "left"), week)
    return (started.where(kept)
            .groupBy(*by_week(started, "product_id", "fc"))
            .agg(F.sum("quantity").alias("ordered"), F.sum("received_quantity").alias("received"))
            .withColumn("lead_time_gap",
                        F.greatest(F.col("ordered") - F.col("received"), F.lit(0)).cast("long")))


def started_quantities(lines: DataFrame) -> DataFrame:
    """Approved and completed order lines added up per product, FC, status and start date.

    Whether a line is due depends on these alone. So lead times meet at most one row for each start date, however many
    lines a product has.
    """
    return (lines.where(F.col("line_status").isin("approved", "completed") & F.col("initiated_date").isNotNull())
            .groupBy("product_id", "fc", "line_status", "initiated_date")
            .agg(F.sum("quantity").alias("quantity"), F.sum("received_quantity").alias("received_quantity")))


def observed_lead_time(lines: DataFrame, fcs: list[str] | None = None) -> DataFrame:
    """Mean days from initiation to update of completed lines, as a product x FC matrix.

    ``fcs`` names the FC columns; by default they are the FCs that appear on orders.
    """
    done = lines.where((F.col("line_status") == "completed") & F.col("initiated_date").isNotNull()
                       & F.col("updated_date").isNotNull())
    days = F.datediff(F.col("updated_date"), F.col("initiated_date")).cast("double")
    matrix = (done.groupBy("product_id").pivot("fc", fcs).agg(F.avg(days)))
    return matrix.fillna(0.0, subset=[c for c in matrix.columns if c != "product_id"])


def po_fill_rate(lines: DataFrame) -> DataFrame:
    """Ordered, cancelled and received quantity and fill rate per FC and creation week.

    Orders are counted per (FC, week) after a first sum per order, so no distinct count is
    needed: an order has one FC and one creation date.
    """
    per_order = (lines
                 .groupBy("po_id", "fc", week_sunday(F.col("created_date")).alias("week_start"))
                 .agg(F.sum("quantity").alias("ordered"),
                      F.sum("cancel_quantity").alias("cancelled"),
                      F.sum("received_quantity").alias("received")))
    per_week = (per_order.groupBy("fc", "week_start")
                .agg(F.count(F.lit(1)).alias("orders"), F.sum("ordered").alias("ordered"),
                     F.sum("cancelled").alias("cancelled"), F.sum("received").alias("received")))
    return per_week.withColumn(
        "fill_rate", F.try_divide(F.col("received").cast("double"),
                                  (F.col("ordered") - F.col("cancelled")).cast("double")))


# Promotions ----------------------------------------------------------------------------------

def promotion_units(offer_sales: DataFrame, week: ReportWeek | list[ReportWeek]) -> DataFrame:
    """First-party units sold on offer in the report week, per product."""
    sales = offer_sales.where((F.col("offer_flag") == 1) & (F.col("is_first_party") == 1))
    if isinstance(week, ReportWeek):
        sales = sales.where(F.col("date_key").between(week.start_key, week.end_key))
    else:
        sold_in = F.coalesce(*(F.when(F.col("date_key").between(w.start_key, w.end_key), F.lit(w.start)) for w in week))
        sales = sales.withColumn(WEEK, sold_in).where(F.col(WEEK).isNotNull())
    return (sales.groupBy(*by_week(sales, "product_id")).agg(F.sum("gross_units").alias("offer_units")))

