"""The weekly regional-fulfilment loss waterfall.

For every product and destination sold in the report week, the units that were not served from
within the destination's region (``national_units``) are explained by twelve causes, in order:

* structural, for the whole pair: serviceability (no lane), tax, u2s or vendor (no placeable
  FC, blamed on the furthest gate reached);
* otherwise the pair's loss is split equally over its placeable FCs and cascaded at each
  product x destination x FC through promise, forecast, ndoh, exclusion, adherence, lead time
  and promotions caps;
* low sales depth overrides vendor and the seven cascade buckets for products with too few
  recent first-party sales;
* what is left is the residual.

Shuffles follow the grains: units on unit_id once, then product x destination, product x FC
and product. No side is broadcast unless Spark measures it under its broadcast threshold.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossfall.functions.dates import WEEK, ReportWeek, by_week, in_each_week, week_begin, week_sunday, weeks_of
from lossfall.operators import lanes as lanes_ops
from lossfall.operators import placement, supply, units as unit_ops
from lossfall.operators.attribution import WATERFALL_STEPS, cascade
from lossfall.operators.dims import (
    category_policy_by_category, first_party_sellers, latest_products,
)

STRUCTURAL_BUCKETS = ["serviceability_loss", "tax_loss", "u2s_loss", "vendor_loss"]
CASCADE_BUCKETS = [step.bucket for step in WATERFALL_STEPS]
# Output order of the twelve buckets.
BUCKETS = ["serviceability_loss", "tax_loss", "u2s_loss", "low_depth_loss", "vendor_loss",
           "promise_loss", "forecast_loss", "ndoh_loss", "exclusion_loss", "adherence_loss",
           "lead_time_loss", "promotions_loss"]
UNIT_MEASURES = ["units", "regional_units", "national_units"]
PRODUCT_COLUMNS = ["bu", "super_category", "category", "sub_category", "vertical", "brand"]
SUMMARY_MEASURES = ["regional_units", "national_units", *BUCKETS, "residual"]
DEPTH_LIMIT = 30
RECENT_COLUMNS = [*unit_ops.LANE_COLUMNS, "seller_id"]

FC_CAPS = ["promise_excess", "forecast_gap", "ndoh_gap", "adherence_gap", "lead_time_gap"]


@dataclass
class WaterfallInputs:
    """The eleven tables the waterfall reads."""

    fulfill_units: DataFrame
    products: DataFrame
    sellers: DataFrame
    pincodes: DataFrame
    brand_gates: DataFrame
    product_fc_policy: DataFrame
    category_policy: DataFrame
    reco_snapshots: DataFrame
    purchase_orders: DataFrame
    fc_inventory: DataFrame
    offer_sales: DataFrame

    @classmethod
    def from_tables(cls, tables) -> "WaterfallInputs":
        return cls(**{name: getattr(tables, name) for name in cls.__dataclass_fields__})


def low_sales_depth(units: DataFrame, sellers: DataFrame, product_attributes: DataFrame,
                    category_policy: DataFrame, week: ReportWeek | list[ReportWeek],
                    limit: int = DEPTH_LIMIT) -> DataFrame:
    """Products whose recent first-party sales are under ``limit`` and their category minimum.

    ``units`` holds one shipped unit per row (see ``shipped_units``) with ``seller_id`` and
    ``reserve_date``; only the four weeks ``(end - 28, end]`` count. Products with no counted
    units, or whose category has no minimum, are not low.
    """
    any_week = weeks_of(week)[0]
    age = F.datediff("reserve_date", week_begin(week))
    window = (age > (any_week.depth_after - any_week.start).days) & (age <= (any_week.end - any_week.start).days)
    sold = in_each_week(units.join(first_party_sellers(sellers), "seller_id", "left_semi"), week).where(window)
    depth = (sold.groupBy(*by_week(sold, "product_id")).agg(F.count(F.lit(1)).alias("depth_units")))
    minimum = category_policy_by_category(category_policy).select("category", "min_sales_depth")
    return (depth.join(product_attributes.select("product_id", "category"), "product_id", "left")
            .join(minimum, "category", "left")
            .where((F.col("depth_units") < limit)
                   & (F.col("depth_units") < F.col("min_sales_depth")))
            .select(*by_week(depth, "product_id"), "depth_units", "min_sales_depth"))


@dataclass
class WaterfallParts:
    """Intermediate tables of one waterfall run, each also a query of its own."""

    week: ReportWeek | list[ReportWeek]
    units: DataFrame
    day_lanes: DataFrame
    lanes: DataFrame
    pairs: DataFrame
    products: DataFrame
    serviceability: DataFrame
    candidates: DataFrame
    gated: DataFrame
    shares: DataFrame
    reasons: DataFrame
    structural: DataFrame
    allocated: DataFrame
    lead_times: DataFrame
    horizon: DataFrame
    forecast_gap: DataFrame
    ndoh_gap: DataFrame
    adherence_gap: DataFrame
    lead_time_gap: DataFrame
    promise_excess: DataFrame
    promotions: DataFrame
    low_depth: DataFrame


@dataclass
class StandingTables:
    """Tables of the waterfall that don't depend on the week, so that a run over several weeks needs them once."""

    products: DataFrame
    lead_times: DataFrame
    started_orders: DataFrame


def recent_units(fulfill_units: DataFrame, week: ReportWeek) -> DataFrame:
    """Shipped units (latest report each) reserved in the four weeks up to the week's end."""
    return unit_ops.shipped_units(fulfill_units, RECENT_COLUMNS, since=_depth_since(week), until=week.end)


def _depth_since(week: ReportWeek) -> dt.date:
    """The first day of the four weeks up to the week's end."""
    return week.depth_after + dt.timedelta(days=1)


def _as_is(df: DataFrame, name: str) -> DataFrame:
    return df


def standing_tables(inputs: WaterfallInputs, keep=_as_is) -> StandingTables:
    """The latest products, the lead times and the quantities of started order lines."""
    products = keep(latest_products(inputs.products), "products")
    return StandingTables(
        products=products,
        lead_times=keep(supply.policy_lead_time(inputs.product_fc_policy, products, inputs.category_policy), "lead_times"),
        started_orders=supply.started_quantities(supply.purchase_order_lines(inputs.purchase_orders)))


def waterfall_parts(inputs: WaterfallInputs, week: ReportWeek | list[ReportWeek], limit: int = DEPTH_LIMIT,
                    units: DataFrame | None = None, keep=_as_is,
                    drop_blocked_sources: bool = False,
                    standing: StandingTables | None = None) -> WaterfallParts:
    """Build every intermediate table of the waterfall for ``week``.

    The unit feed is deduplicated once; the four-week depth window and the report week's
    lane-day table both come from that one table. Pass ``units`` (one shipped unit per row,
    as :func:`recent_units` returns, possibly covering more dates) to reuse a materialised one.

    ``keep(df, name)`` is applied to the tables that several branches read (products, lane
    days, gated lanes, lead times, horizon). By default they stay lazy; a job can
    pass a function that writes each one to a table of its run, which keeps every plan small
    and cuts the lineage at the grain boundaries.

    With ``drop_blocked_sources`` the loss split over a pair's placeable FCs leaves out units
    shipped from its blocked candidate FCs (see :func:`placement.unblocked_pair_units`); by
    default it is the pair's whole national loss. ``standing`` holds the tables that don't depend
    on the week, if they are there already.

    ``week`` may be a list. Then every table that depends on the week covers all of them, told apart by
    ``week_start``, and is built in one go.
    """
    first, last = weeks_of(week)[0], weeks_of(week)[-1]
    standing = standing or standing_tables(inputs, keep)
    products, lead_times = standing.products, standing.lead_times
    if units is None:
        recent = unit_ops.shipped_units(inputs.fulfill_units, RECENT_COLUMNS, since=_depth_since(first), until=last.end)
    else:
        recent = units.where(F.col("reserve_date").between(
            F.lit(_depth_since(first)), F.lit(last.end)))
    day_lanes = unit_ops.day_lanes_of(recent, first.start, last.end)
    if not isinstance(week, ReportWeek):
        day_lanes = day_lanes.withColumn(WEEK, week_sunday(F.col("day"))).where(F.col(WEEK).isin([w.start for w in week]))
    day_lanes = keep(day_lanes, "day_lanes")
    lanes = unit_ops.lane_units(day_lanes)
    pairs = unit_ops.pair_units(lanes)
    lane_map = lanes_ops.destination_lanes(inputs.pincodes)
    serviceability = lanes_ops.destination_serviceability(inputs.pincodes)
    candidates = lanes_ops.candidate_lanes(pairs, lane_map)
    gated = keep(placement.placement_gates(candidates, products, inputs.product_fc_policy,
                                           inputs.brand_gates), "gated")
    shares = placement.placement_shares(gated)
    reasons = placement.blocking_reason(gated)
    structural = placement.structural_losses(pairs, serviceability, reasons)
    allocation_base = (placement.unblocked_pair_units(lanes, gated) if drop_blocked_sources
                       else pairs)
    allocated = placement.allocate_loss(allocation_base, shares)

    snapshots = supply.reco_snapshots(inputs.reco_snapshots)
    horizon = keep(supply.horizon_forecast(lead_times, snapshots, week), "horizon")
    raised = supply.purchase_order_lines(supply.raised_in_snapshot_weeks(inputs.purchase_orders, week))
    stock = supply.stock_between(inputs.fc_inventory, first.start, last.end)
    return WaterfallParts(
        week=week, units=recent, day_lanes=day_lanes, lanes=lanes, pairs=pairs,
        products=products, serviceability=serviceability, candidates=candidates, gated=gated,
        shares=shares, reasons=reasons, structural=structural, allocated=allocated,
        lead_times=lead_times, horizon=horizon,
        forecast_gap=supply.forecast_gap(lanes, horizon),
        ndoh_gap=supply.ndoh_gap(horizon),
        adherence_gap=supply.po_adherence_gap(horizon, raised),
        lead_time_gap=supply.overdue_receipts_gap(standing.started_orders, lead_times, week),
        promise_excess=supply.promise_excess(unit_ops.daily_fc_units(day_lanes),
                                             supply.daily_stock(stock)),
        promotions=supply.promotion_units(inputs.offer_sales, week),
        low_depth=low_sales_depth(recent, inputs.sellers, products, inputs.category_policy,
                                  week, limit),
    )


def evidence_caps(parts: WaterfallParts, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cascade's caps as one product x FC table and one product table.

    The five product x FC caps are stacked and summed in one aggregation instead of four
    outer joins; missing caps are 0.
    """
    stacked = None
    for name, table in [("promise_excess", parts.promise_excess),
                        ("forecast_gap", parts.forecast_gap), ("ndoh_gap", parts.ndoh_gap),
                        ("adherence_gap", parts.adherence_gap),
                        ("lead_time_gap", parts.lead_time_gap)]:
        part = table.select(*by_week(table, "product_id", "fc"), F.col(name).cast("double").alias(name))
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    fc_caps = stacked.groupBy(*by_week(stacked, "product_id", "fc")).agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in FC_CAPS])
    excluded = products.select(
        "product_id", F.coalesce((F.col("instock_excluded") == 1).cast("int"), F.lit(0))
        .alias("excluded"))
    excluded = in_each_week(excluded, parts.week)
    promos = parts.promotions.select(*by_week(excluded, "product_id"), F.col("offer_units").cast("double"))
    product_caps = (excluded.unionByName(promos, allowMissingColumns=True)
                    .groupBy(*by_week(excluded, "product_id"))
                    .agg(F.coalesce(F.max("excluded"), F.lit(0)).alias("excluded"),
                         F.coalesce(F.sum("offer_units"), F.lit(0.0)).alias("offer_units")))
    return fc_caps, product_caps


def exclusion_flags(products_raw: DataFrame) -> DataFrame:
    """Products on the in-stock exclusion list (flag 1 on any of their rows)."""
    return (products_raw.groupBy("product_id")
            .agg(F.max(F.coalesce(F.col("instock_excluded"), F.lit(0))).alias("instock_excluded")))


def cascaded_losses(parts: WaterfallParts, products_raw: DataFrame,
                    clamp_caps: bool = False, keep=_as_is) -> DataFrame:
    """The seven cascade buckets per product x destination x FC."""
    fc_caps, product_caps = evidence_caps(parts, exclusion_flags(products_raw))
    fc_caps, product_caps = keep(fc_caps, "fc_caps"), keep(product_caps, "product_caps")
    rows = (parts.allocated
            .join(fc_caps, by_week(fc_caps, "product_id", "fc"), "left")
            .join(product_caps, by_week(product_caps, "product_id"), "left"))
    return cascade(rows, "allocated_loss", WATERFALL_STEPS, clamp_caps=clamp_caps)


def waterfall_detail(inputs: WaterfallInputs, week: ReportWeek | list[ReportWeek], limit: int = DEPTH_LIMIT,
                     clamp_caps: bool = False, parts: WaterfallParts | None = None,
                     keep=_as_is, drop_blocked_sources: bool = False,
                     enrich: bool = True) -> DataFrame:
    """One row per product and destination sold in ``week``: units, twelve buckets, residual.

    Product attributes come from the product's latest dimension row. With ``enrich`` the row
    also gets the product title and, from the pincode map, the destination zone and local-FC
    label; totals per business unit do not need them and skip that join.
    """
    parts = parts or waterfall_parts(inputs, week, limit, keep=keep,
                                     drop_blocked_sources=drop_blocked_sources)
    cascaded = keep(cascaded_losses(parts, inputs.products, clamp_caps, keep), "cascaded")
    pair = by_week(cascaded, "product_id", "dest_pincode")
    per_pair_cascade = cascaded.groupBy(*pair).agg(*[F.sum(b).alias(b) for b in CASCADE_BUCKETS])
    structural = parts.structural.select(*pair, *[F.col(b).cast("double") for b in STRUCTURAL_BUCKETS])
    stacked = (parts.pairs
               .unionByName(structural, allowMissingColumns=True)
               .unionByName(per_pair_cascade, allowMissingColumns=True))
    measures = [*UNIT_MEASURES, *STRUCTURAL_BUCKETS, *CASCADE_BUCKETS]
    combined = stacked.groupBy(*pair).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])

    low = parts.low_depth.select(*by_week(parts.low_depth, "product_id"), F.lit(True).alias("is_low"))
    enrichment = ["title", "dest_zone", "local_fcs"] if enrich else []
    detail = (combined
              .join(parts.products.select("product_id", *PRODUCT_COLUMNS, *enrichment[:1]),
                    "product_id", "left")
              .join(low, by_week(low, "product_id"), "left"))
    if enrich:
        labels = lanes_ops.destination_labels(inputs.pincodes).select(
            F.col("pincode").alias("dest_pincode"), F.col("zone").alias("dest_zone"), "local_fcs")
        detail = detail.join(labels, "dest_pincode", "left")

    nat = F.col("national_units").cast("double")
    low_depth = F.when(F.col("is_low").isNotNull(),
                       nat - F.col("serviceability_loss") - F.col("tax_loss") - F.col("u2s_loss")
                       ).otherwise(F.lit(0.0))
    detail = detail.withColumn("low_depth_loss", low_depth)
    overridden = ["vendor_loss", *CASCADE_BUCKETS]
    detail = detail.withColumns({
        b: F.when(F.col("low_depth_loss") > 0, F.lit(0.0)).otherwise(F.col(b).cast("double"))
        for b in overridden})
    explained = sum((F.col(b) for b in BUCKETS[1:]), F.col(BUCKETS[0]))
    detail = detail.withColumn("residual", F.greatest(nat - explained, F.lit(0.0)))
    week_end = F.lit(week.end) if isinstance(week, ReportWeek) else F.date_add(week_begin(week), 6)
    return detail.select(
        "product_id", "dest_pincode", *[F.col(m).cast("long").alias(m) for m in UNIT_MEASURES],
        *[F.col(b).cast("double").alias(b) for b in BUCKETS], "residual",
        *PRODUCT_COLUMNS, *enrichment,
        week_begin(week).alias("week_start"), week_end.alias("week_end"))


def waterfall_by_bu(detail: DataFrame) -> DataFrame:
    """Regional units, national units, twelve buckets and residual per business unit.

    Products without a business unit form a NULL group, so the summary adds up to the detail.
    """
    return (detail.groupBy("week_start", "week_end", "bu")
            .agg(*[F.sum(m).alias(m) for m in SUMMARY_MEASURES]))


def waterfall_percent(summary: DataFrame) -> DataFrame:
    """Each summary measure as a percentage of regional plus national units, two places."""
    total = (F.col("regional_units") + F.col("national_units")).cast("double")
    return summary.select(
        "week_start", "week_end", "bu",
        *[F.bround(F.try_divide(F.col(m).cast("double") * 100.0, total), 2).alias(f"{m}_pct")
          for m in SUMMARY_MEASURES])
