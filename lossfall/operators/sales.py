"""Sales reports from order units and fulfilment flows from the unit feed.

Facts are aggregated on their own keys before they meet a dimension: a dimension join then sees
one row per fact group instead of one per unit, and the final group-by merges the groups that
map to the same attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossfall.functions.columns import is_regional, is_shipped, normalised, safe_ratio
from lossfall.functions.dates import block_week, key_to_date, month_name, week_sunday
from lossfall.operators.dims import fc_zones, unique_pincodes
from lossfall.operators.units import shipped_units

# Category ids that the weekly sales report leaves out.
EXCLUDED_CATEGORY_IDS = (21651, 21726)
# Unit statuses that are not (yet) a sale.
UNSOLD_STATUSES = ("created", "cancelled", "on_hold")
SALES_FLAGS = ("is_pre_order", "is_back_order", "is_exchange", "is_replacement",
               "is_duplicate", "is_freebie")
SALES_GROUP = ["bu", "super_category", "category", "vertical", "cms_vertical",
               "service_profile", "product_id", "week", "month"]


def sellable_order_units(order_units: DataFrame, start_key: int, stop_key: int) -> DataFrame:
    """Physical order units approved in ``[start_key, stop_key)`` that count as sales.

    A NULL in any tested column fails its test and drops the row.
    """
    flags_clear = [F.col(flag) == 0 for flag in SALES_FLAGS]
    keep = ((F.col("approve_date_key") >= start_key) & (F.col("approve_date_key") < stop_key)
            & ~F.col("category_id").isin(*EXCLUDED_CATEGORY_IDS)
            & ~F.col("status").isin(*UNSOLD_STATUSES)
            & (F.upper(F.col("item_type")) == "PHYSICAL"))
    for clear in flags_clear:
        keep = keep & clear
    return order_units.where(keep)


def weekly_sales(order_units: DataFrame, products: DataFrame) -> DataFrame:
    """Units, value and list-price value per product, hierarchy, service profile, week, month.

    ``order_units`` is already filtered to the sales of interest; ``products`` is keyed by
    ``product_key`` (one row per key).
    """
    day = key_to_date(F.col("approve_date_key"))
    by_key = (order_units
              .groupBy("product_key", "service_profile", "product_id",
                       block_week(day).alias("week"), F.month(day).alias("month"))
              .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("gmv"),
                   F.sum(F.col("quantity") * F.col("selling_price")).alias("fsp_sales")))
    dims = products.select("product_key", "bu", "super_category", "category", "vertical",
                           "cms_vertical")
    return (by_key.join(dims, "product_key", "left")
            .groupBy(*SALES_GROUP)
            .agg(F.sum("units").alias("units"), F.sum("gmv").cast("decimal(28,2)").alias("gmv"),
                 F.sum("fsp_sales").cast("decimal(38,2)").alias("fsp_sales")))


def top_sellers(order_units: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` most frequent seller ids (ties to the smaller id), as a tiny table."""
    return (order_units.groupBy("seller_id").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), F.asc("seller_id")).limit(count).select("seller_id"))


# Fulfilment flows ------------------------------------------------------------------------------

FLOW_GROUP = ["product_key", "product_id", "title", "brand", "bu", "super_category", "category",
              "sub_category", "vertical", "service_profile", "movement_type",
              "new_movement_type", "fc", "source_zone", "dest_pincode", "dest_zone",
              "sales_date", "week", "month", "status", "seller_type"]


def revenue_per_shipment(order_units: DataFrame) -> DataFrame:
    """Summed amount of every order unit per (order_item_id, shipment_id)."""
    return (order_units.groupBy("order_item_id", "shipment_id")
            .agg(F.sum("amount").alias("revenue")))


def fulfillment_flows(reports: DataFrame, order_units: DataFrame, products: DataFrame,
                      sellers: DataFrame, pincodes: DataFrame, since) -> DataFrame:
    """Distinct shipped units and revenue by product, movement, source, destination and day.

    Each unit is counted once (its latest report) and carries the summed amount of the order
    units of its item and shipment, so a unit with several order rows adds all their amounts
    but is still one unit. Counting rows after that is the distinct count.

    The seller's class is looked up first, so that units are grouped once, by short keys. Titles and
    other attributes only join finished groups: nothing wide is ever hashed, sorted or shuffled.
    """
    units = shipped_units(reports, ["order_item_id", "shipment_id", "product_key", "seller_id",
                                    "service_profile", "movement_type", "new_movement_type",
                                    "fc", "dest_pincode"], since=since)
    with_revenue = units.join(revenue_per_shipment(order_units),
                              ["order_item_id", "shipment_id"], "left")
    seller_type = F.when(F.col("is_first_party") == 1, "Alpha").otherwise("Non-Alpha")
    grouped = (with_revenue.join(sellers.select("seller_id", "is_first_party"), "seller_id", "left")
               .groupBy("product_key", seller_type.alias("seller_type"), "service_profile", "movement_type",
                        "new_movement_type", "fc", "dest_pincode",
                        F.col("reserve_date").alias("sales_date"), "status")
               .agg(F.count(F.lit(1)).alias("units"), F.sum("revenue").alias("revenue")))
    pins = unique_pincodes(pincodes).select(F.col("pincode").alias("dest_pincode"),
                                            F.col("zone").alias("dest_zone"))
    sources = fc_zones(pincodes).select("fc", F.col("zone").alias("source_zone"))
    # A repeated product row counts its units again, without a second row in the report.
    dims = (products.groupBy("product_key", "product_id", "title", "brand", "bu", "super_category",
                             "category", "sub_category", "vertical")
            .agg(F.count(F.lit(1)).alias("copies")))
    copies = F.coalesce("copies", F.lit(1))
    joined = (grouped.join(dims, "product_key", "left")
              .join(pins, "dest_pincode", "left")
              .join(sources, "fc", "left")
              .withColumns({"week": block_week(F.col("sales_date")),
                            "month": month_name(F.col("sales_date"))}))
    return joined.select(*FLOW_GROUP, (F.col("units") * copies).alias("units"),
                         (F.col("revenue") * copies).cast("decimal(28,2)").alias("revenue"))


def zone_of(pincodes: DataFrame, as_column: str = "zone", clean: bool = True) -> DataFrame:
    pins = unique_pincodes(pincodes)
    zone = normalised(F.col("zone")) if clean else F.col("zone")
    return pins.select(F.col("pincode").alias("dest_pincode"), zone.alias(as_column))


def weekly_zone_flows(reports: DataFrame, pincodes: DataFrame, by_fc: bool) -> DataFrame:
    """Shipped units and their regional part per week (and FC) and destination zone."""
    units = shipped_units(reports, ["fc", "dest_pincode", "movement_type"])
    keys = ["fc"] if by_fc else []
    per_dest = (units.groupBy(week_sunday(F.col("reserve_date")).alias("week_start"), *keys,
                              "dest_pincode")
                .agg(F.count(F.lit(1)).alias("units"),
                     F.sum(is_regional(F.col("movement_type")).cast("long"))
                     .alias("regional_units")))
    return (per_dest.join(zone_of(pincodes), "dest_pincode", "left")
            .groupBy("week_start", *keys, "zone")
            .agg(F.sum("units").alias("units"), F.sum("regional_units").alias("regional_units")))


def regional_share_trend(reports: DataFrame, pincodes: DataFrame) -> DataFrame:
    flows = weekly_zone_flows(reports, pincodes, by_fc=False)
    return flows.withColumn("regional_share", safe_ratio(F.col("regional_units"), F.col("units")))


def fc_dest_flow_matrix(reports: DataFrame, pincodes: DataFrame) -> DataFrame:
    return weekly_zone_flows(reports, pincodes, by_fc=True)


def late_arrival_report(reports: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Unit reports per FC and reserve day, and how many arrived more than a day late."""
    delay_seconds = (F.unix_micros(F.col("ingest_ts").cast("timestamp"))
                     - F.unix_micros(F.col("reserve_ts").cast("timestamp"))) / 1e6
    delay_hours = delay_seconds / 3600.0
    return (reports.groupBy("fc", F.to_date("reserve_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("report_rows"),
                 F.sum((delay_seconds > late_after_hours * 3600).cast("long")).alias("late_rows"),
                 F.max(delay_hours).alias("max_delay_hours"))
            .withColumn("late_share", safe_ratio(F.col("late_rows"), F.col("report_rows")))
            .select("fc", "day", "report_rows", "late_rows", "late_share", "max_delay_hours"))


def approx_distinct_units(reports: DataFrame, pincodes: DataFrame, lg_config_k: int = 14
                          ) -> DataFrame:
    """Estimated distinct shipped units per FC, destination zone and week.

    Every report whose own status is not a cancellation counts. Units are sketched per
    (FC, pincode, week) with HyperLogLog, the small sketches are joined to the zone map and
    unioned per zone, so the join sees one sketch per pincode and a hot group never holds a
    set of its unit ids. ``lg_config_k`` = 14 gives a relative standard error near 0.8%.
    """
    rows = reports.where(is_shipped(F.col("status")))
    per_pincode = (rows.groupBy("fc", "dest_pincode",
                                week_sunday(F.to_date("reserve_ts")).alias("week_start"))
                   .agg(F.hll_sketch_agg("unit_id", lg_config_k).alias("sketch")))
    zones = zone_of(pincodes, "dest_zone", clean=False)
    return (per_pincode.join(zones, "dest_pincode", "left")
            .groupBy("fc", "dest_zone", "week_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
                 .alias("units_estimate")))
