"""Offer performance, cancellations and returns by promised delivery time.

The returns chain is extract -> per-SLA table -> RTO rate and per-segment regression; nothing
is collected to the driver. The regression is the grouped least-squares aggregate: one pass per
segment with Spark's ``regr_slope`` / ``regr_intercept``, no per-group model objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossfall.functions.columns import safe_ratio
from lossfall.functions.dates import key_to_date
from lossfall.operators.dims import unique_pincodes

OFFER_GROUP = ["product_id", "offer_format", "offer_flag", "offer_class", "month", "date_key",
               "bu", "super_category", "category", "brand"]
MONEY_SUM = "decimal(28,2)"


# Offers ----------------------------------------------------------------------------------------

def first_party_offers(offer_sales: DataFrame, week: int | None = None) -> DataFrame:
    keep = F.col("is_first_party") == 1
    if week is not None:
        keep = keep & (F.col("week") == week)
    return offer_sales.where(keep)


def offer_performance(offer_sales: DataFrame, week: int) -> DataFrame:
    """Gross, RTO and reverse-pickup value and units of first-party sales in one week."""
    return (first_party_offers(offer_sales, week).groupBy(*OFFER_GROUP)
            .agg(F.sum("gross_value").alias("gmv"), F.sum("gross_units").alias("units"),
                 F.sum("rto_value").alias("rto_gmv"), F.sum("rto_units").alias("rto_units"),
                 F.sum("rvp_value").alias("rvp_gmv"), F.sum("rvp_units").alias("rvp_units")))


def offer_dates(offer_sales: DataFrame, week: int, since_key: int) -> DataFrame:
    """Distinct sale dates of the week's first-party offer rows on or after ``since_key``."""
    return (first_party_offers(offer_sales, week).where(F.col("date_key") >= since_key)
            .select("date_key").distinct().orderBy("date_key"))


def offer_return_rates(offer_sales: DataFrame) -> DataFrame:
    """RTO and reverse-pickup shares of first-party units per offer format and month."""
    sums = (first_party_offers(offer_sales).groupBy("offer_format", "month")
            .agg(F.sum("gross_units").alias("gross_units"), F.sum("rto_units").alias("rto_units"),
                 F.sum("rvp_units").alias("rvp_units")))
    return sums.withColumns({
        "rto_rate": safe_ratio(F.col("rto_units"), F.col("gross_units")),
        "rvp_rate": safe_ratio(F.col("rvp_units"), F.col("gross_units"))})


# Returns ---------------------------------------------------------------------------------------

EXTRACT_GROUP = ["full_date", "bu", "status", "city", "state", "zone", "city_tier"]
RETURN_FLAGS = ("is_replacement", "is_exchange", "is_duplicate", "is_freebie")


def returns_extract(order_units: DataFrame, products: DataFrame, pincodes: DataFrame,
                    year: int, month: int) -> DataFrame:
    """Daily units, value, unit-weighted SLA and reverse-pickup sums for one month.

    Cancelled rows stay; rows still created or on hold, replacements, exchanges, duplicates and
    freebies are left out, and the item type must be exactly ``physical``. The month filter is
    also stated on the raw date key so it reaches the Parquet scan.
    """
    first_key = year * 10000 + month * 100 + 1
    last_key = year * 10000 + month * 100 + 31
    full_date = key_to_date(F.col("approve_max_date_key"))
    keep = (F.col("approve_max_date_key").between(first_key, last_key)
            & (F.year(full_date) == year) & (F.month(full_date) == month)
            & (F.col("item_type") == "physical")
            & ~F.col("status").isin("created", "on_hold"))
    for flag in RETURN_FLAGS:
        keep = keep & (F.col(flag) == 0)
    rows = order_units.where(keep).withColumn("full_date", full_date)
    pre = (rows.groupBy("full_date", "product_key", "status", "dest_pincode")
           .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("gmv"),
                F.sum(F.col("sla") * F.col("quantity")).alias("sla_units"),
                F.sum("rvp.rvp_qty").alias("rvp_qty"), F.sum("rvp.rvp_val").alias("rvp_val"),
                F.sum("rvp.order_qty").alias("rvp_order_qty"),
                F.sum("rvp.order_val").alias("rvp_order_val")))
    geo = unique_pincodes(pincodes).select(F.col("pincode").alias("dest_pincode"), "city",
                                           "state", "zone", "city_tier")
    joined = (pre.join(products.select("product_key", "bu"), "product_key", "left")
              .join(geo, "dest_pincode", "left"))
    return (joined.groupBy(*EXTRACT_GROUP)
            .agg(F.sum("units").alias("units"), F.sum("gmv").cast(MONEY_SUM).alias("gmv"),
                 safe_ratio(F.sum("sla_units"), F.sum("units")).alias("avg_sla"),
                 F.sum("rvp_qty").alias("rvp_qty"),
                 F.sum("rvp_val").cast(MONEY_SUM).alias("rvp_val"),
                 F.sum("rvp_order_qty").alias("rvp_order_qty"),
                 F.sum("rvp_order_val").cast(MONEY_SUM).alias("rvp_order_val")))


def returns_by_sla(extract: DataFrame) -> DataFrame:
    """Sales, cancellations, RTO and reverse pickups per business unit, tier and rounded SLA.

    Missing measures count as 0 and the mean SLA is rounded half to even. RTO is returned
    minus reverse pickup and may be negative.
    """
    zero_money = F.lit(0).cast(MONEY_SUM)
    filled = extract.select(
        "bu", "city_tier", "status",
        F.coalesce("units", F.lit(0)).alias("units"),
        F.coalesce("gmv", zero_money).alias("gmv"),
        F.coalesce("rvp_qty", F.lit(0)).alias("rvp_qty"),
        F.coalesce("rvp_val", zero_money).alias("rvp_val"),
        F.bround(F.coalesce("avg_sla", F.lit(0.0))).cast("int").alias("sla"))
    cancelled = F.col("status") == "cancelled"
    sold = F.coalesce(F.col("status") != "cancelled", F.lit(False))
    returned = F.col("status") == "returned"

    def total(value, condition=None, zero=F.lit(0)):
        picked = value if condition is None else F.when(condition, value).otherwise(zero)
        return F.coalesce(F.sum(picked), zero)

    by_sla = filled.groupBy("bu", "city_tier", "sla").agg(
        total(F.col("units"), sold).alias("total_units"),
        total(F.col("units"), cancelled).alias("cancelled_units"),
        total(F.col("units") - F.col("rvp_qty"), returned).alias("rto_units"),
        total(F.col("rvp_qty")).alias("rvp_units"),
        total(F.col("gmv"), sold, zero_money).cast(MONEY_SUM).alias("total_gmv"),
        total(F.col("gmv"), cancelled, zero_money).cast(MONEY_SUM).alias("cancelled_gmv"),
        total(F.col("gmv") - F.col("rvp_val"), returned, zero_money).cast(MONEY_SUM)
        .alias("rto_gmv"),
        total(F.col("rvp_val"), None, zero_money).cast(MONEY_SUM).alias("rvp_gmv"))
    return by_sla.withColumn(
        "total_ret_gmv",
        (F.col("cancelled_gmv") + F.col("rto_gmv") + F.col("rvp_gmv")).cast(MONEY_SUM))


def rto_rate(by_sla: DataFrame) -> DataFrame:
    """RTO units over sold units per business unit and tier, repeated on each SLA row."""
    segment = Window.partitionBy("bu", "city_tier")
    return by_sla.select(
        "bu", "city_tier", "sla",
        safe_ratio(F.sum("rto_units").over(segment), F.sum("total_units").over(segment))
        .alias("rto_rate"))


def return_sla_model(by_sla: DataFrame) -> DataFrame:
    """Least-squares line of returned and cancelled value on SLA per tier and business unit.

    One point per SLA row, unweighted. When every SLA of a segment is equal the slope is NULL
    and the intercept is the mean value.
    """
    x = F.col("sla").cast("double")
    y = F.col("total_ret_gmv").cast("double")
    single = F.min(x) == F.max(x)
    return by_sla.groupBy("city_tier", "bu").agg(
        F.when(single, F.avg(y)).otherwise(F.regr_intercept(y, x)).alias("intercept"),
        F.when(single, F.lit(None).cast("double")).otherwise(F.regr_slope(y, x)).alias("slope"))


def conversion_sla(order_units: DataFrame, products: DataFrame, pincodes: DataFrame) -> DataFrame:
    """Unit-weighted mean promised days per business unit and tier of sold order units."""
    rows = order_units.where(~F.col("status").isin("cancelled", "created", "on_hold")
                             & F.col("sla").isNotNull())
    pre = (rows.groupBy("product_key", "dest_pincode")
           .agg(F.sum(F.col("sla") * F.col("quantity")).alias("sla_units"),
                F.sum("quantity").alias("units")))
    tiers = unique_pincodes(pincodes).select(F.col("pincode").alias("dest_pincode"), "city_tier")
    return (pre.join(products.select("product_key", "bu"), "product_key", "left")
            .join(tiers, "dest_pincode", "left")
            .groupBy("bu", "city_tier")
            .agg(safe_ratio(F.sum("sla_units"), F.sum("units")).alias("avg_sla"),
                 F.sum("units").alias("units")))


def approx_sla_quantiles(order_units: DataFrame, products: DataFrame, pincodes: DataFrame) -> DataFrame:
    """Median and 90th percentile of promised days per business unit and tier.

    Units are counted by product, destination and promised days before they meet a dimension, so a hot product is a few
    rows there. A segment then has one row for each number of days, and a quantile is the first number that enough of its
    units don't exceed.
    """
    counted = (order_units.where(F.col("sla").isNotNull()).groupBy("product_key", "dest_pincode", "sla")
               .agg(F.count("*").alias("units")))
    tiers = unique_pincodes(pincodes).select(F.col("pincode").alias("dest_pincode"), "city_tier")
    by_sla = (counted.join(products.select("product_key", "bu"), "product_key", "left")
              .join(tiers, "dest_pincode", "left")
              .groupBy("bu", "city_tier", "sla").agg(F.sum("units").alias("units")))
    segment = Window.partitionBy("bu", "city_tier")
    seen = F.sum("units").over(segment.orderBy("sla"))
    shares = by_sla.select("bu", "city_tier", "sla", "units", (seen / F.sum("units").over(segment)).alias("share"))
    return shares.groupBy("bu", "city_tier").agg(
        F.sum("units").alias("n"), F.min(F.when(F.col("share") >= 0.5, F.col("sla"))).cast("int").alias("p50"),
        F.min(F.when(F.col("share") >= 0.9, F.col("sla"))).cast("int").alias("p90"))
