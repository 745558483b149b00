"""Jobs that review past weeks: forecasts against sales, restated counts, and placements worth opening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossfall.functions.columns import is_regional, is_shipped, safe_ratio
from lossfall.functions.dates import week_sunday
from lossfall.operators import ingest, lanes, placement, units
from lossfall.operators.dims import latest_products
from lossfall.plans.waterfall import completed_weeks
from lossfall.sources.tables import Tables

HORIZONS = (1, 2, 3, 4)
# Forecasts are added up as decimals, so that the order in which tasks end doesn't change a sum.
EXACT = "decimal(18,6)"


def in_weeks(weeks: list):
    """Whether a row's ``week_start`` is one of these consecutive weeks."""
    return F.col("week_start").between(weeks[0].start, weeks[-1].start) if weeks else F.lit(False)


def weekly_restatement(spark: SparkSession, folder: str, published_after_days: int = 10) -> DataFrame:
    """How far each week's unit counts have moved since they were published, per FC.

    A week is published ``published_after_days`` after its Sunday: by default on the Wednesday after it
    ends. A report stands for its unit until the next one arrives, so the reports that stood then and
    those that stand now are both found in one pass, in the order in which a unit's reports arrived.
    """
    reports = Tables(spark, folder).fulfill_units
    following = F.lead("ingest_ts").over(Window.partitionBy("unit_id").orderBy("ingest_ts"))
    rows = reports.select(
        "unit_id", "fc", "ingest_ts", following.alias("replaced_ts"), is_shipped(F.col("status")).alias("shipped"),
        is_regional(F.col("movement_type")).alias("regional"),
        week_sunday(F.to_date("reserve_ts")).alias("week_start")).where("shipped").where(in_weeks(completed_weeks(reports)))
    day = F.date_add("week_start", published_after_days).cast("timestamp_ntz")
    stood = (F.col("ingest_ts") < day) & (F.col("replaced_ts").isNull() | (F.col("replaced_ts") >= day))
    found = (rows.withColumns({"published": stood, "current": F.col("replaced_ts").isNull()})
             .where("published OR current").groupBy("unit_id", "week_start", "fc").agg(
                 F.bool_or("published").alias("published"), F.bool_or("current").alias("current"),
                 F.bool_or(F.expr("published AND regional")).alias("published_regional"),
                 F.bool_or(F.expr("current AND regional")).alias("current_regional")))
    return found.groupBy("week_start", "fc").agg(
        F.count_if("published").alias("published_units"), F.count_if("current").alias("current_units"),
        F.count_if("published_regional").alias("published_regional_units"),
        F.count_if("current_regional").alias("current_regional_units"),
        F.count_if(F.expr("current AND NOT published")).alias("added_units"),
        F.count_if(F.expr("published AND NOT current")).alias("withdrawn_units"))


def placement_unlocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocked product and FC placements, with the nationally shipped units that each would serve regionally.

    A pair of product and destination is blocked when all its candidate FCs fail a gate. It counts in
    full at each of them, so the units must not be added up over FCs.
    """
    t = Tables(spark, folder)
    regional = is_regional(F.col("movement_type"))
    national = (units.shipped_units(t.fulfill_units, units.LANE_COLUMNS).where(~regional)
                .groupBy("product_id", "dest_pincode").agg(F.count(F.lit(1)).alias("national_units")))
    candidates = lanes.candidate_lanes(national, lanes.destination_lanes(t.pincodes))
    gated = placement.placement_gates(candidates, latest_products(t.products), t.product_fc_policy, t.brand_gates)
    # A destination has few lane slots, so a pair's candidates fit in one row.
    blocked = (gated.groupBy("product_id", "dest_pincode")
               .agg(F.collect_list(F.struct("fc", "tax_ok", "vendor_ok", "u2s_ok")).alias("lanes"),
                    F.bool_or("placeable").alias("served")).where("NOT served"))
    return (blocked.join(national, ["product_id", "dest_pincode"])
            .select("product_id", "national_units", F.inline("lanes"))
            .groupBy("product_id", "fc", "tax_ok", "vendor_ok", "u2s_ok")
            .agg(F.count(F.lit(1)).alias("destinations"), F.sum("national_units").alias("unlocked_units")))


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """The recommendation files' forecasts for one to four weeks ahead against the units then shipped.

    Every product, FC and completed week with a forecast or with units is one point for each horizon that
    any file covers for that week; what is missing counts as 0. ``wape`` is the sum of absolute errors
    and ``bias`` the sum of errors, both as shares of the actual units.
    """
    t = Tables(spark, folder)
    scored = in_weeks(completed_weeks(t.fulfill_units))
    files = ingest.clean_reco(ingest.dated_reco(t.reco_snapshots))
    horizon = F.explode(F.array(*(F.struct(F.lit(h).alias("horizon"), F.col(f"forecast_{h}").cast(EXACT).alias("forecast"))
                                  for h in HORIZONS)))
    forecasts = (files.select("snapshot_date", "product_id", "fc", horizon.alias("h"))
                 .select("product_id", "fc", "h.*", F.expr(
                     "date_add(snapshot_date, 1 - dayofweek(snapshot_date) + 7 * h.horizon)").alias("week_start"))
                 .where(scored))
    covered = forecasts.groupBy("week_start").agg(F.collect_set("horizon").alias("horizons"))
    shipped = (units.shipped_units(t.fulfill_units, ["product_id", "fc"])
               .groupBy("product_id", "fc", week_sunday(F.col("reserve_date")).alias("week_start"))
               .agg(F.count(F.lit(1)).alias("units")).where(scored))
    actual = shipped.join(covered, "week_start").select(
        "product_id", "fc", "week_start", "units", F.explode("horizons").alias("horizon"))
    points = (forecasts.where("forecast IS NOT NULL").unionByName(actual, allowMissingColumns=True)
              .groupBy("product_id", "fc", "week_start", "horizon")
              .agg(F.coalesce(F.sum("forecast"), F.lit(0)).alias("forecast"),
                   F.coalesce(F.sum("units"), F.lit(0)).alias("units")))
    per_product = points.groupBy("product_id", "fc", "horizon").agg(
        F.sum("forecast").alias("forecast"), F.sum("units").alias("units"),
        F.sum(F.abs(F.col("forecast") - F.col("units"))).alias("error"))
    total = (per_product.join(latest_products(t.products, ["bu"]).select("product_id", "bu"), "product_id", "left")
             .groupBy("bu", "fc", "horizon")
             .agg(F.sum("forecast").cast("double").alias("forecast_units"), F.sum("units").alias("actual_units"),
                  F.sum("error").cast("double").alias("abs_error")))
    return total.withColumns({
        "wape": safe_ratio(F.col("abs_error"), F.col("actual_units")),
        "bias": safe_ratio(F.col("forecast_units") - F.col("actual_units"), F.col("actual_units"))})
