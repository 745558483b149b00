"""Placement gates, shares and the structural part of the loss.

A product may be placed at an FC when three gates pass: tax (per product and FC), vendor and
u2s (per brand, vertical and FC). A missing flag means allowed. Gate outcomes are computed once
per distinct (product, FC) of the candidate lanes, which is far smaller than the lane grain,
and joined back on (product_id, fc).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossfall.functions.columns import flag_is
from lossfall.functions.dates import by_week

GATE_KEY_COLUMNS = ("gate", "brand", "vertical", "super_category", "category")

# Priority of the first failing gate when a pair has no placeable FC: the furthest gate any of
# its FCs reached is blamed. Gates are checked in the order tax, u2s, vendor.
GATE_RANK = {"tax": 1, "u2s": 2, "vendor": 3, "pass": 4}


def brand_gate_outcomes(brand_gates: DataFrame) -> DataFrame:
    """Wide gate matrix to ``(gate, brand, vertical, fc, allowed)``.

    Categories are ignored: a brand and vertical listed under several categories is blocked at
    an FC only when every one of its rows holds 0 there. A NULL cell counts as allowed.
    """
    fc_columns = [c for c in brand_gates.columns if c not in GATE_KEY_COLUMNS]
    long = brand_gates.unpivot(["gate", "brand", "vertical"], fc_columns, "fc", "flag")
    return (long.groupBy("gate", "brand", "vertical", "fc")
            .agg(F.bool_and(flag_is(F.col("flag"), 0)).alias("blocked"))
            .select("gate", "brand", "vertical", "fc", (~F.col("blocked")).alias("allowed")))


def tax_outcomes(product_fc_policy: DataFrame) -> DataFrame:
    """``tax_ok`` per (product_id, fc): false only when every policy row has tax_allowed = 0."""
    return (product_fc_policy.groupBy("product_id", "fc")
            .agg(F.bool_and(flag_is(F.col("tax_allowed"), 0)).alias("tax_blocked"))
            .select("product_id", "fc", (~F.col("tax_blocked")).alias("tax_ok")))


def placement_gates(candidates: DataFrame, product_attributes: DataFrame,
                    product_fc_policy: DataFrame, brand_gates: DataFrame) -> DataFrame:
    """Tax, vendor and u2s outcome and ``placeable`` for every candidate lane.

    ``product_attributes`` holds one row per product_id with ``brand`` and ``vertical``.
    """
    gates = brand_gate_outcomes(brand_gates)
    vendor = gates.where(F.col("gate") == "vendor").select(
        "brand", "vertical", "fc", F.col("allowed").alias("vendor_allowed"))
    u2s = gates.where(F.col("gate") == "u2s").select(
        "brand", "vertical", "fc", F.col("allowed").alias("u2s_allowed"))
    product_fcs = candidates.select("product_id", "fc").distinct()
    outcomes = (product_fcs
                .join(tax_outcomes(product_fc_policy), ["product_id", "fc"], "left")
                .join(product_attributes.select("product_id", "brand", "vertical"),
                      "product_id", "left")
                .join(vendor, ["brand", "vertical", "fc"], "left")
                .join(u2s, ["brand", "vertical", "fc"], "left")
                .select("product_id", "fc",
                        F.coalesce("tax_ok", F.lit(True)).alias("tax_ok"),
                        F.coalesce("vendor_allowed", F.lit(True)).alias("vendor_ok"),
                        F.coalesce("u2s_allowed", F.lit(True)).alias("u2s_ok")))
    return (candidates.join(outcomes, ["product_id", "fc"], "left")
            .select(*by_week(candidates, "product_id", "dest_pincode", "fc"), "tax_ok", "vendor_ok", "u2s_ok",
                    (F.col("tax_ok") & F.col("vendor_ok") & F.col("u2s_ok")).alias("placeable")))


def placement_shares(gated: DataFrame) -> DataFrame:
    """``1 / n`` for each of a pair's ``n`` distinct placeable FCs."""
    pair = Window.partitionBy(*by_week(gated, "product_id", "dest_pincode"))
    placeable = gated.where("placeable").select(*by_week(gated, "product_id", "dest_pincode", "fc")).distinct()
    return placeable.withColumn("share", F.lit(1.0) / F.count(F.lit(1)).over(pair))


def first_failing_gate_rank():
    """Rank of the first failing gate of a lane, in the order tax, u2s, vendor."""
    return F.when(~F.col("tax_ok"), GATE_RANK["tax"]).when(
        ~F.col("u2s_ok"), GATE_RANK["u2s"]).when(
        ~F.col("vendor_ok"), GATE_RANK["vendor"]).otherwise(GATE_RANK["pass"])


def blocking_reason(gated: DataFrame) -> DataFrame:
    """For pairs whose candidate FCs all fail a gate, the gate blamed for the loss."""
    rank = first_failing_gate_rank()
    by_pair = gated.groupBy(*by_week(gated, "product_id", "dest_pincode")).agg(F.max(rank).alias("rank"))
    reason = (F.when(F.col("rank") == GATE_RANK["vendor"], "vendor")
              .when(F.col("rank") == GATE_RANK["u2s"], "u2s").otherwise("tax"))
    return (by_pair.where(F.col("rank") < GATE_RANK["pass"])
            .select(*by_week(gated, "product_id", "dest_pincode"), reason.alias("reason")))


def structural_losses(pairs: DataFrame, serviceability: DataFrame,
                      reasons: DataFrame) -> DataFrame:
    """Whole national loss of pairs that cannot be served regionally.

    A pair whose destination is mapped but has no lane goes to serviceability; a pair with a
    blocking reason goes to that gate. Pairs whose destination is not mapped are not kept.
    """
    service = serviceability.select(F.col("pincode").alias("dest_pincode"), "serviceable")
    nat = F.col("national_units")
    pair = by_week(pairs, "product_id", "dest_pincode")
    kept = (pairs.select(*pair, "national_units")
            .join(service, "dest_pincode", "left")
            .join(reasons, pair, "left")
            .where((F.col("serviceable") == F.lit(False)) | F.col("reason").isNotNull()))
    unserviceable = F.col("serviceable") == F.lit(False)

    def booked(reason: str):
        return F.when(~unserviceable & (F.col("reason") == reason), nat).otherwise(F.lit(0)).cast("long")

    return kept.select(
        *pair, "national_units",
        F.when(unserviceable, nat).otherwise(F.lit(0)).cast("long").alias("serviceability_loss"),
        booked("tax").alias("tax_loss"), booked("vendor").alias("vendor_loss"),
        booked("u2s").alias("u2s_loss"))


def unblocked_pair_units(lanes: DataFrame, gated: DataFrame) -> DataFrame:
    """Pair totals leaving out units shipped from a candidate FC where the product is blocked.

    ``lanes`` holds units per product, destination and source FC; a lane is left out when its
    source FC is one of the pair's candidate FCs and fails a gate there. Lanes from FCs that
    are not candidates (national sources) still count. This is the optional, stricter base for
    :func:`allocate_loss`: loss the pair would have had anyway from a blocked regional FC is
    not spread over its placeable FCs.
    """
    blocked = gated.where(~F.col("placeable")).select(*by_week(gated, "product_id", "dest_pincode", "fc"))
    kept = lanes.join(blocked, blocked.columns, "left_anti")
    return (kept.groupBy(*by_week(kept, "product_id", "dest_pincode"))
            .agg(F.sum("units").alias("units"), F.sum("regional_units").alias("regional_units"),
                 F.sum("national_units").alias("national_units")))


def allocate_loss(pairs: DataFrame, shares: DataFrame) -> DataFrame:
    """Split each placeable pair's national units equally over its placeable FCs.

    ``pairs`` holds the pair totals summed over every shipping FC, so FCs that shipped nothing
    still take their share.
    """
    pair = by_week(pairs, "product_id", "dest_pincode")
    return (shares.join(pairs.select(*pair, "national_units"), pair)
            .select(*pair, "fc", "share",
                    (F.col("national_units") * F.col("share")).alias("allocated_loss")))
