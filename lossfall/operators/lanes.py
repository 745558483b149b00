"""Lanes: which FCs serve a destination locally or zonally.

The pincode map is wide: one column per lane slot, named by tier (``L1``/``L2`` local,
``Z1``/``Z2`` zonal, ``N`` national, which is not a lane). The slot columns are discovered from
the table's columns, so a map with more slots needs no code change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossfall.functions.columns import any_of, slot_filled
from lossfall.functions.dates import by_week

LANE_TIERS = ("L1", "L2", "Z1", "Z2")
LOCAL_TIERS = ("L1", "L2")
ZONAL_TIERS = ("Z1", "Z2")


def slot_columns(df: DataFrame, tiers=LANE_TIERS) -> list[str]:
    """Columns whose name starts with one of ``tiers``."""
    return [c for c in df.columns if c[:2] in tiers]


def destination_lanes(pincodes: DataFrame, key: str = "pincode") -> DataFrame:
    """Long ``(pincode, slot, fc)`` rows for every filled local or zonal slot."""
    slots = slot_columns(pincodes)
    long = pincodes.select(key, *slots).unpivot([key], slots, "slot", "fc")
    return long.where(slot_filled(F.col("fc"))).distinct()


def destination_serviceability(pincodes: DataFrame, key: str = "pincode") -> DataFrame:
    """One row per mapped pincode: serviceable unless every local and zonal slot is empty."""
    filled = any_of(*[slot_filled(F.col(c)) for c in slot_columns(pincodes)])
    return pincodes.groupBy(key).agg(F.bool_or(filled).alias("serviceable"))


def destination_labels(pincodes: DataFrame, key: str = "pincode") -> DataFrame:
    """Zone and the sorted, comma-joined list of local FCs of every pincode."""
    local = F.array(*[F.col(c) for c in slot_columns(pincodes, LOCAL_TIERS)])
    local_fcs = F.array_join(
        F.array_sort(F.array_distinct(F.filter(local, slot_filled))), ",")
    return (pincodes.dropDuplicates([key])
            .select(key, "zone", local_fcs.alias("local_fcs")))


def lane_coverage(pincodes: DataFrame) -> DataFrame:
    """Per FC, the number of destinations listing it as a local and as a zonal lane.

    One extra row with ``fc`` NULL counts the destinations that have no lane at all.
    """
    lanes = destination_lanes(pincodes)
    tier = F.substring("slot", 1, 2)
    per_fc = lanes.groupBy("fc").agg(
        F.count_distinct(F.when(tier.isin(*LOCAL_TIERS), F.col("pincode"))).alias("local_destinations"),
        F.count_distinct(F.when(tier.isin(*ZONAL_TIERS), F.col("pincode"))).alias("zonal_destinations"))
    laneless = (destination_serviceability(pincodes).where(~F.col("serviceable"))
                .agg(F.count(F.lit(1)).alias("local_destinations"))
                .select(F.lit(None).cast("string").alias("fc"), "local_destinations",
                        F.lit(0).cast("long").alias("zonal_destinations")))
    return per_fc.unionByName(laneless)


def candidate_lanes(pairs: DataFrame, lanes: DataFrame) -> DataFrame:
    """Every lane FC of each (product_id, dest_pincode) pair's destination.

    An equi-join on the destination; the lane table (pincodes x slots) is small and fixed in
    size, so Spark broadcasts it when its measured size is under the threshold.
    """
    dest_fcs = lanes.select(F.col("pincode").alias("dest_pincode"), "fc").distinct()
    return (pairs.select(*by_week(pairs, "product_id", "dest_pincode")).distinct()
            .join(dest_fcs, "dest_pincode")
            .select(*by_week(pairs, "product_id", "dest_pincode", "fc")))
