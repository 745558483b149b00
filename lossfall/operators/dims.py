"""Dimension lookups that stay one row per key.

Dimension tables can repeat a key (a re-categorised product has a second ``product_key``;
the pincode map repeats rows). Every lookup here returns exactly one row per join key, so
joining it to a fact never fans the fact out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT_ATTRIBUTES = ("bu", "super_category", "category", "sub_category", "vertical",
                      "cms_vertical", "brand", "title", "category_id", "instock_excluded")


def latest_products(products: DataFrame, columns=PRODUCT_ATTRIBUTES) -> DataFrame:
    """One row per ``product_id``: attributes of its row with the greatest ``product_key``."""
    wanted = [c for c in columns if c not in ("product_id", "product_key")]
    return (products.groupBy("product_id")
            .agg(F.max("product_key").alias("latest_key"),
                 F.max_by(F.struct(*wanted), F.col("product_key")).alias("_p"))
            .select("product_id", "latest_key", *[F.col(f"_p.{c}").alias(c) for c in wanted]))


def unique_pincodes(pincodes: DataFrame) -> DataFrame:
    """One row per pincode; repeated pincode rows are copies, so any one of them will do."""
    return pincodes.dropDuplicates(["pincode"])


def category_policy_by_category(category_policy: DataFrame) -> DataFrame:
    """One row per category (repeated category rows are copies)."""
    return category_policy.dropDuplicates(["category"])


def fc_zones(pincodes: DataFrame) -> DataFrame:
    """Zone of every FC, from the pincode whose ``assets`` list holds it."""
    return (unique_pincodes(pincodes)
            .select(F.explode("assets").alias("fc"), "zone")
            .groupBy("fc").agg(F.min("zone").alias("zone")))


def first_party_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.where(F.col("is_first_party") == 1).select("seller_id").distinct()
