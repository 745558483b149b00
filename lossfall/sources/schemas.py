"""Declared schemas of the input tables.

Inputs are always read with these schemas, so a file with a drifted type fails at the scan
instead of silently changing results further down.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(18, 2)

# The fulfilment centres of the store that have a column in the lead-time matrix.
FC_CODES = (
    "fc_aster", "fc_birch", "fc_cedar", "fc_dune", "fc_elm", "fc_fern", "fc_grove",
    "fc_heath", "fc_iris", "fc_juniper", "fc_kestrel", "fc_larch", "fc_maple",
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FULFILL_UNITS = _struct(
    ("unit_id", LongType()), ("order_item_id", LongType()), ("shipment_id", StringType()),
    ("product_key", LongType()), ("product_id", StringType()), ("seller_id", StringType()),
    ("fc", StringType()), ("dest_pincode", StringType()), ("reserve_ts", TimestampNTZType()),
    ("status", StringType()), ("service_profile", StringType()), ("movement_type", StringType()),
    ("new_movement_type", StringType()), ("ingest_ts", TimestampNTZType()),
)

RVP = _struct(("rvp_qty", LongType()), ("rvp_val", MONEY), ("order_qty", LongType()),
              ("order_val", MONEY))

ORDER_UNIT_FLAGS = ("is_pre_order", "is_back_order", "is_exchange", "is_replacement",
                    "is_duplicate", "is_freebie")

ORDER_UNITS = _struct(
    ("order_item_unit_id", LongType()), ("order_item_id", LongType()), ("shipment_id", StringType()),
    ("product_key", LongType()), ("product_id", StringType()), ("seller_id", StringType()),
    ("dest_pincode", StringType()), ("category_id", IntegerType()),
    ("approve_date_key", IntegerType()), ("approve_max_date_key", IntegerType()),
    ("service_profile", StringType()), ("status", StringType()), ("item_type", StringType()),
    ("quantity", LongType()), ("amount", MONEY), ("selling_price", MONEY), ("sla", IntegerType()),
    *[(flag, IntegerType()) for flag in ORDER_UNIT_FLAGS],
    ("rvp", RVP),
)

OFFER_SALES = _struct(
    ("product_id", StringType()), ("offer_format", StringType()), ("offer_flag", IntegerType()),
    ("offer_class", StringType()), ("date_key", IntegerType()), ("week", IntegerType()),
    ("month", IntegerType()), ("bu", StringType()), ("super_category", StringType()),
    ("category", StringType()), ("brand", StringType()), ("is_first_party", IntegerType()),
    ("gross_value", MONEY), ("gross_units", LongType()), ("rto_value", MONEY),
    ("rto_units", LongType()), ("rvp_value", MONEY), ("rvp_units", LongType()),
)

PO_LINE = _struct(
    ("product_id", StringType()), ("quantity", LongType()), ("cancel_quantity", LongType()),
    ("received_quantity", LongType()), ("line_status", StringType()),
    ("initiated_date_key", IntegerType()), ("updated_date_key", IntegerType()),
)

PURCHASE_ORDERS = _struct(
    ("po_id", LongType()), ("fc", StringType()), ("status", StringType()),
    ("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
    ("expiry_date", DateType()), ("lines", ArrayType(PO_LINE, True)),
)

FC_INVENTORY = _struct(
    ("bu", StringType()), ("product_id", StringType()), ("fc", StringType()),
    ("day_serial", IntegerType()), ("on_hand", LongType()),
)

RECO_SNAPSHOTS = _struct(
    ("reco_date", StringType()), ("product_id", StringType()), ("fc", StringType()),
    ("generated", LongType()), ("recommended", LongType()),
    ("forecast_1", DoubleType()), ("forecast_2", DoubleType()), ("forecast_3", DoubleType()),
    ("forecast_4", DoubleType()),
)

PRODUCTS = _struct(
    ("product_key", LongType()), ("product_id", StringType()), ("bu", StringType()),
    ("super_category", StringType()), ("category", StringType()), ("sub_category", StringType()),
    ("vertical", StringType()), ("cms_vertical", StringType()), ("brand", StringType()),
    ("title", StringType()), ("category_id", IntegerType()), ("instock_excluded", IntegerType()),
)

PRODUCT_FC_POLICY = _struct(
    ("product_id", StringType()), ("fc", StringType()), ("tax_allowed", IntegerType()),
    ("lead_days", DoubleType()),
)

BRAND_GATES = _struct(
    ("gate", StringType()), ("brand", StringType()), ("vertical", StringType()),
    ("super_category", StringType()), ("category", StringType()),
)

CATEGORY_POLICY = _struct(
    ("category", StringType()), ("lead_time_floor", IntegerType()),
    ("min_sales_depth", IntegerType()),
)

SELLERS = _struct(
    ("seller_id", StringType()), ("is_first_party", IntegerType()), ("seller_name", StringType()),
    ("onboarded_at", TimestampNTZType()),
)

PINCODES = _struct(
    ("pincode", StringType()), ("city", StringType()), ("state", StringType()),
    ("zone", StringType()), ("city_tier", IntegerType()),
    ("assets", ArrayType(StringType(), True)),
)

# Wide tables: beside the declared columns they have one for each FC or lane slot, all of this type.
WIDE_TABLES = {"brand_gates": IntegerType(), "pincodes": StringType()}

TABLE_SCHEMAS = {
    "fulfill_units": FULFILL_UNITS,
    "order_units": ORDER_UNITS,
    "offer_sales": OFFER_SALES,
    "purchase_orders": PURCHASE_ORDERS,
    "fc_inventory": FC_INVENTORY,
    "reco_snapshots": RECO_SNAPSHOTS,
    "products": PRODUCTS,
    "product_fc_policy": PRODUCT_FC_POLICY,
    "brand_gates": BRAND_GATES,
    "category_policy": CATEGORY_POLICY,
    "sellers": SELLERS,
    "pincodes": PINCODES,
}
