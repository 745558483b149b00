"""The procurement database: purchase-order headers and their item lines over JDBC.

Reads are partitioned on the numeric order id so that many executors pull disjoint id ranges
in parallel, and the creation-date bound is pushed into the database's WHERE clause.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXTRACT_COLUMNS = ["po_id", "status", "fc", "created_at", "updated_at", "expiry_date",
                   "product_id", "quantity", "received_quantity", "cancel_quantity"]


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int = 1) -> DataFrame:
    """One table over JDBC, split into ``partitions`` ranges of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None and partitions > 1:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    return reader.load()


def extract_from_header_and_items(header: DataFrame, items: DataFrame, since: dt.date) -> DataFrame:
    """Orders created on or after ``since`` joined to their item lines.

    ``header`` has ``po_id, status, fc, created_at, updated_at, expiry_date``; ``items`` has
    ``po_id, product_id, quantity, received_quantity, cancel_quantity``. The date test is
    part of the join, as the database query states it; Spark pushes it to the header scan.
    """
    recent = header.where(F.to_date("created_at") >= F.lit(since))
    return recent.join(items, "po_id").select(*EXTRACT_COLUMNS)


def read_purchase_orders(spark: SparkSession, url: str, since: dt.date,
                         properties: dict | None = None, header_table: str = "purchase_orders",
                         items_table: str = "purchase_order_items", id_bounds=(None, None),
                         partitions: int = 1) -> DataFrame:
    """The purchase-order extract straight from the procurement database."""
    lower, upper = id_bounds
    header = read_jdbc_table(spark, url, header_table, properties, "po_id", lower, upper,
                             partitions)
    items = read_jdbc_table(spark, url, items_table, properties, "po_id", lower, upper,
                            partitions)
    return extract_from_header_and_items(header, items, since)


def purchase_order_extract(purchase_orders: DataFrame, since: dt.date) -> DataFrame:
    """The same extract from the nested purchase-order table (orders with a list of lines)."""
    orders = purchase_orders.dropDuplicates(["po_id"])
    header = orders.select("po_id", "status", "fc", "created_at", "updated_at", "expiry_date",
                           "lines")
    recent = header.where(F.to_date("created_at") >= F.lit(since))
    lines = recent.select(*[c for c in header.columns if c != "lines"],
                          F.explode("lines").alias("line"))
    return lines.select("po_id", "status", "fc", "created_at", "updated_at", "expiry_date",
                        "line.product_id", "line.quantity", "line.received_quantity",
                        "line.cancel_quantity")
