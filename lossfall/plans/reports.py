"""Jobs of the sales, fulfilment-flow, offer and returns reports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from lossfall.operators import returns as ret
from lossfall.operators import sales
from lossfall.operators.dims import first_party_sellers
from lossfall.session import run_folder
from lossfall.sources.files import publish
from lossfall.sources.tables import Tables


# Sales -----------------------------------------------------------------------------------------

def weekly_product_sales(spark: SparkSession, folder: str, start_key: int = 20250301,
                         stop_key: int = 20250901, out: str | None = None) -> DataFrame:
    """First-party weekly product sales over an approval-date range, written as CSV."""
    t = Tables(spark, folder)
    units = sales.sellable_order_units(t.order_units, start_key, stop_key)
    units = units.join(first_party_sellers(t.sellers), "seller_id", "left_semi")
    report = sales.weekly_sales(units, t.products)
    out = out or run_folder(spark, "weekly_product_sales")
    return publish(report, os.path.join(out, "sales"))


def allowlist_weekly_sales(spark: SparkSession, folder: str, start_key: int = 20250301,
                           stop_key: int = 20250901, sellers: list[str] | None = None
                           ) -> DataFrame:
    """Weekly product sales of the sellers on an allow-list.

    Without a list, the ten most frequent sellers of the order units are used; that list is a
    ten-row table joined as a semi join, never collected.
    """
    t = Tables(spark, folder)
    spark_sellers = (spark.createDataFrame([(s,) for s in sellers], "seller_id string")
                     if sellers is not None else sales.top_sellers(t.order_units))
    units = sales.sellable_order_units(t.order_units, start_key, stop_key)
    units = units.join(spark_sellers, "seller_id", "left_semi")
    return sales.weekly_sales(units, t.products)


def fulfillment_flows(spark: SparkSession, folder: str, since=dt.date(2025, 3, 26)) -> DataFrame:
    t = Tables(spark, folder)
    return sales.fulfillment_flows(t.fulfill_units, t.order_units, t.products, t.sellers,
                                   t.pincodes, since)


def regional_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales.regional_share_trend(t.fulfill_units, t.pincodes)


def fc_dest_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales.fc_dest_flow_matrix(t.fulfill_units, t.pincodes)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return sales.late_arrival_report(Tables(spark, folder).fulfill_units)


def approx_distinct_units(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales.approx_distinct_units(t.fulfill_units, t.pincodes)


# Offers ----------------------------------------------------------------------------------------

def offer_performance(spark: SparkSession, folder: str, week: int = 18,
                      out: str | None = None) -> DataFrame:
    """First-party offer performance of one week, written as CSV."""
    report = ret.offer_performance(Tables(spark, folder).offer_sales, week)
    out = out or run_folder(spark, "offer_performance")
    return publish(report, os.path.join(out, "offers"))


def offer_dates(spark: SparkSession, folder: str, week: int = 18,
                since_key: int = 20250503) -> DataFrame:
    return ret.offer_dates(Tables(spark, folder).offer_sales, week, since_key)


def offer_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    return ret.offer_return_rates(Tables(spark, folder).offer_sales)


# Returns ---------------------------------------------------------------------------------------

def _extract(spark: SparkSession, folder: str, year: int, month: int) -> DataFrame:
    t = Tables(spark, folder)
    return ret.returns_extract(t.order_units, t.products, t.pincodes, year, month)


def returns_extract(spark: SparkSession, folder: str, year: int = 2025, month: int = 3) -> DataFrame:
    return _extract(spark, folder, year, month)


def returns_by_sla(spark: SparkSession, folder: str, year: int = 2025, month: int = 3,
                   out: str | None = None) -> DataFrame:
    """The per-SLA returns table, written as CSV."""
    report = ret.returns_by_sla(_extract(spark, folder, year, month))
    out = out or run_folder(spark, "returns_by_sla")
    return publish(report, os.path.join(out, "by_sla"))


def rto_rate(spark: SparkSession, folder: str, year: int = 2025, month: int = 3) -> DataFrame:
    return ret.rto_rate(ret.returns_by_sla(_extract(spark, folder, year, month)))


def return_sla_model(spark: SparkSession, folder: str, year: int = 2025, month: int = 3,
                     out: str | None = None) -> DataFrame:
    """Per-segment line of returned value on SLA, coefficients written as CSV."""
    model = ret.return_sla_model(ret.returns_by_sla(_extract(spark, folder, year, month)))
    out = out or run_folder(spark, "return_sla_model")
    return publish(model, os.path.join(out, "model"))


def conversion_sla(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ret.conversion_sla(t.order_units, t.products, t.pincodes)


def approx_sla_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ret.approx_sla_quantiles(t.order_units, t.products, t.pincodes)
