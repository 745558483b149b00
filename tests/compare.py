"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("fulfill_units", "order_units", "offer_sales", "purchase_orders", "fc_inventory",
          "reco_snapshots", "products", "product_fc_policy", "brand_gates", "category_policy",
          "sellers", "pincodes")


def duckdb_with_tables(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.01")))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normal(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v, digits)) for k, v in value.items()))
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(normal(v) for v in row) for row in df.collect()]


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, [tuple(normal(v) for v in row) for row in result.fetchall()]


def differences(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    out = [f"spark only: {r}" for r in only_left]
    out += [f"sql only:   {r}" for r in only_right]
    return out
