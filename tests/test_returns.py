"""Hand-worked cases of the returns reports, on extracts made up for the test."""

from __future__ import annotations

from decimal import Decimal

import pytest

from lossfall.operators import returns

EXTRACT = ("bu string, city_tier int, status string, units long, gmv decimal(28,2), rvp_qty long, rvp_val decimal(28,2), "
           "avg_sla double")


def extract(spark, *rows):
    return spark.createDataFrame([("bu", 1, s, u, Decimal(g), q, None if v is None else Decimal(v), sla)
                                  for s, u, g, q, v, sla in rows], EXTRACT)


def test_promised_days_are_rounded_half_to_even(spark):
    found = returns.returns_by_sla(extract(spark, *(("delivered", 1, 1, None, None, sla) for sla in (2.5, 3.5, None))))
    assert sorted(r["sla"] for r in found.collect()) == [0, 2, 4]


def test_one_bucket_of_sales_cancellations_and_returns(spark):
    by_sla = returns.returns_by_sla(extract(
        spark, ("delivered", 10, 100, None, None, 3.0), ("cancelled", 2, 20, None, None, 3.0), ("returned", 4, 40, 1, 10, 3.0)))
    assert tuple(by_sla.first()) == ("bu", 1, 3, 14, 2, 3, 1, *map(Decimal, (140, 20, 30, 10, 60)))
    assert returns.rto_rate(by_sla).first()["rto_rate"] == pytest.approx(3 / 14)


def test_line_of_returned_value_on_promised_days(spark):
    points = [("a", 2, 10), ("a", 4, 14), ("a", 6, 24), ("b", 3, 8), ("c", 3, 8), ("c", 3, 10)]
    table = spark.createDataFrame([(bu, 1, x, Decimal(y)) for bu, x, y in points],
                                  "bu string, city_tier int, sla int, total_ret_gmv decimal(28,2)")
    found = {r["bu"]: (r["slope"], r["intercept"]) for r in returns.return_sla_model(table).collect()}
    assert found["a"] == pytest.approx((3.5, 2.0)) and found["b"] == (None, 8.0) and found["c"] == (None, 9.0)
