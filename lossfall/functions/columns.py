"""Column expressions shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit statuses that mean the unit was never really sold; they never count as shipped.
CANCELLED_UNIT_STATUSES = (
    "customer_cancelled",
    "seller_cancelled",
    "warehouse_cancellation_requested",
    "procurement_cancellation_requested",
)

# Movement types that mean a unit was served from within the destination's region.
REGIONAL_MOVEMENTS = ("local", "zonal")

# Values of a lane slot that mean "no FC in this slot".
EMPTY_SLOT_VALUES = ("", "0")


def normalised(text: Column) -> Column:
    """Trimmed, lower-cased text."""
    return F.lower(F.trim(text))


def is_shipped(status: Column) -> Column:
    """True when a unit status is not a cancellation; NULL status is not shipped."""
    return F.coalesce(~status.isin(*CANCELLED_UNIT_STATUSES), F.lit(False))


def is_regional(movement_type: Column) -> Column:
    """True for local or zonal movement in any case or padding; NULL is national."""
    return F.coalesce(normalised(movement_type).isin(*REGIONAL_MOVEMENTS), F.lit(False))


def slot_filled(value: Column) -> Column:
    """True when a lane slot names an FC (not NULL, '' or '0')."""
    return F.coalesce(~value.isin(*EMPTY_SLOT_VALUES), F.lit(False))


def all_of(*conditions: Column) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def any_of(*conditions: Column) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def flag_is(flag: Column, value: int) -> Column:
    """NULL-safe flag test that is false for NULL."""
    return F.coalesce(flag == F.lit(value), F.lit(False))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
