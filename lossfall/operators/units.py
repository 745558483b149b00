"""Shipped units from the unit report feed.

A unit is reported again whenever its state changes, so every report-based measure first
reduces the feed to one row per ``unit_id``: the report with the greatest ``ingest_ts``
(reports equal in unit and ingest time are copies). This is one shuffle on ``unit_id``, which is
never a hot key; the aggregation keeps one partial row per unit and partition map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossfall.functions.columns import is_regional, is_shipped
from lossfall.functions.dates import by_week, midnight

LANE_COLUMNS = ["product_id", "dest_pincode", "fc", "movement_type"]


def latest_reports(reports: DataFrame, columns: list[str], key: str = "unit_id",
                   order: str = "ingest_ts") -> DataFrame:
    """One row per ``key`` holding ``columns`` of its report with the greatest ``order``."""
    wanted = [c for c in columns if c != key]
    latest = reports.groupBy(key).agg(
        F.max_by(F.struct(*wanted), F.col(order)).alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in wanted])


def reports_for(reports: DataFrame, since: dt.date) -> DataFrame:
    """The reports that can matter for units whose latest report is reserved on or after ``since``.

    Such a latest report arrived no earlier than the first report reserved since then. So all that arrived
    before that one can be dropped, whatever was reserved when. The bound is read from the feed by a
    subquery over two columns, whose result reaches the Parquet scan as a filter.
    """
    first = reports.where(F.col("reserve_ts") >= midnight(since)).agg(F.min("ingest_ts")).scalar()
    return reports.where(F.col("ingest_ts") >= first)


def shipped_units(reports: DataFrame, columns: list[str], since: dt.date | None = None,
                  until: dt.date | None = None) -> DataFrame:
    """Latest report of every unit that is not cancelled, with ``reserve_date`` added.

    ``since`` and ``until`` bound the reserve date of the latest report, both inclusive. With
    ``since``, the scan leaves out old reports: see :func:`reports_for`.
    """
    if since is not None:
        reports = reports_for(reports, since)
    needed = list(dict.fromkeys([*columns, "reserve_ts", "status"]))
    units = latest_reports(reports, needed).withColumn("reserve_date", F.to_date("reserve_ts"))
    units = units.where(is_shipped(F.col("status")))
    if since is not None:
        units = units.where(F.col("reserve_date") >= F.lit(since))
    if until is not None:
        units = units.where(F.col("reserve_date") <= F.lit(until))
    return units


def shipped_units_from_state(states: DataFrame, since: dt.date, until: dt.date) -> DataFrame:
    """:func:`shipped_units` read from a current-state table instead of the report feed.

    The state table already holds one row per unit (its latest report), so this is a scan and
    a filter with no shuffle; the reserve-time bounds are plain comparisons on the stored
    column and reach the Parquet scan as pushed filters.
    """
    lower, upper = midnight(since), midnight(until + dt.timedelta(days=1))
    return (states.where((F.col("reserve_ts") >= lower) & (F.col("reserve_ts") < upper))
            .where(is_shipped(F.col("status")))
            .select("unit_id", *LANE_COLUMNS, "seller_id", "reserve_ts", "status",
                    F.to_date("reserve_ts").alias("reserve_date")))


def day_lanes_of(units: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Units of ``[start, end]`` per product, destination, source FC and reserve day.

    ``units`` is the output of :func:`shipped_units`. This is the finest grain that the lane,
    daily and pair measures of the waterfall need, so the feed is deduplicated once and
    everything else is summed from this table.
    """
    regional = is_regional(F.col("movement_type")).cast("long")
    return (units.where(F.col("reserve_date").between(F.lit(start), F.lit(end)))
            .groupBy("product_id", "dest_pincode", "fc", F.col("reserve_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("units"), F.sum(regional).alias("regional_units")))


def unit_day_lanes(reports: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """:func:`day_lanes_of` straight from the report feed."""
    units = shipped_units(reports, LANE_COLUMNS, since=start, until=end)
    return day_lanes_of(units, start, end)


def lane_units(day_lanes: DataFrame) -> DataFrame:
    """Units per (product_id, dest_pincode, fc), split into regional and national."""
    return (day_lanes.groupBy(*by_week(day_lanes, "product_id", "dest_pincode", "fc"))
            .agg(F.sum("units").alias("units"), F.sum("regional_units").alias("regional_units"))
            .withColumn("national_units", F.col("units") - F.col("regional_units")))


def daily_fc_units(day_lanes: DataFrame) -> DataFrame:
    """Units per (product_id, fc, day), split into regional and national."""
    return (day_lanes.groupBy(*by_week(day_lanes, "product_id", "fc", "day"))
            .agg(F.sum("units").alias("units"), F.sum("regional_units").alias("regional_units"))
            .withColumn("national_units", F.col("units") - F.col("regional_units")))


def pair_units(lanes: DataFrame) -> DataFrame:
    """Units per (product_id, dest_pincode), summed over every shipping FC."""
    return (lanes.groupBy(*by_week(lanes, "product_id", "dest_pincode"))
            .agg(F.sum("units").alias("units"), F.sum("regional_units").alias("regional_units"),
                 F.sum("national_units").alias("national_units")))
