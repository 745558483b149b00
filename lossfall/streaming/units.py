"""Structured Streaming jobs over the unit report feed.

The feed arrives in ingest-time order. Every job keeps its progress in a checkpoint folder, so a restart resumes
after the last finished micro-batch: nothing is lost and nothing is counted twice. Which units were seen before is looked
up in the table that the job itself has written, instead of in a state that grows with every unit. A micro-batch that
was cut short and runs again finds the rows that it has written already and adds only the others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lossfall.functions.columns import is_regional, normalised
from lossfall.operators.dims import unique_pincodes
from lossfall.sources.files import read_if_there, write_parquet
from lossfall.sources.schemas import FULFILL_UNITS


def read_unit_stream(spark: SparkSession, path: str, files_per_batch: int | None = None,
                     file_name: str | None = None) -> DataFrame:
    """The unit report feed as a stream of Parquet files with the declared schema.

    ``path`` is the feed's folder; ``file_name`` restricts the stream to files of that name.
    """
    reader = spark.readStream.schema(FULFILL_UNITS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    # A feed that is partitioned by a date has that date as one more column.
    return reader.parquet(path).select(*FULFILL_UNITS.fieldNames())


def run_batches(stream: DataFrame, save, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Hand every micro-batch to ``save``. With ``available_now`` the query stops after all that is present."""
    writer = stream.writeStream.foreachBatch(lambda batch, number: save(batch)).option("checkpointLocation", checkpoint)
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"})).start()


def earliest_reports(reports: DataFrame) -> DataFrame:
    """Each unit's report with the smallest ``ingest_ts``."""
    rest = [c for c in reports.columns if c != "unit_id"]
    first = reports.groupBy("unit_id").agg(F.min_by(F.struct(*rest), "ingest_ts").alias("first"))
    return first.select(*(F.col("unit_id") if c == "unit_id" else F.col(f"first.{c}").alias(c) for c in reports.columns))


def add_new_units(rows: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
    """Append those rows whose ``unit_id`` the table doesn't hold yet."""
    known = read_if_there(rows.sparkSession, table, rows.schema)
    if known is not None:
        rows = rows.join(known.select("unit_id"), "unit_id", "left_anti").select(*rows.columns)
    write_parquet(rows, table, partition_by, mode="append")


def first_reports_to(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep the first report of every unit in ``table``; repeats and status updates are dropped."""
    return run_batches(stream, lambda batch: add_new_units(earliest_reports(batch), table), checkpoint)


def regional_share_to(stream: DataFrame, pincodes: DataFrame, out: str, checkpoint: str, allowance_days: int = 2
                      ) -> StreamingQuery:
    """Daily regional and national units per destination zone, in the table ``out/days``.

    A report is on time when it arrives before the start of day ``reserve date + allowance + 1``. Each unit counts once, by
    its earliest on-time report; the counted units lie in ``out/counted`` by day. A day's totals are written once, as soon
    as the feed's arrival times have passed its allowance, so that no report on time can follow.
    """
    counted, days = os.path.join(out, "counted"), os.path.join(out, "days")
    zones = unique_pincodes(pincodes).select(F.col("pincode").alias("dest_pincode"), normalised(F.col("zone")).alias("zone"))
    closing = F.date_add("day", allowance_days + 1).cast("timestamp_ntz")

    def save(batch: DataFrame) -> None:
        spark = batch.sparkSession
        reports = batch.select("unit_id", F.to_date("reserve_ts").alias("day"), "dest_pincode",
                               is_regional(F.col("movement_type")).alias("regional"), "ingest_ts")
        add_new_units(earliest_reports(reports.where(F.col("ingest_ts") < closing)).drop("ingest_ts"), counted, ["day"])
        units = spark.read.schema(COUNTED).parquet(counted)
        clock = batch.agg(F.max("ingest_ts")).first()[0]
        done = read_if_there(spark, days, DAYS)
        over = units.where(closing <= F.lit(clock).cast("timestamp_ntz")).select("day").distinct()
        if done is not None:
            over = over.join(done.select("day").distinct(), "day", "left_anti")
        # One value for each day that has just closed, by which Spark picks the folders to read.
        closed = [row[0] for row in over.collect()]
        per_pincode = units.where(F.col("day").isin(closed)).groupBy("day", "dest_pincode").agg(
            F.count("*").alias("units"), F.count_if("regional").alias("regional_units"))
        totals = per_pincode.join(zones, "dest_pincode", "left").groupBy("day", "zone").agg(
            F.sum("units").alias("units"), F.sum("regional_units").alias("regional_units"))
        # A few rows for each day, in a single file: either all of a batch's days are there, or none.
        write_parquet(totals.withColumn("national_units", F.col("units") - F.col("regional_units")).coalesce(1), days, mode="append")

    return run_batches(stream, save, checkpoint)


COUNTED = "unit_id bigint, dest_pincode string, regional boolean, day date"
DAYS = "day date, zone string, units bigint, regional_units bigint, national_units bigint"


def _above_watermark(condition):
    """``condition`` as one predicate that also reads ``event_ts``.

    Spark pushes filters that do not read the event-time column below the watermark; this
    filter must stay above it so that the rows it drops still move the watermark.
    """
    return F.when(F.col("event_ts").isNotNull(), condition).otherwise(F.lit(False))


def fc_hourly_dispatch(stream: DataFrame, allowance_hours: int = 6) -> DataFrame:
    """Distinct units reserved per FC and clock hour, counting reports that arrive in time.

    A report counts when it arrives no later than ``allowance_hours`` after its hour ends (the
    hour's deadline). The event time is the deadline for reports that count and the arrival
    time for those that do not, so late reports advance the watermark. Units are deduplicated
    per (FC, hour) with the deadline in the key, so that state goes when the hour is emitted.
    """
    hour = F.date_trunc("hour", F.col("reserve_ts").cast("timestamp"))
    deadline = hour + F.expr(f"INTERVAL {allowance_hours + 1} HOURS")
    arrival = F.col("ingest_ts").cast("timestamp")
    timely = arrival <= deadline
    rows = (stream.select("fc", "unit_id", hour.alias("window_start"),
                          timely.alias("timely"),
                          F.when(timely, deadline).otherwise(arrival).alias("event_ts"))
            .withWatermark("event_ts", f"{allowance_hours + 2} hours")
            .where(_above_watermark(F.col("timely"))))
    distinct_units = rows.dropDuplicates(["fc", "window_start", "unit_id", "event_ts"])
    counts = (distinct_units.groupBy("fc", "event_ts", "window_start")
              .agg(F.count(F.lit(1)).alias("units")))
    return counts.select(
        "fc", F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz")
        .alias("window_end"), "units")


def run_to_table(frame: DataFrame, table: str, checkpoint: str, name: str | None = None,
                 available_now: bool = True):
    """Append a streaming frame to a Parquet table, with progress kept in ``checkpoint``.

    With ``available_now`` the query processes everything present and stops, which is how a
    scheduled catch-up run works; otherwise it keeps running every minute.
    """
    writer = (frame.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()

