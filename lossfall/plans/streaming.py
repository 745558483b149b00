"""Jobs that run the streaming queries over the unit feed in a folder of tables.

Each job streams the feed's files into a new sink table with its own checkpoint, runs until
every file present has been processed (``availableNow``), and returns the sink table. Run the
same job again with the same ``out`` folder and it resumes from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lossfall.session import run_folder
from lossfall.sources.files import read_if_there
from lossfall.sources.schemas import FULFILL_UNITS
from lossfall.sources.tables import Tables, table_path
from lossfall.streaming import units as streams


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    """The unit feed as a stream, whether its table is a folder of part files or a single file.

    A stream reads folders; a single file is streamed from the folder it lies in, by its name.
    """
    path = table_path(folder, "fulfill_units")
    name = os.path.basename(path)
    files = spark.read.schema(FULFILL_UNITS).parquet(path).inputFiles()
    if [os.path.basename(file) for file in files] == [name]:
        return streams.read_unit_stream(spark, folder, file_name=name)
    return streams.read_unit_stream(spark, path)


def streaming_unit_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The first report of every shipped unit, in the order in which reports arrive."""
    out = out or run_folder(spark, "streaming_unit_dedup")
    table = os.path.join(out, "table")
    streams.first_reports_to(_feed(spark, folder), table, os.path.join(out, "checkpoint")).awaitTermination()
    return written(spark, table, FULFILL_UNITS)


def live_regional_share(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Units per day and destination zone, each day once its late reports are in."""
    out = out or run_folder(spark, "live_regional_share")
    pincodes = Tables(spark, folder).pincodes
    streams.regional_share_to(_feed(spark, folder), pincodes, out, os.path.join(out, "checkpoint")).awaitTermination()
    return written(spark, os.path.join(out, "days"), streams.DAYS)


def fc_hourly_dispatch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Units reserved per FC and hour."""
    out = out or run_folder(spark, "fc_hourly_dispatch")
    frame = streams.fc_hourly_dispatch(_feed(spark, folder))
    table = os.path.join(out, "table")
    streams.run_to_table(frame, table, os.path.join(out, "checkpoint")).awaitTermination()
    return written(spark, table, frame.schema)


def written(spark: SparkSession, table: str, schema) -> DataFrame:
    """What a stream has written; an empty table if nothing has arrived yet."""
    found = read_if_there(spark, table, schema)
    return spark.createDataFrame([], schema) if found is None else found
