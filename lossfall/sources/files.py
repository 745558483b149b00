"""File sources and sinks: CSV reports, Parquet tables, dated CSV snapshots.

Every sink writes into a folder the caller names (by default a new folder of this run under the
shared working folder) and every reader reads with a declared schema, so a written report can be
read back with the exact types it was written with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lossfall.functions.dates import parse_day_month_year
from lossfall.session import run_folder

CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "escape": '"'}
# What the CSV reader gives for a quoted empty text, until it is made empty again. Without it, an empty text
# and a missing value would look the same.
EMPTY = "\ue000empty\ue000"
BAD_ROW = "bad_row"
RUN = "run"


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              mode: str = "errorifexists") -> str:
    """Write ``df`` as a CSV folder with a header row and no row-label column.

    Text keeps its outer spaces, and an empty text is written as ``""``, unlike a NULL.
    """
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def parsed_csv(spark: SparkSession, paths: str | list[str], schema: StructType) -> DataFrame:
    """The rows of CSV files, line breaks within quotes included, with the column ``bad_row``.

    That column holds the text of a row with missing or surplus fields or with a value of another type, and is NULL for good rows.
    """
    options = CSV_OPTIONS | {"multiLine": True, "emptyValue": EMPTY, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BAD_ROW}
    rows = spark.read.schema(StructType([*schema.fields, StructField(BAD_ROW, StringType())])).options(**options).csv(paths)
    texts = {f.name: F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name))
             for f in schema if isinstance(f.dataType, StringType)}
    return rows.withColumns(texts)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with its schema. A row that doesn't fit keeps the values that do."""
    return parsed_csv(spark, path, schema).drop(BAD_ROW)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Compute ``df`` once, write it as CSV to ``path`` and return it as a table.

    The table is kept as Parquet in the working folder, so that no value passes through text. With ``partition_by``,
    such as the week's end, reports gather side by side in ``path``: each run adds a folder of its own to the
    partitions that it has rows for, and :func:`read_published` reads the newest of each. Nothing is deleted.
    """
    spark = df.sparkSession
    table = run_folder(spark, "published")
    write_parquet(df, table)
    kept = read_parquet(spark, table, df.schema)
    if partition_by:
        stamp = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}"
        write_csv(kept.withColumn(RUN, F.lit(stamp)), path, [*partition_by, RUN], mode="append")
    else:
        write_csv(kept, path)
    return kept


def read_published(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> DataFrame:
    """The newest run of every partition that :func:`publish` has written to ``path``."""
    rows = read_csv(spark, path, StructType([*schema.fields, StructField(RUN, StringType())]))
    newest = rows.groupBy(*partition_by).agg(F.max(RUN).alias(RUN))
    return rows.join(newest, [*partition_by, RUN], "left_semi").select(*schema.fieldNames())


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table in ``path``, or None if that folder doesn't exist. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_dated_snapshots(spark: SparkSession, paths: list[str], schema: StructType, quarantine: str | None = None,
                         date_pattern: str = r"(\d{4}-\d{2}-\d{2})") -> DataFrame:
    """Stack dated CSV files (one per snapshot) into one table with ``file_date``.

    The date is taken from each file's path, as named by the planning system
    (``..._2025-05-20.csv``); this is one multi-path scan, not a union of scans. A path
    without a readable date gives a NULL ``file_date``. Rows that don't fit ``schema`` are left out; with
    ``quarantine``, they are appended to the table there, with their text in ``bad_row`` and their date.
    """
    dated = parsed_csv(spark, paths, schema).withColumn(
        "file_date", F.try_to_date(F.regexp_extract("_metadata.file_path", date_pattern, 1), "yyyy-MM-dd"))
    # Parsed once for both kinds of rows.
    table = run_folder(spark, "snapshots")
    write_parquet(dated, table)
    dated = read_parquet(spark, table, dated.schema)
    if quarantine is not None:
        write_parquet(dated.where(F.col(BAD_ROW).isNotNull()).select("file_date", BAD_ROW), quarantine, mode="append")
    return dated.where(F.col(BAD_ROW).isNull()).drop(BAD_ROW)


def with_snapshot_date(df: DataFrame, text_column: str = "reco_date") -> DataFrame:
    return df.withColumn("snapshot_date", parse_day_month_year(F.col(text_column)))
