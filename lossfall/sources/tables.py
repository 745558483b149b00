"""Readers for the store's tables.

Tables lie in a folder, as Parquet datasets named ``<name>.parquet``, or in the warehouse: a place written as
``catalog:<database>`` stands for the tables of that name in a database of Spark's catalogue. Either way they are
read with their declared schema, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from lossfall.sources.schemas import TABLE_SCHEMAS, WIDE_TABLES

CATALOG = "catalog:"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def with_wide_columns(schema: StructType, name: str, found: list[str]) -> StructType:
    """A wide table's schema with the FC or slot columns that it turns out to have, so a new one needs no new code."""
    wide = [StructField(c, WIDE_TABLES[name]) for c in found if c not in schema.fieldNames()] if name in WIDE_TABLES else []
    return StructType([*schema.fields, *wide])


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """The declared columns of a catalogue table; one that is missing or of another type is an error."""
    table = spark.table(f"`{database}`.`{name}`")
    schema = with_wide_columns(TABLE_SCHEMAS[name], name, table.columns)
    types = {f.name: f.dataType.simpleString() for f in table.schema}
    for field in schema:
        if types.get(field.name) != field.dataType.simpleString():
            raise TypeError(f"{database}.{name}.{field.name} is {types.get(field.name, 'missing')}, "
                            f"not {field.dataType.simpleString()}")
    return table.select(*schema.fieldNames())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    if folder.startswith(CATALOG):
        return read_catalog_table(spark, folder.removeprefix(CATALOG), name)
    path = table_path(folder, name)
    found = spark.read.option("mergeSchema", True).parquet(path).columns if name in WIDE_TABLES else []
    return spark.read.schema(with_wide_columns(TABLE_SCHEMAS[name], name, found)).parquet(path)


class Tables:
    """Lazy access to the tables in one folder or database: ``Tables(spark, folder).fulfill_units``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
