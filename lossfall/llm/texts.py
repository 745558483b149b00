"""Shared steps of the text operators: reading tables, mapping texts, and bounded learning samples."""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossfall.session import run_folder, ship_library
from lossfall.sources.tables import table_path

ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
               "boolean": pa.bool_(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64()),
               "array<bigint>": pa.list_(pa.int64())}
# Rows handed to a text function at once, and the characters after which a group of them ends.
ROWS, CHARS = 256, 4_000_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of ``folder``; also makes this package importable on the executors."""
    ship_library(spark)
    return spark.read.parquet(table_path(folder, table))


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written once to the shared working folder and read back, which cuts its lineage."""
    spark = frame.sparkSession
    path = run_folder(spark, job)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def groups(texts: Sequence[str | None]) -> Iterable[slice]:
    """Slices of ``texts`` that hold few rows and, but for a single long text, few characters."""
    start = size = 0
    for end, text in enumerate(texts):
        size += len(text or "")
        if end > start and (end - start >= ROWS or size > CHARS):
            yield slice(start, end)
            start, size = end, len(text or "")
    if start < len(texts):
        yield slice(start, len(texts))


def map_texts(frame: DataFrame, keep: list[str], text: str, fields: str,
              function: Callable[[list[str | None]], Sequence[Iterable]]) -> DataFrame:
    """One row for each row of ``frame``: the columns ``keep``, then those that ``function`` makes.

    ``function`` takes a list of whole texts (null: None) and returns one sequence of values for each
    column in ``fields``, a schema string. All other columns of ``frame`` are left out, so their
    names cannot clash with the new ones.
    """
    made = StructType.fromDDL(fields)
    types = [ARROW_TYPES[f.dataType.simpleString()] for f in made]
    names = [*keep, *made.names]
    count = len(keep)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(count).to_pylist()
            for part in groups(texts):
                columns = function(texts[part])
                kept = [c.slice(part.start, part.stop - part.start) for c in batch.columns[:count]]
                yield pa.RecordBatch.from_arrays(
                    kept + [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    kept = [frame.schema[name] for name in keep]
    return frame.select(*keep, F.col(text).alias("text to map")).mapInArrow(
        run, StructType([*kept, *made.fields]))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@functools.cache
def letters() -> np.ndarray:
    """For each Unicode code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def share(key: str, seed: int):
    """A number from 0 to 1 that depends on the value of the column ``key`` alone."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) / float(1 << 30)


def learning_sample(docs: DataFrame, labelled: DataFrame, key: str, text: str, label: str, each: int,
                    longest: int = 50_000, seed: int = 7) -> list[tuple[str, object]]:
    """At most ``each`` (text, label) pairs of every label, chosen by a hash of ``key``.

    ``labelled`` has the columns ``key`` and ``label``. The sample is what a classifier learns from,
    on the driver. Its size is bounded by the number of labels, ``each`` and ``longest``: longer
    texts are not learned from, nor are rows without text or label.
    """
    known = labelled.select(F.col(key).alias("id"), F.col(label).alias("label")).where("label IS NOT NULL")
    counts = {row[0]: row[1] for row in known.groupBy("label").count().collect()}
    if not counts:
        return []
    rate = F.lit(0.0)
    for value, count in counts.items():
        rate = F.when(F.col("label") == F.lit(value), min(1.0, (each + 4 * each**0.5) / count)).otherwise(rate)
    chosen = known.withColumn("at", share("id", seed)).where(F.col("at") < rate)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where(F.length("text") <= longest)
    # The chosen keys are as few as the sample, so they can be sent to every task that reads texts.
    rows = texts.join(F.broadcast(chosen), "id").select("at", "text", "label").collect()
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["at"], r["text"])):
        if len(found[row["label"]]) < each:
            found[row["label"]].append((row["text"], row["label"]))
    return [pair for value in sorted(found, key=str) for pair in found[value]]
