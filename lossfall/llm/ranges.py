"""Cut a table into ranges of an integer key that hold about as many rows each."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossfall.llm.texts import share

SAMPLED = 20


def range_starts(frame: DataFrame, key: str, rows: int = 1000, most: int = 10_000) -> list[int]:
    """The lowest keys of the ranges after the first, so that a range has about ``rows`` rows.

    They are quantiles of some 20 sampled keys for each range. There are ``most`` ranges at most, so
    the sample and the list stay small; larger tables get larger ranges.
    """
    count = frame.where(F.col(key).isNotNull()).count()
    ranges = min(most, math.ceil(count / rows))
    if ranges < 2:
        return []
    sample = sorted(r[0] for r in frame.where(share(key, 11) < SAMPLED * ranges / count).select(key).collect())
    return sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []


def range_of(key: str, starts: list[int]) -> Column:
    """The number of the range that holds ``key``, by binary search; 0 for a null key."""
    if not starts:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(starts).bit_length()))]
    found = F.lit([int(s) for s in starts]).cast("array<bigint>")
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.get(found, at + step - 1) <= F.col(key), at + step).otherwise(at))
