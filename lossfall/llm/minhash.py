"""Near-duplicate documents by MinHash, with every link confirmed on the full sets of shingles.

A text is the set of its distinct word shingles. Many universal hash functions each keep the set's
minimum; bands of minima become buckets, so that sets with a large intersection share a bucket almost
surely (a pair at 85% misses all 32 bands once in 26,000 pairs). The texts of a bucket are then compared in full: shingles that
only one of them has can't be shared, and the others form a small matrix whose product with itself counts every
intersection at once. A comparison returns the groups that it finds, not their pairs, so that very many
near copies give no more rows than there are texts. Buckets too large for one task are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest, xxh128_digest

from lossfall.llm.components import components
from lossfall.llm.texts import map_texts, read, stored

BANDS, ROWS = 32, 8
CHANCE = np.random.default_rng(13)
TIMES = CHANCE.integers(0, 1 << 31, (BANDS * ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
PLUS = CHANCE.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32)
MIX = CHANCE.integers(0, 1 << 63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
STEP = 512
# The texts and shingles that one comparison takes at most, and the cells of its matrix made at once.
BLOCK, SHINGLES, CELLS = 1024, 4_000_000, 8_000_000
SLOTS = 1 << 25


def joined_words(text: str | None) -> bytes:
    """The words in lower case (A-Z only), parted by single spaces; only ASCII white space parts words."""
    return b" ".join((text or "").encode().lower().split())


def shingle_set(words: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words; fewer words make one run, none an empty set."""
    if not words:
        return np.zeros(0, np.uint64)
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == ord(" "))
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(words)]
    last = ends[size - 1:] or ends[-1:]
    hashes = (xxh64_intdigest(words[a:b]) for a, b in zip(starts, last, strict=False))
    return np.unique(np.fromiter(hashes, np.uint64, len(last)))


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    least = np.full(len(TIMES), 0xFFFFFFFF, np.uint32)
    folded = (found >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(folded), STEP):
        np.minimum(least, (TIMES * folded[start:start + STEP] + PLUS).min(1), out=least)
    return least


def buckets(found: np.ndarray) -> np.ndarray:
    """One key for each band of minima."""
    return (minima(found).reshape(BANDS, ROWS).astype(np.uint64) * MIX).sum(1, dtype=np.uint64).view(np.int64)


def groups_of(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the place of the first set that it reaches over links.

    Two sets are linked if their intersection has at least ``percent`` hundredths of their union.
    """
    count, sizes = len(sets), np.array([len(one) for one in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(count), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    runs = np.diff(np.flatnonzero(np.diff(values, prepend=~values[:1])), append=len(values))
    owner = owner[np.repeat(runs > 1, runs)]
    column = np.repeat(np.arange((runs > 1).sum()), runs[runs > 1])
    both = np.zeros((count, count))
    wide = max(1, CELLS // count)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, wide):
        part = slice(*np.searchsorted(column, [start, start + wide]))
        table = np.zeros((count, min(wide, int(column[-1]) + 1 - start)), np.float32)
        table[owner[part], column[part] - start] = 1
        both += table @ table.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
    np.fill_diagonal(linked, True)
    first, seen = np.arange(count), None
    while seen is None or (first != seen).any():
        seen = first
        first = np.where(linked, first, count).min(1)
        first = first[first]
    return first


def compare(percent: int):
    """A function for mapInArrow: links from rows (bucket, cell, digest, shingles) sorted by bucket and cell."""

    def links(held: dict[bytes, bytes]) -> Iterator[pa.RecordBatch]:
        if len(held) < 2:
            return
        names = list(held)
        first = groups_of([np.frombuffer(one, np.uint64) for one in held.values()], percent)
        moved = np.flatnonzero(first != np.arange(len(names)))
        if len(moved):
            yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in side], pa.binary())
                                              for side in (moved, first[moved])], ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, bytes] = {}
        here = None
        for batch in batches:
            places = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
            for at, (bucket, cell, digest) in enumerate(places):
                if (bucket, cell) != here:
                    yield from links(held)
                    here, held = (bucket, cell), {}
                held[digest] = batch.column(3)[at].as_py()
        yield from links(held)

    return run


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 85
                  ) -> DataFrame:
    """Groups of documents that are linked by word shingles, directly or over others.

    Returns ``key``, n_shingles (the distinct ones), component_id (the smallest ``key`` of the group, itself included)
    and kept, which is true for the one document that has that key. A null text or one without words has no shingles and
    is linked with nothing. Repeated rows come back as often as they are given. A row without a key belongs to
    its exact copies alone: it gets their component, or null if none of them has a key.
    """
    def mark(texts):
        rows = []
        for one in texts:
            words = joined_words(one)
            found = shingle_set(words, shingle)
            rows.append((xxh128_digest(words), len(found), buckets(found).tolist()) if words else (None, 0, None))
        return list(zip(*rows, strict=True))

    marked = stored(map_texts(docs, [key], text, "digest binary, n_shingles bigint, buckets array<bigint>", mark), "minhash")
    # Exact copies count once, however many there are.
    distinct = stored(marked.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min(key).alias("first"), F.max("n_shingles").alias("n"), F.any_value("buckets").alias("buckets")), "minhash")
    found = components(confirmed_links(docs, distinct, key, text, shingle, percent))
    groups = found.join(distinct.select(F.col("digest").alias("node"), "first"), "node")
    least = groups.groupBy("root").agg(F.min("first").alias("least"))
    linked = stored(found.join(least, "root").select(F.col("node").alias("digest"), "least"), "minhash")
    placed = marked.join(distinct.select("digest", "first"), "digest", "left").join(linked, "digest", "left")
    component = F.coalesce("least", "first", key)
    return placed.select(key, "n_shingles", component.alias("component_id"), F.col(key).eqNullSafe(component).alias("kept"))


def confirmed_links(docs: DataFrame, distinct: DataFrame, key: str, text: str, shingle: int, percent: int) -> DataFrame:
    """(a, b) digests of linked texts: enough links to join every group that the buckets' pairs would join."""
    dealt = distinct.where("first IS NOT NULL").select("digest", "first", "n", F.explode("buckets").alias("bucket"))
    shared = dealt.groupBy("bucket").agg(F.count("*").alias("texts"), F.sum("n").alias("total"),
                                         F.bit_xor(F.xxhash64("digest")).alias("who")).where("texts > 1")
    # Bands often gather the same texts; one of such buckets is enough. The few that remain, and later the texts in
    # them, are written first, so that Spark knows their size and need not shuffle all texts to meet a small table.
    kept = stored(shared.groupBy("texts", "total", "who").agg(F.min("bucket").alias("bucket")).select(
        "bucket", F.greatest(F.ceil(F.col("texts") / BLOCK), F.ceil(F.col("total") / SHINGLES)).alias("blocks")), "minhash")
    members = stored(dealt.join(kept, "bucket").select("bucket", "blocks", "digest", "first"), "minhash")

    def sets(texts):
        words = [joined_words(one) for one in texts]
        return [xxh128_digest(one) for one in words], [shingle_set(one, shingle).tobytes() for one in words]

    wanted = stored(members.select("digest", "first").distinct(), "minhash")
    texts = among(docs.select(F.col(key).alias("first"), F.col(text).alias("text")), wanted, "first").join(wanted, "first")
    # Rows of one key may differ in text.
    full = map_texts(texts, ["digest"], "text", "own binary, shingles binary", sets).where("own = digest").drop("own")
    # Every two blocks of a large bucket meet in one cell.
    home, most = F.pmod(F.xxhash64(F.lit(2), "digest"), "blocks"), F.col("blocks")
    cells = F.transform(F.sequence(F.lit(0), most - 1), lambda other: F.least(home, other) * most + F.greatest(home, other))
    pairs = members.select("bucket", "digest", F.explode(cells).alias("cell")).join(full, "digest")
    return pairs.select("bucket", "cell", "digest", "shingles").repartition("bucket", "cell").sortWithinPartitions(
        "bucket", "cell").mapInArrow(compare(percent), "a binary, b binary")


def among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose key may be among the wanted ones, by a bitmap of hashed keys; few others pass.

    The bitmap has a fixed size (4 MB), so every task can have it, and most rows are dropped before they are shuffled.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    place = F.bitmap_bit_position(slot)
    bitmap = wanted.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("part", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmap), "part")
    return found.where(byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0).select(*rows.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents: sets of 5-word shingles that are at least 85% alike."""
    return similar_texts(read(spark, folder, "documents"))
