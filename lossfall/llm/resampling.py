"""Draw documents that resemble a target collection, by importance resampling over hashed n-grams.

Every run of one to three words is a feature and falls into a bucket by its CRC-32. A bucket that is more frequent in
the target than in the documents has a positive gain; a document's weight is the sum of its features' gains.
With one random number per document added (Gumbel noise), the highest scores are a draw without replacement in which
the chances follow the weights.

CRCs are computed for many features at once: the distinct features of a batch are grouped by length into matrices
of bytes, of which each column moves all CRCs on by one byte.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossfall.llm.texts import map_texts, read, stored

BUCKETS, LONGEST = 10_000, 3
SEED = 42
# Words are digits, letters and everything outside ASCII; A-Z are lower-cased, the rest parts words.
CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
PIECE, WORDS = 2_000_000, 1 << 19
# Features of more bytes than this are rare, and hashed one by one.
WIDE = 256


def crc_table() -> np.ndarray:
    """What each byte adds to a CRC-32, by its reflected polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


TABLE = crc_table()


def crcs(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of every slice of ``data``."""
    found = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[order], prepend=-1))
    for members in np.split(order, edges[1:]) if len(order) else []:
        size = int(lengths[members[0]])
        if size > WIDE:
            found[members] = [zlib.crc32(data[at:at + size]) for at in starts[members].tolist()]
            continue
        rows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), size)[starts[members]]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(rows.T):
            crc = TABLE[(crc ^ column) & 0xFF] ^ crc >> 8
        found[members] = ~crc
    return found


def pieces(text: str | None) -> Iterator[tuple[int, list[bytes]]]:
    """The text's words in pieces of bounded size. Each starts with the last words of the one before, whose number
    comes first, so that no run of words is lost or counted twice."""
    data = (text or "").encode().translate(CLEAN)
    at, known = 0, []
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        words = known + data[at:end].split()
        yield len(known), words
        known, at = words[1 - LONGEST:], end


def batches_of(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Pieces gathered up to a bounded number of words: each word's text, its place in its piece, and the words.

    Words that an earlier piece has counted are marked by the text -1.
    """
    owners, places, words = [], [], []
    for number, text in enumerate(texts):
        for counted, piece in pieces(text):
            if words and len(words) + len(piece) > WORDS:
                yield np.concatenate(owners), np.concatenate(places), words
                owners, places, words = [], [], []
            owners += [np.full(counted, -1), np.full(len(piece) - counted, number)]
            places.append(np.arange(len(piece)))
            words += piece
    if words:
        yield np.concatenate(owners), np.concatenate(places), words


def hashed_features(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All features of the texts, repeats included, as arrays of the text's number and the feature's bucket."""
    for owner, place, words in batches_of(texts):
        data = b" ".join(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        names = {word: i for i, word in enumerate(set(words))}
        codes = np.fromiter(map(names.__getitem__, words), np.int64, len(words))
        last, first, back = [], [], []
        runs, known = np.zeros(len(words), np.int64), 0
        for length in range(1, LONGEST + 1):
            # Runs are told apart by the run that is one word shorter and the word that follows it.
            here = np.flatnonzero(place >= length - 1)
            key = runs[here - 1] * len(names) + codes[here] if length > 1 else codes
            _, one, inverse = np.unique(key, return_index=True, return_inverse=True)
            runs = np.zeros(len(words), np.int64)
            runs[here] = inverse
            ours = owner[here] >= 0
            last.append(here[one])
            first.append(here[one] - length + 1)
            back.append((owner[here][ours], inverse[ours] + known))
            known += len(one)
        begin = starts[np.concatenate(first)]
        bucket = (crcs(data, begin, ends[np.concatenate(last)] - begin) % BUCKETS).astype(np.int64)
        for texts_of, feature in back:
            yield texts_of, bucket[feature]


def bucket_counts(frame: DataFrame, text: str) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, found in hashed_features(batch.column(0).to_pylist()):
                total += np.bincount(found, minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in frame.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the logarithm of its share in the target over that in the source."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = 5, least_words: int = 20) -> DataFrame:
    """Weigh every document by its likeness to the texts of ``target`` and draw ``percent`` hundredths of them.

    Only documents with ``least_words`` words or more can be drawn. Returns ``key``, n_features, weight, score and
    rank: 1, 2, 3 and so on by falling score and rising ``key``, null for those that aren't drawn. A null text has no features
    and weight 0. A missing key counts as an empty one and comes last among equal scores. Repeated rows are drawn each on its own.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))

    def weigh(texts):
        features, weights = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for owner, bucket in hashed_features(texts):
            features += np.bincount(owner, minlength=len(texts))
            weights += np.bincount(owner, gains[bucket], len(texts))
        return features, weights.astype(np.int64)

    weighed = map_texts(docs, [key], text, "n_features bigint, weight bigint", weigh)
    # With n words there are n features of one word, n - 1 of two, and so on.
    enough = sum(max(0, least_words - shorter) for shorter in range(LONGEST))
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8),
                    16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / float(1 << 32))))
    scored = stored(weighed.withColumns({"score": F.col("weight") + noise, "able": F.col("n_features") >= enough}), "resampling")
    drawn = scored.where("able").count() * percent // 100
    # Sorted in ranges, one after the other: a row's rank is its place in its range after all rows of those before.
    order = [F.desc("able"), F.desc("score"), F.asc_nulls_last(key)]
    placed = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()), "resampling")
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    # One row for each range, so a single task can add them up.
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + within + 1
    return placed.withColumn("part", part).join(before, "part").select(
        key, "n_features", "weight", "score", F.when(F.col("able") & (rank <= drawn), rank).alias("rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents that most resembles the benchmark's texts, drawn by chance."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
