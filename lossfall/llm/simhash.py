"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within a distance are found by meeting in the middle: every distinct fingerprint emits
all variants within half the distance, and two that share a variant are compared. An odd distance has
no whole half. There, a quarter of the bits is set aside in turn: some quarter holds a differing bit,
and the rest then differ in an even number at most. For 3 bits this means 4 x 49 variants instead of
more than 2,000. Documents with equal fingerprints count once, so copies add no work.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lossfall.llm.components import components
from lossfall.llm.texts import map_texts, read, stored

SEED = 42
STEP = 200_000
BITS, QUARTER = 64, 16
# In buckets of more fingerprints than this, links are looked up instead of comparing all pairs.
SMALL = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """The bits set in more than half of the hashes of the text's word shingles, repeats included.

    Only A-Z are lower-cased and only ASCII white space parts words. Fewer words than ``shingle`` make
    one shingle of all of them; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(word) + 1 for word in words), initial=0))
    last = ends[shingle:] or ends[-1:]
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(last), STEP):
        part = last[start:start + STEP]
        hashes = np.array([xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(ends[start:], part, strict=False)],
                          "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle: int = 3) -> DataFrame:
    """The columns ``keep`` and each whole text's fingerprint as a 64-bit integer."""
    return map_texts(docs, keep, text, "fingerprint bigint",
                     lambda texts: [[fingerprint(one, shingle) for one in texts]])


def flips(bits: range, most: int) -> np.ndarray:
    """Masks that change up to ``most`` of the given bits; the first changes none."""
    return np.array([sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(bits, n)],
                    np.uint64)


def buckets(found: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the keys of its variants within half of ``distance``.

    For an odd distance, each quarter of the bits is rotated to the top in turn and replaced there by
    its number.
    """
    if distance % 2 == 0:
        return found[:, None] ^ flips(range(BITS), distance // 2)
    kept = np.uint64((1 << BITS - QUARTER) - 1)
    near = flips(range(BITS - QUARTER), distance // 2)
    return np.concatenate([(rotated(found, turn)[:, None] & kept ^ near) | np.uint64(turn << BITS - QUARTER)
                           for turn in range(BITS // QUARTER)], axis=1)


def rotated(found: np.ndarray, turn: int) -> np.ndarray:
    return found << np.uint64(QUARTER * turn) | found >> np.uint64(BITS - QUARTER * turn) if turn else found


def close_pairs(keys: np.ndarray, found: np.ndarray, distance: int) -> list[np.ndarray]:
    """Pairs of places with one key whose fingerprints are close enough; ``keys`` are sorted."""
    pairs, here = [], np.arange(len(keys) - 1)
    for step in range(1, len(keys)):
        here = here[:np.searchsorted(here, len(keys) - step)]
        here = here[keys[here] == keys[here + step]]
        if not len(here):
            break
        close = here[np.bitwise_count(found[here] ^ found[here + step]) <= distance]
        pairs.append(np.stack([found[close], found[close + step]]))
    return pairs


def looked_up_pairs(key: np.uint64, found: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links that join the same fingerprints of one bucket as all its close pairs would.

    Outside the quarter set aside, a fingerprint equals the key or has one bit changed. So two changed
    ones may differ in ``distance`` - 2 bits of that quarter, a changed and an equal one in one more, and
    two equal ones in ``distance``. Such partners are looked up by the quarter's bits.
    """
    turn, kept = (int(key >> np.uint64(BITS - QUARTER)), np.uint64((1 << BITS - QUARTER) - 1)) \
        if distance % 2 else (0, np.uint64((1 << BITS) - 1))
    turned = rotated(found, turn)
    changed = (turned ^ key) & kept != 0
    free = turned & ~kept
    free_bits = range(BITS - QUARTER, BITS) if distance % 2 else range(0)
    pairs = []
    for one, other, most in ((changed, changed, distance - 2), (~changed, changed, distance - 1),
                             (~changed, ~changed, distance)):
        values, first = np.unique(free[other], return_index=True)
        if most < 0 or not len(values) or not one.any():
            continue
        for flip in flips(free_bits, min(most, len(free_bits))):
            wanted = free[one] ^ flip
            at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
            there = values[at] == wanted
            pairs.append(np.stack([found[one][there], found[other][first[at[there]]]]))
    return pairs


def link(distance: int):
    """A function for mapInArrow: links from rows (key, fingerprint) sorted by key."""

    def links(keys: np.ndarray, found: np.ndarray) -> Iterable[pa.RecordBatch]:
        edges = np.flatnonzero(np.diff(keys, prepend=~keys[:1])) if len(keys) else np.zeros(0, int)
        sizes = np.diff(edges, append=len(keys))
        pairs = []
        for start, size in zip(edges[sizes > SMALL], sizes[sizes > SMALL], strict=True):
            pairs += looked_up_pairs(keys[start], found[start:start + size], distance)
        small = np.repeat((sizes > 1) & (sizes <= SMALL), sizes)
        pairs += close_pairs(keys[small], found[small], distance)
        if pairs and (both := np.concatenate(pairs, axis=1)).size:
            both = np.unique(np.sort(both, axis=0), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]
        waiting: list[list[np.ndarray]] = []
        for batch in batches:
            waiting.append([c.to_numpy().view(np.uint64) for c in batch.columns])
            # The last key's bucket may go on in the next rows.
            if len(waiting) < 20 or waiting[-1][0][-1] == waiting[0][0][0]:
                continue
            held = [np.concatenate([h, *c]) for h, c in zip(held, zip(*waiting, strict=True), strict=True)]
            waiting = []
            whole = np.flatnonzero(held[0] == held[0][-1])[0]
            yield from links(held[0][:whole], held[1][:whole])
            held = [h[whole:] for h in held]
        yield from links(*(np.concatenate([h, *c]) for h, c in zip(
            held, zip(*waiting, strict=True) if waiting else ([], []), strict=True)))

    return run


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """Each document's fingerprint and the smallest ``key`` that it reaches over near-duplicate links.

    Two documents are linked if their fingerprints differ in ``distance`` (0 to 3) bits at most.
    Returns ``key``, fingerprint (16 lower-case hexadecimal digits) and component_id, which is the
    document's own key if nothing smaller is linked. Null and blank texts have the fingerprint 0 and are
    linked like any other. Repeated rows come back as often as they are given. A null key is never a
    component's id, unless all its keys are null.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be from 0 to 3")
    marked = stored(fingerprints(docs, [key], text, shingle), "fingerprints")

    def variants(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                found = batch.column(0)[start:start + 1000].to_numpy().view(np.uint64)
                made = buckets(found, distance)
                yield pa.RecordBatch.from_arrays([pa.array(made.ravel().view(np.int64)), pa.array(
                    np.repeat(found, made.shape[1]).view(np.int64))], ["bucket", "fingerprint"])

    distinct = marked.groupBy("fingerprint").agg(F.min(key).alias("first"))
    # Spark joins small results of a shuffle into few tasks, but here each row becomes some 200.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = distinct.select("fingerprint").repartition(tasks, "fingerprint").mapInArrow(
        variants, "bucket bigint, fingerprint bigint")
    links = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link(distance), "a bigint, b bigint")
    roots = components(links).select(F.col("node").alias("fingerprint"), "root")
    rooted = distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = stored(rooted.join(least, "root").select("fingerprint", "component_id"), "near-duplicates")
    return marked.join(found, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents: 3-word shingles, at most 3 bits apart."""
    return near_duplicates(read(spark, folder, "documents"))
