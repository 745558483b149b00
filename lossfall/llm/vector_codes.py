"""Compress vectors to short codes: one codebook entry for each part of a vector.

The codebooks are fitted by Lloyd's rounds: assign every part to its nearest entry, then move each entry to the mean
of its parts. Vectors stay where they are, in blocks, each with one cover tree for every part position: a
node is a ball around one of its points, its children are smaller balls, and it covers a run of the points in the
tree's order. If an entry is so much nearer to a ball's centre than all others that no point of the ball can be
nearer to another, the whole run goes to that entry, and cumulative sums give its total at once. Only balls in doubt are
opened, down to single points, which are compared exactly. A round moves no vectors, only sums for each entry.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lossfall.llm.texts import read, stored

BLOCK, LEAF = 4096, 16


def floors(vectors: pa.Array, scale: float, size: int) -> np.ndarray:
    """Whole numbers floor(scale * x) of vectors, as rows of ``size``; zeros follow shorter vectors."""
    rows = np.zeros((len(vectors), size), np.int64)
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows[np.arange(size) < lengths[:, None]] = np.floor(scale * values)
    return rows


def squares(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of whole-number points from all entries, exact below 2^53."""
    points, book = points.astype(float), book.astype(float)
    return (points**2).sum(1)[:, None] - 2 * points @ book.T + (book**2).sum(1)


@dataclass
class CoverTree:
    """Nodes from the root down, level by level.

    A node covers the points from ``starts`` to ``ends`` in the tree's ``order``, the first of which is its centre, at
    most ``radius`` away from all. Its children are the ``many`` nodes from ``child`` on. Centres of one node's children lie further
    apart than half its radius.
    """

    order: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    many: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> CoverTree:
        order, where = np.arange(len(points)), points.astype(float)
        levels = [(np.zeros(1, int), np.array([len(points)]), np.linalg.norm(where - where[0], axis=1).max()[None])]
        child, many, known = [], [], 1
        while len(levels[-1][0]):
            starts, ends, radius = levels[-1]
            split = (ends - starts > LEAF) & (radius > 0)
            sizes = (ends - starts)[split]
            parent = np.repeat(np.arange(split.sum()), sizes)
            places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - starts[split], sizes)
            inside, reach = where[order[places]], radius[split] / 2
            ball, away = np.zeros(len(places), int), np.zeros(len(places))
            left, made = np.arange(len(places)), 0
            while len(left):
                # The first point left of each node becomes a centre and takes all points within reach.
                new = np.diff(parent[left], prepend=-1) > 0
                which = np.cumsum(new) - 1
                distance = np.linalg.norm(inside[left] - inside[left[new]][which], axis=1)
                near = distance <= reach[parent[left]]
                ball[left[near]], away[left[near]] = which[near] + made, distance[near]
                made += new.sum()
                left = left[~near]
            sort = np.lexsort((ball, parent))
            order[places] = order[places[sort]]
            first = np.flatnonzero(np.diff(ball[sort], prepend=-1))
            levels.append((places[first], places[first] + np.diff(first, append=len(places)),
                           np.maximum.reduceat(away[sort], first) if len(first) else np.zeros(0)))
            count = np.zeros(len(starts), int)
            count[split] = np.bincount(parent[first], minlength=split.sum())
            child.append(known + np.cumsum(count) - count)
            many.append(count)
            known += len(first)
        starts, ends, radius = (np.concatenate(c) for c in zip(*levels, strict=True))
        return cls(order, starts, ends, radius, np.concatenate(child), np.concatenate(many))

    def assign(self, points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of ``points`` (in the tree's order) with their nearest entry of ``book``; the first of equally near ones."""
        nodes, found = np.zeros(1, int), []
        while len(nodes):
            starts, ends, radius = self.starts[nodes], self.ends[nodes], self.radius[nodes]
            away = squares(points[starts], book)
            nearest = away.argmin(1)
            two = np.sqrt(np.partition(np.c_[away, np.full(len(away), np.inf)], 1, axis=1)[:, :2])
            # Points of radius 0 are all the centre. Elsewhere allow for rounding.
            sure = (radius == 0) | (two[:, 1] - two[:, 0] > 2 * radius * (1 + 1e-9) + 1e-3)
            found.append((starts[sure], ends[sure], nearest[sure]))
            leaves = ~sure & (self.many[nodes] == 0)
            single = spread(starts[leaves], ends[leaves])
            found.append((single, single + 1, squares(points[single], book).argmin(1)))
            opened = nodes[~sure & ~leaves]
            nodes = spread(self.child[opened], self.child[opened] + self.many[opened])
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the given ranges."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def codes_of(tree: CoverTree, points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's entry and its squared distance from it."""
    ordered = points[tree.order]
    starts, ends, entries = tree.assign(ordered, book)
    codes = np.zeros(len(points), np.int64)
    codes[tree.order[spread(starts, ends)]] = np.repeat(entries, ends - starts)
    return codes, ((points - book[codes])**2).sum(1)


def entry_sums(tree: CoverTree, points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For each entry, the number and then the sum of the points nearest to it."""
    total = np.concatenate([np.zeros((1, points.shape[1] + 1), np.int64),
                            np.cumsum(np.c_[np.ones(len(points), np.int64), points[tree.order]], axis=0)])
    starts, ends, entries = tree.assign(points[tree.order], book)
    sums = np.zeros((len(book), total.shape[1]), np.int64)
    np.add.at(sums, entries, total[ends] - total[starts])
    return sums


def plant(vectors: DataFrame, scale: float, size: int, parts: int) -> DataFrame:
    """Blocks of rows (row, vector): the rows, their vectors as whole numbers, and a cover tree for each part."""
    kept = to_arrow_type(vectors.schema["row"].dataType)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                points = floors(block.column(1), scale, size)
                trees = pickle.dumps([CoverTree.of(part) for part in np.split(points, parts, axis=1)])
                rows = pa.ListArray.from_arrays(pa.array([0, len(points)], pa.int32()), block.column(0).cast(kept))
                yield pa.RecordBatch.from_arrays([rows, pa.array([points.tobytes()]), pa.array([trees])],
                                                 ["rows", "points", "trees"])

    return vectors.mapInArrow(run, f"rows array<{vectors.schema['row'].dataType.simpleString()}>, points binary, trees binary")


def opened(points: bytes, trees: bytes, size: int, books: np.ndarray) -> Iterator[tuple[CoverTree, np.ndarray, np.ndarray]]:
    """The tree, points and codebook of each part of a block."""
    rows = np.frombuffer(points, np.int64).reshape(-1, size)
    return zip(pickle.loads(trees), np.split(rows, len(books), axis=1), books, strict=True)


def moved_entries(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; an entry without points stays."""
    parts, entries, width = books.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                sums += np.stack([entry_sums(*part) for part in opened(*row, parts * width, books)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "value"])

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    # A few numbers for each entry.
    for place, value in blocks.select("points", "trees").mapInArrow(run, "place bigint, value bigint").groupBy(
            "place").agg(F.sum("value")).collect():
        sums[place] = value
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, :1]
    return np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), books)


def compress(vectors: DataFrame, keep: list[str], key: str = "vec_id", vector: str = "embedding", parts: int = 8,
             entries: int = 16, rounds: int = 6, scale: float = 4096.0) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks and encode every vector by them.

    Components count as floor(scale * x). The codebooks start with the vectors of the ``entries`` (256 at most) smallest keys. Returns the
    codebooks by part, entry and place, and a table with the columns ``keep``, code (two hexadecimal digits for each
    part) and error (the squared distance from the entries). Vectors that are null or hold a null or non-finite
    component are left out. Shorter vectors count as if zeros followed, as does a length that ``parts`` doesn't divide.
    Repeated rows are all kept, and rows without a key are encoded but come last in the choice of the first entries.
    Squared distances are exact below 2^53. Without vectors both results are empty.
    """
    valid = vectors.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    start = valid.orderBy(F.asc_nulls_last(key), vector).limit(entries).select(vector).toArrow()[vector].combine_chunks()
    longest = valid.agg(F.max(F.size(vector))).first()[0] or 0
    size = max(1, -(-longest // parts)) * parts
    books = np.stack(np.split(floors(start, scale, size), parts, axis=1))
    rows = valid.select(F.struct(*keep).alias("row"), F.col(vector).alias("vector"))
    blocks = stored(plant(rows, scale, size, parts), "vector-codes")
    for _ in range(rounds if len(start) else 0):
        books = moved_entries(blocks, books)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                codes, errors = zip(*(codes_of(*part) for part in opened(
                    batch.column(1)[at].as_py(), batch.column(2)[at].as_py(), size, books)), strict=True)
                written = [bytes(row).hex() for row in np.stack(codes, axis=1).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, 1).flatten(), pa.array(written), pa.array(np.sum(errors, axis=0))],
                    ["row", "code", "error"])

    schema = StructType([rows.schema["row"], *StructType.fromDDL("code string, error bigint").fields])
    return blocks.mapInArrow(encode, schema).select("row.*", "code", "error"), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the errors summed over equal labels and a digest of the codebooks."""
    coded, books = compress(read(spark, folder, "embeddings"), ["vec_id", "label"])
    coded = stored(coded, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
