"""Exact search for the vectors with the largest inner products, with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it, and the vectors of a pivot are kept
in order of that distance, in blocks: annuli around the pivot. The triangle inequality bounds how close
any vector of an annulus can be to a query, and so its inner product. A query visits the annuli outwards
from the most promising one, and stops at the first whose bound is below the worst score that it holds. It
starts with the scores of a small sample of vectors.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossfall.llm.texts import read, share, stored

SAMPLE, PIVOTS, BLOCK, HELD, PENDING = 4096, 64, 1024, 32, 500_000
BLOCK_FIELDS = ("pivot int, nearest double, farthest double, longest double, ids array<bigint>, vectors binary")


def whole_numbers(column: pa.Array, scale: float, size: int) -> np.ndarray:
    """Rows of floor(scale * x), with zeros after shorter vectors."""
    lengths = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    rows = np.zeros((len(column), size))
    rows[np.repeat(np.arange(len(column)), lengths), np.arange(len(values)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths)] = values
    return rows


def distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(1)[:, None] + (others**2).sum(1) - 2 * rows @ others.T
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(sample: np.ndarray, count: int = PIVOTS, passes: int = 5) -> np.ndarray:
    """Centres of the sample's clusters."""
    pivots = np.unique(sample, axis=0)
    pivots = pivots[np.linspace(0, len(pivots) - 1, min(count, len(pivots))).astype(int)]
    for _ in range(passes):
        near = distances(sample, pivots).argmin(1)
        pivots = np.stack([sample[near == i].mean(0) if (near == i).any() else p for i, p in enumerate(pivots)])
    return pivots


def build_index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Blocks of (id, vector: whole numbers) rows by pivot and distance.

    Rows are dealt out by pivot, distance and id, so very many equal vectors spread over several tasks.
    """
    size = pivots.shape[1]

    def keyed(batches):
        for batch in batches:
            rows = unpacked(batch.column(1), size)
            away = distances(rows, pivots)
            near = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(near, pa.int32()), pa.array(away[np.arange(len(rows)), near]), *batch.columns],
                ["pivot", "distance", "id", "vector"])

    def blocks(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            near = batch.column(0).to_numpy()
            for start in np.flatnonzero(np.diff(near, prepend=-1)):
                end = np.searchsorted(near, near[start], "right")
                for at in range(start, end, BLOCK):
                    part = batch.slice(at, min(BLOCK, end - at))
                    rows, away = unpacked(part.column(3), size), part.column(1)
                    yield pa.RecordBatch.from_pylist([{
                        "pivot": near[start], "nearest": away[0].as_py(), "farthest": away[-1].as_py(),
                        "longest": np.sqrt((rows**2).sum(1).max()), "ids": part.column(2).to_pylist(),
                        "vectors": rows.astype("<f8").tobytes()}], pa.schema([
                            ("pivot", pa.int32()), *((n, pa.float64()) for n in ("nearest", "farthest", "longest")),
                            ("ids", pa.list_(pa.int64())), ("vectors", pa.binary())]))

    found = vectors.mapInArrow(keyed, "pivot int, distance double, id bigint, vector binary")
    dealt = found.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
    return stored(dealt.mapInArrow(blocks, BLOCK_FIELDS), "pivot-index")


def unpacked(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, size)


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The places of each query's k best: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, query))
    ordered = query[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < k]


class Queries:
    """A bounded block of queries, with the score that a vector must reach to be among a query's k best."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, pivots: np.ndarray, k: int):
        self.ids, self.rows, self.k = ids, rows, k
        self.length = np.linalg.norm(rows, axis=1)
        self.away = distances(rows, pivots)
        self.least = np.full(len(ids), -np.inf)

    def start(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Take the k-th best score among some vectors as the least that counts."""
        for at in range(0, len(self.ids), 1024):
            part = slice(at, at + 1024)
            scores = np.where(ids == self.ids[part, None], -np.inf, self.rows[part] @ rows.T)
            if len(ids) >= self.k:
                self.least[part] = np.partition(scores, -self.k, axis=1)[:, -self.k]

    def bounds(self, block: dict) -> np.ndarray:
        """The largest inner product that each query can have with a vector of the block."""
        away = self.away[:, block["pivot"]]
        gap = np.maximum(0, np.maximum(block["nearest"] - away, away - block["farthest"]) - 1e-6)
        # |q - x| >= gap, and 2qx = |q|^2 + |x|^2 - |q - x|^2. Scores are whole numbers.
        return (self.length**2 + block["longest"]**2 - gap**2) / 2 + 0.5

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        """Each query's k best within the blocks of one task, of which ``HELD`` are in memory at a time."""
        self.found = [(np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0))]
        least = self.least.copy()
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        while blocks := list(islice(rows, HELD)):
            self.expand(blocks, least)
        query, ids, scores = self.settle(least)
        yield pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(ids), pa.array(scores.astype(np.int64))],
                                         ["query_id", "vec_id", "score"])

    def expand(self, blocks: list[dict], least: np.ndarray) -> None:
        """Let every query visit the blocks by falling bound until one is below its entry in ``least``."""
        bounds = np.stack([self.bounds(block) for block in blocks], axis=1)
        order = np.argsort(-bounds, axis=1)
        going = np.arange(len(self.ids))
        for step in range(len(blocks)):
            going = going[bounds[going, order[going, step]] >= least[going]]
            if not len(going):
                break
            for number in np.unique(order[going, step]):
                self.compare(blocks[number], going[order[going, step] == number], least)
            self.settle(least)

    def compare(self, block: dict, asking: np.ndarray, least: np.ndarray) -> None:
        ids = np.array(block["ids"])
        rows = np.frombuffer(block["vectors"], "<f8").reshape(len(ids), -1)
        for at in range(0, len(asking), PENDING // BLOCK):
            part = asking[at:at + PENDING // BLOCK]
            scores = self.rows[part] @ rows.T
            query, place = np.nonzero((scores >= least[part, None]) & (ids != self.ids[part, None]))
            self.found.append((part[query], ids[place], scores[query, place]))
            if sum(len(one[0]) for one in self.found[1:]) > PENDING:
                self.settle(least)

    def settle(self, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep only each query's k best so far, and raise ``least`` to the worst of them."""
        query, ids, scores = (np.concatenate(c) for c in zip(*self.found, strict=True))
        kept = best(query, ids, scores, self.k)
        query, ids, scores = query[kept], ids[kept], scores[kept]
        full = np.flatnonzero(np.bincount(query, minlength=len(least)) == self.k)
        least[full] = np.maximum(least[full], scores[np.searchsorted(query, full, "right") - 1])
        self.found = [(query, ids, scores)]
        return query, ids, scores


def top_inner_products(vectors: DataFrame, is_query: str, key: str = "vec_id", vector: str = "embedding", k: int = 5,
                       scale: float = 256.0, block: int = 8192) -> DataFrame:
    """For each row that meets ``is_query``, the k other rows with the largest inner products.

    Components are floor(scale * x) and scores whole numbers, exact while they are below 2^53. Returns
    query_id, rank (from 1), vec_id and score, ties by the smaller id, and fewer than k rows where there are
    fewer others. Rows without a key, without a vector or with a null or non-finite component take no part.
    A shorter vector, or an empty one, counts as if zeros followed. A row never finds rows of its own key.

    Queries are read in blocks of about ``block``; each is sent to all tasks and answered in one pass over
    the index. So no task and not the driver holds all queries.
    """
    spark = vectors.sparkSession
    valid = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.expr(is_query).alias("asks")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall(
            "vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    count, asking, size = valid.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    size = max(1, size or 0)
    if not asking:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")

    def packed(batches):
        for batch in batches:
            rows = whole_numbers(batch.column(1), scale, size).astype("<f8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([row.tobytes() for row in rows], pa.binary()),
                                              batch.column(2)], ["id", "vector", "asks"])

    rows = valid.mapInArrow(packed, "id bigint, vector binary, asks boolean")

    def taken(some: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        table = some.select("id", "vector").orderBy("id", "vector").toArrow().combine_chunks()
        return table["id"].to_numpy(), np.frombuffer(b"".join(table["vector"].to_pylist()), "<f8").reshape(-1, size)

    sample_ids, sample = taken(rows.where(share("id", 5) < SAMPLE / count))
    passes = -(-asking // block)
    numbered = F.pmod(F.xxhash64("id"), F.lit(passes))
    pivots = choose_pivots(sample) if len(sample) else np.zeros((1, size))
    index = build_index(rows.select("id", "vector"), pivots)
    parts = []
    for number in range(passes):
        queries = Queries(*taken(rows.where(F.col("asks") & (numbered == number))), pivots, k)
        queries.start(sample_ids, sample)
        held = spark.sparkContext.broadcast(queries)
        found = index.mapInArrow(lambda batches, held=held: held.value.search(batches),
                                 "query_id bigint, vec_id bigint, score bigint")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        parts.append(stored(ranked.select("query_id", "rank", "vec_id", "score"), "nearest"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all embeddings."""
    return top_inner_products(read(spark, folder, "embeddings"), "vec_id % 50 = 0")
