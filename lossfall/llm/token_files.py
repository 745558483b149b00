"""Token ids on disk: one compressed wavelet matrix per shard of documents.

A wavelet matrix holds a sequence of ids as one plane of bits for each binary digit, highest first.
Each plane orders the ids by the digits above its own, zeros before ones, so that counting ones up
to a position (rank) and finding the k-th one (select) lead from plane to plane. That gives the id
at a position, the number of times an id occurs before a position, and the place of its k-th
occurrence, without unpacking the shard.

A shard covers a range of document ids and is a Parquet file of one row: the documents' keys and
where each ends, the planes as packed bits, and the ones counted up to every block of 512 bits.
Parquet's writer compresses it and commits it, so a lost executor leaves no partial shard.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lossfall.llm.byte_pairs import PATTERN, SPACE
from lossfall.llm.ranges import range_of, range_starts
from lossfall.llm.texts import map_texts, read
from lossfall.session import run_folder

# White space, then all up to the next white space. The byte-level split pattern never matches
# across the end of such a chunk, so chunks can be encoded apart and their ids joined.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
MATCH = regex.compile(PATTERN)
REMEMBERED = 1_000_000
# Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from 256 on.
PRINTED = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
WRITTEN = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - set(PRINTED)))}
BLOCK = 512
SHARD_TOKENS = 8_000_000
SHARD = pa.schema([("range", pa.int32()), ("part", pa.int32()), ("keys", pa.list_(pa.int64())),
                   ("ends", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("planes", pa.list_(pa.binary())),
                   ("zeros", pa.list_(pa.int64())), ("ones", pa.list_(pa.binary()))])
SHARD_FIELDS = ("range int, part int, keys array<bigint>, ends array<bigint>, n_tokens bigint, "
                "planes array<binary>, zeros array<bigint>, ones array<binary>")


class ChunkEncoder:
    """Encodes texts with a byte-level tokenizer file, and remembers the ids of what it met lately.

    A new chunk is split as the file's pre-tokenizer would, and the file's model encodes those matches
    that are new as well: a word is encoded once, whatever marks follow it. Ids are little-endian unsigned integers of
    16 bits, or 32 if the vocabulary needs them (``kind``). Special tokens in a text are plain text.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.model = tokenizer.model
        self.kind, self.code = ("<u2", "H") if tokenizer.get_vocab_size() <= 1 << 16 else ("<u4", "I")
        self.known: dict[str, bytes] = {}

    def encode_match(self, match: str) -> bytes:
        if match.isascii() and match.isprintable():
            written = match.replace(" ", chr(WRITTEN[ord(" ")]))
        else:
            written = match.encode().decode("latin-1").translate(WRITTEN)
        return array(self.code, [token.id for token in self.model.tokenize(written)]).tobytes()

    def learn_chunk(self, chunk: str) -> bytes:
        """The ids of a new chunk, which are remembered, as are those of its matches."""
        known = self.known
        # Most chunks are a word of plain letters after a space, which is one match.
        matches = [chunk] if chunk.isascii() and chunk.removeprefix(" ").isalpha() else MATCH.findall(chunk)
        for match in matches:
            if match not in known:
                known[match] = self.encode_match(match)
        if len(matches) > 1:
            known[chunk] = b"".join(map(known.__getitem__, matches))
        return known[chunk]

    def encode(self, text: str) -> bytes:
        find, learn = self.known.get, self.learn_chunk
        ids = b"".join([find(chunk) or learn(chunk) for chunk in CHUNK.findall(text)])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return ids


@functools.lru_cache(maxsize=2)
def loaded(name: str) -> ChunkEncoder:
    """The encoder of a file that Spark has sent to this machine, kept for later tasks."""
    return ChunkEncoder(SparkFiles.get(name))


@dataclass
class WaveletMatrix:
    """``planes``: packed bits, highest digit first; ``zeros``: the zeros in each plane; ``ones``: for
    each plane, the ones before every block of 512 bits."""

    length: int
    planes: list[np.ndarray]
    zeros: list[int]
    ones: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, zeros, ones = [], [], []
        for digit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            bits = (ids >> digit & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            padded = np.zeros(len(ids) // BLOCK + 1, np.uint32)
            counted = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK // 8), dtype=np.uint32) \
                if len(ids) else np.zeros(0, np.uint32)
            np.cumsum(counted[:len(padded) - 1], out=padded[1:], dtype=np.uint32)
            planes.append(packed)
            ones.append(padded)
            zeros.append(len(ids) - int(counted.sum()))
            # Taking by place is about twice as fast as by a mask.
            ids = np.concatenate([ids.take(np.flatnonzero(~bits)), ids.take(np.flatnonzero(bits))])
        return cls(len(ids), planes, zeros, ones)

    def rank(self, plane: int, end: int) -> int:
        """The ones among the first ``end`` bits of a plane."""
        start = end // BLOCK * BLOCK
        bits = np.unpackbits(self.planes[plane][start // 8:-(-end // 8)], count=end - start, bitorder="little")
        return int(self.ones[plane][end // BLOCK]) + int(bits.sum())

    def select(self, plane: int, bit: int, k: int) -> int:
        """The place of the k-th (from 0) bit of that value in a plane."""
        before = self.ones[plane].astype(np.int64)
        before = before if bit else np.arange(len(before)) * BLOCK - before
        block = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self.planes[plane][block * BLOCK // 8:(block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def access(self, place: int) -> int:
        """The id at a place."""
        found = 0
        for plane in range(len(self.planes)):
            bit = int(self.planes[plane][place // 8]) >> place % 8 & 1
            ones = self.rank(plane, place)
            place = self.zeros[plane] + ones if bit else place - ones
            found = found << 1 | bit
        return found

    def span(self, token: int, end: int) -> tuple[int, int]:
        """Where the last plane's order holds the occurrences of an id before ``end``."""
        if token >> len(self.planes):
            return 0, 0
        start = 0
        for plane in range(len(self.planes)):
            a, b = self.rank(plane, start), self.rank(plane, end)
            one = token >> len(self.planes) - 1 - plane & 1
            start, end = (self.zeros[plane] + a, self.zeros[plane] + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often an id occurs before ``end``."""
        start, stop = self.span(token, self.length if end is None else end)
        return stop - start

    def locate(self, token: int, k: int) -> int:
        """The place of the k-th (from 0) occurrence of an id."""
        place = self.span(token, self.length)[0] + k
        for plane in reversed(range(len(self.planes))):
            one = token >> len(self.planes) - 1 - plane & 1
            place = self.select(plane, one, place - self.zeros[plane] if one else place)
        return place

    def ids(self) -> np.ndarray:
        """All ids in order: each plane, from the last up, tells how its zeros and ones were mixed."""
        found = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, (packed, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            bits = np.unpackbits(packed, count=self.length, bitorder="little").astype(bool)
            mixed = np.empty_like(found)
            mixed[np.flatnonzero(~bits)] = found[:zeros]
            mixed[np.flatnonzero(bits)] = found[zeros:] | found.dtype.type(1 << digit)
            found = mixed
        return found

    @classmethod
    def read(cls, shard: dict) -> WaveletMatrix:
        """The matrix of a row of the shard files."""
        return cls(shard["n_tokens"], [np.frombuffer(p, np.uint8) for p in shard["planes"]], shard["zeros"],
                   [np.frombuffer(o, "<u4") for o in shard["ones"]])


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards from rows (range, key, bytes in an id, ids) that come in that order."""
    held: list[tuple] = []
    size = part = 0

    def shard() -> pa.RecordBatch:
        lengths = [len(ids) // width for _, _, width, ids in held]
        matrix = WaveletMatrix.of(np.concatenate([np.frombuffer(ids, f"<u{width}") for _, _, width, ids in held]))
        row = {"range": held[0][0], "part": part, "keys": [key for _, key, _, _ in held],
               "ends": np.cumsum(lengths).tolist(), "n_tokens": matrix.length,
               "planes": [p.tobytes() for p in matrix.planes], "zeros": matrix.zeros,
               "ones": [o.astype("<u4").tobytes() for o in matrix.ones]}
        return pa.RecordBatch.from_pylist([row], SHARD)

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and (row[0] != held[0][0] or size > SHARD_TOKENS):
                yield shard()
                part = part + 1 if row[0] == held[0][0] else 0
                held, size = [], 0
            held.append(row)
            size += len(row[3]) // row[2]
    if held:
        yield shard()


def write_token_files(docs: DataFrame, tokenizer: str, path: str, key: str = "doc_id", text: str = "text",
                      end: int = 0) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending order of ``key``.

    Each document's ids are followed by the id ``end``; a null text has that id alone. ``tokenizer``
    is a path on the driver; Spark sends the file to the executors. Documents with a null key come
    first, and of repeated keys each row is kept. No documents: no shards.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def encoded(texts):
        encoder = loaded(name)
        last = np.array([end], encoder.kind).tobytes()
        return [np.dtype(encoder.kind).itemsize] * len(texts), [encoder.encode(one or "") + last for one in texts]

    ids = map_texts(docs, [key], text, "width int, ids binary", encoded)
    ranged = ids.select(range_of(key, range_starts(docs, key)).alias("range"), key, "width", "ids")
    shards = ranged.repartition("range").sortWithinPartitions("range", key, "ids").mapInArrow(pack, SHARD_FIELDS)
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document of the shards in ``path``: ``key``, start (the ids of all documents before
    it), n_tokens, and ids_crc32 of its ids as little-endian unsigned 32-bit integers."""
    shards = spark.read.schema(SHARD_FIELDS).parquet(path)

    def unpack(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                shard = batch.slice(i, 1).to_pylist()[0]
                ids = WaveletMatrix.read(shard).ids().astype("<u4")
                ends = np.array(shard["ends"])
                starts = np.concatenate([[0], ends[:-1]])
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard[k]] * len(ends), pa.int32()) for k in ("range", "part")]
                    + [pa.array(c, pa.int64()) for c in (shard["keys"], starts, ends - starts, crcs)],
                    ["range", "part", key, "within", "n_tokens", "ids_crc32"])

    found = shards.select("range", "part", "keys", "ends", "n_tokens", "planes", "zeros", "ones").mapInArrow(
        unpack, f"range int, part int, `{key}` bigint, within bigint, n_tokens bigint, ids_crc32 bigint")
    # One row per shard: few enough for a running total in one task.
    order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("range", "part", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    return found.join(before, ["range", "part"]).select(
        key, (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, folder: str, tokenizers: str | None = None,
                        out: str | None = None) -> DataFrame:
    """Write the token files of all documents to ``out`` (default: a new folder under the shared
    working folder), by the tokenizer file in the folder ``tokenizers`` (default: the environment
    variable TOKENIZER_DIR), and list each document's place in them."""
    path = out or run_folder(spark, "token-files")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read(spark, folder, "documents"), tokenizer, path)
    return read_token_files(spark, path)
