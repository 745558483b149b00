"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

The split pattern never matches across a place where a character that isn't white space is followed
by white space, and never looks back. Long texts are therefore cut there, and the parts encoded one
after another give the ids of the whole text. Very long runs of white space, on which the pattern's
look-ahead would overflow the library's stack, are encoded as the single match that they are.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re

import numpy as np
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from lossfall.llm.texts import map_texts, read

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The characters that \s stands for in the pattern (Unicode's White_Space).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PART = 100_000
LONG_RUN = 10_000
CUT = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
RUN = re.compile(f"[{SPACE}]{{{LONG_RUN},}}")


def parts(text: str, size: int = PART) -> list[str]:
    """``text`` in parts of ``size`` characters or more, cut only where no match can span the cut."""
    found, start = [], 0
    while len(text) - start > size and (cut := CUT.search(text, start + size)):
        found.append(text[start:cut.start()])
        start = cut.start()
    return [*found, text[start:]]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """The encoder of one rank file."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.split = tiktoken.Encoding("split", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in parts(text):
            start = 0
            for run in RUN.finditer(part):
                # The last character of a run belongs to what follows, if anything does.
                end = run.end() - (run.end() < len(part))
                ids += self.split.encode_ordinary(part[start:run.start()])
                ids += self.whole.encode_ordinary(part[run.start():end])
                start = end
            ids += self.split.encode_ordinary(part[start:] if start else part)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return self.split.decode_bytes(ids)


@functools.lru_cache(maxsize=2)
def loaded(name: str) -> BytePairs:
    """The encoder of a file that Spark has sent to this machine, kept for later tasks."""
    return BytePairs(SparkFiles.get(name))


def encode_documents(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text",
                     keep_ids: bool = False) -> DataFrame:
    """Encode every whole text, decode the ids again, and return one row per document.

    Columns: ``key``, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers),
    decoded_sha256 (of the decoded bytes) and, with ``keep_ids``, ids (those integers as bytes).
    ``ranks`` is a path on the driver; Spark sends the file to the executors. A null text counts as
    empty: no ids. Repeated rows and null keys are returned as often as they come.
    """
    docs.sparkSession.sparkContext.addFile(ranks)
    name = os.path.basename(ranks)

    def encoded(texts):
        pairs = loaded(name)
        rows = []
        for one in texts:
            ids = pairs.encode(one or "")
            packed = np.array(ids, "<u4").tobytes()
            row = (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(pairs.decode(ids)).hexdigest())
            rows.append((*row, packed) if keep_ids else row)
        return list(zip(*rows, strict=True))

    fields = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids
    return map_texts(docs, [key], text, fields, encoded)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document, by the rank file in the folder ``tokenizers``
    (default: the environment variable TOKENIZER_DIR)."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_documents(read(spark, folder, "documents"), ranks)
