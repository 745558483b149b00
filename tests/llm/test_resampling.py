"""Importance resampling against a plain count of n-grams, on texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lossfall.llm import resampling


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def plain_result(docs, target):
    found = {i: plain_features(text) for i, text in docs}
    s, t = (Counter(b for _, bs in rows for b in bs) for rows in (found.values(), map(plain_features, target)))
    all_s, all_t = s.total() + 10000, t.total() + 10000
    rows = {}
    for i, (words, features) in found.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in features)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in rows if found[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[:5 * len(able) // 100], 1):
        rows[i][3] = rank
    return rows


@pytest.mark.parametrize("piece,words", [(2_000_000, 1 << 19), (40, 30)])
def test_draw_equals_a_plain_count(spark, monkeypatch, piece, words):
    monkeypatch.setattr(resampling, "PIECE", piece)
    monkeypatch.setattr(resampling, "WORDS", words)
    chance = random.Random(2)
    some = "Red green-blue ÄÖ_ß 12 one, two three. 日本 x\x7fy can't".split(" ") + ["w" * 300]
    texts = [None, "", " .-. ", "one", "one two", *(" ".join(chance.choices(some, k=n)) for n in (18, 19, 20, *[25] * 200, 600))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "'x' AS score", "1 AS part")
    target = ["one two three one two three", None, "x"]
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r["doc_id"]: [*r[1:]] for r in found} == plain_result(enumerate(texts), target)
    assert sum(r["rank"] is not None for r in found) == 10


def test_missing_keys_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a " * 30), (None, "a " * 30), (1, "a " * 30), (1, "a " * 30), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    nothing = docs.where("false")
    found = resampling.resample(docs, nothing, percent=100).collect()
    assert len(found) == 5 and sorted(r["rank"] for r in found if r["n_features"]) == [1, 2, 3, 4]
    assert resampling.resample(nothing, docs).count() == 0


def test_crcs_of_slices():
    data = np.random.default_rng(1).integers(0, 256, 3000, np.uint8).tobytes()
    starts, lengths = np.arange(300), np.arange(300) * 7 % 290 + 1
    assert resampling.crcs(data, starts, lengths).tolist() == [
        zlib.crc32(data[a:a + n]) for a, n in zip(starts.tolist(), lengths.tolist(), strict=True)]
