"""MinHash groups against a comparison of all pairs of sets, on texts made up for the tests."""

import random
import re

import numpy as np
import pytest

from lossfall.llm import minhash


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def alike(one, other):
    return bool(one and other) and 100 * len(one & other) >= 85 * len(one | other)


def grouped(keys, sets):
    found = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if a != b and found[b] < found[a] and alike(sets[a], sets[b]):
                    found[a] = found[b]
                    changed = True
    return found


@pytest.mark.parametrize("block", [1024, 8])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    chance = random.Random(3)
    base = [chance.choice("red Green blue ÄÖ one two three four five six".split()) + str(i % 97) for i in range(300)]
    texts = [None, "", " \t ", "one", "ONE ", "one two", "One\x0btwo", "a b c d", "a b c d e", None]
    for changes in [0, 0, *range(1, 12), *[2] * 12, *[4] * 12, 100, 250]:
        words = list(base)
        for at in chance.sample(range(300), changes):
            words[at] = f"new{chance.random()}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(500 - i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, digest string, bucket int")
    sets = {500 - i: plain_set(t) for i, t in enumerate(texts)}
    want = grouped(sorted(sets), sets)
    assert 5 < len(set(want.values())) < len(texts) - 20
    found = {r["doc_id"]: r for r in minhash.similar_texts(docs).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == want
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (i == want[i]) for i, r in found.items())


def test_missing_and_repeated_keys(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(None, "a b"), (None, "c d"), (3, "a b"), (4, long), (4, long), (4, "x y"), (5, long + " z"), (None, None)]
    found = minhash.similar_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 1, 3, False), (None, 1, None, True), (3, 1, 3, True), (4, 96, 4, True), (4, 96, 4, True), (4, 1, 4, True),
         (5, 97, 4, False), (None, 0, None, True)], key=str)


def test_bitmap_keeps_wanted_keys_and_few_others(spark):
    rows = spark.range(0, 20_000).withColumnRenamed("id", "first")
    found = minhash.among(rows, rows.where("first % 10 = 3"), "first")
    assert found.where("first % 10 = 3").count() == 2000 and found.count() < 2050


def test_no_documents(spark):
    assert minhash.similar_texts(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_minima_agree_as_often_as_sets_are_alike():
    chance = np.random.default_rng(4)
    values = chance.integers(0, 1 << 63, 1200, np.uint64)
    for shared in (200, 600, 1000):
        spread = (1000 - shared) // 2
        one, other = values[:shared + spread], np.concatenate([values[:shared], values[shared + spread:shared + 2 * spread]])
        agree = (minhash.minima(one) == minhash.minima(other)).mean()
        assert abs(agree - shared / (shared + 2 * spread)) < 0.12


def test_sets_are_compared_alike_in_one_matrix_and_in_parts(monkeypatch):
    chance = np.random.default_rng(5)
    pool = np.unique(chance.integers(0, 1 << 63, 400, np.uint64))
    sets = [np.sort(chance.choice(pool[:n], n - chance.integers(1, 20), replace=False)) for n in (100, 110, 120, 200, 400) * 4]
    whole = minhash.groups_of(sets, 85)
    monkeypatch.setattr(minhash, "CELLS", 40)
    assert (minhash.groups_of(sets, 85) == whole).all()
