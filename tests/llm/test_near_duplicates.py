"""SimHash groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lossfall.llm import simhash
from lossfall.llm.components import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, pairs):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_groups_equal_those_of_all_pairs(spark):
    chance = random.Random(3)
    base = [chance.choice("red Green blue ÄÖ one two three four five six".split()) for _ in range(400)]
    texts = [None, "", " \t ", "one", "one two", "One\x0btwo", " "]
    for _ in range(60):
        words = list(base)
        for _ in range(chance.choice((0, 1, 3, 10, 200))):
            words[chance.randrange(400)] = chance.choice(("new", "other", "RED"))
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(100 - i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, fingerprint string")
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {100 - i: plain_fingerprint(t) for i, t in enumerate(texts)}
    want = roots(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3])
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in found.items()} == want


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicates(docs).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_every_close_pair_shares_a_bucket_and_large_buckets_join_as_all_pairs(distance):
    chance = np.random.default_rng(distance)
    start = chance.integers(0, 1 << 63, 4, np.uint64)
    found = [int(s) for s in start]
    for _ in range(300):
        found.append(found[chance.integers(len(found))] ^ (1 << int(chance.integers(64))))
    found = np.unique(np.array(found, np.uint64))
    close = {(int(a), int(b)) for i, a in enumerate(found) for b in found[i + 1:]
             if int(a ^ b).bit_count() <= distance}
    keys = simhash.buckets(found, distance)
    order = np.argsort(keys.ravel(), kind="stable")
    sorted_keys, members = keys.ravel()[order], np.repeat(found, keys.shape[1])[order]
    pairs = np.concatenate([np.zeros((2, 0), np.uint64), *simhash.close_pairs(sorted_keys, members, distance)], axis=1)
    assert {tuple(sorted(map(int, p))) for p in pairs.T if p[0] != p[1]} == close
    edges = np.flatnonzero(np.diff(sorted_keys, prepend=~sorted_keys[:1]))
    looked_up = set()
    for a, b in zip(edges, [*edges[1:], len(sorted_keys)], strict=True):
        for both in simhash.looked_up_pairs(sorted_keys[a], members[a:b], distance):
            looked_up |= {tuple(sorted(map(int, p))) for p in both.T if p[0] != p[1]}
    assert looked_up <= close
    nodes = [int(f) for f in found]
    assert roots(nodes, looked_up) == roots(nodes, close)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)] + [(1000, 1000 - i) for i in range(1, 50)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(path, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(951, 1001), 951)}
