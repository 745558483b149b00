"""Vector codes against plain rounds over all pairs of parts and entries."""

import hashlib

import numpy as np
import pytest

from lossfall.llm import vector_codes
from lossfall.llm.vector_codes import CoverTree


def plain_codes(points, start, rounds=6):
    books = np.stack(np.split(start, 8, axis=1))
    parts = np.split(points, 8, axis=1)

    def nearest():
        return [((part[:, None] - book)**2).sum(2).argmin(1) for part, book in zip(parts, books, strict=True)]

    for _ in range(rounds):
        for part, book, codes in zip(parts, books, nearest(), strict=True):
            for entry in set(codes.tolist()):
                book[entry] = part[codes == entry].sum(0) // (codes == entry).sum()
    codes = nearest()
    errors = sum(((part - book[code])**2).sum(1) for part, book, code in zip(parts, books, codes, strict=True))
    return ["".join(f"{c:02x}" for c in row) for row in zip(*codes, strict=True)], errors, books


@pytest.mark.parametrize("spread", [0.15, 0.002])
def test_codes_equal_plain_rounds(spark, tmp_path, spread):
    chance = np.random.default_rng(1)
    vectors = chance.normal(0, spread, (900, 64)).astype(np.float32)
    vectors[100:400] = vectors[100]
    vectors[500:700] += chance.integers(0, 3, (200, 1)).astype(np.float32)
    rows = [(900 - i, [float(x) for x in v], None if i % 5 == 0 else i % 4, "own") for i, v in enumerate(vectors)]
    odd = [(-1, None, 0, "x"), (-2, [None] * 64, 0, "x"), (-3, [float("nan")] * 64, 0, "x"), (-4, [float("-inf")] * 64, 0, "x")]
    spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int, code string").repartition(3).write.parquet(
        str(tmp_path / "embeddings.parquet"))
    found = {r["vec_id"]: r for r in vector_codes.embedding_codes(spark, str(tmp_path)).collect()}
    points = np.floor(vectors.astype(float) * 4096).astype(np.int64)
    codes, errors, books = plain_codes(points, points[::-1][:16].copy())
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    sums = {}
    for (_, _, label, _), error in zip(rows, errors, strict=True):
        sums[label] = sums.get(label, 0) + int(error)
    assert len(found) == 900
    for (key, _, label, _), code, error in zip(rows, codes, errors, strict=True):
        assert tuple(found[key]) == (key, code, error, sums[label], digest)


def test_few_short_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0]), (None, [2.0, -0.5, 3.0]), (2, []), (2, [])], "vec_id bigint, embedding array<double>")
    coded, books = vector_codes.compress(table, ["vec_id"], parts=2, scale=2.0)
    assert books.shape == (2, 4, 2)
    assert sorted(map(tuple, coded.collect()), key=str) == [(1, "0000", 0), (2, "0100", 0), (2, "0100", 0), (None, "0303", 0)]
    for none in (table.where("false"), table.where("vec_id = 2")):
        coded, _ = vector_codes.compress(none, ["vec_id"])
        assert coded.count() == none.count()


@pytest.mark.parametrize("size", [1, 2, 17, 500])
def test_trees_cover_their_points(size):
    points = np.random.default_rng(size).integers(-50, 50, (size, 3))
    tree = CoverTree.of(points)
    assert sorted(tree.order) == list(range(size))
    ordered = points[tree.order].astype(float)
    for node in range(len(tree.starts)):
        ball = ordered[tree.starts[node]:tree.ends[node]]
        assert np.linalg.norm(ball - ball[0], axis=1).max() <= tree.radius[node] + 1e-9
        children = range(tree.child[node], tree.child[node] + tree.many[node])
        if children:
            assert [tree.starts[c] for c in children] + [tree.ends[node]] == [tree.starts[node]] + [tree.ends[c] for c in children]
            assert all(tree.radius[c] <= tree.radius[node] / 2 + 1e-9 for c in children)
