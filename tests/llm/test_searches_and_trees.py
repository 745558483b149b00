"""Vector search, document trees and chat repair against plain versions."""

import hashlib
import itertools

import numpy as np
import pyarrow as pa

from lossfall.llm import chat, merkle, nearest


def test_search_equals_brute_force(spark):
    chance = np.random.default_rng(1)
    vectors = chance.normal(0, 0.2, (700, 8)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    odd = [(1000, None, 0), (1001, [None] * 8, 0), (1050, [float("nan")] * 8, 0), (None, [9.0] * 8, 0),
           (1100, [float("inf")] * 8, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, score int")
    found = {}
    for row in nearest.top_inner_products(table, "vec_id % 50 = 0", block=6).collect():
        found.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
    whole = np.floor(vectors.astype(float) * 256)
    assert set(found) == set(range(0, 700, 50))
    for query, hits in found.items():
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:5]
        assert sorted(hits) == [(n + 1, i, int(scores[i])) for n, i in enumerate(order)]


def test_search_with_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in nearest.top_inner_products(table, "vec_id = 0").collect()] == [(0, 1, 1, 256 * 512)]
    assert nearest.top_inner_products(table.where("false"), "true").count() == 0
    empty = spark.createDataFrame([(0, []), (1, []), (2, [])], "vec_id bigint, embedding array<float>")
    assert sorted(tuple(r) for r in nearest.top_inner_products(empty, "vec_id = 1").collect()) == [(1, 1, 0, 0), (1, 2, 2, 0)]


def test_queries_stop_at_the_first_annulus_out_of_reach():
    rows = np.array([[float(x), 0.0] for x in range(40)])
    blocks = [{"pivot": 0, "nearest": rows[i, 0], "farthest": rows[i + 3, 0], "longest": rows[i + 3, 0],
               "ids": list(range(i, i + 4)), "vectors": rows[i:i + 4].tobytes()} for i in range(0, 40, 4)]
    queries = nearest.Queries(np.array([100]), np.array([[38.0, 0.0]]), np.zeros((1, 2)), 2)
    visited = []
    compare = queries.compare
    queries.compare = lambda block, *rest: (visited.append(block["ids"][0]), compare(block, *rest))
    table = pa.RecordBatch.from_pylist(blocks)
    found, = queries.search([table])
    assert found["vec_id"].to_pylist() == [39, 38] and visited == [36]


def leaves(text):
    """The distinct pieces of 12 characters of every line."""
    return {line[i:i + 12] for line in text.split("\n") for i in range(0, len(line), 12)}


def test_trees_tell_equal_edited_and_foreign_texts(spark):
    texts = [None, "", "a", "same\n\ntext", "same\n\ntext", "same\n\n\ntext", "é\U0001f600" * 40, "one line. " * 300]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, next string")
    found = sorted(merkle.fingerprint_edits(docs).collect())
    prints = [r["fingerprint"] for r in found]
    for (a, one), (b, other) in itertools.combinations(enumerate(texts), 2):
        assert (prints[a] == prints[b]) == ((one or "") == (other or ""))
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[i]["fingerprint"] == found[i]["edited_fingerprint"]) == (text == edited)
        assert (found[i]["changed_section"] == 0) == (text == edited)
        for other, near in ((edited, "near_edited"), (after, "near_next")):
            a, b = leaves(text), leaves(other)
            assert found[i][near] == (2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0)
    assert found[3]["near_next"] == 1.0


def test_the_next_document_is_found_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(merkle, "range_starts", lambda rows, key: [10, 11, 40])
    docs = spark.createDataFrame([(i, str(i)) for i in (5, 10, 12, 30, 39)], "doc_id bigint, text string")
    found = {r["text"]: r["next"] for r in merkle.with_next(docs, "doc_id", "text").collect()}
    assert found == {"5": "10", "10": "12", "12": "30", "30": "39", "39": "5"}
    tied = spark.createDataFrame([(5, "b"), (10, "d"), (10, "c"), (None, "a"), (None, None)], "doc_id bigint, text string")
    found = {r["text"]: r["next"] for r in merkle.with_next(tied, "doc_id", "text").collect()}
    assert found == {None: "a", "a": "b", "b": "c", "c": "d", "d": None}
    assert merkle.fingerprint_edits(tied.where("false")).count() == 0


def cheapest(roles, last=0):
    """The least cost over all repairs, tried one by one."""
    if not roles:
        return 0
    return min(step.cost + cheapest(roles[1:], to) for (a, to), step in chat.STEPS[roles[0]].items() if a == last)


def test_repairs_cost_the_least_and_are_legal():
    for length in (1, 2, 3, 4):
        for roles in itertools.product(range(4), repeat=length):
            path = chat.repair(list(roles))
            assert sum(step.cost for step in path) == cheapest(roles)
            last = 0
            for step in path:
                for role in [] if step.merged else filter(None, (step.empty, step.role)):
                    assert role in chat.FOLLOWS[last]
                    last = role


def test_chats_are_rendered_alike_in_one_piece_and_in_blocks(spark, monkeypatch):
    # Turns made up for the test.
    roles = ["System ", "user", "user", "assistant", None, "assistant", "assistant", "user", "tool", "system", "user"]
    turns = [(1, i, role, f"t{i}") for i, role in enumerate(roles)] + [(2, 0, "assistant", None), (2, 0, "assistant", None),
                                                                      (None, 0, "user", "hi"), (None, 0, "user", "hi"),
                                                                      (3, None, "user", "yes"), (3, None, "user", "yes")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    whole = {r["conv_id"]: r for r in chat.format_conversations(table).collect()}
    monkeypatch.setattr(chat, "BLOCK", 3)
    parts = sorted(r for r in chat.format_conversations(table).collect() if r["conv_id"] == 1)
    assert len(parts) == 4 and len(whole) == 4
    assert sum(r["conv_id"] is None for r in chat.format_conversations(table).collect()) == 2
    assert whole[3]["rendered"] == "<|im_start|>user\nyes\n\nyes<|im_end|>\n"
    assert sum(r["cost"] for r in parts) == whole[1]["cost"]
    assert "".join(r["rendered"] for r in parts).count("<|im_start|>") == \
        "".join(r["rendered"] for r in parts).count("<|im_end|>")
    assert whole[2]["n_turns"] == 2
    assert whole[None]["rendered"] == "<|im_start|>user\nhi<|im_end|>\n"
