"""Stages of the corpus pipeline on documents made up for the tests."""

import random

import corpus_pipeline


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    chance = random.Random(5)
    one, two, three, four, five = (" ".join(chance.choices("red green blue one two three four".split(), k=200))
                                   for _ in range(5))
    rows = [(None, one, "en"), (None, one, "en"), (None, two, None), (None, three, "en"), (7, three, "en"),
            (8, three, "en"), (9, four, "en"), (9, five, "en"), (9, five, "en"), (9, five, None), (10, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str) == sorted(
        [(None, one), (None, two), (7, three), (9, four), (9, five), (10, None)], key=str)
