"""Encoders and token files against the libraries' own results, on texts made up for the tests."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lossfall.llm import byte_pairs, token_files
from lossfall.llm.token_files import WaveletMatrix

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(FOLDER, "byte_bpe_50k.json")
TEXTS = [None, "", " ", "Hello  world's\n\n x\t\ty 12ab", "naïve café 日本語 \U0001f600 !", "<|endoftext|> as text",
         "a!\x1cb  c", "word " * 3000 + "\n" * 50 + "end", "x" * 5000, " " * 12000 + "z"]


def rows(spark, schema="doc_id bigint, text string, n_tokens string, ids string"):
    return spark.createDataFrame([(i, text, "own", "own") for i, text in enumerate(TEXTS)], schema)


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    pairs = byte_pairs.BytePairs(RANKS)
    found = {r["doc_id"]: r for r in byte_pairs.encode_documents(rows(spark), RANKS, keep_ids=True).collect()}
    for i, text in enumerate(TEXTS):
        ids = pairs.split.encode_ordinary(text or "")
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_cuts_of_long_texts_change_nothing():
    text = "It's  a\n\n test,　isn't it? 3 4\t5 " * 40
    split = byte_pairs.BytePairs(RANKS).split
    for size in (1, 7, 50):
        parts = byte_pairs.parts(text, size)
        assert len(parts) > 5 and "".join(parts) == text
        assert [i for part in parts for i in split.encode_ordinary(part)] == split.encode_ordinary(text)


def test_white_space_that_overflows_the_pattern_is_encoded():
    pairs = byte_pairs.BytePairs(RANKS)
    text = "a" + " " * 1_000_000 + "b"
    assert pairs.decode(pairs.encode(text)) == text.encode()


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    path = str(tmp_path / "files")
    token_files.write_token_files(rows(spark).repartition(3), TOKENIZER, path)
    found = sorted(token_files.read_token_files(spark, path).collect())
    whole = Tokenizer.from_file(TOKENIZER)
    whole.encode_special_tokens = True
    start = 0
    for i, text in enumerate(TEXTS):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_token_files_of_no_documents(spark, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_token_files(rows(spark).where("false"), TOKENIZER, path)
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("size,top", [(0, 1), (1, 1), (511, 3), (512, 700), (5000, 50257)])
def test_wavelet_matrix_answers_without_unpacking(size, top):
    ids = np.random.default_rng(size).integers(0, top, size).astype(np.uint32)
    matrix = WaveletMatrix.of(ids)
    assert (matrix.ids() == ids).all()
    for place in range(0, size, max(1, size // 20)):
        token = int(ids[place])
        assert matrix.access(place) == token
        assert matrix.count(token, place) == (ids[:place] == token).sum()
        assert matrix.locate(token, matrix.count(token, place)) == place
    assert matrix.count(top + 5) == 0
