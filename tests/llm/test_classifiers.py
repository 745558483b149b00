"""Held-out accuracy of the classifiers, findings of the secret scan, and the mix of languages.

All secrets here are made up for the tests.
"""

import hashlib
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossfall.llm import language, mixing, quality, secrets

ODD = [(-1, None), (-2, ""), (-3, " 123 !?"), (-4, "é"), (None, "the"), (-5, "word " * 300_000)]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_languages_of_held_out_documents(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    held = language.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    right = held.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.95


def test_texts_without_letters_have_no_language(spark):
    model = language.fit_languages([("the cat and the dog", "en"), ("der hund und die katze", "de")])
    docs = spark.createDataFrame(ODD, "doc_id bigint, text string").withColumn("score", F.lit("own"))
    for held in (model, None):
        found = {r["doc_id"]: r for r in language.identify_languages(docs, held, ["doc_id"]).collect()}
        assert len(found) == len(ODD) and all(0 <= r["score"] <= 1 for r in found.values())
        assert [found[i]["lang_pred"] for i in (-1, -2, -3)] == ["und"] * 3
    assert language.identify_languages(docs.where("false"), model, ["doc_id"]).count() == 0


def test_quality_of_held_out_documents(spark, folder):
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    held = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_quality_of_odd_texts(spark):
    model = quality.fit_quality([("Fine words in a row.", 1), ("BUY!! BUY!! BUY!!", 0), ("Some more good text.", 1)])
    docs = spark.createDataFrame(ODD, "doc_id bigint, text string")
    found = quality.score_quality(docs, model, ["doc_id"]).collect()
    assert len(found) == len(ODD) and all(0 <= r["score"] <= 1 for r in found)
    assert [r["score"] for r in found if r["doc_id"] in (-1, -2)] == [pytest.approx(2 / 3)] * 2
    assert quality.score_quality(docs, None, ["doc_id"]).where("predicted = 1").count() == len(ODD)


def spans(text):
    return [(secrets.KINDS[s.kind], text[s.value:s.end]) for s in secrets.find_secrets(text)]


def test_fixed_patterns():
    assert spans("PassWord = 'abcdefgh1'") == [("assign", "abcdefgh1")]
    assert spans("token: short; api_key:'0123456789'") == [("assign", "0123456789")]
    # The first match takes the second name as its value, which is too short, and the rest with it.
    assert spans("token=api_key: 0123456789") == []
    assert spans("x AKIA0123456789AB AKIA01") == [("access", "AKIA0123456789AB")]
    assert spans("g" + "0123456789abcdef" * 2 + "g " + "a" * 31) == [("hex", "0123456789abcdef" * 2)]
    assert spans("ſecret=abcdefgh1") == []


def test_literals_reach_sensitive_names():
    assert spans('db_pwd = "s3cr3t-Value!"') == [("named", "s3cr3t-Value!")]
    assert spans('k = "Zx81-vbnm,Qw"\nlogin(user="bob", dbPwd=k)') == [("named", "Zx81-vbnm,Qw")]
    assert spans('pwd = "your-password-1"; title = "Zx81-vbnmQw"; the key: thing') == []


@pytest.mark.parametrize("before,after", [
    ('db_password: str = "', '"'), ("apiKey: string = '", "'"), ('db_pwd: Optional[str] = "', '"'),
    ('db_pwd: str | None = "', '"'), ("const DB_PWD: &'static str = \"", '";'), ('var dbPwd string = "', '"'),
    ('DB_PWD = b"', '"'), ("DB_PWD = rb'", "'"), ('DB_PWD = f"', '"'), ('db_pwd: bytes = b"', '"'),
    ("run --db-pwd=", " --fast"), ('-db-pwd="', '"'), ("db_pwd: ", "=="), ("db_pwd: ", " = 1"), ("x: 1, db_pwd=", ""),
    ('production: db_pwd = "', '"'),
])
def test_forms_of_assignment(before, after):
    value = "Zx81vbnm9Qw" + "==" * (after == "==")
    assert spans(before + value + after.removeprefix("==")) == [("named", value)]


def test_typed_names_take_constants_and_templates_are_no_secrets():
    assert spans('k = "Zx81-vbnm,Qw"\ndb_pwd: str = k') == [("named", "Zx81-vbnm,Qw")]
    assert spans('db_pwd = f"{user.name}-{host}"; db_pwd: str') == []


@pytest.mark.parametrize("text", [
    'db_pwd = os.getenv("X", "{}")', 'dbPwd = new Hidden("{}");', 'user.setPassword("{}")', "conn.with_pwd('{}', 5)",
    'db_pwd = """{}"""', "db_pwd = '''{}'''", 'db_pwd = (\n    "{}"\n)', 'db_pwd = \\\n  "{}"', '"db_pwd":\n  "{}"',
])
def test_arguments_and_long_literals(text):
    assert spans(text.format("Zx81vbnm9Qw")) == [("named", "Zx81vbnm9Qw")]


def test_functions_and_places_are_no_secrets():
    assert spans('db_pwd = os.getenv("DB_PWD_1"); db_pwd = vault.read2("db/Password1"); db_pwd = load_It2(path)') == []
    assert spans('db_pwd:\n  user: Zx81vbnm9Qw') == []


@pytest.mark.parametrize("piece", ["db_pwd = f(", 'pwd="', "setPwd('", "a.", "pwd = '''", 'pwd = """ "" ', "pwd:\n",
                                   "x" * 50 + ".", "pwd=(", 'f("a", '])
def test_long_texts_take_time_in_proportion(piece):
    began = time.process_time()
    secrets.find_secrets("pwd " + piece * (200_000 // len(piece)))
    assert time.process_time() - began < 5


def test_only_passphrases_have_spaces():
    phrase = "correct horse battery staple"
    for name in ("passphrase", "sslPassPhrase", "KEY_PASSPHRASE"):
        assert spans(f'{name} = "{phrase}"') == [("named", phrase)]
    assert spans(f'db_pwd = "{phrase}"; passphrase = "Enter the passphrase"') == []


def test_scan_of_odd_texts_and_masking(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "é secret=abcdefgh1 x", 20)],
                                 "doc_id bigint, text string, n_chars bigint").withColumn("spans", F.lit("own"))
    found = {r["doc_id"]: r for r in secrets.scan_secrets(docs, ["doc_id"]).collect()}
    assert found[1]["base_sha256"] == found[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert found[3]["spans"] == "assign:2:18"
    assert secrets.scan_secrets(docs.union(docs), ["doc_id"]).count() == 6
    assert secrets.scan_secrets(docs.where("false"), ["doc_id"]).count() == 0
    clean = {r["doc_id"]: r for r in secrets.without_secrets(docs).collect()}
    assert clean[1]["text"] is None and clean[3]["text"] == "é secret=[secret] x"
    assert clean[3]["n_chars"] == len(clean[3]["text"]) and clean[3]["spans"] == "own"


def test_mix_meets_targets_and_keeps_every_document(spark, folder):
    targets = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
    sums = {r[0]: r[1] for r in mixing.mixing_rates(spark, folder, targets).groupBy("domain").agg(
        F.sum(F.col("tokens") * F.col("rate"))).collect()}
    total = sum(sums.values())
    assert all(abs(sums[one] / total - share) < 0.03 for one, share in targets.items())
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    mixed = mixing.mixed(docs, docs)
    assert mixed.columns == docs.columns
    assert mixed.select("doc_id").distinct().count() == docs.count() < mixed.count()


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_rare_domains_meet_their_own_targets(spark, least):
    rows = [(9_994_900, [1.0, 0.0, 0.0]), (100, [0.0, 1.0, 0.0]), (4000, [0.0, 0.0, 1.0]), (2000, [0.5, 0.0, 0.5])]
    found = spark.createDataFrame(rows, "tokens bigint, domains array<double>")
    present = [sum(n * p[i] for n, p in rows) for i in range(3)]
    moves = mixing.fit_rates(found, ["main", "rare", "small"], None, least=least)
    rates = found.select("tokens", "domains", mixing.rate(moves, least).alias("rate")).collect()
    for i in range(3):
        wanted = present[0] * (present[i] / present[0])**0.7
        assert sum(r["tokens"] * r["rate"] * r["domains"][i] for r in rates) == pytest.approx(wanted, rel=0.005)
    assert rates[1]["rate"] == pytest.approx(31.6, rel=0.01)


@pytest.mark.parametrize("least,targets", [(0.0, [0.0, 1.0]), (1.0, [0.4, 0.6]), (0.0, [0.7, 0.3])])
def test_rates_equal_the_least_squares_of_all_rates_on_a_grid(spark, least, targets):
    tokens, domains = np.array([100, 100]), np.array([[0.9, 0.1], [0.5, 0.5]])
    found = spark.createDataFrame([(int(n), p.tolist()) for n, p in zip(tokens, domains, strict=True)],
                                  "tokens bigint, domains array<double>")
    moves = mixing.fit_rates(found, ["a", "b"], targets, least=least, close=1e-4, patience=40)
    rates = [r[0] for r in found.select(mixing.rate(moves, least)).collect()]
    present, share = tokens @ domains, np.array(targets)
    wanted = share * max(p / t for p, t in zip(present, share, strict=True) if t)
    weights = np.linalg.inv((tokens[:, None] * domains).T @ domains)
    grid = np.stack(np.meshgrid(*[np.arange(least, 6, 0.01)] * 2), axis=-1).reshape(-1, 2)
    off = (grid * tokens) @ domains - wanted
    assert rates == pytest.approx(grid[((off @ weights) * off).sum(1).argmin()], abs=0.02)


def test_sources_of_one_language_meet_their_targets(spark, tmp_path):
    texts = {"news": "the minister said on monday " * 5, "code": "for (int i = 0; i < n; i++) " * 5}
    rows = [(i, texts[source], "en", source) for i, source in enumerate(["news"] * 30 + ["code"] * 10)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = mixing.mixing_rates(spark, str(tmp_path), {"news": 0.5, "code": 0.5}, domain="source")
    sums = dict(found.groupBy("domain").agg(F.sum(F.col("tokens") * F.col("rate"))).collect())
    assert sums["news"] == pytest.approx(sums["code"], rel=0.05)


def test_mix_of_nothing_known(spark):
    docs = spark.createDataFrame(ODD, "doc_id bigint, text string").withColumn("lang", F.lit(None).cast("string"))
    assert mixing.mixed(docs, docs).count() == len(ODD)
    assert mixing.mixed(docs.where("false"), docs).count() == 0
