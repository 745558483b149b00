"""The corpus pipeline: from raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, folder) and returns the documents that go on, with their columns. ``run``
writes every stage's result to the shared working folder and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossfall.llm.byte_pairs import encode_documents
from lossfall.llm.mixing import mixed
from lossfall.llm.quality import held_out, learn_quality, score_quality
from lossfall.llm.secrets import without_secrets
from lossfall.llm.simhash import near_duplicates
from lossfall.llm.texts import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that their neighbours among the labelled ones vote to be of low quality."""
    model = learn_quality(docs, read(spark, folder, "labels").where(~held_out()))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return score_quality(rows, model, ["row"]).where("predicted = 1").select(
        *(F.col("row")[c].alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by near-equal fingerprints, keep one: that with the smallest doc_id.

    Documents are told apart by their whole rows. One without a doc_id is kept if nothing with a doc_id
    resembles it, and different texts that share a doc_id are all kept. Repeated rows count once.
    """
    values = [F.sha2("text", 256) if c == "text" else F.col(c) for c in docs.columns if c != "doc_id"]
    keyed = docs.withColumn("row key", F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", *(v.alias(f"v{i}") for i, v in enumerate(values))))
    kept = near_duplicates(keyed, "row key").where(F.col("row key") == F.col("component_id")).select("row key")
    return keyed.join(kept, "row key", "left_semi").dropDuplicates(["row key"]).drop("row key")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return without_secrets(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of rarer languages, so that these get a larger share of the tokens."""
    return mixed(docs, docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers, with their digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_documents(docs, ranks, keep_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", mix_languages),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
