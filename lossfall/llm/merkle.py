"""Document fingerprints as Merkle trees, written with DataFrame functions only.

A text is cut at blank lines into sections and these at line ends into paragraphs. Nothing is left out by
the cuts. Paragraphs are hashed with 128 bits, and each level above hashes the list of its parts'
hashes, so equal roots mean equal texts. Where roots differ, so does at least one branch: comparing
sections, then the paragraphs of the first section that differs, locates the edit. Beside its hash, a
paragraph has short hashes of its leaves, pieces of 12 characters, by which the likeness of two trees is told.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossfall.llm.ranges import range_of, range_starts
from lossfall.llm.texts import read

LEAF = r"(?s).{1,12}"


def tree(text: Column) -> Column:
    """The text's sections, each an array of paragraphs with their ``hash`` and ``leaves``."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), lambda section: F.transform(
        F.split(section, "\n", -1), lambda paragraph: F.struct(F.md5(paragraph).alias("hash"), F.transform(
            F.regexp_extract_all(paragraph, F.lit(LEAF), F.lit(0)), lambda leaf: F.xxhash64(leaf)).alias("leaves"))))


def branches(sections: Column) -> Column:
    """One hash for each section, over the hashes of its paragraphs."""
    return F.transform(sections, lambda section: F.md5(F.array_join(section["hash"], "")))


def root(sections: Column) -> Column:
    """The fingerprint: 64 hexadecimal digits over the hashes of all sections."""
    return F.sha2(F.array_join(branches(sections), ""), 256)


def likeness(one: Column, other: Column) -> Column:
    """The share of distinct leaves that two trees have in common: 1 for equal trees, 0 for foreign ones."""
    a, b = (F.array_distinct(F.flatten(F.flatten(F.transform(tree, lambda section: section["leaves"]))))
            for tree in (one, other))
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def first_difference(one: Column, other: Column) -> Column:
    """The place (from 1) of the first branch in which two arrays differ; 0 if they are equal."""
    return F.array_position(F.zip_with(one, other, lambda a, b: ~a.eqNullSafe(b)), True)


def with_next(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, text, next): every row with the text of the row that follows it in the order of ``key``.

    After the last row comes the first. The order is taken within ranges of the key, so no task sorts
    the whole table. Each range gets a copy of the next range's first row as its end.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = rows.withColumn("at", F.coalesce("key", F.lit(-1 << 63).cast("bigint")))
    ranged = rows.withColumn("range", F.coalesce(range_of("key", range_starts(rows, "key")), F.lit(0)))
    # One number and key for each range that has rows: few enough for one task to put them in order and
    # for every task to have them. The texts themselves are only shuffled.
    first = ranged.groupBy("range").agg(F.min("at").alias("at"))
    order = Window.orderBy("range")
    before = first.select("at", F.coalesce(F.lag("range").over(order), F.max("range").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("range"))
    ends = rows.join(F.broadcast(before), "at").groupBy("range").agg(F.min(F.struct("text")).alias("first"))
    parts = ranged.withColumn("end", F.lit(False)).unionByName(
        ends.select("range", F.col("first.text").alias("text"), F.lit(True).alias("end")), allowMissingColumns=True)
    follows = F.lead("text").over(Window.partitionBy("range").orderBy("end", "at", "text"))
    return parts.withColumn("next", follows).where("NOT end").select("key", "text", "next")


def fingerprint_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every whole text, an edited form of it, and compare both and the next document.

    The edited text has its last floor(n_chars / 2) characters replaced by the first as many (or all) of
    the next document in ascending order of ``key``; after the last comes the first. Returns ``key``,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next (see ``likeness``),
    and where the edit starts: changed_section and changed_paragraph, from 1, or 0 if nothing changed.
    A null text counts as empty. Rows with a null key come first; ties are ordered by text.
    """
    found = with_next(docs, key, text)
    whole, after = F.coalesce("text", F.lit("")), F.coalesce("next", F.lit(""))
    half = F.floor(F.length(whole) / 2).cast("int")
    edited = F.concat(F.substring(whole, F.lit(1), F.length(whole) - half), F.substring(after, F.lit(1), half))
    trees = found.select("key", F.length(whole).cast("bigint").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
                         tree(whole).alias("own"), tree(edited).alias("edited"), tree(after).alias("next"))
    section = first_difference(branches(F.col("own")), branches(F.col("edited")))
    paragraph = F.when(section == 0, 0).otherwise(first_difference(
        F.coalesce(F.get("own", section - 1), F.array()), F.coalesce(F.get("edited", section - 1), F.array())))
    return trees.select(
        F.col("key").alias(key), "n_chars", "edited_sha256", root(F.col("own")).alias("fingerprint"),
        root(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"), section.alias("changed_section"),
        paragraph.alias("changed_paragraph"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_edits(read(spark, folder, "documents"))
