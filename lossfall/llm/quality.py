"""Quality scores by nearest-neighbour voting in a latent-semantic space.

Every text becomes counts of terms: hashed words, the shapes of neighbouring characters (letters,
capitals, digits, kinds of punctuation) and repeats of a word. Term counts are weighted by tf-idf,
and a truncated singular value decomposition of the labelled texts gives the latent directions.
The labelled vectors are broadcast (their number is bounded), and every text is compared with all
of them by cosine in blocks. The nearest vote with weights that rise with their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossfall.llm.texts import code_points, learning_sample, letters, map_texts, read

WORDS = 1024
# Classes of characters other than letters; a letter is of class 0, or 1 if it is a capital.
SPACE, LINE, DIGIT, STOP, SYMBOL = 2, 3, 4, 5, 6
ASCII_CLASSES = {" \t": SPACE, "\r\n": LINE, "0123456789": DIGIT, ".,;:'-": STOP, "!?": 7, "|": 8, "\"()[]{}<>": 9}
CLASSES = 10
REPEATS = 2
TERMS = CLASSES**3 + WORDS + REPEATS
STEP = 1_000_000
MIX = np.random.default_rng(5).integers(1, 1 << 32, 64, np.uint32)


def classes(points: np.ndarray) -> np.ndarray:
    table = np.full(128, SYMBOL, np.uint8)
    for characters, kind in ASCII_CLASSES.items():
        table[[ord(c) for c in characters]] = kind
    table[ord("A"):ord("Z") + 1], table[ord("a"):ord("z") + 1] = 1, 0
    return np.where(points < 128, table[np.minimum(points, 127)], np.where(letters()[points], 0, SYMBOL))


def term_counts(text: str | None) -> np.ndarray:
    """How often each term occurs in the whole text, which is read in steps of bounded size.

    A word that spans two steps counts as two.
    """
    counts = np.zeros(TERMS)
    last = np.zeros(2, np.uint32)
    for start in range(0, len(text or ""), STEP):
        points = code_points(text[start:start + STEP])
        kinds = classes(points).astype(np.int32)
        # A run of one class counts once, so that a shape doesn't depend on the length of words.
        shape = kinds[np.flatnonzero(np.diff(kinds, prepend=-1))]
        counts[:CLASSES**3] += np.bincount(shape[:-2] * 100 + shape[1:-1] * 10 + shape[2:], minlength=CLASSES**3)
        inside = (kinds != SPACE) & (kinds != LINE)
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if not len(starts):
            continue
        marks = np.concatenate([[0], starts])
        places = np.arange(len(points)) - np.repeat(marks, np.diff(marks, append=len(points)))
        mixed = np.where(inside, points * MIX[places & 63], 0).astype(np.uint32)
        words = np.add.reduceat(mixed, starts, dtype=np.uint32)
        counts[CLASSES**3:-REPEATS] += np.bincount((words * MIX[0]) >> np.uint32(22), minlength=WORDS)
        after = np.concatenate([last, words])
        counts[-2] += (words == after[1:-1]).sum()
        counts[-1] += (words == after[:-2]).sum()
        last = after[-2:]
    return counts


@dataclass
class QualityModel:
    """Weights and latent directions of the terms, the labelled vectors with their labels, and the share of label 1
    among all labels, which is the score of a text without terms."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    base: float
    neighbours: int = 15
    sharpness: float = 8.0

    def latent(self, counts: np.ndarray) -> np.ndarray:
        rows = weighted(counts, self.weights) @ self.directions
        return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The share of the nearest neighbours' weight that stands behind label 1; ``base`` where there are no terms."""
        near = self.latent(counts) @ self.vectors.T
        top = np.argsort(-near, axis=1, kind="stable")[:, :self.neighbours]
        weight = np.exp(self.sharpness * (np.take_along_axis(near, top, 1) - 1).astype(float))
        return np.where(counts.any(1), (weight * self.labels[top]).sum(1) / weight.sum(1), self.base)


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Frequencies damped by a square root and weighted, each group of terms scaled to its own length."""
    size = np.maximum(counts.sum(1, keepdims=True), 1)
    rows = np.sqrt(counts / size) * weights
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_quality(sample: list[tuple[str, int]], rank: int = 48, base: float | None = None) -> QualityModel:
    """Latent directions and labelled vectors from (text, label) pairs; ``base`` is by default their own share of label 1."""
    counts = np.stack([term_counts(text) for text, _ in sample]).astype(np.float32)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    rows = weighted(counts, weights)
    _, vectors = np.linalg.eigh(rows.T @ rows if len(rows) > TERMS else rows @ rows.T)
    top = vectors[:, ::-1][:, :rank]
    directions = top if len(rows) > TERMS else rows.T @ top
    directions = directions / np.maximum(np.linalg.norm(directions, axis=0), 1e-9)
    labels = np.array([label for _, label in sample])
    model = QualityModel(weights, directions, np.zeros((0, rank), np.float32), labels, labels.mean() if base is None else base)
    model.vectors = model.latent(counts)
    return model


def score_quality(docs: DataFrame, model: QualityModel | None, keep: list[str], text: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """Score every whole text: the columns ``keep``, score (0 to 1) and predicted (1 from ``threshold`` on).

    Null, empty and blank texts have no terms and get the share of label 1 among all labels. With no ``model``, because there was
    nothing to learn from, every score is 1, so that nothing is rejected unseen.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts):
        if held.value is None:
            return [1.0] * len(texts), [1] * len(texts)
        scores = held.value.scores(np.stack([term_counts(one) for one in texts]))
        return scores, (scores >= threshold).astype(np.int32)

    return map_texts(docs, keep, text, "score double, predicted int", score)


def learn_quality(docs: DataFrame, labels: DataFrame, each: int = 1500) -> QualityModel | None:
    """Learn from at most ``each`` documents of either label; ``labels`` has doc_id and quality."""
    sample = learning_sample(docs, labels, "doc_id", "text", "quality", each)
    return fit_quality(sample, base=labels.agg(F.avg("quality")).first()[0]) if sample else None


def held_out():
    """The fifth of all documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text", held_out().alias("held_out"))
    labels = read(spark, folder, "labels").where(~held_out())
    return score_quality(docs, learn_quality(docs, labels), ["doc_id", "held_out"])
