"""Language identification with string kernels.

The kernel of two texts compares the sets of character n-grams that occur in them, blended over
several lengths n. Kernel values against a fixed set of landmark texts give every text a short
vector (the Nyström approximation), on which one ridge regression per language is fitted. Texts are
scored in batches: one matrix product gives the kernel values, a second the languages' scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossfall.llm.texts import code_points, learning_sample, letters, map_texts, read

LENGTHS = (1, 2, 3, 4)
SLOTS = 4096
STEP = 1_000_000
MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)


def presence(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the hashed n-grams that occur in it, and whether it has any letter.

    Each length's part of a row has norm 1/sqrt(number of lengths), so that the product of two rows
    is their kernel. Letters count in lower case; everything else counts as a space.
    """
    found = np.zeros((len(texts), len(LENGTHS), SLOTS), np.float32)
    lettered = np.zeros(len(texts), bool)
    for row, text in zip(found, texts, strict=True):
        lowered = (text or "").lower()
        for start in range(0, len(lowered), STEP):
            points = code_points(lowered[max(0, start - max(LENGTHS)):start + STEP])
            points = np.where(letters()[points], points, 32).astype(np.uint32)
            mixed = np.zeros(len(points), np.uint32)
            for slot, n in zip(row, LENGTHS, strict=True):
                if len(points) >= n:
                    mixed = mixed[:len(points) - n + 1] * np.uint32(31) + points[n - 1:] * MIX[n - 1]
                    slot[((mixed ^ (mixed >> 15)) * MIX[0]) >> np.uint32(20)] = 1
    for i, text in enumerate(texts):
        lettered[i] = any(map(str.isalpha, text or ""))
    norms = np.sqrt(np.maximum(found.sum(2, keepdims=True), 1) * len(LENGTHS))
    return (found / norms).reshape(len(texts), -1), lettered


@dataclass
class LanguageModel:
    """Landmark rows of ``presence``, and what turns kernel values into one score per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return (rows @ self.landmarks.T) @ self.weights


def fit_languages(sample: list[tuple[str, str]], landmarks: int = 128, ridge: float = 1e-3) -> LanguageModel:
    """One-versus-rest kernel ridge regression on (text, language) pairs."""
    languages = sorted({language for _, language in sample})
    texts = [text for text, _ in sample]
    chosen = np.unique(np.linspace(0, len(texts) - 1, min(landmarks, len(texts))).astype(int))
    marks, _ = presence([texts[i] for i in chosen])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-6 * values.max(initial=0)
    root = vectors[:, kept] / np.sqrt(values[kept])
    mapped = np.concatenate([presence(texts[i:i + 128])[0] @ marks.T for i in range(0, len(texts), 128)]) @ root
    target = np.array([[1.0 if language == one else -1.0 for one in languages] for _, language in sample])
    # Each language weighs the same, however many texts it has.
    weight = 1 / (target > 0).sum(0)[(target > 0).argmax(1)][:, None]
    solved = np.linalg.solve(mapped.T @ (weight * mapped) + ridge * np.eye(mapped.shape[1]),
                             mapped.T @ (weight * target))
    return LanguageModel(languages, marks, (root @ solved).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel | None, keep: list[str], text: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns the columns ``keep``, lang_pred and score (0 to 1: the winning regression's value, moved
    from -1..1). A text that is null or has no letter is ``und`` with score 0, as is every text when
    ``model`` is None because there was nothing to learn from. Of equal scores the first language in
    alphabetical order wins.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts):
        if held.value is None:
            return ["und"] * len(texts), [0.0] * len(texts)
        names, values = [], []
        for start in range(0, len(texts), 64):
            rows, lettered = presence(texts[start:start + 64])
            scores = held.value.scores(rows)
            best = scores.argmax(1)
            names += [held.value.languages[b] if there else "und" for b, there in zip(best, lettered, strict=True)]
            values += [float(v) for v in np.where(lettered, np.clip((scores.max(1) + 1) / 2, 0, 1), 0)]
        return names, values

    return map_texts(docs, keep, text, "lang_pred string, score double", predict)


def document_languages(spark: SparkSession, folder: str, each: int = 300) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs.

    ``held_out`` marks the documents that were kept from learning. At most ``each`` documents of a
    language are learned from.
    """
    docs = read(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    known = docs.where(~F.col("held_out"))
    sample = learning_sample(known, known, "doc_id", "text", "lang", each)
    return identify_languages(docs, fit_languages(sample) if sample else None, ["doc_id", "held_out"])
