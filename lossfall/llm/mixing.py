"""Mix documents towards target shares of domains, without a fixed domain for any document.

A classifier learned from labelled texts gives every document its probability of belonging to each
domain. Each document then gets a rate, the number of times that it should be read in training, such
that the expected tokens of every domain meet a target. The rates are fitted by least squares with
projected gradients: all start at 1, every pass over the documents sums the domains' expected tokens, and
each rate then moves against the gradient and back to the least rate allowed. A document's move follows
from one number for each domain and its own probabilities. So the rates themselves are never stored or
collected: a task works them out from the short list of moves made so far.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossfall.llm.texts import code_points, learning_sample, map_texts, read, share, stored

LOG = logging.getLogger(__name__)
SLOTS = 1 << 12
STEP = 1_000_000


def trigrams(text: str) -> np.ndarray:
    """Square roots of the frequencies of hashed character trigrams, scaled to length 1."""
    counts = np.zeros(SLOTS)
    for start in range(0, len(text), STEP):
        points = code_points(text[start:start + STEP + 2])
        mixed = (points[:-2] * np.uint32(961) + points[1:-1] * np.uint32(31) + points[2:]) * np.uint32(0x9E3779B1)
        counts += np.bincount(mixed >> np.uint32(20), minlength=SLOTS)
    return np.sqrt(counts / max(1, counts.sum()))


@dataclass
class DomainModel:
    """A softmax regression over trigrams; without domains there is a single nameless one."""

    domains: list[str]
    weights: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        scores = rows @ self.weights
        powers = np.exp(scores - scores.max(1, keepdims=True))
        return powers / powers.sum(1, keepdims=True)


def fit_domains(sample: list[tuple[str, str]], passes: int = 200, pace: float = 20.0, decay: float = 1e-5) -> DomainModel:
    """Learn from (text, domain) pairs by gradient descent, each domain weighing the same."""
    domains = sorted({domain for _, domain in sample})
    if not domains:
        return DomainModel([""], np.zeros((SLOTS, 1)))
    rows = np.stack([trigrams(text) for text, _ in sample])
    target = np.array([[domain == one for one in domains] for _, domain in sample], float)
    weight = (target / target.sum(0)).sum(1, keepdims=True) / len(domains)
    model = DomainModel(domains, np.zeros((SLOTS, len(domains))))
    for _ in range(passes):
        wrong = weight * (model.probabilities(rows) - target)
        model.weights -= pace * (rows.T @ wrong + decay * model.weights)
    return model


def with_domains(docs: DataFrame, model: DomainModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep``, each whole text's number of words and its probability for each domain."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def classify(texts):
        found = held.value.probabilities(np.stack([trigrams(one or "") for one in texts]))
        return [len((one or "").split()) for one in texts], found.tolist()

    return map_texts(docs, keep, text, "tokens bigint, domains array<double>", classify)


def moved(domains: np.ndarray, moves: list[np.ndarray], least: float) -> np.ndarray:
    """The rates of documents with these probabilities after all ``moves``, one number for each domain.

    Each pass starts ahead of the last rates, in the direction in which they changed (Nesterov's momentum).
    """
    before = now = np.ones(len(domains))
    for number, move in enumerate(moves):
        ahead = now + momentum(number) * (now - before)
        before, now = now, np.maximum(least, ahead + domains @ move)
    return now


def momentum(number: int) -> float:
    return max(0, number - 1) / (number + 2)


def rate(moves: list[np.ndarray], least: float) -> Column:
    """The rate of a document from its column ``domains``."""

    @F.pandas_udf("double")
    def rates(domains: pd.Series) -> pd.Series:
        return pd.Series(moved(np.stack(domains.to_numpy()), moves, least) if len(domains) else [], dtype=float)

    return rates("domains")


def with_rates(docs: DataFrame, model: DomainModel, moves: list[np.ndarray], least: float, keep: list[str],
               text: str = "text") -> DataFrame:
    """The columns ``keep`` and the rate, straight from each whole text."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, keep, text, "rate double", lambda texts: [
        moved(held.value.probabilities(np.stack([trigrams(one or "") for one in texts])), moves, least)])


def expected(found: DataFrame, size: int, moves: list[np.ndarray], least: float) -> np.ndarray:
    """Tokens by domain after ``moves``; below them, as a square, the tokens that each two domains share at rate 1."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        sums = np.zeros((1 + size, size))
        for batch in batches:
            tokens = batch.column(0).to_numpy(zero_copy_only=False).astype(float)
            domains = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            sums[0] += (tokens * moved(domains, moves, least)) @ domains
            sums[1:] += (tokens[:, None] * domains).T @ domains
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "value"])

    parts = found.select("tokens", "domains").mapInArrow(run, "place bigint, value double")
    sums = np.zeros((1 + size) * size)
    for place, value in parts.groupBy("place").agg(F.sum("value")).collect():
        sums[place] = value
    return sums.reshape(1 + size, size)


def fit_rates(found: DataFrame, names: list[str], targets: list[float] | None, tempering: float = 0.7,
              least: float = 0.0, close: float = 1e-3, patience: int = 8) -> list[np.ndarray]:
    """The moves that bring the documents' rates, all ``least`` or more, to the targets; see ``rate``.

    ``targets`` are the wanted shares of all tokens of the domains in ``names``. By default they are the
    present shares to the power ``tempering``, which lifts small domains. The total is the smallest for
    which no domain has to shrink. The fit ends when every domain is within ``close`` of its own wanted
    tokens (of all tokens, if none are wanted), or when the squares have not fallen for ``patience``
    passes, as with targets that exclude each other. A domain that stays more than 1% away is logged.

    The squares are weighed by the inverse of what the domains share. All directions are then equally
    steep, so that the full gradient is a safe step, and a single one is enough where no rate meets its bound.
    """
    size = len(names)
    sums = expected(found, size, [], least)
    present, shared = sums[0], sums[1:]
    wanted = np.array(targets if targets is not None else np.maximum(present, 1e-9)**tempering, float)
    wanted = wanted / max(wanted.sum(), 1e-300)
    wanted *= (present / np.maximum(wanted, 1e-9))[wanted > 0].max(initial=0)
    if not present.sum() or not wanted.sum():
        return []
    unit = np.where(wanted > 0, wanted, wanted.sum())
    scale = 1 / np.sqrt(np.maximum(np.diag(shared), 1e-9))
    # The slight addition keeps the inverse finite where two domains are always equally probable.
    weights = scale[:, None] * np.linalg.inv(scale[:, None] * shared * scale + 1e-6 * np.eye(size)) * scale
    moves: list[np.ndarray] = []
    before = now = reached = present
    lowest, best = np.inf, 0
    while np.abs((now - wanted) / unit).max() > close and len(moves) < best + patience:
        ahead = now + momentum(len(moves)) * (now - before)
        moves.append(weights @ (wanted - ahead))
        before, now = now, expected(found, size, moves, least)[0]
        squares = (now - wanted) @ weights @ (now - wanted)
        if squares < (1 - close) * lowest:
            lowest, best, reached = squares, len(moves), now
    for name, want, off in zip(names, wanted, (reached - wanted) / unit, strict=True):
        if abs(off) > 0.01:
            LOG.warning("domain %r is %+.1f%% away from its %.0f wanted tokens", name, 100 * off, want)
    return moves[:best]


def learn_domains(docs: DataFrame, labelled: DataFrame, domain: str, each: int = 400) -> DomainModel:
    """Learn from at most ``each`` texts of every domain."""
    return fit_domains(learning_sample(docs, labelled, "doc_id", "text", domain, each))


def mixing_rates(spark: SparkSession, folder: str, targets: dict[str, float] | None = None,
                 domain: str = "lang") -> DataFrame:
    """How often each document should be read so that the domains' tokens meet their targets.

    The domains are the values of the column ``domain``: languages, or with "source" the documents'
    sources. ``targets`` maps them to shares; see
    ``fit_rates`` for the default. Returns doc_id, tokens, the probable domain, and rate (0 or more). An empty
    text has no tokens and keeps a rate by its probabilities, which are then equal for all domains.
    """
    docs = read(spark, folder, "documents")
    model = learn_domains(docs, docs, domain)
    found = stored(with_domains(docs, model, ["doc_id"]), "domains")
    shares = None if targets is None else [targets.get(one, 0.0) for one in model.domains]
    moves = fit_rates(found, model.domains, shares)
    names = F.array(*map(F.lit, model.domains))
    return found.select("doc_id", "tokens", F.get(names, (F.array_position(
        "domains", F.array_max("domains")) - 1).cast("int")).alias("domain"), rate(moves, 0.0).alias("rate"))


def mixed(docs: DataFrame, labelled: DataFrame, domain: str = "lang", targets: list[float] | None = None) -> DataFrame:
    """The documents repeated by their rates, of which none is below 1: small domains grow, none loses.

    The fraction of a rate is settled by a hash of doc_id, so a rerun repeats the same documents.
    """
    model = learn_domains(docs, labelled, domain)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    moves = fit_rates(stored(with_domains(rows, model, []), "domains"), model.domains, targets, least=1.0)
    rated = with_rates(rows, model, moves, 1.0, ["row", "doc_id"])
    copies = (F.floor("rate") + (F.coalesce(share("doc_id", 3), F.lit(1.0)) < F.col("rate") % 1).cast("int")).cast("int")
    return rated.select("row", F.explode(F.sequence(F.lit(1), copies)).alias("copy")).select(
        *(F.col("row")[c].alias(c) for c in docs.columns))
