"""Bring conversations into a legal order of roles at the least cost, and render them for training.

Legal conversations may open with a system turn, then user and assistant alternate from the user on.
Each turn can keep its role, take another, be merged into the turn before, or have an empty turn put
before it; dynamic programming over the last role finds the cheapest repair. A turn acts on the last role
as a small matrix of costs, and such matrices can be combined. That is how conversations of many thousand
turns are repaired in blocks, each in a task of its own, with the same result as in one piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossfall.llm.texts import read

ROLES = ("start", "system", "user", "assistant")
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, RELABEL, NAME, INSERT = 1, 2, 1, 3
NEVER = 1 << 40
BLOCK = 1000
OPEN, CLOSE, JOIN = "<|im_start|>{role}\n", "<|im_end|>\n", "\n\n"


class Step(NamedTuple):
    """What happens to a turn: its cost, its new role, and whether it is merged or follows an empty turn."""

    cost: int
    role: int
    merged: bool = False
    empty: int = 0


def steps(role: int) -> dict[tuple[int, int], Step]:
    """The cheapest step from each last role to each new one for a turn of ``role`` (0: unknown)."""
    found: dict[tuple[int, int], Step] = {}
    for last in range(len(ROLES)):
        for new in range(1, len(ROLES)):
            named = 0 if new == role else RELABEL if role else NAME
            ways = [Step(named, new)] if new in FOLLOWS[last] else []
            ways += [Step(named + MERGE, new, merged=True)] if new == last else []
            ways += [Step(named + INSERT, new, empty=e) for e in FOLLOWS[last] if new in FOLLOWS[e]]
            if ways:
                found[last, new] = min(ways)
    return found


STEPS = [steps(role) for role in range(len(ROLES))]
COSTS = [np.array([[found[a, b].cost if (a, b) in found else NEVER for b in range(len(ROLES))]
                   for a in range(len(ROLES))]) for found in STEPS]


def combined(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """The least costs of two stretches of turns, one after the other."""
    return np.minimum((first[:, :, None] + then[None]).min(1), NEVER)


def repair(roles: list[int], entry: int = 0, leave: int | None = None) -> list[Step]:
    """The cheapest steps for turns of these roles, from the last role ``entry`` to ``leave`` (None: any)."""
    costs, back = {entry: 0}, []
    for role in roles:
        new: dict[int, tuple[int, int]] = {}
        for (last, to), step in STEPS[role].items():
            if last in costs and (to not in new or (costs[last] + step.cost, last) < new[to]):
                new[to] = (costs[last] + step.cost, last)
        back.append(new)
        costs = {to: cost for to, (cost, _) in new.items()}
    at = min(costs, key=lambda role: (costs[role], -role)) if leave is None else leave
    path = []
    for role, new in zip(reversed(roles), reversed(back), strict=True):
        last = new[at][1]
        path.append(STEPS[role][last, at])
        at = last
    return path[::-1]


def render(path: list[Step], texts: list[str | None], first: bool = True, final: bool = True) -> str:
    """The repaired turns as text; ``first`` and ``final`` tell whether the conversation starts or ends here."""
    parts, opened = [], not first
    for step, text in zip(path, texts, strict=True):
        if step.merged:
            parts.append(JOIN)
        else:
            for role in filter(None, (step.empty, step.role)):
                parts += [CLOSE * opened, OPEN.format(role=ROLES[role])]
                opened = True
        parts.append(text or "")
    return "".join([*parts, CLOSE * final])


def conversations_of(batches: Iterable[pa.RecordBatch], ids: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Runs of rows that are equal in their first ``ids`` columns."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if held and row[:ids] != held[0][:ids]:
                yield held[0][:ids], held
                held = []
            held.append(row)
    if held:
        yield held[0][:ids], held


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Repair and render every conversation.

    Returns ``conversation``, segment, n_turns (given turns), cost, changes (turns relabelled, merged or
    preceded by an empty one) and rendered. A conversation whose turn numbers stay below 1000 is one row with
    segment 0. Longer ones have a row for each thousand, to be joined in order of segment, so that no row
    outgrows memory. Every turn counts, equal ones too. Turns of one number are ordered by role and text;
    turns without number come last. A turn without a conversation is one of its own. An unknown role may become any; a null text is
    empty.
    """
    number = F.col(turn).cast("bigint")
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.coalesce(F.floor(number / BLOCK), F.lit(NEVER)).alias("segment"),
        number.alias("turn"), F.coalesce(F.array_position(F.lit(list(ROLES[1:])), F.lower(F.trim(role))), F.lit(0)).cast(
            "int").alias("role"), F.col(text).alias("text"))
    rows, alone = rows.where("conversation IS NOT NULL"), rows.where("conversation IS NULL")
    segments = rows.groupBy("conversation", "segment").agg(F.count("*").alias("n"))
    several = segments.groupBy("conversation").agg(F.count("*").alias("n")).where("n > 1").select("conversation")
    order = ["conversation", "segment", "turn", "role", "text"]

    def costs(batches):
        for (one, segment), held in conversations_of(batches, 2):
            total = reduce(combined, (COSTS[row[3]] for row in held))
            yield pa.RecordBatch.from_pylist([{"conversation": one, "segment": segment, "costs": total.ravel().tolist()}],
                                             pa.schema([("conversation", pa.int64()), ("segment", pa.int64()),
                                                        ("costs", pa.list_(pa.int64()))]))

    def borders(batches):
        for (one,), held in conversations_of(batches, 1):
            tables = [np.array(row[2]).reshape(len(ROLES), -1) for row in held]
            totals = [np.array([0, NEVER, NEVER, NEVER])]
            for table in tables:
                totals.append((totals[-1][:, None] + table).min(0))
            at = min(range(len(ROLES)), key=lambda r: (totals[-1][r], -r))
            found = []
            for row, table, total in zip(held[::-1], tables[::-1], totals[-2::-1], strict=True):
                last = int((total + table[:, at]).argmin())
                found.append({"conversation": one, "segment": row[1], "entry": last, "leave": at,
                              "final": row is held[-1]})
                at = last
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("conversation", pa.int64()), ("segment", pa.int64()), ("entry", pa.int32()), ("leave", pa.int32()),
                ("final", pa.bool_())]))

    def rendered(groups):
        for (one, segment, entry, leave, final), held in groups:
            path = repair([row[6] for row in held], entry or 0, leave)
            yield pa.RecordBatch.from_pylist([{
                conversation: one, "segment": 0 if entry is None else segment, "n_turns": len(held),
                "cost": sum(step.cost for step in path), "changes": sum(step.cost > 0 for step in path),
                "rendered": render(path, [row[7] for row in held], not entry, final is not False)}], pa.schema([
                    (conversation, pa.int64()), ("segment", pa.int64()), ("n_turns", pa.int64()), ("cost", pa.int64()),
                    ("changes", pa.int64()), ("rendered", pa.string())]))

    def single(batches):
        for batch in batches:
            yield from rendered(((None,) * 5, [(None,) * 6 + turn]) for turn in zip(
                *(column.to_pylist() for column in batch.columns), strict=True))

    same = F.col("a.conversation") == F.col("b.conversation")
    long = rows.alias("a").join(several.alias("b"), same, "left_semi").repartition("conversation", "segment")
    tables = long.sortWithinPartitions(*order).select("conversation", "segment", "turn", "role").mapInArrow(
        costs, "conversation bigint, segment bigint, costs array<bigint>")
    met = tables.repartition("conversation").sortWithinPartitions("conversation", "segment").mapInArrow(
        borders, "conversation bigint, segment bigint, entry int, leave int, final boolean")
    joined = rows.alias("a").join(met.alias("b"), same & (F.col("a.segment") == F.col("b.segment")), "left").select(
        "a.conversation", "a.segment", "entry", "leave", "final", "turn", "role", "text")
    fields = f"`{conversation}` bigint, segment bigint, n_turns bigint, cost bigint, changes bigint, rendered string"
    grouped = joined.repartition("conversation", "segment").sortWithinPartitions(
        "conversation", "segment", F.col("turn").asc_nulls_last(), "role", "text")
    return grouped.mapInArrow(lambda batches: rendered(conversations_of(batches, 5)), fields).unionByName(
        alone.select("role", "text").mapInArrow(single, fields))


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations, repaired and rendered."""
    return format_conversations(read(spark, folder, "conversations"))
