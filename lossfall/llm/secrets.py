"""Secrets in texts: known token forms, and literals assigned to sensitive names.

Beside fixed patterns, source code and configuration are read as pairs of a name and a literal
(``db_pwd = "..."``, ``"clientSecret": "..."``, ``export API_TOKEN=...``). A name used as a value
stands for the literal it was given before, so ``key = "..."; login(password=key)`` is found as
well. The name of a function that is called is no value; its literal arguments are, as in
``db_pwd = getenv("X", "...")`` and ``setPassword("...")``. A literal counts by how sensitive the name is that it ends up in and by how little it looks
like an ordinary word or a placeholder.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossfall.llm.texts import map_texts, read

KINDS = ("assign", "access", "hex", "named")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
SHORTEST = 8
# How sensitive the parts of a name are; a name adds up its parts.
NAMES = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
         "credential": 0.9, "credentials": 0.9, "private": 0.4, "access": 0.4, "auth": 0.5, "api": 0.4, "key": 0.4,
         "signing": 0.4, "encryption": 0.4, "client": 0.1}
STEMS = ("pass", "pwd", "secret", "token", "key", "credential", "auth")
PLACEHOLDER = re.compile(r"example|change.?me|placeholder|your|dummy|x{4,}|\*{3,}|\$\{|<|%\(", re.IGNORECASE)
PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
PHRASE = re.compile(r"pass[_-]?phrase", re.IGNORECASE)
# A declared type as in ``name: str | None = ...``. It has no digits, so that it isn't confused with a value.
TYPE = r"""&?(?:'[a-z]+\x20)?[A-Za-z_][A-Za-z_.]*+(?:\[[^"'=;\n]{0,60}\]|<[^"'=;\n]{0,60}>)?[?*!]?"""
# Letters before a quote, as in b"..."; texts with fields to fill in, f"{...}", are no literals.
PREFIX = r"""(?:[bBrRuUL@]{1,2}8?|[fFrR$@]{1,2}(?=(?P<quote>["'])(?:(?!(?P=quote))[^{\n])*+(?P=quote)))?"""
# A value may start on the next line if it is quoted.
BREAK = r"""(?:\(?[\x20\t]*\\?\r?\n[\x20\t]*(?=[A-Za-z@$]{0,2}8?["']))?"""
PAIR = re.compile(r"""(?<![\w$.-])-*+([A-Za-z_$][\w$.-]{0,99})["'\]]{0,2}[\x20\t]*"""
                  rf"""(?:(?::[\x20\t]*(?P<type>{TYPE}(?:\x20?\|\x20?{TYPE}){{0,5}})|(?<=[\x20\t])string)"""
                  r"""(?:[\x20\t]*=(?=[\x20\t]*[A-Za-z@$]{0,2}8?["'`])|[\x20\t]+=(?=[\x20\t]))|:=|=>|[:=])[\x20\t]*"""
                  rf"""{BREAK}(?:{PREFIX}(?:\"{{3}}(?P<triple>(?:[^"\\]|\\.|"(?!""))*+)\"{{3}}"""
                  r"""|'{3}(?P<third>(?:[^'\\]|\\.|'(?!''))*+)'{3}"""
                  r"""|"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)')"""
                  r"""|(?P<bare>[^\s"',;(){}\[\]]++)(?!\())""", re.ASCII)
# A call whose result gets a name, or one that sets a value; the arguments may be literals and plain names.
ARGUMENTS = r"""\((?P<arguments>(?:[^"'()\n]|"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+')*+)\)"""
CALL = re.compile(r"""(?<![\w$.-])(?:([A-Za-z_$][\w$.-]{0,99})["'\]]{0,2}[\x20\t]*(?::=|[:=])[\x20\t]*(?:(?:new|await)\x20)?"""
                  r"""[A-Za-z_$][\w$.:]{0,99}|(?:[\w$]{1,99}\.){0,5}((?:set|with)_?[A-Za-z]\w{0,99}))""" + ARGUMENTS, re.ASCII)
ARGUMENT = re.compile(r"""(?<![^\s,(])(?:"((?:[^"\\]|\\.)*+)"|'((?:[^'\\]|\\.)*+)')""")
THRESHOLD = 0.5


class Span(NamedTuple):
    """A finding from ``start`` to ``end``; the secret itself starts at ``value``."""

    start: int
    kind: int
    end: int
    value: int


def name_weight(name: str) -> float:
    """How surely a variable of this name holds a secret, from 0 to 1."""
    return 1.0 if PHRASE.search(name) else min(1.0, sum(NAMES.get(part.lower(), 0) for part in PART.findall(name)))


def literal_weight(literal: str, phrase: bool = False) -> float:
    """How much a literal looks like a secret: length and kinds of characters, from 0 to 1.

    Only a ``phrase`` may have spaces, unless it speaks of passphrases itself, as labels and messages do.
    """
    if len(literal) < SHORTEST or literal[-1] == ":" or PLACEHOLDER.search(literal):
        return 0.0
    if " " in literal and (not phrase or PHRASE.search(literal)):
        return 0.0
    kinds = sum(bool(re.search(kind, literal)) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return 0.0 if literal.isalpha() and kinds < 2 else min(1.0, 0.3 + 0.2 * kinds + len(literal) / 100)


def named_literals(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through constants named before."""
    constants: dict[str, tuple[str, int, int]] = {}
    found = {}
    for pair in PAIR.finditer(text):
        group = pair.lastgroup
        literal = constants.get(pair[group]) if group == "bare" else None
        if literal is None:
            literal = (pair[group], *pair.span(group))
        name, declared = pair[1], pair["type"] or ""
        if declared.isupper() or not declared[:1].isupper():
            # No type but the name itself, after a label: ``production: db_pwd = "..."``.
            name = max(name, declared, key=name_weight)
        constants[name] = literal
        if name_weight(name) * literal_weight(literal[0], PHRASE.search(name) is not None) >= THRESHOLD:
            found[literal[1:]] = Span(literal[1], 3, literal[2], literal[1])
    for call in CALL.finditer(text):
        weight = name_weight(call[1] or call[2])
        for literal in ARGUMENT.finditer(text, *call.span("arguments")) if weight else ():
            value, (start, end) = literal[literal.lastindex], literal.span(literal.lastindex)
            # An argument that is a sensitive name, or written in capitals, only tells where the secret is kept.
            if not name_weight(value) and not value.isupper() and weight * literal_weight(value) >= THRESHOLD:
                found[start, end] = Span(start, 3, end, start)
    return list(found.values())


def find_secrets(text: str) -> list[Span]:
    """All findings by start, then kind. Named literals that a fixed pattern covers aren't repeated."""
    lowered = text.lower()
    found = []
    if any(stem in lowered for stem in STEMS):
        found += [Span(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [Span(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    if any(stem in lowered for stem in STEMS):
        covered = sorted((span.start, span.end) for span in found)
        at = 0
        for span in sorted(named_literals(text)):
            while at < len(covered) and covered[at][1] <= span.start:
                at += 1
            if at == len(covered) or covered[at][0] >= span.end:
                found.append(span)
    return sorted(found)


def redacted(text: str, spans: list[Span], mark: str) -> str:
    """``text`` with ``mark`` in place of every secret; overlapping secrets become one mark."""
    parts, end = [], 0
    for start, stop in sorted((span.value, span.end) for span in spans):
        if start >= end:
            parts += [text[end:start], mark]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def scan_secrets(docs: DataFrame, keep: list[str], text: str = "text", mark: str | None = None) -> DataFrame:
    """Find the secrets of every whole text; a null text counts as empty, and repeated rows stay repeated.

    Returns the columns ``keep``; n_assign, n_access and n_hex; base_sha256 of the fixed patterns'
    findings and all findings as ``spans``, each written kind:start:end (characters, end exclusive) and
    joined by commas. With ``mark``, clean_text has it in place of the secrets (null stays null).
    """

    def scan(texts):
        rows = []
        for one in texts:
            spans = find_secrets(one or "")
            written = [f"{KINDS[span.kind]}:{span.start}:{span.end}" for span in spans]
            base = ",".join(w for w, span in zip(written, spans, strict=True) if span.kind < 3)
            counts = [sum(span.kind == kind for span in spans) for kind in range(3)]
            row = (*counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(written))
            rows.append(row if mark is None else (*row, one if one is None else redacted(one, spans, mark)))
        return list(zip(*rows, strict=True))

    fields = "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return map_texts(docs, keep, text, fields + ", clean_text string" * (mark is not None), scan)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return scan_secrets(read(spark, folder, "documents"), ["doc_id"])


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark``, and n_chars counted anew where it changed."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    clean = scan_secrets(rows, ["row"], mark=mark)
    length = F.when(F.col("spans") == "", F.col("row.n_chars")).otherwise(F.length("clean_text"))
    values = {"text": F.col("clean_text"), "n_chars": length.cast("bigint")}
    return clean.select(*(values.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
