"""Secrets in texts: a trigram index narrows each rule to the texts that can match it.

From every rule's pattern follows a Boolean query over trigrams that any match must hold.
The texts of a batch are indexed by those trigrams, the postings are combined as the query
says, and the pattern runs over the remaining texts alone. A rule whose matches need no
fixed trigram runs over all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import product
from re import _constants as op
from re import _parser as parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import words as w
from encore.llm.tables import read, text_udf


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of pattern whose given group has at least so many characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    ignore_case: bool = False
    regex: re.Pattern = field(init=False, compare=False)

    def __post_init__(self):
        object.__setattr__(self, "regex", re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0)))

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.regex.finditer(text) if len(m[self.group]) >= self.least]


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
)
#: Kinds that carry a fixed mark of their own.
MARKED_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
_MOST_STRINGS = 64


def _strings(parsed) -> list[list[str] | None]:
    """What a parsed pattern matches, piece by piece: all possible strings of each piece, or
    None where there are too many."""
    out: list[list[str] | None] = []
    for kind, value in parsed:
        if kind is op.LITERAL:
            piece = [chr(value)]
        elif kind is op.SUBPATTERN:
            out += _joined(_strings(value[-1]))
            continue
        elif kind is op.BRANCH:
            sides = [_joined(_strings(side)) for side in value[1]]
            piece = [s for side in sides for s in side[0]] if all(len(s) == 1 and s[0] for s in sides) else None
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            piece = [chr(c) for _, c in value]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[:2] == (0, 1):
            inner = _joined(_strings(value[2]))
            piece = ["", *inner[0]] if len(inner) == 1 and inner[0] else None
        else:
            piece = None
        out.append(piece)
    return out


def _joined(pieces: list[list[str] | None]) -> list[list[str] | None]:
    """Neighbouring pieces put together while few strings come out."""
    out: list[list[str] | None] = []
    for piece in pieces:
        if out and out[-1] is not None and piece is not None and len(out[-1]) * len(piece) <= _MOST_STRINGS:
            out[-1] = [a + b for a, b in product(out[-1], piece)]
        else:
            out.append(piece)
    return out


def trigram_query(rule: Rule) -> list[list[set[str]]]:
    """For each part of the pattern that is needed, its alternatives, each a set of trigrams
    that a match holds all of. Empty: no trigram is mandatory."""
    query = []
    for strings in _joined(_strings(parser.parse(rule.pattern))):
        if strings and all(len(s) >= 3 for s in strings):
            fold = str.lower if rule.ignore_case else str
            query.append([{fold(s[i : i + 3]) for i in range(len(s) - 2)} for s in strings])
    return query


def _code(trigram: str) -> int:
    a, b, c = trigram.encode()
    return a << 16 | b << 8 | c


def _fold(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def postings(texts: list[str | None], trigrams: set[str]) -> dict[str, np.ndarray]:
    """For each of the given trigrams the texts that hold it, letters in either case."""
    raw = [(t or "").encode() for t in texts]
    data = _fold(np.frombuffer(b"\n".join([*raw, b"", b""]), np.uint8)).astype(np.int32)
    ends = np.cumsum([len(r) + 1 for r in raw])
    wanted = np.zeros(1 << 24, bool)
    folded = {t: _code(t.lower()) for t in trigrams}
    wanted[list(folded.values())] = True
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    at = np.flatnonzero(wanted[codes])
    text_of, found = np.searchsorted(ends, at, side="right"), codes[at]
    return {t: np.unique(text_of[found == c]) for t, c in folded.items()}


def candidates(query: list[list[set[str]]], index: dict[str, np.ndarray], n: int) -> np.ndarray:
    """The texts that satisfy a trigram query; all n where it asks for nothing."""
    left = np.ones(n, bool)
    for alternatives in query:
        part = np.zeros(n, bool)
        for needed in alternatives:
            own = np.zeros(n, np.int32)
            for t in needed:
                own[index[t]] += 1
            part |= own == len(needed)
        left &= part
    return np.flatnonzero(left)


@lru_cache(8)
def _queries(rules: tuple[Rule, ...]) -> tuple[list[list[list[set[str]]]], set[str]]:
    queries = [trigram_query(r) for r in rules]
    return queries, {t for q in queries for part in q for needed in part for t in needed}


def scan(texts: list[str | None], rules: tuple[Rule, ...]) -> list[list[tuple[str, int, int]]]:
    """Spans (kind, start, end) of all secrets of each text, by start, then in the rules' order."""
    queries, trigrams = _queries(rules)
    out = []
    for part in w.chunks(texts):
        index = postings(part, trigrams)
        spans: list[list[tuple[int, int, str, int]]] = [[] for _ in part]
        for k, (rule, query) in enumerate(zip(rules, queries, strict=True)):
            for i in candidates(query, index, len(part)):
                if part[i]:
                    spans[i] += [(start, k, rule.kind, end) for start, end in rule.spans(part[i])]
        out += [[(kind, start, end) for start, _, kind, end in sorted(own)] for own in spans]
    return out


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MARKED_RULES, text: str = "text") -> DataFrame:
    """docs with secrets: kind, start and end (in code points, end exclusive) of every secret.

    Matches of one kind don't overlap; those of different kinds may. A null or empty text has
    none. A column of docs named secrets is replaced. Documents are not shuffled.
    """

    @text_udf("array<struct<kind string, start long, end long>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in own] for own in scan(texts.tolist(), rules)]
            yield pd.Series(rows, dtype=object)

    return docs.withColumn("secrets", found(F.col(text)))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of secrets of each base kind, a digest of those, and all spans."""
    found = find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    base = [r.kind for r in BASE_RULES]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, base),
        F.sha2(listed(F.filter("secrets", lambda s: s.kind.isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
