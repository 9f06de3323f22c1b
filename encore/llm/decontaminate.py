"""Benchmark passages in documents, found with a Wu-Manber multi-pattern search over words.

A pattern is a window of neighbouring words of a benchmark item. A shift table over blocks
of up to three words says how far the nearest pattern end can be; blocks that no pattern
holds are skipped. Where a pattern may end, the block picks the patterns that end with it,
and those are compared with the document word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from encore.llm import words as w
from encore.llm.tables import read, text_udf

WINDOW = 10
BLOCK = 3
#: Characters of benchmark text whose tables are sent to the tasks at once.
PASS_CHARS = 50_000_000
_SHIFT_BITS = 20
_FOUND = "n_words long, hits binary, items array<long>"


@dataclass
class Patterns:
    """Distinct patterns of one length, ordered by their last block."""

    length: int
    shift: np.ndarray
    block_codes: np.ndarray
    block_first: np.ndarray
    rows: np.ndarray
    item_first: np.ndarray
    items: np.ndarray

    @property
    def block(self) -> int:
        return min(BLOCK, self.length)


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - _SHIFT_BITS)).astype(np.int64)


def build_patterns(item_ids: list[int | None], texts: list[str | None]) -> list[Patterns]:
    """Search tables for the windows of all items; a shorter item is one window."""
    found = w.split(texts, w.ALNUM, fold=True)
    sizes = np.diff(found.first)
    out = []
    for length in sorted({min(int(n), WINDOW) for n in sizes if n}):
        own = sizes >= WINDOW if length == WINDOW else sizes == length
        text_of, starts = found.text_of, w.inner_windows(found, length)
        starts = starts[own[text_of[starts]]]
        rows, same = np.unique(found.codes[starts[:, None] + np.arange(length)], axis=0, return_inverse=True)
        block = min(BLOCK, length)
        last = w.window_codes(rows[:, -block:].ravel(), block)[::block]
        order = np.argsort(last, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        pairs = np.unique(np.stack([rank[same.ravel()], text_of[starts]], axis=1), axis=0)
        ids = [(p, item_ids[t]) for p, t in pairs.tolist() if item_ids[t] is not None]
        shift = np.full(1 << _SHIFT_BITS, length - block + 1, np.uint8)
        for k in range(length - block + 1):
            codes = w.window_codes(rows[:, k : k + block].ravel(), block)[::block]
            np.minimum.at(shift, _slot(codes), length - block - k)
        codes, first = np.unique(last[order], return_index=True)
        out.append(
            Patterns(
                length, shift, codes, np.append(first, len(rows)), rows[order],
                np.searchsorted([p for p, _ in ids], np.arange(len(rows) + 1)),
                np.array([i for _, i in ids], np.int64),
            )
        )
    return out


def occurrences(found: w.Words, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First word and pattern of every place where a pattern occurs."""
    length, block = patterns.length, patterns.block
    codes = w.window_codes(found.codes, block)
    step = length - block + 1
    at = np.arange(step - 1, len(codes), step)  # each window holds one of these blocks
    near = patterns.shift[_slot(codes[at])]
    at, near = at[near < step], near[near < step]
    reach = np.arange(step)
    ends = np.unique((at[:, None] + reach)[reach >= near[:, None]])
    ends = ends[ends < len(codes)]
    ends = ends[patterns.shift[_slot(codes[ends])] == 0]
    k = np.searchsorted(patterns.block_codes, codes[ends])
    known = k < len(patterns.block_codes)
    known[known] = patterns.block_codes[k[known]] == codes[ends[known]]
    ends, k = ends[known], k[known]
    n = patterns.block_first[k + 1] - patterns.block_first[k]
    starts = np.repeat(ends + block - length, n)
    tried = np.repeat(patterns.block_first[k] - np.concatenate([[0], np.cumsum(n)[:-1]]) if len(n) else n, n) + np.arange(n.sum())
    starts, tried = starts[starts >= 0], tried[starts >= 0]
    for j in range(length):
        same = found.codes[starts + j] == patterns.rows[tried, j]
        starts, tried = starts[same], tried[same]
    text_of = found.text_of
    inside = text_of[starts] == text_of[starts + length - 1]
    return starts[inside], tried[inside]


def search(texts: list[str | None], tables: list[Patterns]) -> list[tuple[int, bytes, list[int]]]:
    """For each text its number of words, a bit for each word inside an occurrence, the items."""
    out = []
    for part in w.chunks(texts):
        found = w.split(part, w.ALNUM, fold=True)
        edges, text_of = np.zeros(len(found.codes) + 1, np.int64), found.text_of
        items: list[set[int]] = [set() for _ in part]
        for patterns in tables:
            starts, which = occurrences(found, patterns)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + patterns.length, -1)
            for t, p in np.unique(np.stack([text_of[starts], which], axis=1), axis=0).tolist():
                items[t].update(patterns.items[patterns.item_first[p] : patterns.item_first[p + 1]].tolist())
        hit = np.cumsum(edges)[:-1] > 0
        for i in range(len(part)):
            own = hit[found.first[i] : found.first[i + 1]]
            out.append((len(own), np.packbits(own).tobytes() if own.any() else b"", sorted(items[i])))
    return out


def _finder(tables) -> Column:
    @text_udf(_FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(search(texts.tolist(), tables.value), columns=["n_words", "hits", "items"])

    return find


@F.pandas_udf(LongType())
def _hit_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield batch.map(_either).astype("int64")


def _either(masks) -> int:
    bits = [np.frombuffer(m, np.uint8) for m in masks if m]
    return int(np.unpackbits(np.bitwise_or.reduce(bits)).sum()) if bits else 0


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """docs with n_words, n_hit, items (ids of the items found) and contaminated.

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower case. A
    benchmark beyond PASS_CHARS characters is searched in parts, whose findings are joined;
    documents are not shuffled. A null text has no words; a null or empty item never occurs;
    an item without an id marks words but isn't listed. Columns of docs with these four
    names are replaced.
    """
    spark = docs.sparkSession
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // PASS_CHARS
    found = []
    for k in range(parts):
        part = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).select("item_id", "text").collect()
        tables = build_patterns([r[0] for r in part], [r[1] for r in part])
        found.append(_finder(spark.sparkContext.broadcast(tables))(F.col(text)))
    names = [f"_found_{k}" for k in range(parts)]
    out = docs.withColumns(dict(zip(names, found, strict=True)))
    out = out.withColumns(
        {
            "n_words": F.col(names[0]).n_words,
            "n_hit": _hit_words(F.array(*[F.col(n).hits for n in names])),
            "items": F.array_distinct(F.flatten(F.array(*[F.col(n)["items"] for n in names]))),
        }
    )
    return out.withColumn("contaminated", F.col("n_hit") > 0).drop(*names)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many of its words lie in benchmark passages, and from which items."""
    found = find_benchmark_passages(
        read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark")
    )
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), "contaminated", "items",
    )
