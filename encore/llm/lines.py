"""Boilerplate lines: a log-template tree whose recurring templates are dropped.

A line's way down the tree is fixed: its number of words, its first words, then a template of
the remaining ones. Words with digits are variable fields, and so is one third of the words
behind the first ones: a line has a template for each third, so lines that differ in one place
share one. Lines with few words but numbers, such as the rows of a table, and lines of one or
two words stand for themselves alone. A template recurs when enough texts hold it of which no two are alike: copies and
near copies of one text, told by a sketch of its word sequences, count once however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import words as w
from encore.llm.tables import new_name, read, stored, text_id, text_udf

#: Lines of fewer words have no fields.
LEAST_WORDS = 3
#: First words of a line that must agree, and the words from which on a third of the others may vary.
FIRST_WORDS = 2
VARIED_WORDS = 5
#: Fewest texts, each unlike the others, that make a short template recur. The longer the line, the
#: fewer are needed, since chance repeats no long passage: two from PASSAGE_WORDS on.
RECURS_IN = 10
SHORT_RECURS_IN = 15
PASSAGE_WORDS = 51
#: Words of the sequences that sketches are made of, bytes of a sketch, and the share of them in
#: which near copies agree at least.
SKETCH_WORDS = 5
SKETCH_BYTES = 64
ALIKE = 0.6
#: Rows that are searched for unlike texts at once.
SEARCHED_ROWS = 1 << 17

_FIELD = np.uint64(0x5851F42D4C957F2D)
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))


def sketches(found: w.Words) -> np.ndarray:
    """A row of bytes for each text; two texts agree in about the share of bytes that their sets of
    word sequences have in common. 0 stands for a byte that no sequence fell to."""
    at = w.inner_windows(found, SKETCH_WORDS)
    codes, text_of = w.window_codes(found.codes, SKETCH_WORDS)[at], found.text_of
    short = np.flatnonzero((np.diff(found.first) < SKETCH_WORDS)[text_of])
    codes, text_of = np.append(codes, found.codes[short]), np.append(text_of[at], text_of[short])
    least = np.full((len(found.first) - 1) * SKETCH_BYTES, np.iinfo(np.uint64).max)
    np.minimum.at(least, text_of * SKETCH_BYTES + (codes % np.uint64(SKETCH_BYTES)).astype(np.int64), codes)
    filled = least < np.iinfo(np.uint64).max
    return np.where(filled, w.mix(least) % np.uint64(255) + np.uint64(1), 0).astype(np.uint8).reshape(-1, SKETCH_BYTES)


def needed(sizes: np.ndarray) -> np.ndarray:
    """How many unlike texts make lines of so many words recur."""
    long = RECURS_IN - (RECURS_IN - 2) * np.minimum(sizes, PASSAGE_WORDS) // PASSAGE_WORDS
    return np.where(sizes < LEAST_WORDS, SHORT_RECURS_IN, long)


def unlike(keys: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
    """Places of up to so many sketches for each key of which no two are alike. Where there are
    fewer, each other sketch of the key is like one of them."""
    left, kept = np.argsort(keys, kind="stable"), []
    for _ in range(most):
        first = np.flatnonzero(np.diff(keys[left], prepend=keys[left[:1]] - 1))
        kept.append(left[first])
        a, b = rows[left], rows[np.repeat(left[first], np.diff(np.append(first, len(left))))]
        same = ((a == b) & (a > 0)).sum(1)
        left = left[same < ALIKE * ((a > 0) | (b > 0)).sum(1)]
    return np.sort(np.concatenate(kept))


def templates(texts: list[str | None]) -> list[tuple[bytes, list[int], list[int]]]:
    """For each text its sketch, and line numbers with a template each. A template's last four bits
    say how many unlike texts make it recur."""
    out = []
    for part in w.chunks(texts):
        found = w.split(part, w.SPACED, fold=False)
        digits = np.concatenate([[0], np.cumsum(_DIGIT[found.data])])
        field = digits[found.ends] > digits[found.starts]
        newlines = np.flatnonzero(found.data == 10)
        lines, first = np.unique(np.searchsorted(newlines, found.starts), return_index=True)
        sizes = np.diff(np.append(first, len(field)))
        fields = np.add.reduceat(field, first) if len(first) else sizes
        exact = (sizes < LEAST_WORDS) | (2 * fields > sizes)
        codes = np.where(field & ~np.repeat(exact, sizes), _FIELD, found.codes)
        place = np.arange(len(codes)) - np.repeat(first, sizes)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.mix(codes + place.astype(np.uint64) * _FIELD), dtype=np.uint64)])
        whole = total[first + sizes] - total[first]
        keys, numbers = [], []
        for third in range(3):
            varied = (sizes >= VARIED_WORDS) & ~exact
            own = varied if third else sizes > 0
            a, n = first[own], sizes[own]
            body = np.where(varied[own], n - FIRST_WORDS, 0)
            left, right = (a + n - body + body * k // 3 for k in (third, third + 1))
            rest = whole[own] - (total[right] - total[left])
            key = w.mix(rest ^ w.mix(n.astype(np.uint64) * np.uint64(4) + np.uint64(third)))
            keys.append(key & ~np.uint64(15) | needed(n).astype(np.uint64))
            numbers.append(lines[own])
        keys, numbers = np.concatenate(keys), np.concatenate(numbers)
        order = np.argsort(numbers, kind="stable")
        keys, numbers = keys[order].view(np.int64), numbers[order]
        first_line = np.searchsorted(newlines, found.text_at)
        cut = np.searchsorted(numbers, first_line)
        sketch = sketches(found)
        for i in range(len(part)):
            own = slice(cut[i], cut[i + 1])
            out.append((sketch[i].tobytes(), (numbers[own] - first_line[i]).tolist(), keys[own].tolist()))
    return out


def _template_rows(docs: DataFrame, text: str) -> DataFrame:
    """Id of each text, its sketch, and its lines' numbers and templates."""

    @text_udf("sketch binary, lines array<int>, keys array<long>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(templates(texts.tolist()), columns=["sketch", "lines", "keys"])

    return docs.select(text_id(text).alias("id"), found(F.col(text)).alias("_t")).select("id", "_t.*")


def _search(batches: Iterator[pd.DataFrame], ordered: bool) -> Iterator[pd.DataFrame]:
    """Rows (key, sketch) of unlike texts; if the rows come in order of their keys, only those of
    keys that recur."""
    held: list[pd.DataFrame] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            if sum(map(len, held)) < SEARCHED_ROWS:
                continue
        if not held:
            continue
        rows = pd.concat(held)
        keys, held = rows["key"].to_numpy(), []
        if not len(keys):
            continue
        kept = unlike(keys, np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(-1, SKETCH_BYTES), SHORT_RECURS_IN)
        rows, keys = rows.iloc[kept], keys[kept]
        if ordered:
            if batch is not None:  # more of the last key may follow
                held = [rows[keys == keys[-1]]]
                rows, keys = rows[keys != keys[-1]], keys[keys != keys[-1]]
            _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
            rows = rows[counts[which] >= keys & 15]
        yield rows


def drop_recurring_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs without the lines whose template recurs across documents, and n_dropped, how many
    lines each text lost.

    Lines end with a line feed; the others keep their order and wording. A text that consists
    of such lines alone becomes empty; null stays null. Equal texts lose equal lines. Rows of numbers
    go only if the same numbers recur. A column
    of docs named n_dropped is replaced. Unlike texts are sought in the tasks first, so of a common
    template few rows are shuffled, and common templates meet their lines in joins that Spark can
    split.
    """
    rows = stored(_template_rows(docs, text).filter("size(lines) > 0"))
    flat = rows.select("id", F.explode(F.arrays_zip("lines", "keys")).alias("_t"))
    flat = flat.select("id", F.col("_t")["lines"].alias("line"), F.col("_t")["keys"].alias("key"))
    code = F.xxhash64("id")
    several = stored(flat.groupBy("key").agg(F.min(code).alias("a"), F.max(code).alias("b")).filter("a < b").select("key"))
    held = stored(flat.join(several, "key").distinct())
    of_text = rows.groupBy("id").agg(F.first("sketch").alias("sketch"))
    recurring = stored(
        held.select("id", "key").distinct().join(of_text, "id").select("key", "sketch")
        .mapInPandas(lambda batches: _search(batches, False), "key long, sketch binary")
        .repartition("key").sortWithinPartitions("key", "sketch")
        .mapInPandas(lambda batches: _search(batches, True), "key long, sketch binary")
        .select("key").distinct()
    )
    dropped = stored(held.join(recurring, "key").groupBy("id").agg(F.collect_set("line").alias("_dropped")))
    lines = F.split(F.col(text), "\n", -1)
    out = docs.drop("n_dropped")
    key, gone = new_name(out, "_id"), new_name(out, "_dropped")
    left = F.filter(lines, lambda _, k: ~F.array_contains(gone, k))
    dropped = dropped.select(F.col("id").alias(key), F.col("_dropped").alias(gone))
    out = out.withColumn(key, text_id(text)).join(dropped, key, "left")
    out = out.withColumn(text, F.when(F.col(gone).isNull(), F.col(text)).otherwise(F.array_join(left, "\n")))
    return out.withColumn("n_dropped", F.coalesce(F.size(gone), F.lit(0)).cast("long")).drop(key, gone)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
