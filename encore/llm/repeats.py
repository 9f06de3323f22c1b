"""Stretches of a text that repeat a few words over and over, found by string synchronising sets.

A run is a stretch of words with a smallest period q (words q apart are equal) that reaches as far
as the period holds. Runs are sought scale by scale. At the scale s, those windows of s words are
picked whose hash is least among their neighbours, so equal surroundings are picked alike. Inside
a run with a period from s to 2s, the same surroundings come again exactly one period later: two
picked places that follow each other with equal contexts propose their distance as a period, and
the words around them tell how far it holds. Windows inside runs of far smaller periods are passed
over, as their hashes tie; those runs are known by then from smaller scales, and the smallest
periods of all from comparing neighbours directly.

Many texts are laid out one after the other, with a word of its own between them, so that no run
crosses from one into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm import words as w
from encore.llm.tables import new_name, text_udf

#: A run must hold its period this many times, and this many words.
TIMES = 4
LEAST_WORDS = 6
#: Periods below this are found by comparing neighbours.
_FIRST_SCALE = 4
_NEVER = np.uint64(2**64 - 1)


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the unbroken stretches of true flags."""
    edge = np.diff(np.concatenate([[0], flags.view(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _small_periods(codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for q in range(1, _FIRST_SCALE):
        starts, ends = _stretches(codes[q:] == codes[:-q])
        long = ends - starts >= (TIMES - 1) * q
        for a, b in zip(starts[long].tolist(), (ends[long] + q).tolist(), strict=True):
            if q == 1 or (codes[a + 1 : a + q] != codes[a]).any():  # else one word over and over
                yield a, b, q


def _least_ahead(values: np.ndarray, n: int) -> np.ndarray:
    """The least of each value and the n - 1 after it, for all that have so many."""
    blocks = np.full(-(-len(values) // n) * n, _NEVER)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, n)
    fore = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - n + 1], fore[n - 1 : len(values)])


def _alike(codes: np.ndarray, a: int, b: int) -> int:
    """How many words from a on equal those from b on; b is the later place."""
    done, size = 0, 64
    while b + done < len(codes):
        later = codes[b + done : b + done + size]
        other = codes[a + done : a + done + len(later)] != later
        if other.any():
            return done + int(other.argmax())
        done, size = done + len(later), size * 2
    return done


def _proposals(windows: np.ndarray, contexts: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose context of 2 * scale words comes again scale to 2 * scale words later, and how
    much later, in the order of the places."""
    least = _least_ahead(windows, scale + 1)
    picked = (least < _NEVER) & ((windows[: len(least)] == least) | (windows[scale:] == least))
    at = np.flatnonzero(picked)
    at = at[np.argsort(contexts[at], kind="stable")]
    here, next_ = at[:-1], at[1:]
    far = next_ - here
    good = (contexts[here] == contexts[next_]) & (far >= scale) & (far < 2 * scale)
    order = np.argsort(here[good])
    return here[good][order], far[good][order]


def find_runs(codes: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Rows of start, length and period of all runs in a list of 64-bit word codes, by start, then
    period. longest: no run is longer than this."""
    n = len(codes)
    runs = list(_small_periods(codes))
    windows, width, scale = w.mix(codes), 1, _FIRST_SCALE
    longest = min(n, longest or n)

    def wider(windows: np.ndarray, width: int) -> np.ndarray:
        return w.mix(windows[:-width] * np.uint64(0x9E3779B97F4A7C15) + windows[width:])

    while scale * TIMES <= longest:
        while width < scale:
            windows, width = wider(windows, width), width * 2
        contexts = wider(windows, width)
        order = np.minimum(windows, _NEVER - np.uint64(1))
        for start, end, period in runs:
            if period * TIMES <= scale <= end - start:
                order[start : end - scale + 1] = _NEVER
        reached: dict[int, int] = {}
        for place, period in zip(*(x.tolist() for x in _proposals(order, contexts, scale)), strict=True):
            if place < reached.get(period, 0):
                continue
            after = place + _alike(codes, place, place + period)
            start = place - _alike(codes[::-1], n - place - period, n - place) if place else 0
            reached[period] = after
            if after - start >= (TIMES - 1) * period:
                runs.append((start, after + period, period))
        windows, width, scale = contexts, width * 2, scale * 2
    found = np.array([(a, b - a, q) for a, b, q in runs if b - a >= LEAST_WORDS], np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(words: w.Words, runs: np.ndarray) -> list[str]:
    """The words of each text joined by blanks, without those that only repeat a run's period."""
    steps = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(steps)[:-1] == 0
    inside = np.zeros(len(words.data) + 1, np.int8)  # each kept word and the byte after it
    inside[words.starts[kept]] += 1
    inside[words.ends[kept] + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
    out = words.data[inside]
    out[~w.SPACED[out]] = 0x20
    edges = np.concatenate([[0], np.cumsum(words.bytes_per_text(inside))]).tolist()
    return [out[a : max(a, b - 1)].tobytes().decode() for a, b in zip(edges[:-1], edges[1:], strict=True)]


def runs_of_texts(texts: list[str | None]) -> pd.DataFrame:
    """starts, lengths and periods of each text's runs, and the text without their repetitions."""
    words = w.split(texts, w.SPACED, fold=False)
    n = len(texts)
    # a word of its own after each text
    codes = np.insert(words.codes, words.first[1:], w.mix(np.arange(1, n + 1, dtype=np.uint64)))
    found = find_runs(codes, int(np.diff(words.first).max(initial=0)))
    text = np.searchsorted(words.first[1:] + np.arange(1, n + 1), found[:, 0], side="right")
    found[:, 0] -= text
    cuts = np.searchsorted(text, np.arange(1, n))
    collapsed = _collapse(words, found)
    found[:, 0] -= words.first[text]
    parts = [np.split(column, cuts) for column in found.T]
    return pd.DataFrame({"starts": parts[0], "lengths": parts[1], "periods": parts[2], "collapsed": collapsed})


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with runs, an array of (start, length, period) in words from 0, ordered by start and
    period, and collapsed, the text's words joined by single blanks with one period left of each run.

    Words are what white space separates. A run holds its period at least four times and has six
    words or more. A null or empty text has no runs and collapses to an empty text. Rows stay as
    they are, repeated ones too; columns of docs named runs or collapsed are replaced. Nothing is
    shuffled.
    """

    @text_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [runs_of_texts(part) for part in w.chunks(texts.tolist())]
            yield pd.concat(parts, ignore_index=True) if parts else runs_of_texts([])

    part = new_name(docs, "_found")
    zipped = F.transform(
        F.arrays_zip(f"{part}.starts", f"{part}.lengths", f"{part}.periods"),
        lambda r: F.struct(r["starts"].alias("start"), r["lengths"].alias("length"), r["periods"].alias("period")),
    )
    return (
        docs.withColumn(part, found(F.col(text)))
        .withColumns({"runs": zipped, "collapsed": F.col(f"{part}.collapsed")}).drop(part)
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of the runs and of the
    collapsed text. Of equally long runs the first counts, then the one with the smaller period."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    top = found.withColumn("longest", longest)
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
