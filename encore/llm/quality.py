"""Quality rules: rule statistics of each text, judged by an isolation forest.

Random splits isolate documents whose statistics are unlike the rest after few steps. The
forest is grown on a bounded sample of labelled documents; the path length under which a
document is dropped is set on the same labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import words as w
from encore.llm.tables import bounded_sample, new_name, read, text_udf

REPEAT_WINDOW = 8
#: Most labelled documents for each quality label that the forest and its threshold are fitted on.
SAMPLE_PER_LABEL = 2048
#: Longest text, in characters, that may enter that sample; it bounds what the driver receives.
SAMPLE_MAX_CHARS = 20_000
TREES = 100
TREE_ROWS = 256
#: Share of the good labelled documents that the threshold may drop.
GOOD_LOST = 0.01

_STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80
_BLANKS = " \t\n\x0b\x0c\r"


def _repeated_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [x for x in text.split("\n") if x.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def rule_statistics(texts: list[str | None]) -> pd.DataFrame:
    """Words, their characters, symbols, repeated lines, and words in windows found again."""
    out = []
    for part in w.chunks(texts):
        found = w.split(part, w.SPACED, fold=False)
        starts = w.inner_windows(found, REPEAT_WINDOW)
        text_of = found.text_of[starts]
        codes = w.window_codes(found.codes, REPEAT_WINDOW)[starts] ^ w.mix(text_of.astype(np.uint64))
        order = np.argsort(codes)
        same = codes[order][1:] == codes[order][:-1]
        again = np.zeros(len(codes), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        edges = np.zeros(len(found.codes) + 1, np.int64)
        edges[starts[again]] += 1
        edges[starts[again] + REPEAT_WINDOW] -= 1
        out.append(
            np.stack(
                [
                    np.diff(found.first),
                    found.bytes_per_text(_STARTS_CHAR[found.data] & w.SPACED[found.data]),
                    found.bytes_per_text(_SYMBOLS[found.data]),
                    [_repeated_lines(t) for t in part],
                    found.per_text(np.cumsum(edges)[:-1] > 0),
                ],
                axis=1,
            )
        )
    return pd.DataFrame(np.concatenate(out) if out else np.zeros((0, 5)), columns=_STATS).astype("int64")


def features(stats: pd.DataFrame) -> np.ndarray:
    """What the forest sees: characters a word and symbols a character. Length is no fault,
    and repetition is judged by the base rules."""
    chars = np.maximum(stats["word_chars"].to_numpy(), 1)
    return np.stack([chars / np.maximum(stats["n_words"], 1), stats["n_symbols"] / chars], axis=1)


def _usual_path(n: np.ndarray | int) -> np.ndarray:
    """Mean depth at which a random binary tree isolates one of n rows."""
    n = np.maximum(np.asarray(n, float), 1.0)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, np.where(n == 2, 1.0, 0.0))


@dataclass
class IsolationForest:
    """Trees as complete binary heaps: feature, split value, and path length where a branch ends."""

    feature: np.ndarray
    value: np.ndarray
    path: np.ndarray
    rows: int
    least: float = 0.0

    @classmethod
    def grow(cls, x: np.ndarray, seed: int = 7) -> IsolationForest:
        random = np.random.default_rng(seed)
        rows = min(TREE_ROWS, len(x))
        depth = max(1, int(np.ceil(np.log2(max(rows, 2)))))
        size = 2 ** (depth + 1)
        feature, value, path = np.zeros((TREES, size), int), np.full((TREES, size), np.inf), np.zeros((TREES, size))
        for t in range(TREES):
            todo = [(1, 0, x[random.choice(len(x), rows, replace=False)])]
            while todo:
                node, level, own = todo.pop()
                low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(x.shape[1]),) * 2
                if level == depth or not (high > low).any():
                    below = level + float(_usual_path(len(own)))
                    path[t, node] = below
                    if level < depth:  # everything goes left from here; the value is carried down
                        todo_down = 2 * node
                        while todo_down < size:
                            path[t, todo_down] = below
                            todo_down *= 2
                    continue
                f = random.choice(np.flatnonzero(high > low))
                cut = random.uniform(low[f], high[f])
                feature[t, node], value[t, node] = f, cut
                todo += [(2 * node, level + 1, own[own[:, f] <= cut]), (2 * node + 1, level + 1, own[own[:, f] > cut])]
        return cls(feature, value, path, rows)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Anomaly of each row, 0 to 1: high when few splits isolate it."""
        total = np.zeros(len(x))
        at_row = np.arange(len(x))
        levels = int(np.log2(self.feature.shape[1])) - 1
        for t in range(len(self.feature)):
            node = np.ones(len(x), int)
            for _ in range(levels):
                node = 2 * node + (x[at_row, self.feature[t, node]] > self.value[t, node])
            total += self.path[t, node]
        return 2.0 ** (-total / len(self.feature) / max(float(_usual_path(self.rows)), 1e-9))


def calibrate(scores: np.ndarray, good: np.ndarray) -> float:
    """The anomaly above which documents go: the cut that parts the labels best while it
    drops no more than GOOD_LOST of the good ones. Without both labels nothing goes."""
    if not good.any() or good.all():
        return 1.0
    cuts = np.unique(np.append(scores, 1.0))
    lost = (scores[good][:, None] > cuts).mean(0)
    caught = (scores[~good][:, None] > cuts).mean(0)
    gain = np.where(lost <= GOOD_LOST, caught - lost, -1.0)
    return float(cuts[np.flatnonzero(gain == gain.max())[-1]])


def base_failed(stats: pd.DataFrame) -> np.ndarray:
    return ((stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])).to_numpy()


def fit(docs: DataFrame, labels: DataFrame) -> tuple[IsolationForest | None, float]:
    """Forest and threshold from up to SAMPLE_PER_LABEL labelled documents of each quality.

    Rows are drawn from all labels; ids with several labels or texts count once.
    """
    chosen = bounded_sample(
        labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")),
        SAMPLE_PER_LABEL, "quality", "doc_id",
    )
    rows = (
        docs.filter(F.length("text") <= SAMPLE_MAX_CHARS)
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .orderBy("doc_id")
        .toPandas()
    )
    stats = rule_statistics(rows["text"].tolist())
    passed = ~base_failed(stats)
    if passed.sum() < 2:
        return None, 1.0
    x = features(stats[passed])
    forest = IsolationForest.grow(x)
    return forest, calibrate(forest.scores(x), rows["quality"].to_numpy()[passed] == 1)


def judge_quality(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """docs with the rule statistics, base_failed, anomaly and kept.

    A null text has no words and fails. Where no usable labels exist, every document that
    passes the base rules is kept. Columns of docs with these names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs.withColumn("text", F.col(text)), labels))
    kind = ", ".join(f"{c} long" for c in _STATS) + ", base_failed boolean, anomaly double, kept boolean"

    @text_udf(kind)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forest, most = model.value
        for texts in batches:
            stats = rule_statistics(texts.tolist())
            failed = base_failed(stats)
            anomaly = forest.scores(features(stats)) if forest else np.zeros(len(stats))
            yield stats.assign(base_failed=failed, anomaly=anomaly, kept=~failed & (anomaly <= most))

    found = new_name(docs, "_judged")
    out = docs.withColumn(found, judged(F.col(text)))
    names = [*_STATS, "base_failed", "anomaly", "kept"]
    return out.withColumns({c: F.col(found)[c] for c in names}).drop(found)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is fit for training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, read(spark, data_dir, "labels")).drop("text")
