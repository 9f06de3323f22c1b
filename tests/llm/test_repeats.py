"""Runs of repeating words, against a comparison of all words with all later ones."""

from __future__ import annotations

import random

import numpy as np

from encore.llm import repeats


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            smaller = (all(words[k] == words[k + p] for k in range(i, j + q - p)) for p in range(1, q))
            if j + q - i >= max(6, 4 * q) and not any(smaller):
                found.append((i, j + q - i, q))
            i = max(i + 1, j)
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(x for i, x in enumerate(words) if i not in gone)


def _text(draw: random.Random) -> list[str]:
    words = []
    for _ in range(draw.randint(0, 8)):
        if draw.random() < 0.5:
            period = [draw.choice("abç"[: draw.randint(1, 3)]) for _ in range(draw.randint(1, 40))]
            words += (period * 10)[: int(len(period) * draw.uniform(2, 9))]
        else:
            words += draw.choices("abcdefgh"[: draw.randint(1, 8)], k=draw.randint(0, 60))
    return words


def test_all_runs_are_found():
    draw = random.Random(1)
    texts = [_text(draw) for _ in range(400)]
    got = repeats.runs_of_texts([draw.choice([" ", "\n ", "\t"]).join(x) for x in texts])
    for words, row in zip(texts, got.itertuples(), strict=True):
        runs = plain_runs(words)
        assert list(zip(row.starts.tolist(), row.lengths.tolist(), row.periods.tolist(), strict=True)) == runs
        assert row.collapsed == plain_collapse(words, runs)


def test_a_long_text_is_one_run():
    own = [f"w{i}" for i in range(50_000)]
    row = repeats.runs_of_texts([" ".join(own * 5), None]).iloc[0]
    assert (row.starts.tolist(), row.lengths.tolist(), row.periods.tolist()) == ([0], [250_000], [50_000])
    assert row.collapsed == " ".join(own)


def test_odd_rows_on_spark(spark):
    rows = [(1, None, 7), (1, None, 7), (2, "", 7), (3, " \n ", 7), (4, "a b " * 4, 7), (None, "x " * 6 + "y", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _found int")
    got = repeats.collapse_runs(docs).collect()
    assert [r.collapsed for r in got] == ["", "", "", "", "a b", "x y"]
    assert [[tuple(x) for x in r.runs] for r in got] == [[], [], [], [], [(0, 8, 2)], [(0, 6, 1)]]
    assert {r._found for r in got} == {7}
    assert repeats.collapse_runs(docs.limit(0)).count() == 0
    report = {r.doc_id: r for r in repeats.run_report(docs).collect()}
    assert (report[4].n_runs, report[4].start, report[4].length, report[4].period, report[4].exponent_milli) == (1, 0, 8, 2, 4000)
    assert report[1].n_runs == 0 and report[1].start is None and report[1].exponent_milli is None
    assert report[1].runs_sha256 == report[2].collapsed_sha256
    assert np.isin([r.n_runs for r in report.values()], [0, 1]).all()
