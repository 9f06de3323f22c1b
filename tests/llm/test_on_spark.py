"""Text operators on Spark: nulls, repeated rows, empty tables, clashing column names."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import decontaminate, language, lines, lm, near_duplicates, pii, quality, secrets

KIND = "doc_id long, text string, lang string, items string, spans string"
LONG = " ".join(f"word{i} and" for i in range(60))
TEXTS = [LONG, LONG, LONG + " end", "something else is written in this other text", None, "", "x"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "own", "own") for i, t in enumerate([*TEXTS, LONG])], KIND)


def test_classes_of_near_duplicates(spark, docs):
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 7: 0, 3: 3, 4: 4, 5: 5, 6: 6}
    assert sorted(r.doc_id for r in near_duplicates.keep_one_of_each(docs).collect()) == [0, 3, 4, 5, 6]


def test_a_passage_repeated_often_hides_no_near_duplicate(spark):
    base, passage = _words(7, 500), _words(8, 12)
    rows = [(1, f"{base} {passage}"), (2, f"{base} {' '.join([passage] * 300)}"), (3, _words(9, 500))]
    got = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {1: 1, 2: 1, 3: 3}


def test_recurring_lines_go_and_copies_stay(spark):
    rows = [(i, f"All rights reserved by us.\nA {'x' * (i + 7)} text {chr(192 + i)} of its own") for i in range(80)]
    got = lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.n_dropped == 1 and "rights" not in r.text and "own" in r.text for r in got)
    copies = spark.createDataFrame([(i, LONG) for i in range(30)] + [(99, None)], "doc_id long, text string")
    assert {r.n_dropped for r in lines.drop_recurring_lines(copies).collect()} == {0}


def _words(seed, n):
    return " ".join(f"{chr(97 + x % 26)}{chr(97 + x // 26 % 26)}{chr(97 + x // 676)}" for x in np.random.default_rng(seed).integers(0, 17576, n))


def test_lines_recur_by_unlike_texts_alone(spark):
    # made-up texts: a common line in few unlike texts, one of which has many copies and near copies
    line, own = "All rights reserved by us.", "Read this story in full length."
    unlike = [f"{line}\n{_words(k, 60)}" for k in range(12)]
    near = [f"{line}\n{own}\n{_words(99, 150)} {_words(100 + k, 3)}" for k in range(150)]
    texts = [*unlike, *near, *[unlike[0]] * 300]
    got = lines.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.n_dropped == 1 and line not in r.text for r in got)
    assert all(own in r.text for r in got if 12 <= r.doc_id < 162)


def test_long_passages_recur_in_two_unlike_texts(spark):
    # made-up texts: two share a passage, two others are near copies with a long line of their own
    passage, short, line = _words(1, 55), _words(2, 20), _words(3, 55)
    texts = [f"{_words(10 + k, 90)}\n{passage}\n{short}" for k in range(2)] + [f"{line}\n{_words(4, 90)} {k}th" for k in range(2)]
    got = {r.doc_id: r for r in lines.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[k].n_dropped for k in range(4)] == [1, 1, 0, 0]
    assert passage not in got[0].text and short in got[0].text


def test_personal_data_and_its_labels(spark):
    # made-up people and numbers for the test
    rows = [(i, f"é a{i}@b.org Phone: +1 234 567 890{i} phone: AB12345{i}") for i in range(6)] + [(9, None), (10, "")]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == [("email", 2, 10), ("phone", 18, 33), ("identifier", 41, 49)]
    assert got[9] == got[10] == []


def test_scores_count_all_texts(spark, docs):
    got = {r.doc_id: r for r in lm.score_texts(docs, F.lit(True)).collect()}
    assert got[4].n_tokens == got[5].n_tokens == 1 and got[0].n_tokens == 121
    assert got[0].n_known == 121 and got[0].score > got[0].base_score


def test_rare_word_sequences_count_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(lm, "SHARD_TOKENS", 30_000)
    draw = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in draw.zipf(1.3, 400) % 5000) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    got = {r.doc_id: r for r in lm.score_texts(rows, F.col("doc_id") >= 20).collect()}
    grams, after = Counter(), defaultdict(Counter)
    for text in texts[20:]:
        own = (*text.split(), None)
        grams.update(own)
        for n in (1, 2):
            for k in range(n, len(own)):
                after[own[k - n : k]][own[k]] += 1
    total, once = sum(grams.values()), sum(n == 1 for n in grams.values())
    new = once / (total + 1)
    for i in (0, 7, 19, 20, 299):
        own, expected = (*texts[i].split(), None), 0.0
        base = sum(math.log10((grams[word] + 1) / (total + len(grams) + 1)) for word in own)
        for k, word in enumerate(own):
            chance = grams[word] / total * (1 - new) if grams[word] else new
            for n, (factor, power) in zip(range(1, k + 1), lm.BACK_OFF, strict=False):
                seen = after.get(own[k - n : k], Counter())
                shorter = factor * max(seen.total(), 1) ** power
                chance = (seen[word] + shorter * chance) / (seen.total() + shorter)
            expected += math.log10(chance)
        assert got[i].base_score == pytest.approx(base)
        assert got[i].n_known == sum(grams[word] > 0 for word in own)
        # a quantised probability is off by a sixteenth of a power of two at most
        assert abs(got[i].score - expected) < len(own) * math.log10(2) / 16
        assert got[i].score == pytest.approx(expected, rel=0.005)


def test_clashing_names_and_empty_tables(spark, docs):
    empty, bench = docs.limit(0), spark.createDataFrame([(1, LONG), (2, None)], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r["items"] for r in decontaminate.find_benchmark_passages(docs, bench).collect()}
    assert found[0] == [1] and found[3] == [] and found[4] == []
    model = language.fit(docs)
    for run in (
        lambda d: language.identify_language(d, model),
        lambda d: quality.judge_quality(d, labels),
        secrets.find_secrets,
        pii.find_personal_data,
        lines.drop_recurring_lines,
        near_duplicates.duplicate_classes,
        lambda d: decontaminate.find_benchmark_passages(d, bench.limit(0)),
        lambda d: lm.score_texts(d, F.lit(True)),
    ):
        assert run(docs).count() == docs.count()
        assert run(empty).count() == 0
