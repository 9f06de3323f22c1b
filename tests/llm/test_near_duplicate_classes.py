"""Near-duplicate classes against a comparison of every two texts that share a shingle."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from encore.llm import near_duplicates
from tests.conftest import sf_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _shingles(text: str) -> set[tuple[str, ...]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    n = min(5, len(words))
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()


def test_classes_equal_those_of_all_pairs(spark):
    data = sf_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text").collect()}
    leader = {i: i for i in texts}

    def first(i):
        while leader[i] != i:
            i = leader[i]
        return i

    def link(a, b):
        a, b = sorted((first(a), first(b)))
        leader[b] = a

    sizes, holders, equal = {}, defaultdict(list), {}
    for i, text in sorted(texts.items()):
        if text is None:
            continue
        link(i, equal.setdefault(text, i))
        own = _shingles(text)
        sizes[i] = len(own)
        for j, both in Counter(j for s in own for j in holders[s]).items():
            if both >= near_duplicates.SIMILARITY * (sizes[i] + sizes[j] - both):
                link(i, j)
        for s in own:
            holders[s].append(i)
    got = {r.doc_id: r.class_id for r in near_duplicates.document_classes(spark, data).collect()}
    assert got == {i: first(i) for i in texts}


def test_texts_of_one_template_are_not_all_compared(spark, monkeypatch):
    # made-up texts: one template with three other words in each, and a closer variant of every tenth
    draw = random.Random(5)
    template = [f"word{k}" for k in range(150)]

    def varied(words, name, changes):
        return [f"{name}x{k}" if k in changes else word for k, word in enumerate(words)]

    texts = [varied(template, f"own{i}", draw.sample(range(150), 3)) for i in range(300)]
    texts += [varied(texts[i], f"late{i}", [draw.randrange(5, 145)]) for i in range(0, 300, 10)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    compared, stored = [], near_duplicates.stored

    def counting(df):
        out = stored(df)
        if out.columns == ["a", "b", "x", "y"]:
            compared.append(out.count())
        return out

    monkeypatch.setattr(near_duplicates, "stored", counting)
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}

    sets = [_shingles(text) for _, text in rows]
    want = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if want[i] != want[j] and len(sets[i] & sets[j]) >= near_duplicates.SIMILARITY * len(sets[i] | sets[j]):
                low, high = sorted((want[i], want[j]))
                want = [low if c == high else c for c in want]
    assert got == dict(enumerate(want))
    assert 30 <= sum(compared) < len(rows) ** 2 / 8
