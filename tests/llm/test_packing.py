"""Packed sequences: every token of every document lies in one piece, and sequences are full."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from encore.llm import packing

KIND = "doc_id long, text string, ids string, _coded int"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def plain(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]


def test_words_are_encoded_as_whole_texts_are(path, plain):
    draw = random.Random(2)
    texts = [None, "", " \n", "a'.s !'s DON'T <|endoftext|> Σας ≠ a≠b"]
    texts += ["".join(draw.choices("ab'tsΣİ̸̧=.,! \n\t\x1c \xa01½<|é中🙂-", k=40)) for _ in range(2000)]
    encoder = packing.Encoder(path)
    for _ in range(2):  # the second time from memory
        ids, edges = encoder.encode(texts)
        assert [ids[a:b].tolist() for a, b in pairwise(edges)] == [plain(t) for t in texts]


def _check(pieces, docs, plain, window):
    """All rules of packed pieces; docs: text by id."""
    of_document, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_document[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    assert of_document.keys() == docs.keys()
    for i, own in of_document.items():
        own.sort(key=lambda p: p.start)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert b"".join(p.ids for p in own) == np.array(plain(docs[i]), "<u4").tobytes()
        assert {p.doc_tokens for p in own} == {len(plain(docs[i]))}
    for own in of_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        total = sum(p.length for p in own)
        assert total <= window and total & (total - 1) == 0
    return of_sequence


def test_pieces_cover_all_documents(spark, path, plain, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 40)
    draw = random.Random(4)
    words = [[f"{t}{a}{b}" for a in "bdfg" for b in "aeiou"] for t in ("ka", "lo", "mi")]
    docs = {i: " ".join(draw.choices(words[i % 3], k=draw.choice([1, 30, 200]))) for i in range(400)}
    docs |= {400: None, 401: "", 402: " ".join(draw.choices(words[0], k=30_000)), 403: docs[3], 404: docs[3]}
    table = spark.createDataFrame([(i, t, "own", 1) for i, t in docs.items()], KIND).repartition(5)
    pieces = packing.pack(packing.encode(table, path), window=512).collect()
    sequences = _check(pieces, docs, plain, 512)
    # documents of one kind of words meet far more often than by chance
    mixed = [{p.doc_id % 3 for p in own} for own in sequences.values() if len(own) > 1 and max(p.doc_id for p in own) < 400]
    assert np.mean([len(kinds) == 1 for kinds in mixed]) > 0.5


def test_neighbours_come_first():
    texts = [np.array(t) for t in ([5, 6, 7, 2], [8, 9, 2], [5, 6, 2], [8, 9, 10, 2], [7, 2])]
    shard = packing.Shard(texts, np.array([0, 0, 0.01, 0, 0, 1, 1, 1, 1, 1, 1]), 3.0)
    assert np.argsort(-shard.scores(0), kind="stable")[:3].tolist() == [0, 2, 4]
    left = np.array([len(t) for t in texts])
    windows = list(packing.fill_windows(shard, left, 8, last=True))
    assert windows[0] == [(0, 4), (2, 3), (4, 1)] and windows[1][0] == (4, 1)
    assert left.sum() == 0


def test_no_documents_and_repeated_ids(spark, path):
    empty = spark.createDataFrame([], KIND)
    assert packing.pack(packing.encode(empty, path)).count() == 0
    rows = spark.createDataFrame([(1, "a b", "x", 1), (1, "a b", "x", 1), (None, None, None, None)], KIND)
    got = packing.pack(packing.encode(rows, path)).collect()
    assert sum(p.length for p in got) == 7 and {p.doc_id for p in got} == {1, None}
