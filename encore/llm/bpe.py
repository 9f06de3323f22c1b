"""Byte-level BPE: texts to token ids and back, by replaying the merges over a word list.

The distinct words of many texts are laid out once. An inverted index leads from each pair
of neighbouring tokens to the places where it stands, so that every merge, taken in the order
of the ranks, touches only the words that hold its pair and adds the pairs that arise there.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import words as w
from encore.llm.tables import new_name, read, text_udf

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How a text is cut into the words that are encoded one by one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a task remembers; the memory is emptied beyond that.
MEMORY_WORDS = 200_000
#: Characters whose words are laid out together.
CHUNK_CHARS = 3_000_000


class Merges:
    """Pairs of token ids that merge, and the id of the merged token; ids are ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.none = max(ranks.values()) + 1
        self.pairs = np.array(sorted(pairs), np.int64)
        self.into = np.array([*(pairs[p] for p in self.pairs.tolist()), self.none], np.int64)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the token that each pair merges into, or none."""
        pair = left << 32 | right
        k = np.searchsorted(self.pairs, pair)
        known = k < len(self.pairs)
        known[known] = self.pairs[k[known]] == pair[known]
        return self.into[np.where(known, k, -1)]


def replay_merges(words: list[bytes], merges: Merges) -> list[bytes]:
    """Token ids of each word, as little-endian 32-bit integers: all merges that occur, in rank order, over all words together."""
    sizes = np.array([len(x) for x in words], np.int64)
    ends = np.cumsum(sizes)
    n = int(ends[-1]) if len(words) else 0
    # one more token at the end stands before and after every word
    tokens = np.append(merges.bytes[np.frombuffer(b"".join(words), np.uint8)], merges.none)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[ends[sizes > 0] - 1] = n
    before[(ends - sizes)[sizes > 0]] = n
    places: dict[int, list[np.ndarray]] = defaultdict(list)
    todo: list[int] = []

    def index(left: np.ndarray) -> None:
        """Adds the pairs that begin at these places to the index."""
        left = left[(left < n) & (after[left] < n)]
        rank = merges.of(tokens[left], tokens[after[left]])
        left, rank = left[rank < merges.none], rank[rank < merges.none]
        order = np.argsort(rank, kind="stable")
        left, rank = left[order], rank[order]
        first = np.flatnonzero(np.diff(rank, prepend=-1))
        for r, own in zip(rank[first].tolist(), np.split(left, first[1:]), strict=False):
            if r not in places:
                heappush(todo, r)
            places[r].append(own)

    index(np.arange(n))
    while todo:
        rank = heappop(todo)
        at = np.unique(np.concatenate(places.pop(rank)))
        at = at[(tokens[at] >= 0) & (after[at] < n)]
        at = at[merges.of(tokens[at], tokens[after[at]]) == rank]  # others have lost a side since
        if not len(at):
            continue
        # of pairs that share a token, as in "aaa", the first, third, ... merge
        follows = np.append(False, after[at[:-1]] == at[1:])
        if follows.any():
            order = np.arange(len(at))
            at = at[(order - np.maximum.accumulate(np.where(follows, 0, order))) % 2 == 0]
        gone = after[at]
        tokens[at], tokens[gone] = rank, -1
        after[at] = after[gone]
        before[after[at]] = at
        index(np.unique(np.concatenate([before[at], at])))
    left = np.flatnonzero(tokens[:-1] >= 0)
    ids = tokens[left].astype("<u4").tobytes()
    edges = (4 * np.searchsorted(left, np.append(0, ends))).tolist()
    return [ids[a:b] for a, b in pairwise(edges)]


def _splitter(letter: str, number: str, white: str) -> str:
    """SPLIT with its character classes spelled out; apostrophes come after letters, which
    changes no match."""
    return (
        f" ?[{letter}]+| ?[{number}]+|'(?:s|t|re|ve|m|ll|d)| ?[^{white}{letter}{number}]+"
        f"|[{white}]+(?![^{white}])|[{white}]+"
    )


#: Texts of Latin-1 characters alone take the faster standard module.
_LATIN = re.compile(_splitter("A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"))
_ANY = regex.compile(_splitter(r"\p{L}", r"\p{N}", r"\p{White_Space}"))


def split_words(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _ANY.findall(text)
    return _LATIN.findall(text)


class Codec:
    """Encodes and decodes texts by a rank file; remembers the ids of words it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merges = Merges(ranks)
        self.tokens = np.empty(self.merges.none, object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> Codec:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        for part in w.chunks(texts, CHUNK_CHARS):
            cut = [split_words(t or "") for t in part]
            if len(self.known) > MEMORY_WORDS:
                self.known = {}
            new = list(set().union(*cut).difference(self.known))
            self.known.update(zip(new, replay_merges([x.encode() for x in new], self.merges), strict=True))
            out += [b"".join(map(self.known.__getitem__, own)) for own in cut]
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self.tokens[np.frombuffer(ids, "<u4")])


@lru_cache(1)
def _codec(name: str) -> Codec:
    return Codec.load(SparkFiles.get(name))


def _shared_codec(spark: SparkSession, ranks_path: str) -> str:
    spark.sparkContext.addFile(ranks_path)
    return os.path.basename(ranks_path)


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """docs with ids, each whole text's token ids as little-endian unsigned 32-bit integers, and
    decoded, the bytes that these ids stand for.

    No special tokens are recognised. A null or empty text has no ids. Columns of docs with these
    names are replaced. The rank file is sent to the executors; documents are not shuffled.
    """
    name = _shared_codec(docs.sparkSession, ranks_path)

    @text_udf("ids binary, decoded binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(name)
        for texts in batches:
            ids = codec.encode(texts.tolist())
            yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]}, dtype=object)
        codec.known = {}  # the process may stay idle for long

    both = new_name(docs, "_coded")
    coded = docs.withColumn(both, encoded(F.col(text)))
    return coded.withColumns({"ids": F.col(both)["ids"], "decoded": F.col(both)["decoded"]}).drop(both)


def decode(docs: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """docs with decoded: the bytes that stored ids stand for; none for null ids."""
    name = _shared_codec(docs.sparkSession, ranks_path)

    @text_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_codec(name).decode(i or b"") for i in batch], dtype=object)

    return docs.withColumn("decoded", decoded(F.col(ids)))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of tokens, and digests of its ids and of the decoded bytes."""
    coded = encode(docs.select("doc_id", "text"), ranks_path)
    return coded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return token_digests(read(spark, data_dir, "documents"), path)
