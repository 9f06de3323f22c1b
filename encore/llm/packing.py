"""Training sequences of similar documents, packed without padding.

Documents with similar words are brought together and split into shards. Each shard has its own
inverted index with BM25 weights, whose word statistics come from all documents. A seed document
takes the unused neighbours that the index ranks first until its window is full. The last one is
cut there, and its rest is the next seed. Documents that don't fill a window move on to the next
shard; the last ones of a task fill windows whose lengths are powers of two.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import words as w
from encore.llm.tables import new_name, read, stored, text_udf

TOKENIZER_FILE = "word_bpe_49k.json"
WINDOW = 4096
#: Stands after each document.
END = 2
#: Documents that are searched together for neighbours.
SHARD_DOCUMENTS = 1000
#: How soon repetitions of a token count less, and how much long documents do.
K1, B = 1.2, 0.75
#: Words whose ids a task remembers; the memory is emptied beyond that.
MEMORY_WORDS = 1_500_000
#: Characters that are encoded together.
CHUNK_CHARS = 1_000_000


class Encoder:
    """Token ids of texts. Parts of a text that the tokenizer never joins are encoded once and
    remembered by their hash: words, and the punctuation around them."""

    marks = np.isin(np.arange(256), np.frombuffer(b'!"#$%&()*+,-./:;<=>?@[]^_`{|}~', np.uint8))

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._forget()

    def _forget(self) -> None:
        self.codes = np.zeros(0, np.uint64)  # in order
        self.first = self.sizes = np.zeros(0, np.int64)  # where a word's ids lie
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, codes: np.ndarray, words: list[str]) -> None:
        """Adds words by their codes, which are in order."""
        coded = [c.ids for c in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.array([len(c) for c in coded], np.int64)
        at = np.searchsorted(self.codes, codes)
        self.codes = np.insert(self.codes, at, codes)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.append(self.ids, np.array([i for c in coded for i in c], np.uint32))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, an end token after each, and where each text begins; one more at the end."""
        if len(self.codes) > MEMORY_WORDS:
            self._forget()
        words = w.split(texts, w.SPACED, fold=True, marks=self.marks)
        own, codes = pd.factorize(words.codes)
        at = np.zeros(len(codes), np.int64)
        at[own] = np.arange(len(own))  # a place of each word
        new = np.flatnonzero(~np.isin(codes, self.codes, assume_unique=True))
        new = new[np.argsort(codes[new])]
        spans = zip(words.starts[at[new]].tolist(), words.ends[at[new]].tolist(), strict=True)
        self._learn(codes[new], [words.data[a:b].tobytes().decode() for a, b in spans])
        known = np.searchsorted(self.codes, codes)
        first, sizes = self.first[known][own], self.sizes[known][own]
        upto = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(first - upto[:-1], sizes) + np.arange(upto[-1])]
        edges = upto[words.first]
        return np.insert(ids, edges[1:], END), edges + np.arange(len(edges))


@lru_cache(1)
def _encoder(name: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Encoder(SparkFiles.get(name))


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """docs with ids: each whole text's token ids and the end token, as little-endian unsigned
    32-bit integers, and kin, two numbers that documents are the likelier to share the more tokens
    they share. A null or empty text is the end token alone. Columns of docs with these names are
    replaced. The tokenizer's file is sent to the executors."""
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    @text_udf("ids binary, kin array<long>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ids, kin = [], []
            for part in w.chunks(texts.tolist(), CHUNK_CHARS):
                flat, edges = _encoder(name).encode(part)
                codes = w.mix(np.arange(int(flat.max()) + 1, dtype=np.uint64))
                least = [np.minimum.reduceat(c[flat], edges[:-1]).view(np.int64) for c in (codes, w.mix(codes))]
                kin += np.stack(least, axis=1).tolist()
                ids += [flat[a:b].astype("<u4").tobytes() for a, b in pairwise(edges.tolist())]
            yield pd.DataFrame({"ids": ids, "kin": kin}, dtype=object)

    both = new_name(docs, "_coded")
    coded = docs.withColumn(both, encoded(F.col(text)))
    return coded.withColumns({"ids": F.col(both)["ids"], "kin": F.col(both)["kin"]}).drop(both)


def _tokens_of_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each token of the task's documents, how many hold it."""
    counts = np.zeros(1, np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            own = pd.unique(np.frombuffer(ids, "<u4"))
            if (most := int(own.max())) >= len(counts):
                counts = np.append(counts, np.zeros(most + 1 - len(counts), np.int64))
            counts[own] += 1
    token = np.flatnonzero(counts)
    yield pd.DataFrame({"token": token, "n": counts[token]})


class Shard:
    """An inverted index of some documents, by token."""

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        self.n = len(texts)
        sizes = np.array([len(t) for t in texts])
        every = np.concatenate(texts).astype(np.int64) << 32 | np.repeat(np.arange(self.n), sizes)
        entries, times = np.unique(every, return_counts=True)
        token, self.holder = entries >> 32, entries & 0xFFFFFFFF
        self.weight = rarity[token] * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes[self.holder] / mean_length))
        self.first = np.searchsorted(token, np.arange(len(rarity) + 1))
        by_holder = np.argsort(self.holder, kind="stable")
        self.kinds = np.split(token[by_holder], np.cumsum(np.bincount(self.holder, minlength=self.n))[:-1])

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document for the tokens of one of them."""
        own = self.kinds[seed]
        at, sizes = self.first[own], self.first[own + 1] - self.first[own]
        entries = np.repeat(at - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.holder[entries], self.weight[entries], self.n)

    def keep(self, unused: np.ndarray) -> None:
        """Takes all other documents out of the index."""
        kept = unused[self.holder]
        self.first = np.append(0, np.cumsum(kept))[self.first]
        self.holder, self.weight = self.holder[kept], self.weight[kept]


def fill_windows(shard: Shard, left: np.ndarray, window: int, last: bool) -> Iterator[list[tuple[int, int]]]:
    """Windows as lists of a document and how many of its tokens to take next.

    left: the tokens each document still has, brought up to date. Stops when they don't fill a
    window; if last, they fill windows whose lengths are powers of two.
    """
    seed, indexed = None, shard.n
    while (total := int(left.sum())) >= (1 if last else window):
        room = min(window, 1 << total.bit_length() - 1)
        if seed is None:
            seed = int(left.argmax() if last else (left > 0).argmax())
        if left[seed] >= room:
            taken = [(seed, room)]
        else:
            unused = np.flatnonzero(left)
            if len(unused) < indexed * 3 // 4:
                shard.keep(left > 0)
                indexed = len(unused)
            scores = shard.scores(seed)
            scores[seed] = np.inf
            order = unused[np.argsort(-scores[unused], kind="stable")]
            upto = np.cumsum(left[order])
            cut = int(np.searchsorted(upto, room))
            taken = [*zip(order[:cut].tolist(), left[order[:cut]].tolist(), strict=True)]
            taken.append((int(order[cut]), room - int(upto[cut] - left[order[cut]])))
        for d, n in taken:
            left[d] -= n
        seed = taken[-1][0] if left[taken[-1][0]] else None
        yield taken


def pack(coded: DataFrame, key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Pieces of documents, each with its place in a training sequence.

    coded: rows with ids and kin, as encode gives them. Returns for each piece the key, start (the
    document's tokens before it), length, ids (its tokens), doc_tokens, sequence_id and offset (the
    sequence's tokens before it). All sequences have window tokens, but for up to log2(window) of
    each task, whose lengths are smaller powers of two. Every row is packed, repeated ones too; other
    columns are left out. Documents are dealt to tasks by a range of kin, so a task's load doesn't depend
    on how alike they are.
    """
    coded = stored(coded.select(F.col(key).alias("key"), "ids", "kin"))
    documents, tokens = coded.agg(F.count("*"), F.sum(F.length("ids") / 4)).first()
    counts = coded.select("ids").mapInPandas(_tokens_of_documents, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = counts.toPandas()  # at most a row for each token of the vocabulary
    holders = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 1)
    holders[counts["token"]] = counts["n"]
    rarity = coded.sparkSession.sparkContext.broadcast(np.log1p((documents - holders + 0.5) / (holders + 0.5)))
    mean_length = (tokens or 0) / max(documents, 1)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 33
        held = pd.DataFrame({"key": [], "ids": [], "start": []})
        for rows, last in _shards(batches):
            rows = pd.concat([held, rows.assign(start=0)[["key", "ids", "start"]]], ignore_index=True)
            texts = [np.frombuffer(i, "<u4") for i in rows["ids"]]
            sizes, start = np.array([len(t) for t in texts]), rows["start"].to_numpy(np.int64)
            left = sizes - start
            pieces = []
            for taken in fill_windows(Shard(texts, rarity.value, mean_length), left, window, last):
                offset = 0
                for d, n in taken:
                    pieces.append((d, start[d], n, texts[d][start[d] : start[d] + n].tobytes(), sizes[d], sequence, offset))
                    start[d] += n
                    offset += n
                sequence += 1
            out = pd.DataFrame(pieces, columns=["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            yield out.assign(key=rows["key"].to_numpy()[out["key"].to_numpy(int)])
            held = rows.assign(start=start)[left > 0]

    kind = f"key {coded.schema['key'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    near = coded.repartitionByRange(F.col("kin")[0], F.col("kin")[1], "key").sortWithinPartitions("kin", "key")
    return near.select("key", "ids").mapInPandas(packed, kind).withColumnRenamed("key", key)


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, bool]]:
    """A task's rows in shards, and whether a shard is the last."""
    parts = (b.iloc[i : i + SHARD_DOCUMENTS] for b in batches for i in range(0, len(b), SHARD_DOCUMENTS))
    before = None
    for part in parts:
        if before is not None:
            yield before, False
        before = part
    if before is not None:
        yield before, True


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where the pieces of all documents lie in the packed sequences, with a checksum of their tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack(encode(read(spark, data_dir, "documents").select("doc_id", "text"), path))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
