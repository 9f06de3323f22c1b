"""Language-model scores from an n-gram trie in Elias-Fano shards.

Texts are laid out in blocks of word numbers, each with its own word list. A block deals its
distinct n-grams, of one word up to ORDER, to the shards of the trie. A shard adds up what all
blocks learned and builds its level: for each context a pointer to its successors, the successors'
codes in order, and their quantised probabilities. It then looks up every block's n-grams, each
among the successors of its context, and sends the probabilities back.

N-grams are dealt by all their words, so the successors of a common word spread over all shards.
The number of shards grows with the corpus, and no n-gram is too rare to count. A token's
probability comes from all n-grams that end with it, the longer smoothed with the shorter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import words as w
from encore.llm.tables import read, stored

ORDER = 3
#: A context of n tokens counts the shorter one like a * n ** b tokens, as kinds of successors grow;
#: a and b for contexts of one word and of two.
BACK_OFF = ((4.0, 0.8), (1.0, 0.85))
BLOCK_CHARS = 8_000_000
#: Tokens of the corpus for each shard of a level.
SHARD_TOKENS = 4_000_000
#: Bits that tell contexts in a shard apart, and successors of one context.
CONTEXT_BITS, WORD_BITS = 18, 22
#: Steps of a quantised probability from one power of two to the next.
STEPS = 8
END = np.uint64(0xE5D0F7E47)

#: Places of the ones in each byte.
_ONES = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int8), axis=1, kind="stable")


class EliasFano:
    """A rising list of integers: low bytes as they are, high parts as steps in a bit row."""

    def __init__(self, values: np.ndarray):
        n, most = len(values), int(values[-1]) if len(values) else 0
        self.low_bytes = max(0, round((most // max(n, 1)).bit_length() / 8))
        shift = 8 * self.low_bytes
        self.low = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, : self.low_bytes]
        bits = np.zeros(n + (most >> shift) + 1, np.uint8)
        bits[(values >> shift) + np.arange(n)] = 1
        self.high = np.packbits(bits)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.high), dtype=np.int64))[:-1]

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, i, side="right") - 1
        place = byte * 8 + _ONES[self.high[byte], i - self.before[byte]]
        return (place - i) << 8 * self.low_bytes | _whole(self.low[i])

    @staticmethod
    def unpack(low: bytes, high: bytes, n: int) -> np.ndarray:
        """All n values of a list by its parts."""
        rest = np.frombuffer(low, np.uint8).reshape(n, -1)
        steps = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))
        return (steps - np.arange(n)) << 8 * rest.shape[1] | _whole(rest)


def _whole(low: np.ndarray) -> np.ndarray:
    out = np.zeros((len(low), 8), np.uint8)
    out[:, : low.shape[1]] = low
    return out.view("<i8").ravel()


class Level:
    """One level of a trie's shard: n-grams, by context and last word, with their probabilities."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.pointers = EliasFano(np.searchsorted(grams >> WORD_BITS, np.arange((1 << CONTEXT_BITS) + 1)))
        self.words = (grams & ((1 << WORD_BITS) - 1)).astype(np.uint32)
        self.chances = quantised(counts)

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Quantised probabilities of n-grams in rising order; 0 for unknown ones."""
        contexts, word = grams >> WORD_BITS, (grams & ((1 << WORD_BITS) - 1)).astype(np.uint32)
        first = np.flatnonzero(np.diff(contexts, prepend=-1))
        size = np.diff(first, append=len(grams))
        low, end = (np.repeat(self.pointers[contexts[first] + k], size) for k in (0, 1))
        high = end.copy()
        # halves each context's range of successors until the first one not below the word is left
        going = np.flatnonzero(low < high)
        while len(going):
            middle = (low[going] + high[going]) >> 1
            below = self.words[middle] < word[going]
            low[going[below]] = middle[below] + 1
            high[going[~below]] = middle[~below]
            going = going[low[going] < high[going]]
        out = np.zeros(len(grams), np.uint8)
        some = np.flatnonzero(low < end)
        some = some[self.words[low[some]] == word[some]]
        out[some] = self.chances[low[some]]
        return out


def quantised(counts: np.ndarray) -> np.ndarray:
    """The logarithm of each n-gram's share of all tokens in equal steps, from one token on; 0: none."""
    return np.where(counts > 0, np.rint(STEPS * np.log2(np.maximum(counts, 1))) + 1, 0).clip(0, 255).astype(np.uint8)


def tokens_of(chances: np.ndarray) -> np.ndarray:
    """Quantised probabilities times the number of all tokens."""
    return np.where(chances > 0, 2.0 ** ((chances.astype(float) - 1) / STEPS), 0)


def _pack(values: np.ndarray) -> bytes:
    """Numbers below 2**32; equal bytes of all numbers together pack best."""
    return zlib.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for about BLOCK_CHARS characters: documents, their sizes, word numbers, words."""
    number = TaskContext.get().partitionId() << 32
    held: list[tuple[pd.DataFrame, np.ndarray, np.ndarray]] = []
    chars = 0
    for batch in batches:
        at = 0
        for part in w.chunks(batch["text"].tolist()):
            found = w.split(part, w.SPACED, fold=True)
            rows = batch[["doc_id", "learn"]].iloc[at : at + len(part)]
            held.append((rows, np.insert(found.codes, found.first[1:], END), np.diff(found.first) + 1))
            at += len(part)
            chars += len(found.data)
            if chars >= BLOCK_CHARS:
                yield _block(number, *zip(*held, strict=True))
                held, chars, number = [], 0, number + 1
    if held:
        yield _block(number, *zip(*held, strict=True))


def _block(number: int, rows: tuple[pd.DataFrame], codes: tuple[np.ndarray], sizes: tuple[np.ndarray]) -> pd.DataFrame:
    rows, codes, sizes = pd.concat(rows), np.concatenate(codes), np.concatenate(sizes)
    unique, numbers, counts = np.unique(codes, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), "<u4")
    rank[order] = np.arange(len(order))
    learn = np.repeat(rows["learn"].to_numpy(bool), sizes)
    numbers = rank[numbers]
    return pd.DataFrame(
        {
            "block": [number],
            "doc_ids": [rows["doc_id"].tolist()],
            "learn": [rows["learn"].tolist()],
            "sizes": [sizes.tolist()],
            "numbers": [_pack(numbers)],
            "words": [unique[order].tobytes()],
            "n_learned": [int(learn.sum())],
        }
    )


_BLOCK = (
    "block long, doc_ids array<string>, learn array<boolean>, sizes array<long>, numbers binary, words binary,"
    " n_learned long"
)


def _tokens(row: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number of each token, the token's place in its text, and all sizes."""
    numbers = _unpack(row.numbers)
    sizes = np.array(row.sizes, np.int64)
    return numbers, np.arange(len(numbers)) - np.repeat(np.cumsum(sizes) - sizes, sizes), sizes


def _width(level: int, shards: int) -> int:
    """How many codes of n-grams a shard spans. Words keep 63 bits, so that no two are taken for one."""
    return -(-(1 << 63) // shards) if level == 0 else 1 << (CONTEXT_BITS + WORD_BITS)


def _levels(words: np.ndarray, numbers: np.ndarray, place: np.ndarray, shards: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each level the codes of a block's distinct n-grams in order (shard, context, last word),
    the tokens that end one, and which one."""
    codes = (words >> np.uint64(1)).astype(np.int64)
    order = np.argsort(codes)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    yield codes[order], np.arange(len(numbers)), rank[numbers]
    own = last = w.mix(words)[numbers]
    for level in range(1, ORDER):
        at = np.flatnonzero(place >= level)
        context, word = own[at - 1], last[at]
        both = w.mix(context + w.mix(word))
        grams = (
            (both % np.uint64(shards)) << np.uint64(CONTEXT_BITS + WORD_BITS)
            | context >> np.uint64(64 - CONTEXT_BITS) << np.uint64(WORD_BITS)
            | word >> np.uint64(64 - WORD_BITS)
        )
        grams, which = np.unique(grams.astype(np.int64), return_inverse=True)
        yield grams, at, which
        own = np.zeros(len(numbers), np.uint64)
        own[at] = both


_CELL = "block long, level int, shard int, n int, low binary, high binary, counts binary"
_ANSWER = "block long, level int, shard int, found binary, kinds long, once long"


def _cells(shards: int):
    """For each block, level and shard the n-grams, and how often each was learned."""

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                numbers, place, sizes = _tokens(row)
                learn = np.repeat(np.array(row.learn, bool), sizes)
                for level, (grams, at, which) in enumerate(_levels(np.frombuffer(row.words, np.uint64), numbers, place, shards)):
                    counts, width = np.bincount(which, learn[at], len(grams)), _width(level, shards)
                    cut = [0, *np.searchsorted(grams, [k * width for k in range(1, shards)]).tolist(), len(grams)]
                    rows = []
                    for shard, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)):
                        if a < b:
                            held = EliasFano(grams[a:b] - shard * width)
                            rows.append((row.block, level, shard, b - a, held.low.tobytes(), held.high.tobytes(), _pack(counts[a:b])))
                    yield pd.DataFrame(rows, columns=[c.split()[0] for c in _CELL.split(", ")])

    return dealt


def _answers(cells: pd.DataFrame) -> pd.DataFrame:
    """What the shard of a level knows of each block's n-grams: the counts of words, the quantised
    probabilities of longer n-grams. Also its number of words, and of those learned once."""
    level = cells["level"].iat[0]

    def grams(k: int) -> np.ndarray:
        return EliasFano.unpack(cells["low"].iat[k], cells["high"].iat[k], cells["n"].iat[k])

    # cells are added up as they come, so n-grams that many blocks hold take no more room
    known, total = np.zeros(0, np.int64), np.zeros(0)
    keys, counts, waiting = [], [], 0
    for k in range(len(cells)):
        count = _unpack(cells["counts"].iat[k])
        keys.append(grams(k)[count > 0])
        counts.append(count[count > 0])
        waiting += len(keys[-1])
        if waiting > max(len(known), 1 << 20) or k == len(cells) - 1:
            known, which = np.unique(np.concatenate([known, *keys]), return_inverse=True)
            total = np.bincount(which, np.concatenate([total, *counts]), len(known))
            keys, counts, waiting = [], [], 0
    out = cells[["block", "level", "shard"]].copy()
    if level == 0:
        known, total = np.append(known, -1 << 63), np.append(total, 0)  # the last is no word's code

        def counted(own: np.ndarray) -> np.ndarray:
            at = np.searchsorted(known[:-1], own)
            return np.where(known[at] == own, total[at], 0)

        out["found"] = [_pack(counted(grams(k))) for k in range(len(cells))]
    else:
        trie = Level(known, total)
        out["found"] = [zlib.compress(trie.find(grams(k)).tobytes(), 1) for k in range(len(cells))]
    return out.assign(kinds=int((total > 0).sum()), once=int((total == 1).sum()))


def _chances(row: pd.Series, answers: pd.DataFrame, shards: int, tokens: int, once: int) -> tuple[np.ndarray, np.ndarray]:
    """The count of each token's word in a block, and the token's probability. Words never seen
    share what words seen once take."""
    numbers, place, _ = _tokens(row)
    new = max(once, 1) / (tokens + 1)
    for level, (_, at, which) in enumerate(_levels(np.frombuffer(row.words, np.uint64), numbers, place, shards)):
        found = answers.loc[answers["level"] == level].sort_values("shard")["found"]
        if level == 0:
            count = held = np.concatenate([_unpack(x) for x in found]).astype(float)[which]
            chance = np.where(count > 0, count / max(tokens, 1) * (1 - new), new)
        elif len(found):
            context = held[at - 1]
            own = np.frombuffer(b"".join(map(zlib.decompress, found)), np.uint8)
            both = np.minimum(tokens_of(own)[which], context)
            factor, power = BACK_OFF[level - 1]
            shorter = factor * np.maximum(context, 1) ** power
            chance[at] = (both + shorter * chance[at]) / (context + shorter)
            held = np.zeros(len(numbers))
            held[at] = both
    return count, chance


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row of docs.

    The counts come from all rows for which learn holds. Tokens are runs without white space,
    A-Z in lower case, and one end a text; a null text is an end alone. base_score is the sum of
    log10((c + 1) / (N + V + 1)) over the tokens, for a token's count c among N tokens of V kinds;
    score is the trie's log10 probability, whose n-grams are exact to a sixteenth of a power of two. Other columns of docs are left out.
    """
    rows = docs.select(F.col("doc_id").cast("string"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = stored(rows.mapInPandas(_blocks, _BLOCK))
    total = blocks.agg(F.sum("n_learned")).first()[0] or 0
    shards = -(-max(total, 1) // SHARD_TOKENS)
    answers = stored(
        blocks.select("block", "numbers", "words", "sizes", "learn").mapInPandas(_cells(shards), _CELL)
        .groupBy("level", "shard").applyInPandas(_answers, _ANSWER)
    )
    of_shard = answers.filter("level = 0").groupBy("shard").agg(F.max("kinds").alias("kinds"), F.max("once").alias("once"))
    distinct, once = (n or 0 for n in of_shard.agg(F.sum("kinds"), F.sum("once")).first())

    def scored(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        sizes = np.array(row.sizes, np.int64)
        c, chance = _chances(row, found, shards, total, once)
        edges = np.append(0, np.cumsum(sizes))

        def summed(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, edges[:-1])

        return pd.DataFrame(
            {
                "doc_id": list(row.doc_ids),
                "n_tokens": sizes,
                "n_known": summed((c > 0).astype(np.int64)),
                "train_tokens": total,
                "base_score": summed(np.log10((c + 1) / (total + distinct + 1))),
                "score": summed(np.log10(chance)),
            }
        )

    return (
        blocks.select("block", "doc_ids", "sizes", "numbers", "words").groupBy("block")
        .cogroup(answers.select("block", "level", "shard", "found").groupBy("block"))
        .applyInPandas(scored, "doc_id string, n_tokens long, n_known long, train_tokens long, base_score double, score double")
        .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of the ids is held out of the counts."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(read(spark, data_dir, "documents").select("doc_id", "text"), ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *scores.columns[1:])
