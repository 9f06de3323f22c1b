"""Near-duplicate texts: ProbMinHash signatures, banding, and an exact check of candidates.

A text's elements are its shingles of five words, weighted by how often they occur. Each
element arrives at random registers at exponential intervals, the sooner the heavier it is; a
register keeps who came first, and an element stops once it is later than all registers. Two
texts agree in a register with the probability of their weighted similarity. Texts that agree
in a band of registers are candidates; pairs whose shingle sets are alike enough are linked. As
sets ignore how often a shingle occurs, a second signature weighs all of them the same, and texts
are candidates if they agree in a band of either.

Pairs within a band are not listed. The member that meets most texts in all of its bands leads a band,
so similar texts have few leaders, from the middle of their group. Every member is compared with its
leaders. Texts that differ from a leader in few shingles are then linked through it; any other two
that are alike must share some of the shingles in which they differ from their leader, the rarest
ones among them. Only texts that meet in one of these are compared, so large groups made from one
template need no comparison of all their members, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import words as w
from encore.llm.tables import new_name, read, stored, text_id, text_udf

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_REGISTERS = 4
REGISTERS = BANDS * BAND_REGISTERS
#: Shingles are counted in so many cells to tell rare ones; those that share a cell count together.
CELLS = 1 << 21
#: Candidates that agree in a lower share of registers are not compared; the share is within
#: 0.05 of the similarity for two of three pairs.
LEAST_AGREEMENT = 0.6


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, code and count of every distinct shingle. A text of fewer words is one shingle."""
    found = w.split(texts, w.ALNUM, fold=True)
    starts = w.inner_windows(found, SHINGLE_WORDS)
    codes, text_of = w.window_codes(found.codes, SHINGLE_WORDS)[starts], found.text_of[starts]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(np.diff(found.first) == n)
        if len(short):
            whole = found.codes[found.first[short][:, None] + np.arange(n)]
            codes = np.append(codes, w.window_codes(whole.ravel(), n)[::n])
            text_of = np.append(text_of, short)
    _, at, counts = np.unique(codes ^ w.mix(text_of.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    return text_of[at], codes[at], counts


def first_arrivals(text_of: np.ndarray, codes: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """For each text and register the code of the element that arrives first."""
    first = np.full(texts * REGISTERS, np.inf)
    who = np.zeros(texts * REGISTERS, np.uint64)
    state, time = w.mix(codes), np.zeros(len(codes))
    while len(codes):
        state = w.mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weights
        at = text_of * REGISTERS + (w.mix(state) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        who[at[won]] = codes[won]
        going = time < first.reshape(texts, REGISTERS).max(1)[text_of]
        text_of, codes, weights, state, time = (x[going] for x in (text_of, codes, weights, state, time))
    return who.reshape(texts, REGISTERS)


def signatures(texts: list[str | None]) -> list[bytes | None]:
    """Registers of each text, two bytes each, first with weighted shingles, then with equal ones;
    None for a text without words."""
    out: list[bytes | None] = []
    for part in w.chunks(texts):
        text_of, codes, counts = shingles(part)
        weighted = first_arrivals(text_of, codes, counts, len(part))
        plain, repeats = weighted.copy(), np.bincount(text_of, counts > 1, len(part)) > 0
        own = repeats[text_of]  # where nothing repeats, both are the same
        number = np.cumsum(repeats) - 1
        plain[repeats] = first_arrivals(number[text_of[own]], codes[own], np.ones(own.sum()), repeats.sum())
        rows = (np.hstack([weighted, plain]) >> np.uint64(48)).astype("<u2")
        some = np.bincount(text_of, minlength=len(part)) > 0
        out += [row.tobytes() if s else None for row, s in zip(rows, some, strict=True)]
    return out


def shingle_sets(texts: list[str | None]) -> list[bytes]:
    """Sorted 32-bit codes of each text's distinct shingles."""
    out: list[bytes] = []
    for part in w.chunks(texts):
        text_of, codes, _ = shingles(part)
        short = (codes >> np.uint64(32)).astype(np.int64)
        both = np.unique(text_of << 32 | short)
        cut = np.searchsorted(both >> 32, np.arange(len(part) + 1))
        rows = (both & 0xFFFFFFFF).astype("<u4")
        out += [rows[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)]
    return out


def similarity(a: bytes, b: bytes) -> float:
    """Share of the shingles of two sets that both hold."""
    if a == b:
        return 1.0
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    same = int((both[1:] == both[:-1]).sum())
    return same / max(len(both) - same, 1)


def difference(shingles: bytes, leader: bytes, key: int) -> bytes:
    """Shingles that only one of two sets holds, with codes that hold for this leader alone."""
    both = np.concatenate([np.frombuffer(x, "<u4") for x in (shingles, leader)])
    both.sort(kind="stable")
    edge = np.concatenate([[True], both[1:] != both[:-1], [True]])
    return (both[edge[1:] & edge[:-1]] ^ np.uint32(key & 0xFFFFFFFF)).astype("<u4").tobytes()


def rarest(codes: bytes, size: int, counts: np.ndarray) -> np.ndarray:
    """The rarest codes in which a set of a given size differs from its leader, rarest first: a set
    that is alike, but not through the leader, shares one of them."""
    own = np.frombuffer(codes, "<u4")
    most = int((1 - SIMILARITY) / SIMILARITY * size + 1e-6) + 1
    return own[np.lexsort((own, counts[own % CELLS]))[:most]].astype(np.int64)


def agreement(left: pd.Series, right: pd.Series) -> np.ndarray:
    """Share of registers in which each two signatures agree, with weighted or with equal shingles,
    whichever is more."""
    a, b = (np.frombuffer(b"".join(x), "<u2").reshape(-1, 2, REGISTERS) for x in (left, right))
    return (a == b).mean(2).max(1)


def components(edges: DataFrame) -> DataFrame:
    """label: the least id that each id of the edges (a, b) is connected with.

    Every round moves each id to the least of its neighbours and keeps the edges between
    different ids, so the graph shrinks until none is left.
    """
    edges = stored(edges.filter("a != b").distinct())
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        moved = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")))
        if labels is None:
            labels = moved.select(F.col("a").alias("id"), F.col("to").alias("label"))
        else:
            labels = labels.join(moved.withColumnRenamed("a", "label"), "label", "left").select("id", F.coalesce("to", "label").alias("label"))
        edges = stored(
            edges.join(moved, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
            .join(moved, "a").select(F.col("x").alias("a"), F.col("to").alias("b"))
            .filter("a != b").distinct()
        )
    return labels if labels is not None else edges.select(F.col("a").alias("id"), F.col("b").alias("label"))


def similar_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """id and label of every text that has a near duplicate of other content; equal labels mean
    connected by links of at least SIMILARITY."""

    @text_udf("binary")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(signatures(batch.tolist()), dtype=object)

    @text_udf("binary")
    def as_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shingle_sets(batch.tolist()), dtype=object)

    @text_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([similarity(a, b) >= SIMILARITY for a, b in zip(left, right, strict=True)], dtype=bool)

    @text_udf("boolean")
    def close(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(agreement(left, right) >= LEAST_AGREEMENT)

    texts = docs.select(text_id(text).alias("id"), F.col(text).alias("text")).filter("text is not null")
    rows = texts.select("id", signed("text").alias("signature")).filter("signature is not null")
    signs = stored(rows.groupBy("id").agg(F.first("signature").alias("signature")))
    size = 2 * BAND_REGISTERS
    weighted, plain = (
        F.transform(
            F.sequence(F.lit(0), F.lit(BANDS - 1)),
            lambda k, start=start: F.xxhash64(k, F.substring("signature", k * size + start, F.lit(size))),
        )
        for start in (1, 2 * REGISTERS + 1)
    )
    bands = signs.select("id", F.explode(F.array_union(weighted, plain)).alias("band"))
    bands = stored(bands.join(stored(bands.groupBy("band").count().filter("count > 1")), "band"))
    near = stored(bands.groupBy("id").agg(F.sum("count").alias("met")))
    signs = stored(signs.join(near, "id", "left_semi"))
    sets = stored(
        # texts and ids both grow with the corpus: neither side is broadcast at any size
        texts.join(near.hint("merge"), "id", "left_semi")
        .groupBy("id").agg(F.first("text").alias("text"))
        .select("id", as_set("text").alias("shingles"))
    )

    def both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(table.select(F.col("id").alias(side), F.col(column).alias(f"of_{side}")), side)
        return pairs

    def joined(labels: DataFrame, pairs: DataFrame) -> DataFrame:
        """labels after the texts a and b of those pairs that have different ones were compared."""
        for side, label in ("a", "x"), ("b", "y"):
            pairs = pairs.join(labels.select(F.col("id").alias(side), F.col("label").alias(label)), side)
        pairs = stored(both(pairs.filter("x != y"), signs, "signature").filter(close("of_a", "of_b")).select("a", "b", "x", "y"))
        found = both(pairs, sets, "shingles").filter(alike("of_a", "of_b"))
        moved = components(found.select(F.col("x").alias("a"), F.col("y").alias("b")))
        moved = moved.select(F.col("id").alias("label"), F.col("label").alias("to"))
        return stored(labels.join(moved, "label", "left").select("id", F.coalesce("to", "label").alias("label")))

    # who meets most texts in its bands is nearest to the middle of a group
    ranked = bands.select("band", "id").join(near, "id")
    leaders = ranked.groupBy("band").agg(F.max(F.struct("met", "id")).alias("leader"))
    led = stored(bands.join(leaders, "band").filter("id != leader.id").select("id", "leader").distinct())
    first = led.groupBy("id").agg(F.max("leader").alias("leader"))
    labels = near.select("id", F.col("id").alias("label"))
    for pairs in (first, led):  # one leader for each text joins most of them
        labels = joined(labels, pairs.select(F.col("id").alias("a"), F.col("leader.id").alias("b")))
    members = _of_several_labels(led.select("id", F.col("leader.id").alias("leader")).join(labels, "id"), "leader")
    return joined(labels, _sharing_differences(members, sets))


def _of_several_labels(members: DataFrame, key: str) -> DataFrame:
    """The members of those keys that have members with different labels."""
    several = members.groupBy(key).agg(F.min("label").alias("_l"), F.max("label").alias("_m")).filter("_l != _m")
    return members.join(several.select(key), key)


def _sharing_differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs a, b of texts with different labels that can be alike though one of them isn't like
    their common leader; members has id, leader and label.

    Two sets of n shingles together are alike if they differ in at most (1 - s) / (1 + s) * n. They
    differ in what either has not in common with the leader, less twice what these differences share.
    From the first shared one on, enough of them must be left in both.
    """

    @text_udf("binary")
    def differing(own: pd.Series, leader: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series([difference(*x) for x in zip(own, leader, key, strict=True)], dtype=object)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells, n = np.unique(np.frombuffer(b"".join(batch["codes"]), "<u4") % CELLS, return_counts=True)
            yield pd.DataFrame({"cell": cells.astype(np.int64), "n": n})

    size = (F.length("shingles") / 4).cast("int").alias("size")
    of_leader = sets.select(F.col("id").alias("leader"), F.col("shingles").alias("of_leader"))
    codes = differing("shingles", "of_leader", F.xxhash64("leader")).alias("codes")
    members = stored(members.join(sets, "id").join(of_leader, "leader").select("id", "label", "leader", size, codes))

    cells = members.select("codes").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    often = cells.filter("n > 1").toArrow()  # at most CELLS rows
    counts = np.ones(CELLS, np.int64)
    counts[often["cell"].to_numpy()] = often["n"].to_numpy()
    shared = members.sparkSession.sparkContext.broadcast(counts)

    @text_udf("array<long>")
    def rare(codes: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([rarest(x, n, shared.value) for x, n in zip(codes, sizes, strict=True)], dtype=object)

    differs = (F.length("codes") / 4).cast("int").alias("differs")
    places = members.select("id", "label", "leader", "size", differs, F.posexplode(rare("codes", "size")).alias("place", "code"))
    left = (F.col("differs") - F.col("place")).alias("left")
    places = stored(places.select(F.xxhash64("leader", "code").alias("code"), "id", "label", "size", "differs", left))
    places = stored(_of_several_labels(places, "code"))
    # most texts of a code often have one label: these need not meet each other
    main = places.groupBy("code").agg(F.min_by("label", F.xxhash64("id")).alias("main"))
    others = stored(places.join(main, "code").filter("label != main").drop("main"))
    x, y = places.alias("x"), others.alias("y")
    apart = (1 - SIMILARITY) / (1 + SIMILARITY) * (F.col("x.size") + F.col("y.size"))
    enough = 2 * F.least("x.left", "y.left") >= F.col("x.differs") + F.col("y.differs") - apart - 1e-6
    met = x.join(y, (F.col("x.code") == F.col("y.code")) & (F.col("x.label") != F.col("y.label")) & enough)
    return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def duplicate_classes(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with class_id: the least doc_id of the equal and near-equal texts it belongs to.

    Texts are near duplicates if they share at least SIMILARITY of their shingles of five words
    (ASCII letters in lower case); classes are connected by such links. Texts without words
    match only equal ones, and a null text matches nothing: its class is its own doc_id. A column
    of docs named class_id is replaced.
    """
    labels = similar_texts(docs, text)
    key = new_name(docs, "_id")
    own = docs.drop("class_id").withColumn(key, text_id(text))
    classes = (
        own.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_id")).agg(F.min("doc_id").alias("doc_id"))
        .join(labels.withColumnRenamed("id", "_id"), "_id", "left")
        .select("_id", "doc_id", F.coalesce("label", "_id").alias("label"))
    )
    classes = stored(classes)
    least = stored(classes.groupBy("label").agg(F.min("doc_id").alias("class_id")))
    named = stored(classes.join(least, "label").select("_id", "class_id"))
    return (
        own.join(named.withColumnRenamed("_id", key), key, "left")
        .withColumn("class_id", F.coalesce("class_id", F.when(F.col(key).isNull(), F.col("doc_id")))).drop(key)
    )


def keep_one_of_each(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of docs without near duplicates: of each class the document with the least doc_id
    stays. Rows with a null text stay."""
    marked = duplicate_classes(docs, text)
    alone = marked.filter(F.col(text).isNull())
    first = marked.filter(F.col(text).isNotNull() & F.col("doc_id").eqNullSafe(F.col("class_id")))
    # several rows can carry that doc_id
    key = F.xxhash64("class_id", F.when(F.col("class_id").isNull(), F.col(text)))
    kept = first.groupBy(key.alias("_key")).agg(F.first(F.struct(*marked.columns)).alias("_row")).select("_row.*")
    return kept.unionByName(alone).select(*docs.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near duplicates that it belongs to."""
    return duplicate_classes(read(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "class_id")
