"""Hard negatives for contrastive training: for a vector and its nearest rows of the same label, the
rows of other labels that score almost as high.

Anchors are dealt to blocks of bounded size, and the anchors of a block are joined into a least
spanning tree. Blocks are taken one after another, each against all rows. In the tasks, a row's
score at an anchor tells where its scores at the anchor's children can lie: no further off than
the edge's length times the row's norm. Only rows whose span meets the scores still wanted at the
child are scored there; the others pass on a wider span.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tables import stored
from encore.session import shared_work_dir

#: Anchors taken at once; they and their positives are sent to all tasks.
BLOCK_ANCHORS = 2048
#: Rows scored at once in a task.
BATCH_ROWS = 2000
#: Components are cut to whole steps of 1 / SCALE, so that scores are exact.
SCALE = 256
POSITIVES = NEGATIVES = 5
#: A negative scores at least this part of the positive, in hundredths, and at most the positive.
LEAST_PERCENT = 80


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order in which points join the least spanning tree, and for each point its parent (-1: none)
    and the edge's length."""
    n = len(points)
    parent, near = np.full(n, -1), np.full(n, np.inf)
    order, waiting, here = [], np.ones(n, bool), 0
    for _ in range(n):
        order.append(here)
        waiting[here] = False
        far = np.linalg.norm(points - points[here], axis=1)
        closer = waiting & (far < near)
        near[closer], parent[closer] = far[closer], here
        here = int(np.where(waiting, near, np.inf).argmin())
        if not waiting[here]:  # equal or very distant points
            here = int(waiting.argmax())
    return np.array(order), parent, np.where(parent < 0, np.inf, near)


def _block(anchors: pd.DataFrame) -> pd.DataFrame:
    points = np.stack(anchors["vector"].to_numpy())
    order, parent, length = spanning_tree(points)
    tree = {
        "ids": anchors["id"].to_numpy(), "labels": anchors["label"].to_numpy(), "points": points, "order": order,
        "parent": parent, "length": length,
    }
    return pd.DataFrame({"tree": [pickle.dumps(tree)]})


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _search(
    tree: dict, wanted: dict[int, list[tuple[float, float, int, int]]], same_label: bool, k: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A task's search for the k best rows in each wanted span of scores of each anchor.

    wanted: for an anchor's place in the tree, the spans as least score, greatest score, and the
    positive's id and score. Once a span has k rows, only better ones are looked for.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = (np.zeros(0), np.zeros(0, np.int64))
        best = {(a, s): none for a, spans in wanted.items() for s in range(len(spans))}
        points = tree["points"]
        for batch in batches:
            batch = batch[batch["vector"].map(len) == points.shape[1]]
            for at in range(0, len(batch), BATCH_ROWS):
                part = batch.iloc[at : at + BATCH_ROWS]
                rows, ids, labels = np.stack(part["vector"].to_numpy()), part["id"].to_numpy(), part["label"].to_numpy()
                norms = np.linalg.norm(rows, axis=1) * (1 + 1e-9)
                high = np.full((len(points), len(rows)), np.inf)
                low = -high
                for a in tree["order"].tolist():
                    if (up := tree["parent"][a]) >= 0:
                        reach = tree["length"][a] * norms + 1e-6
                        low[a], high[a] = low[up] - reach, high[up] + reach
                    spans = wanted.get(a, [])
                    if not spans:
                        continue
                    floors = [best[a, s][0][-1] if len(best[a, s][0]) == k else span[0] for s, span in enumerate(spans)]
                    near = np.flatnonzero((high[a] >= min(floors)) & (low[a] <= max(span[1] for span in spans)))
                    scores = rows[near] @ points[a]
                    low[a, near] = high[a, near] = scores
                    fits = ((labels[near] == tree["labels"][a]) == same_label) & (ids[near] != tree["ids"][a])
                    scores, near = scores[fits], near[fits]
                    for s, span in enumerate(spans):
                        inside = (scores >= floors[s]) & (scores <= span[1])
                        if inside.any():
                            old = best[a, s]
                            best[a, s] = _best(np.append(old[0], scores[inside]), np.append(old[1], ids[near[inside]]), k)
        found = [(tree["ids"][a], *wanted[a][s][2:], i, int(x)) for (a, s), b in best.items() for x, i in zip(*b, strict=True)]
        yield pd.DataFrame(found, columns=_FOUND.replace(" long", "").split(", "))

    return search


_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _first(found: DataFrame, k: int) -> DataFrame:
    """The k best of what all tasks found, ranked from 1."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    An anchor's positives are the five rows of its label with the highest scores; a positive's
    negatives are the first five rows of other labels that score at least 80% of it and no more
    than it. Scores are inner products of the components in whole steps of 1 / 256, exact below
    2**53; equal scores are ordered by key, a unique number. Rows with a null label or vector, or with a component that
    is null or not finite, take no part; vectors of different lengths are not compared. Anchors without
    positives, and positives without negatives, give no row. Other columns are left out.
    """
    spark = vectors.sparkSession
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = stored(
        vectors.filter(F.col(label).isNotNull() & F.col(vector).isNotNull() & ~odd).select(
            F.col(key).cast("long").alias("id"), F.col(label).alias("label"), whole.alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        )
    )
    anchors = rows.filter("anchor")
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    dealt = anchors.groupBy(F.size("vector"), F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))))
    trees = stored(dealt.applyInPandas(_block, "tree binary"))
    folder = f"{shared_work_dir(spark)}/negatives-{uuid.uuid4()}"
    kind = "anchor_id long, positive_id long, positive_score long, id long, score long, rank int"
    rows = rows.select("id", "label", "vector")
    for number, row in enumerate(trees.toLocalIterator()):
        tree = pickle.loads(row.tree)
        every = {a: [(-np.inf, np.inf, 0, 0)] for a in range(len(tree["ids"]))}
        positives = _first(rows.mapInPandas(_search(tree, every, True, POSITIVES), _FOUND), POSITIVES).collect()
        place = {i: a for a, i in enumerate(tree["ids"].tolist())}
        spans: dict[int, list] = {}
        for p in positives:
            if p.score >= 0:  # below 0, 80% of a score is more than the score
                spans.setdefault(place[p.anchor_id], []).append((-(-p.score * LEAST_PERCENT // 100), p.score, p.id, p.score))
        found = _first(rows.mapInPandas(_search(tree, spans, False, NEGATIVES), _FOUND), NEGATIVES)
        found.write.parquet(f"{folder}/block={number}")
    found = spark.read.schema(kind).parquet(folder) if blocks else spark.createDataFrame([], kind)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
