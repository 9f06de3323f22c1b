"""Hard negatives against scoring every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import negatives

KIND = "vec_id long, embedding array<float>, label int, rank int, anchor boolean"


def plain_negatives(rows, anchors):
    def usable(row):
        return row[2] is not None and row[1] is not None and all(x is not None and np.isfinite(x) for x in row[1])

    rows = [(i, np.floor(np.array(v, np.float32).astype(float) * 256), label) for i, v, label, *_ in filter(usable, rows)]
    found = set()
    for i, vector, label in rows:
        if i not in anchors:
            continue
        scored = sorted((-int(v @ vector), j, other) for j, v, other in rows if j != i and len(v) == len(vector))
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            inside = [(n, j) for n, j, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            found |= {(i, positive, rank, j, -p, -n) for rank, (n, j) in enumerate(inside[:5], 1)}
    return found


@pytest.mark.parametrize("anchors_at_once", [2048, 7])
def test_equals_scoring_all_rows(spark, monkeypatch, anchors_at_once):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", anchors_at_once)
    monkeypatch.setattr(negatives, "BATCH_ROWS", 50)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 8))
    vectors = centres[draw.integers(0, 12, 600)] + draw.normal(size=(600, 8)) * draw.choice([0.05, 0.5], (600, 1))
    vectors[50:60] = vectors[50]  # equal scores
    rows = [(i, v.tolist(), int(draw.integers(0, 4)), 1, True) for i, v in enumerate(vectors)]
    rows[7] = (7, None, 1, 1, True)
    rows[20] = (20, vectors[20].tolist(), None, 1, True)
    rows[40] = (40, [None, *vectors[40].tolist()[1:]], 1, 1, True)
    rows[41] = (41, [float("nan"), *vectors[41].tolist()[1:]], 1, 1, True)
    rows[42] = (42, [float("inf")] * 8, 1, 1, True)
    rows[43] = (43, [0.0] * 8, 1, 1, True)
    rows += [(1000 + i, [1.0, i / 9], i % 2, 1, True) for i in range(20)]
    table = spark.createDataFrame(rows, KIND).repartition(4)
    got = negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
    expected = plain_negatives(rows, {i for i, *_ in rows if i % 20 == 0})
    assert len(got) == len(expected) > 100
    assert {tuple(r) for r in got} == expected


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], KIND)
    assert negatives.mine_hard_negatives(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, 1, False)], KIND)
    assert negatives.mine_hard_negatives(one, F.lit(None).cast("boolean")).count() == 0
    assert negatives.mine_hard_negatives(one, F.lit(True)).count() == 0


def test_spanning_tree_joins_all_points():
    points = np.repeat(np.random.default_rng(1).normal(size=(30, 3)), 2, axis=0)
    order, parent, length = negatives.spanning_tree(points)
    assert sorted(order) == list(range(60)) and (parent < 0).sum() == 1
    place = np.argsort(order)
    assert all(place[parent[a]] < place[a] for a in range(60) if parent[a] >= 0)
    assert np.isclose(length[parent >= 0], np.linalg.norm(points - points[parent], axis=1)[parent >= 0]).all()
