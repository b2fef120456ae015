"""Hard negatives against a search through all rows, on made-up vectors."""

import math

import numpy as np
import pytest

from tabprep.llm import hard_negatives
from tabprep.llm.hard_negatives import BoxTree, Queries, Search, mine_hard_negatives, packed_order

SCHEMA = "vec_id long, label int, vector array<float>, score string"


def brute_force(rows, n_positives=5, n_negatives=3, low=50, high=95):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, label, v in {(i, label, tuple(v)) for i, label, v in rows if i % 50 == 0}:
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in rows if len(w) == len(v) and i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            fits = [s for s in scored if s[2] != label and low * -minus <= 100 * -s[0] <= high * -minus]
            for rank, (score, negative, _) in enumerate(fits[:n_negatives], 1):
                yield anchor, positive, rank, negative, -minus, -score


@pytest.mark.parametrize("block", [1 << 13, 3])
def test_negatives_match_a_full_search(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "TREE", 200)
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    random = np.random.default_rng(2)
    vectors = random.normal(0, 0.3, (600, 6)).astype(np.float32)
    vectors[100:300] = vectors[100]  # A third of the rows are equal.
    rows = [(i, int(i % 4), v, "extra") for i, v in enumerate(vectors.tolist())]
    rows += [(650, None, [0.1] * 6, ""), (700, 1, None, ""), (750, 1, [0.1, None] * 3, ""), (800, 2, [math.nan] * 6, ""),
             (850, 2, [math.inf] * 6, ""), (900, 1, [], ""), (950, 1, [0.5], ""), (951, 1, [0.7], ""), (952, 2, [0.5], ""),
             (1000, 3, [0.0] * 6, ""), rows[50], rows[7]]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 50 = 0")
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_nothing_to_mine(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, "true").count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, 1, [1.0], "")], SCHEMA), "true").count() == 0


def test_near_boxes_spare_most_leaves():
    random = np.random.default_rng(4)
    points = np.floor(random.uniform(-256, 256, (8192, 2)))
    ids = np.arange(len(points))
    order = packed_order(points, ids)
    assert sorted(order) == list(range(len(points)))
    tree = BoxTree(ids[order], ids[order] % 2, points[order])
    visited = []

    class Counting(Search):
        def _visit(self, tree, leaf, rows, vectors):
            visited.append(leaf)
            super()._visit(tree, leaf, rows, vectors)

    queries = Queries(ids[:1], ids[:1] % 2, points[:1], np.zeros(1, int), np.array([-np.inf]), np.array([np.inf]), 5, True)
    search = Counting(queries)
    search.walk(tree)
    score = points @ points[0]
    same = [i for i in np.lexsort((ids, -score)) if i % 2 == 0 and i != 0]
    assert search.vec[0].tolist() == same[:5] and len(visited) < 8
