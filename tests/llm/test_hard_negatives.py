import numpy as np
import pytest
from pyspark.sql import functions as F

from contactflow.llm import hard_negatives as hard

VECTORS = "vec_id bigint, embedding array<float>, label int, _row string, low string"


def by_hand(rows, is_anchor, positives=5, negatives=10):
    """Every anchor compared with every row."""
    rows = [(i, np.floor(np.array(v, float) * 256), label) for i, v, label, *_ in rows
            if label is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all()]
    size = max((len(v) for _, v, _ in rows), default=0)
    rows = [(i, np.pad(v, (0, size - len(v))), label) for i, v, label in rows]
    found = []
    for a, (anchor, q, label) in enumerate(rows):
        if is_anchor(anchor):
            scored = sorted((-int(q @ v), i is None, i or 0, own == label) for b, (i, v, own) in enumerate(rows) if b != a)
            for s, no_id, positive, _ in [x for x in scored if x[3]][:positives]:
                fits = [x for x in scored if not x[3] and 30 * -s <= 100 * -x[0] <= 90 * -s][:negatives]
                found += [(anchor, None if no_id else positive, rank + 1, None if null else i, -s, -t) for rank, (t, null, i, _) in enumerate(fits)]
    return sorted(found, key=str)


def made_up(seed, n, clusters, spread, size=6):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, size))
    return [(i, (centres[i % clusters] + spread * rng.normal(size=size)).astype("f4").tolist(), int(rng.integers(0, 4)), "x", "y") for i in range(n)]


ODD = [(0, None, 1, "x", "y"), (0, [1.0, None], 1, "x", "y"), (0, [float("nan")], 1, "x", "y"), (0, [float("inf")], 1, "x", "y"),
       (0, [1.0], None, "x", "y"), (0, [], 1, "x", "y"), (0, [0.5], 2, "x", "y"), (None, [2.0, 1.0], 2, "x", "y"), (10, [1.0, 1.0], 3, "x", "y"),
       (10, [1.0, 1.0], 3, "x", "y"), (10, [1.0, 1.0], 3, "x", "y"), (11, [0.75, 0.75], 1, "x", "y"), (12, [0.75, 0.75], 1, "x", "y")]


@pytest.mark.parametrize("rows", [ODD, made_up(1, 400, 20, 0.3) + ODD, made_up(2, 400, 400, 1)], ids=["odd", "clusters", "scattered"])
def test_equals_comparing_all(spark, monkeypatch, rows):
    for name, value in {"BLOCK_ROWS": 150, "PART_ANCHORS": 20, "LEAF_ROWS": 8}.items():
        monkeypatch.setattr(hard, name, value)
    found = hard.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(rows, lambda i: i is not None and i % 10 == 0)


def test_empty_tables_and_single_rows(spark):
    rows = spark.createDataFrame(ODD, VECTORS)
    assert hard.hard_negatives(rows.limit(0)).collect() == hard.hard_negatives(rows.where("vec_id = 11")).collect() == []


def test_the_tree_leaves_out_most_rows_of_clustered_vectors():
    vectors = np.array([v for _, v, *_ in made_up(3, 8_000, 40, 0.05, 16)]) * 256
    tree, queries = hard.CoverTree(vectors, 64), vectors[:50]
    query, row, score = tree.search(queries, np.full(50, -np.inf), np.full(50, np.inf), 5, lambda q, r: np.ones((len(q), len(r)), bool))
    best = np.sort(np.floor(queries @ vectors.T), axis=1)[:, -5:]
    assert all(sorted(score[query == i]) == best[i].tolist() for i in range(50))
    assert tree.verified < 50 * 8_000 / 4
    assert all(len(rows) <= 64 for rows in tree.leaves) and sorted(np.concatenate(tree.leaves)) == list(range(8_000))


def test_equal_vectors_fill_one_leaf():
    tree = hard.CoverTree(np.ones((1_000, 3)), 8)
    found = tree.search(np.ones((2, 3)), np.zeros(2), np.full(2, 9.0), 4, lambda q, r: np.ones((len(q), len(r)), bool))
    assert [len(rows) for rows in tree.leaves] == [1_000] and sorted(found[1].tolist()) == [0, 0, 1, 1, 2, 2, 3, 3]
