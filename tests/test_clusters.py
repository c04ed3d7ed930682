import pytest

from contactflow.operators.graph import connected_components
from contactflow.plans import clusters, clusters_sql
from tests.oracle import assert_same


def brute_force_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_components_match_union_find(spark):
    # A chain, a star, a cycle, an isolated pair and a self-loop.
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + \
            [(200, 201), (201, 202), (202, 200), (300, 301), (400, 400), (39, 150), (129, 7)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = brute_force_components([(a, b) for a, b in edges if a != b])
    assert got == want


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_union_find(spark, seed):
    import random

    rng = random.Random(seed)
    nodes = [f"n{rng.randrange(10**6):07d}" for _ in range(150)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(120)]
    # Two stars sharing a leaf, and a leaf that is also a centre: shapes the star test must reject.
    edges += [("x5", "x1"), ("x5", "x2"), ("x2", "x0"), ("y9", "y3"), ("y3", "y1")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = brute_force_components([(a, b) for a, b in edges if a != b])
    assert got == want


def test_star_forest_is_returned_as_is(spark):
    edges = [(5, 1), (7, 1), (9, 2), (4, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {5: 1, 7: 1, 1: 1, 9: 2, 2: 2, 4: 3, 3: 3}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identity_clusters(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same(clusters.identity_clusters(spark, tables_dir), tables_dir, clusters_sql.IDENTITY_CLUSTERS_SQL)
