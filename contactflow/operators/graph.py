"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star / small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) rewire every component into a star around its smallest
node in O(log^2 n) rounds. Each round is two aggregations and two joins on the node key;
the minimum of a high-degree node's neighbourhood is an aggregate (combined map-side), and
adaptive execution splits the skewed join partition it feeds. Before each round one
aggregation tests whether the edges already form stars around each component's smallest
node (the fixed point), so no round is spent confirming convergence. Edges are checkpointed to
the session's shared checkpoint folder after each round, which cuts the lineage and lets
a job that loses an executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a > b, no self-loops, no repeats."""
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node of its neighbourhood."""
    e2 = _both_ways(edges)
    mins = e2.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _canonical(e2.join(mins, on="u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    smaller = _both_ways(edges).where(F.col("v") < F.col("u"))
    mins = smaller.groupBy("u").agg(F.min("v").alias("m"))
    spokes = smaller.join(mins, on="u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionByName(mins.select(F.col("u").alias("a"), F.col("m").alias("b"))))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node: no node is the larger
    end of two edges, and no node is both a larger and a smaller end. Large-star and
    small-star leave such a graph unchanged, so it is the fixed point the rounds reach.
    One aggregation per node over the edges; stops at the first offending node."""
    ends = edges.select(F.col("a").alias("n"), F.lit(1).alias("as_a"), F.lit(0).alias("as_b")).unionByName(
        edges.select(F.col("b").alias("n"), F.lit(0).alias("as_a"), F.lit(1).alias("as_b")))
    per = ends.groupBy("n").agg(F.sum("as_a").alias("as_a"), F.max("as_b").alias("as_b"))
    offending = per.where((F.col("as_a") > 1) | ((F.col("as_a") >= 1) & (F.col("as_b") == 1)))
    return offending.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node on an edge, `component` being the smallest node of
    its component. `edges` has string or numeric columns a and b."""
    from contactflow.session import shared_dir

    shared_dir(edges.sparkSession)
    current = _canonical(edges).checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current)).checkpoint()
    else:
        if not _is_star_forest(current):
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Converged: every component is a star around its smallest node.
    leaves = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(centres).groupBy("node").agg(F.min("component").alias("component"))
