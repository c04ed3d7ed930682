"""Hard negatives: for an anchor and a row like it, the most similar rows of other labels whose
similarity lies in a window below that of the positive.

Similarity is the inner product of the vectors, their components rounded down to whole numbers
after scaling, so scores are exact. Every vector gets one more component that makes all of a
block equally long; then an angle stands for an inner product, and rows lie on a sphere that a
cover tree can divide. Each level covers the rows of a node with centres about half as far
apart, and stores the angle that every centre really covers. That angle bounds the products of
an anchor with all rows below the node. The search goes down level by level, leaves out nodes
outside the window, and visits leaves from the highest bound on until none can hold a better
row. Rows of a leaf are compared exactly.

Rows are dealt to blocks of bounded size, each with a tree of its own, and anchors to parts; every
part meets every block in one task, so the work is anchors times rows at worst, and no task
holds more than one block and one part. Only the best rows of each meeting are shuffled.

Rows with a null label, a null vector, or a null or infinite component take no part. A shorter
vector counts as having zeros at its end. Repeated rows are rows of their own: a copy of an
anchor is its best positive. Equal scores are ordered by id, null ids last. Scores up to 2**45 are
exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from contactflow.llm.arrow import prepare
from contactflow.session import run_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
WINDOW = (30, 90)  # percent of the positive's score
BLOCK_ROWS = 1 << 14
PART_ANCHORS = 1 << 12
LEAF_ROWS = 256
CENTRES = 32  # that a node is divided into at most
PRODUCTS = 1 << 22  # compared at once

_RANK_BITS = 17
_NONE = np.iinfo(np.int64).min


class CoverTree:
    """Finds the rows with the highest inner products. `verified` counts the products made."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        squares = (vectors**2).sum(1)
        self.vectors, self.verified = vectors, 0
        self.length = float(np.sqrt(squares.max(initial=0))) or 1.0
        self.lifted = np.column_stack((vectors, np.sqrt(np.maximum(self.length**2 - squares, 0)))) / self.length
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # centres, angles covered, parents
        every = np.arange(len(vectors))
        nodes = [(0, every, self._angles(every, 0))] if len(every) else []
        parents = [0] * len(nodes)
        while nodes:
            self.levels.append((np.array([centre for centre, *_ in nodes]), np.array([a.max() for *_, a in nodes]), np.array(parents)))
            below = [list(self._divide(*node, leaf_rows)) for node in nodes]
            self.leaves = [rows for _, rows, _ in nodes]
            if all(len(children) == 1 for children in below):
                break
            nodes, parents = [n for children in below for n in children], [i for i, children in enumerate(below) for _ in children]

    def _angles(self, rows: np.ndarray, centre: int) -> np.ndarray:
        angles = np.arccos(np.clip(self.lifted[rows] @ self.lifted[centre], -1, 1))
        angles[(self.lifted[rows] == self.lifted[centre]).all(1)] = 0
        return angles

    def _divide(self, centre: int, rows: np.ndarray, angles: np.ndarray, leaf_rows: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Centres that cover the node within half its angle, each the row farthest from those
        before it, with the rows nearest to them. A small node, or one of equal rows, stays."""
        centres, nearest, half = [centre], np.zeros(len(rows), np.int64), angles.max() / 2
        while len(rows) > leaf_rows and angles.max() > half and len(centres) < CENTRES:
            centres.append(int(rows[angles.argmax()]))
            new = self._angles(rows, centres[-1])
            nearest[new < angles] = len(centres) - 1
            angles = np.minimum(angles, new)
        for i, c in enumerate(centres):
            mine = nearest == i
            if mine.any():
                yield c, rows[mine], angles[mine]

    def search(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
               allowed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of the `k` best rows of every query with low <= score <= high that
        `allowed` (queries, rows) lets through; of equal scores the first rows."""
        top = np.full((len(queries), k), _NONE)
        if len(queries) and len(self.vectors):
            best = self._leaf_bounds(queries, low, high)
            order = np.argsort(-best, axis=1, kind="stable")
            best = np.take_along_axis(best, order, 1)
            at, width = 0, 1
            while at < order.shape[1]:
                on = np.flatnonzero((best[:, at] > -np.inf) & (best[:, at] >= top[:, 0] >> _RANK_BITS))
                if not len(on):
                    break
                query, place = np.nonzero(best[on, at:at + width] > -np.inf)
                leaf = order[on[query], at + place]
                by_leaf = np.argsort(leaf, kind="stable")
                cuts = np.searchsorted(leaf[by_leaf], np.arange(len(self.leaves) + 1))
                for i in np.flatnonzero(np.diff(cuts)):
                    self._verify(queries, on[query[by_leaf[cuts[i]:cuts[i + 1]]]], self.leaves[i], low, high, allowed, top)
                at, width = at + width, 2 * width
        query, place = np.nonzero(top != _NONE)
        keys = top[query, place]
        return query, (1 << _RANK_BITS) - 1 - (keys & (1 << _RANK_BITS) - 1), keys >> _RANK_BITS

    def _leaf_bounds(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The highest score within the window that each leaf may hold, per query."""
        length = np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-300)
        most, slack = length * self.length, 1 + 1e-6 * length * self.length  # for rounding
        inside = np.ones((len(queries), 1), bool)
        for centres, angles, parents in self.levels:
            away = np.arccos(np.clip(queries @ self.lifted[centres, :-1].T / length, -1, 1))
            upper = most * np.cos(np.maximum(away - angles, 0)) + slack
            lower = most * np.cos(np.minimum(away + angles, np.pi)) - slack
            inside = inside[:, parents] & (upper >= low[:, None]) & (lower <= high[:, None])
        return np.where(inside, np.minimum(upper, high[:, None]), -np.inf)

    def _verify(self, queries: np.ndarray, chosen: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray,
                allowed: Callable[[np.ndarray, np.ndarray], np.ndarray], top: np.ndarray) -> None:
        step = max(1, PRODUCTS // len(rows))
        for some in (chosen[i:i + step] for i in range(0, len(chosen), step)):
            scores = queries[some] @ self.vectors[rows].T
            self.verified += scores.size
            fits = (scores >= low[some, None]) & (scores <= high[some, None]) & allowed(some, rows)
            keys = np.where(fits, scores.astype(np.int64) << _RANK_BITS | (1 << _RANK_BITS) - 1 - rows, _NONE)
            k = top.shape[1]
            top[some] = np.sort(np.partition(np.concatenate((top[some], keys), axis=1), -k, axis=1)[:, -k:], axis=1)


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Rows of lists as a matrix, with zeros behind shorter ones."""
    lengths = pc.list_value_length(column).to_numpy()
    made = np.zeros((len(lengths), size))
    made[np.arange(size) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    return made


def _meet(anchors: pa.Table, rows: pa.Table, size: int, k: int, same_label: bool) -> pa.Table:
    """The best `k` rows of a block for every window of every anchor of a part."""
    rows = rows.sort_by([("vec_id", "ascending"), ("_row", "ascending")])  # null ids last
    tree = CoverTree(_matrix(rows["vector"], size))
    windows = pc.list_value_length(anchors["low"]).to_numpy()
    of = np.repeat(np.arange(len(windows)), windows)
    number = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    label, own = anchors["label"].to_numpy()[of], anchors["_row"].to_numpy()[of]
    labels, ids = rows["label"].to_numpy(), rows["_row"].to_numpy()

    def allowed(some: np.ndarray, among: np.ndarray) -> np.ndarray:
        same = label[some, None] == labels[among]
        return same & (own[some, None] != ids[among]) if same_label else ~same

    query, row, score = tree.search(_matrix(anchors["vector"], size)[of], pc.list_flatten(anchors["low"]).to_numpy(),
                                    pc.list_flatten(anchors["high"]).to_numpy(), k, allowed)
    return pa.table({"_anchor": own[query], "window": number[query], "found_id": rows["vec_id"].take(pa.array(row)), "score": score})


def _best(anchors: DataFrame, rows: DataFrame, blocks: int, parts: int, size: int, k: int, same_label: bool) -> DataFrame:
    """(_anchor, window, found_id, score, rank): the best `k` of all rows per anchor and window."""
    def dealt(some: DataFrame, by: str, number: int, to: str, every: int) -> DataFrame:
        """Each row in the group of its hash, and that in each of the other side's groups."""
        return some.withColumn(by, F.pmod(F.xxhash64("_row"), F.lit(number)).cast("int")).withColumn(to, F.explode(F.sequence(F.lit(0), F.lit(every - 1))))

    in_parts, in_blocks = dealt(anchors, "_part", parts, "_block", blocks), dealt(rows, "_block", blocks, "_part", parts)
    met = in_parts.groupBy("_block", "_part").cogroup(in_blocks.groupBy("_block", "_part")).applyInArrow(
        lambda some, block: _meet(some, block, size, k, same_label), "_anchor bigint, window bigint, found_id bigint, score bigint")
    in_order = W.partitionBy("_anchor", "window").orderBy(F.desc("score"), F.asc_nulls_last("found_id"))
    return met.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column | None = None, vector: str = "embedding", positives: int = POSITIVES,
                   negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW, scale: float = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of
    `vectors` (vec_id, label and `vector`) that `anchors` picks, by default all: the `positives`
    best other rows of an anchor's label, and for each the `negatives` best rows of other labels
    that score within `window` percent of it."""
    spark = vectors.sparkSession
    prepare(spark)
    folder = run_dir(spark, "vectors")
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    is_anchor = F.lit(True) if anchors is None else F.coalesce(anchors, F.lit(False))
    vectors.where(F.col("label").isNotNull() & F.forall(vector, lambda x: F.abs(x) < float("inf"))).select(
        F.monotonically_increasing_id().alias("_row"), F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), whole.alias("vector"),
        is_anchor.alias("_is_anchor")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    rows, picked = stored.drop("_is_anchor"), spark.read.schema(stored.schema).parquet(folder).where("_is_anchor").drop("_is_anchor")
    n, n_anchors, size = stored.agg(F.count("*"), F.count_if("_is_anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    grid = max(1, -(-n // BLOCK_ROWS)), max(1, -(-n_anchors // PART_ANCHORS)), size

    anything = picked.select("_row", "label", "vector", F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high"))
    alike = _best(anything, rows, *grid, positives, same_label=True).select(
        "_anchor", (F.col("rank") - 1).cast("bigint").alias("window"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    positive_folder = run_dir(spark, "positives")
    alike.write.parquet(positive_folder)
    alike = spark.read.parquet(positive_folder)

    scores = alike.groupBy(F.col("_anchor").alias("_row")).agg(F.sort_array(F.collect_list(F.struct("window", "positive_score"))).alias("found"))
    def share(percent: int) -> Column:
        return F.transform("found.positive_score", lambda s: s * percent / 100)

    windows = picked.join(scores, "_row").select("_row", "label", "vector", share(window[0]).alias("low"), share(window[1]).alias("high"))
    unlike = _best(windows, rows, *grid, negatives, same_label=False)
    return unlike.join(alike, ["_anchor", "window"]).join(picked.select(F.col("_row").alias("_anchor"), F.col("vec_id").alias("anchor_id")), "_anchor").select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
