"""Packing tokenised documents into sequences of fixed length, by fitted patterns.

Only documents longer than a sequence are cut, into full sequences and a rest. What is
packed is the histogram of piece lengths, whose size does not depend on the number of
documents: patterns of up to four length classes that fill a sequence are enumerated,
non-negative least squares finds how often each is needed to use up the histogram, and the
whole number of repeats is laid out, the last piece of each being the longest that fits. The pieces left over go, longest first, into the
fullest sequence that still has room, gaps of the patterns included. The result is a short
list of rules "the n-th to m-th piece of this length go to sequences s, s + 1, ... at this
offset", which each task applies to its own pieces.

A null or empty text is one piece holding only the closing token. Repeated rows are
separate documents. An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contactflow.llm.arrow import prepare
from contactflow.llm.bpe import tokenizer_text
from contactflow.llm.pretokens import encode_column
from contactflow.session import run_dir

SEQUENCE_TOKENS = 4096
CLOSING_ID = 1
CLASSES = 64  # length classes the patterns are made of
PATTERN_PIECES = 4


# ---- laying out a histogram of lengths ----

@dataclass
class Rules:
    """Pieces number `piece[i]` to `piece[i] + count[i] - 1` of length `length[i]` lie in
    sequences `sequence[i]`, `sequence[i] + 1`, ... at `offset[i]`."""

    length: np.ndarray
    piece: np.ndarray
    count: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 1000) -> np.ndarray:
    """x >= 0 with the least |a x - b|, by the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        slope = a.T @ (b - a @ x)
        slope[used] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= 1e-9 * max(1.0, float(np.abs(b).max(initial=0))):
            break
        used[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if (trial[used] > 0).all():
                x = trial
                break
            low = used & (trial <= 0)
            step = (x[low] / (x[low] - trial[low] + 1e-300)).min()
            x += step * (trial - x)
            used &= x > 1e-12
            x[~used] = 0
    return x


def patterns(classes: int = CLASSES, pieces: int = PATTERN_PIECES) -> list[tuple[int, ...]]:
    """Every choice of up to `pieces` length classes 1 to `classes` that adds up to `classes`."""
    made = []
    for n in range(pieces):
        for some in combinations_with_replacement(range(1, classes + 1), n):
            rest = classes - sum(some)
            if rest >= (some[-1] if some else 1):
                made.append((*some, rest))
    return made


def lay_out(histogram: dict[int, int], size: int = SEQUENCE_TOKENS, classes: int = CLASSES) -> Rules:
    """Rules that place every piece of a histogram {length up to `size`: pieces}."""
    rules: list[tuple[int, int, int, int, int]] = []
    left = {length: count for length, count in histogram.items() if count}
    placed: dict[int, int] = defaultdict(int)
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, how many)
    free_sizes: list[int] = []
    sequences = 0

    def add_room(free: int, first: int, count: int) -> None:
        if free and count:
            if not rooms[free]:
                insort(free_sizes, free)
            rooms[free].append((first, count))

    def place(length: int, count: int, first: int, offset: int) -> None:
        rules.append((length, placed[length], count, first, offset))
        placed[length] += count
        left[length] -= count

    width = -(-size // classes)
    by_class = np.zeros(classes + 1)
    for length, count in left.items():
        by_class[-(-length // width)] += count
    choices = patterns(classes)
    uses = np.zeros((classes, len(choices)))
    for i, choice in enumerate(choices):
        for c in choice:
            uses[c - 1, i] += 1
    fitted = non_negative_least_squares(uses, by_class[1:])
    lengths = sorted(left)

    def longest(most: int, above: int, used: dict[int, int]) -> int | None:
        """The longest length over `above` and up to `most` of which pieces are left."""
        at = bisect_right(lengths, most) - 1
        while at >= 0 and lengths[at] > above:
            if left[lengths[at]] > used.get(lengths[at], 0):
                return lengths[at]
            if not left[lengths[at]]:
                del lengths[at]
            at -= 1
        return None

    for i in np.flatnonzero(fitted >= 1):
        repeats, (*others, last) = int(fitted[i]), choices[i][::-1]
        while repeats:
            chosen, need = [], {}
            for c in (*others, None):  # the last piece fills the room that the others leave
                room = size - sum(chosen)
                found = longest(room, (last - 2) * width, need) if c is None else longest(min(c * width, room), (c - 1) * width, need)
                if found is None:
                    break
                chosen.append(found)
                need[found] = need.get(found, 0) + 1
            if len(chosen) < len(choices[i]):
                break
            count = min(repeats, *(left[x] // n for x, n in need.items()))
            offset = 0
            for length in chosen:
                place(length, count, sequences, offset)
                offset += length
            add_room(size - offset, sequences, count)
            sequences, repeats = sequences + count, repeats - count

    for length in sorted(left, reverse=True):
        while left[length]:
            at = bisect_left(free_sizes, length)
            if at == len(free_sizes):
                new = -(-left[length] // (size // length))
                add_room(size, sequences, new)
                sequences += new
                continue
            free = free_sizes[at]
            first, count = rooms[free].pop()
            if not rooms[free]:
                del free_sizes[at]
            taken = min(count, left[length])
            place(length, taken, first, size - free)
            add_room(free, first + taken, count - taken)
            add_room(free - length, first, taken)
    rules.sort()
    return Rules(*np.array(rules or np.zeros((0, 5)), np.int64).T)


# ---- tokenising ----

_tokenizers: dict[str, tuple[Tokenizer, dict[int, bytes]]] = {}


def _token_ids(spec: str, column: pa.Array) -> list[np.ndarray]:
    if spec not in _tokenizers:
        made = Tokenizer.from_str(spec)
        made.no_truncation()
        made.no_padding()
        _tokenizers[spec] = made, {}
    tokenizer, known = _tokenizers[spec]

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return encode_column(column, known, encode, lambda text: encode([text])[0])


PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids binary, ids_crc32 bigint, "
          "_part int, _rank bigint")


def tokenise(docs: DataFrame, path: str | None = None, size: int = SEQUENCE_TOKENS, closing_id: int = CLOSING_ID) -> DataFrame:
    """One row per piece of every document: its ids, their CRC-32, and its number among the
    pieces of the same length in its partition."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_text(path))
    closing = np.array([closing_id], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows: tuple[list, ...] = tuple([] for _ in range(8))
            for doc_id, part, ids in zip(batch.column("doc_id").to_pylist(), batch.column("_part").to_pylist(),
                                         _token_ids(spec.value, batch.column("text"))):
                ids = np.concatenate((ids, closing))
                for start in range(0, len(ids), size):
                    raw = ids[start:start + size].tobytes()
                    length = len(raw) // 4
                    for column, value in zip(rows, (doc_id, start // size, start, length, raw, zlib.crc32(raw), part,
                                                    ranks[length])):
                        column.append(value)
                    ranks[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(rows, (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids", "ids_crc32", "_part", "_rank"])

    prepare(docs.sparkSession)
    return docs.select("doc_id", "text", F.spark_partition_id().alias("_part")).mapInArrow(run, PIECES)


# ---- packing ----

def pack(docs: DataFrame, path: str | None = None, size: int = SEQUENCE_TOKENS, closing_id: int = CLOSING_ID) -> DataFrame:
    """Every piece of every document with its `sequence_id` and `offset`.

    Pieces are written once to the shared folder. Their numbering within a length adds
    what earlier partitions hold of it, one row per partition and length."""
    spark = docs.sparkSession
    folder = run_dir(spark, "pieces")
    tokenise(docs, path, size, closing_id).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    counts = pieces.groupBy("_part", "length").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # up to `size` rows
    rules = spark.sparkContext.broadcast(lay_out(histogram, size))
    before = counts.select("_part", "length", F.coalesce(F.sum("n").over(
        W.partitionBy("length").orderBy("_part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    numbered = pieces.join(before, ["_part", "length"]).withColumn("_number", F.col("_before") + F.col("_rank"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(length, number):
        import pandas as pd

        r = rules.value
        order = r.length << 48 | r.piece
        at = np.searchsorted(order, length.to_numpy() << 48 | number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": r.sequence[at] + number.to_numpy() - r.piece[at], "offset": r.offset[at]})

    return numbered.withColumn("_at", placed("length", "_number")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "_at.sequence_id", "_at.offset", "ids")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the packed sequences, at most one sequence's tokens per group."""
    return packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("p")).select(
        "sequence_id", F.expr("aggregate(p, binary(''), (all, x) -> all || x.ids)").alias("ids"))
