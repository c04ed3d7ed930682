"""Which tokens of two tokenizers stand for the same text, per document and over all of them.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the tokens up
to there form a group, and every token of one side in a group is linked to every one of the
other. To find the common ends, the ends of both sides are merged as sorted lists. The merge
is cut into pieces of equal length by binary searches on its diagonals, so a piece needs only
its own stretch of both lists and none grows with a document; a pair of equal ends that a cut
separates is put together where the pieces meet, and groups that reach over a cut are whole
again.

A pair of ids counts once for every document that links it. About 4 MB of texts form a block,
whose distinct pairs are counted before anything is shuffled, so a pair that nearly all documents
have is one row per block.

A text that is null or empty, or that a tokenizer does not give back byte by byte, has no
tokens. Repeated rows are documents of their own.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import ChainMap
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from contactflow.llm.arrow import add_columns, set_aside
from contactflow.llm.bpe import tokenizer_text
from contactflow.llm.pieces import SPACE, model_bytes, piece_coder
from contactflow.session import run_dir

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE = 1 << 16  # token ends merged at once
TEXT_AT_ONCE = 1 << 18  # characters; tokens and links take many times the room of their text
BLOCK = 1 << 22  # bytes of the rows whose pairs are counted together
KEPT_WORDS = 100_000  # encoded words a process keeps; it then starts afresh
WIDE_GROUP = 1 << 12  # links from which a group's equal ids are put together first
ID_BITS = 24  # of a token id; a pair of ids is one integer


# ---- merging the ends of both sides ----

def merge_path(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How many values of each sorted list lie before every cut of their merge into pieces of
    `size`. Of equal values that of `a` comes first."""
    diagonals = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        earlier = np.zeros(len(low), bool)
        earlier[open_] = a[middle[open_]] <= b[(diagonals - middle - 1)[open_]]
        low, high = np.where(open_ & earlier, middle + 1, low), np.where(open_ & ~earlier, middle, high)
    return low, diagonals - low


def common_ends(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The places in `a` and in `b`, both strictly rising, of the values that both have."""
    in_a, in_b = merge_path(a, b, size)
    found = []
    for i, next_i, j, next_j in zip(in_a, in_a[1:], in_b, in_b[1:]):
        if i and j < len(b) and a[i - 1] == b[j]:  # the cut before this piece runs between two equal ends
            found.append((np.array([i - 1]), np.array([j])))
        _, at_a, at_b = np.intersect1d(a[i:next_i], b[j:next_j], assume_unique=True, return_indices=True)
        found.append((at_a + i, at_b + j))
    return (np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])) if found else (in_a[:0], in_b[:0])


# ---- groups and links of a run of texts ----

class Run:
    """Tokens of several texts: ids and byte lengths of both sides, and the tokens per text."""

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], a_sizes: np.ndarray, b_sizes: np.ndarray, piece: int = PIECE):
        self.a, self.b = (np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (a, b))
        self.a_first, self.b_first = (np.concatenate(([0], np.cumsum([len(t) for t in x]))).astype(np.int64) for x in (a, b))
        last_a, last_b = common_ends(np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b]), piece)
        self.a_ends, self.b_ends = last_a + 1, last_b + 1  # of every group
        self.first = np.searchsorted(self.a_ends, self.a_first, "right")  # group of every text, and the end
        self.n_a, self.n_b = np.diff(self.a_ends, prepend=0), np.diff(self.b_ends, prepend=0)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[self.first[1:]] - sums[self.first[:-1]]

    def texts_of_groups(self) -> Iterator[str]:
        """Per text the ids of all groups: `a1,a2|b1;a3|b2,b3`."""
        group_a, group_b = np.repeat(np.arange(len(self.n_a)), self.n_a), np.repeat(np.arange(len(self.n_b)), self.n_b)
        mixed = np.zeros(len(self.a) + len(self.b), np.int64)
        mixed[np.arange(len(self.a)) + (self.b_ends - self.n_b)[group_a]] = self.a * 3
        mixed[np.arange(len(self.b)) + self.a_ends[group_b]] = self.b * 3
        mixed[self.a_ends - 1 + self.b_ends - self.n_b] += 1
        mixed[self.a_ends + self.b_ends - 1] += 2
        for start, end in zip((self.a_first + self.b_first).tolist(), (self.a_first + self.b_first)[1:].tolist()):
            yield "".join(map(_written.__getitem__, mixed[start:end].tolist()))[:-1]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, pair of ids, links): the distinct pairs of every text in order."""
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        links = self.n_a * self.n_b
        wide = links > WIDE_GROUP
        n, n_b = links[~wide], self.n_b[~wide]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        of_a = np.repeat((self.a_ends - self.n_a)[~wide], n) + within // np.repeat(n_b, n)
        of_b = np.repeat((self.b_ends - self.n_b)[~wide], n) + within % np.repeat(n_b, n)
        found = [(np.repeat(text[~wide], n), self.a[of_a] << ID_BITS | self.b[of_b], np.ones(len(of_a), np.int64))]
        for g in np.flatnonzero(wide):
            a, times_a = np.unique(self.a[self.a_ends[g] - self.n_a[g]:self.a_ends[g]], return_counts=True)
            b, times_b = np.unique(self.b[self.b_ends[g] - self.n_b[g]:self.b_ends[g]], return_counts=True)
            found.append((np.full(len(a) * len(b), text[g]), (a[:, None] << ID_BITS | b).ravel(), np.outer(times_a, times_b).ravel()))
        text, pair, times = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((pair, text))
        text, pair, times = text[order], pair[order], times[order]
        new = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])))[:len(text)])
        return text[new], pair[new], np.add.reduceat(times, new) if len(new) else times


class _Written(dict):
    """A token id times three, plus what stands behind it, as it is written."""

    def __missing__(self, key: int) -> str:
        self[key] = made = f"{key // 3}{',|;'[key % 3]}"
        return made


_written = _Written()


# ---- tokenising ----

# How byte-level tokenizers split texts of ASCII and Latin letters into words.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
CERTAIN = re.compile(rf"[\t\n\r -~{_LETTERS}]*")
WORD = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+")
SPACED = re.compile(rf" [{_LETTERS}]+")  # such words stay words when they follow one another
ENCODED_AT_ONCE = 512  # of these words, as one text
LONG_WORD = 256  # characters from which a word, or a text encoded whole, is not kept


class _Sides:
    """Both tokenizers, and how many bytes their tokens have."""

    def __init__(self, spec: str, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.a = Tokenizer.from_str(spec)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.a.no_truncation()
        self.a.no_padding()
        self.b = piece_coder(model)
        file = json.loads(spec)
        split = file["pre_tokenizer"]
        self.joins = not file.get("normalizer")  # tokens have all bytes of their words
        self.splits = split["type"] == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        self.words: dict[str, bytes] = {}
        added = self.a.get_added_tokens_decoder()  # all others are written with one character per byte
        self.a_sizes = np.array([len(added[i].content.encode() if i in added else self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())])
        self.b_sizes = np.array([len(t) for t in self.b.bytes])

    def _coded(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words by the first tokenizer, many at once where it finds the same words in a row of them."""
        spaced = list(filter(SPACED.fullmatch, words)) if self.splits and self.joins else []
        single = list(words.difference(spaced))
        coded = {w: array("i", c.ids).tobytes() for w, c in zip(single, self.a.encode_batch_fast(single, add_special_tokens=False))}
        for start in range(0, len(spaced), ENCODED_AT_ONCE):
            some = spaced[start:start + ENCODED_AT_ONCE]
            ids = np.array(self.a.encode_batch_fast(["".join(some)], add_special_tokens=False)[0].ids, np.int32)
            ends = np.searchsorted(np.cumsum(self.a_sizes[ids]), np.cumsum([len(w.encode()) for w in some])) + 1
            raw, ends = ids.tobytes(), (ends * ids.itemsize).tolist()
            coded.update((w, raw[a:b]) for w, a, b in zip(some, [0, *ends], ends))
        return coded

    def _first(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of the first tokenizer. It encodes a text word by word: of texts in which the words
        are certain, each word is encoded once and kept."""
        words = [WORD.findall(t) if self.splits and CERTAIN.fullmatch(t) else [t] for t in texts]
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        coded = self._coded(set().union(*words) - self.words.keys())
        self.words |= {w: ids for w, ids in coded.items() if len(w) < LONG_WORD}
        known = ChainMap(coded, self.words) if any(len(w) >= LONG_WORD for w in coded) else self.words
        return [np.frombuffer(b"".join(map(known.__getitem__, some)), np.int32) for some in words]

    def _second(self, text: str) -> np.ndarray:
        """Ids of the second tokenizer for a text as its normaliser leaves it, which puts a space in front."""
        return np.array([i for part in self.b.slices(text) for i in self.b.model.encode(part[1:].replace(SPACE, " "))], np.int32)

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides per text; none where one side loses or changes some of it."""
        a, b = [], []
        spaced = [f" {t or ''}" for t in texts]
        for text, ids in zip(spaced, self._first(spaced)):
            normal = self.b.model.normalize(text[1:])
            same = len(text) > 1 and normal.replace(SPACE, " ") == text and self.a_sizes[ids].sum() == len(text.encode())
            a.append(ids if same else ids[:0])
            b.append(self._second(normal) if same else ids[:0])
        return a, b


_sides: dict[tuple[int, int], _Sides] = {}


def _runs(texts: list[str | None], most: int = TEXT_AT_ONCE) -> Iterator[list[str | None]]:
    """Texts in order, in lists of up to `most` characters or of one longer text."""
    some, size = [], 0
    for text in texts:
        if some and size + len(text or "") > most:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text or "")
    yield some


def _columns(sides: _Sides, texts: list[str | None], row: int) -> dict[str, pa.Array | list | np.ndarray]:
    """What `align` stores of a block of texts that starts at row number `row`. The distinct pairs
    of the block, each with its number of texts, stand in the first row."""
    numbers: dict[str, list[np.ndarray]] = {name: [] for name in ("n_a", "n_b", "n_groups", "n_links")}
    groups, sizes, pairs, places, times = [], [], [], [], []
    for some in _runs(texts):
        run = Run(*sides.tokens(some), sides.a_sizes, sides.b_sizes)
        for name, values in zip(numbers, (np.diff(run.a_first), np.diff(run.b_first), np.diff(run.first), run.per_text(run.n_a * run.n_b))):
            numbers[name].append(values)
        groups.extend(run.texts_of_groups())
        text, pair, links = run.links()
        sizes.append(np.bincount(text, minlength=len(some)))
        seen, place, having_it = np.unique(pair, return_inverse=True, return_counts=True)
        pairs.append((seen, having_it))
        places.append(place.astype(np.int32))
        times.append(links)
    known = np.unique(np.concatenate([seen for seen, _ in pairs]))
    having = np.zeros(len(known), np.int64)
    for n, (seen, having_it) in enumerate(pairs):
        among_all = np.searchsorted(known, seen).astype(np.int32)
        having[among_all] += having_it
        places[n] = among_all[places[n]]
    at, rest = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).astype(np.int32), [None] * (len(texts) - 1)
    return {name: np.concatenate(values) for name, values in numbers.items()} | {
        "groups": groups, "_block": [row] * len(texts), "_pairs": [known, *rest], "_having": [having, *rest],
        "_place": pa.ListArray.from_arrays(at, np.concatenate(places)), "_times": pa.ListArray.from_arrays(at, np.concatenate(times))}


def align(docs: DataFrame, path: str | None = None, model_path: str | None = None,
          keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """`docs` without its text, with n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    pair no other pair with the same first id beats in documents), count_sum (documents of the
    pair, over all links) and `groups`, what `keep` leaves of the ids of every group.

    The first tokenizer gets a space in front of every text, which the second puts there itself.
    Columns of `docs` named like the new ones are replaced."""
    spark = docs.sparkSession
    folder = run_dir(spark, "aligned")
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_FILE)
    spec, model = spark.sparkContext.broadcast(tokenizer_text(path)), spark.sparkContext.broadcast(model_bytes(model_path))
    rows, given = set_aside(docs, "text")
    new = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    given = {name: c for name, c in given.items() if name != "text" and name not in new}

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array | list | np.ndarray]:
        key = hash(spec.value), hash(model.value)
        if key not in _sides:
            _sides[key] = _Sides(spec.value, model.value)
        return _columns(_sides[key], batch.column("text").to_pylist(), batch.column("_block")[0].as_py())

    longs = ArrayType(LongType())
    add_columns(rows.withColumn("_block", F.monotonically_increasing_id()), run, {
        **dict.fromkeys(("_block", "n_a", "n_b", "n_groups", "n_links"), LongType()), "groups": StringType(),
        "_place": ArrayType(IntegerType()), **dict.fromkeys(("_times", "_pairs", "_having"), longs)}, BLOCK).drop("text").withColumn(
            "groups", keep(F.col("groups"))).write.parquet(folder)
    stored = spark.read.parquet(folder)

    held = stored.where("_pairs IS NOT NULL").select("_block", F.inline(F.arrays_zip(F.col("_pairs").alias("pair"), F.col("_having").alias("texts"))))
    same_first = W.partitionBy(F.shiftright("pair", ID_BITS))  # at most one row per id of the second tokenizer
    counts = held.groupBy("pair").agg(F.sum("texts").alias("texts")).withColumn("best", F.col("texts") == F.max("texts").over(same_first))
    counts = held.select("_block", "pair").join(counts, "pair")
    linked = spark.read.schema(stored.schema).parquet(folder).drop("_pairs", "_having")
    schema = StructType([*linked.drop("_block", "_place", "_times").schema.fields, StructField("n_best", LongType()), StructField("count_sum", LongType())])
    return linked.groupBy("_block").cogroup(counts.groupBy("_block")).applyInArrow(_add_counts, schema).select(*given.values(), *new)


def _add_counts(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums over the links of a block's texts; `_place` is a pair's place among the block's pairs."""
    order = np.argsort(counts["pair"].to_numpy())
    having, best = counts["texts"].to_numpy()[order], counts["best"].to_numpy()[order].astype(np.int64)
    texts = texts.combine_chunks()
    place, times = pc.list_flatten(texts["_place"]).to_numpy(), pc.list_flatten(texts["_times"]).to_numpy()
    at = np.concatenate(([0], np.cumsum(pc.list_value_length(texts["_place"]).to_numpy())))

    def per_text(values: np.ndarray) -> pa.Array:
        sums = np.concatenate(([0], np.cumsum(values[place] * times)))
        return pa.array(sums[at[1:]] - sums[at[:-1]], pa.int64())

    return texts.drop_columns(["_block", "_place", "_times"]).append_column("n_best", per_text(best)).append_column("count_sum", per_text(having))
