"""Near-duplicate documents by order MinHash.

Texts with the same words in the same order are one text from the start. Every other text
gets `bands` keys: each takes the two smallest of its occurrence-labelled five-word shingles
under each of two hash functions, in the order they have in the text, so texts that differ by few
edits share many keys while texts made of the same passages in another order do not. Texts
with a common key are candidates. A pair is a link if an alignment of the two texts finds at
least `min_similarity` of the longer one's words in the other, in order, so neither may hold much
text of its own. Edits of single words break five shingles each; where only texts that also share
most shingles may be linked, ask for a `min_shingle_similarity`. Classes are the connected
components of the links.

Each text is compared with the first text of each of its keys, which joins large groups of near
copies. Texts made of passages that many others have can share their keys with earlier texts
that resemble them too little, so the texts of a key are also sorted by the keys that follow it
and each is compared with the few before it: near copies share more keys than other texts and
stand next to each other. Keys of very many texts are sorted in parts, one for each range of the
key that follows.

This joins most near copies, with pairs that grow with the number of texts. What it leaves
apart is then made up for: any two texts with a common key that are not in one class yet are
compared too, where they meet. Word counts rule out nearly all of these pairs, many at once, and
the others are aligned until a link puts their classes together, so there are fewer links than
texts however many pairs a large group has. The classes are those of comparing all candidates.

Words are runs of digits, letters and non-ASCII characters, compared without ASCII case.
Texts without words (null, empty, punctuation) are one class. Every row is returned once,
repeated rows included; rows without doc_id belong to classes like any other. Columns of the
input pass through, but for any named like one of the two that are added.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType
from xxhash import xxh3_128_digest

from contactflow.llm.arrow import add_columns, set_aside
from contactflow.llm.words import find_words, mix, shingles, text_blocks
from contactflow.operators.graph import connected_components
from contactflow.session import run_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.9
BANDS = 32
NEXT_TO = 3  # texts before it, in the order of a key, that a text is compared with
COMMON_KEY = 2048  # texts from which a key is sorted in parts
PARTS = 64
COUNTS = 256  # word counts by which pairs are ruled out, each of the words with one remainder
COUNTED_AT_ONCE = 1024  # texts of a key whose counts a task compares with each other
WORDS_AT_ONCE = 1 << 23  # their words, for long texts
WHOLE_WORDS = 2048  # longer texts are aligned piece by piece

_PLACE = np.uint64((1 << 24) - 1)  # low bits that hold a shingle's place in its text
_LAST = np.uint64(2**64 - 1)


# ---- order MinHash ----

def order_min_hashes(hashes: np.ndarray, at: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """texts x bands keys from all texts' shingles; text i has hashes[at[i]:at[i + 1]]."""
    counts = np.diff(at)
    texts = np.flatnonzero(counts)
    keys = np.zeros((len(counts), bands), np.uint64)
    if not len(texts):
        return keys
    begins = at[texts]
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    order = np.argsort(hashes + mix(text), kind="stable")
    ordered = (hashes + mix(text))[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    run = np.flatnonzero(new)
    occurrence = np.empty(len(hashes), np.uint64)
    occurrence[order] = np.arange(len(hashes)) - np.repeat(run, np.diff(np.append(run, len(hashes))))
    labelled = mix(hashes + mix(occurrence))
    place = (np.arange(len(hashes)) - np.repeat(begins, counts[texts])).astype(np.uint64) & _PLACE
    alone = counts[texts] == 1
    for band, factor in enumerate(mix(np.arange(1, bands + 1, dtype=np.uint64)) | np.uint64(1)):
        values = labelled * factor & ~_PLACE | place
        first = begins + (np.minimum.reduceat(values, begins) & _PLACE).astype(np.int64)
        values[first] = _LAST
        second = begins + (np.minimum.reduceat(values, begins) & _PLACE).astype(np.int64)
        second[alone] = first[alone]
        keys[texts, band] = mix(labelled[np.minimum(first, second)] * factor + labelled[np.maximum(first, second)])
    return mix(keys + mix(np.roll(keys, 1, axis=1)))  # two functions a key: fewer unlike texts share one


def _sketch(batch: pa.RecordBatch, bands: int) -> dict[str, list]:
    digests, keys, words, sizes = [], [], [], []
    for _, data, offsets in text_blocks(batch.column("text")):
        found = find_words(data, offsets)
        keys.extend(order_min_hashes(*shingles(found, SHINGLE_WORDS), bands).view(np.int64))
        short = (found.hashes >> np.uint64(48)).astype("<u2")
        sizes.extend(found.counts.tolist())
        for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
            digests.append(xxh3_128_digest(found.hashes[a:b].tobytes()))
            words.append(short[a:b].tobytes())
    return {"_digest": digests, "_keys": keys, "_words": words, "_size": sizes}


# ---- alignment ----

def word_shingles(words: np.ndarray) -> np.ndarray:
    """A hash of every run of SHINGLE_WORDS words, or of all words if there are fewer."""
    size = min(SHINGLE_WORDS, len(words))
    hashes = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for j in range(size):
        hashes = mix(hashes + words[j:j + len(hashes)] + np.uint64(1))
    return hashes


def _common_prefixes(a: list[int], b: list[int]) -> np.ndarray:
    """Whether each word of `b` makes the longest common subsequence with `a` longer. Bit j of
    an integer stands for word j of `b`, so one addition handles a whole row of the table."""
    places: dict[int, int] = {}
    for j, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << j
    full = row = (1 << len(b)) - 1
    for word in a:
        if word in places:
            hit = row & places[word]
            row = (row + hit | row - hit) & full
    bits = np.frombuffer((full ^ row).to_bytes(len(b) // 8 + 1, "little"), np.uint8)
    return np.unpackbits(bits, bitorder="little")[:len(b)]


def shingle_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """The share of the different shingles of both texts that both have."""
    a, b = np.unique(word_shingles(a)), np.unique(word_shingles(b))
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def _anchors(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Places of the longest series of shingles that stand once in each text, in the same order."""
    once = [np.unique(word_shingles(x), return_index=True, return_counts=True) for x in (a, b)]
    (in_a, at_a), (in_b, at_b) = ((values[counts == 1], first[counts == 1]) for values, first, counts in once)
    _, i, j = np.intersect1d(in_a, in_b, assume_unique=True, return_indices=True)
    order = np.argsort(at_a[i])
    places = list(zip(at_a[i][order].tolist(), at_b[j][order].tolist()))
    ends: list[int] = []  # the smallest place in `b` that ends a series of each length
    last: list[int] = []
    before = []
    for n, (_, place) in enumerate(places):
        length = bisect_left(ends, place)
        before.append(last[length - 1] if length else -1)
        ends[length:length + 1], last[length:length + 1] = [place], [n]
    series, n = [], last[-1] if last else -1
    while n >= 0:
        series.append(places[n])
        n = before[n]
    return series[::-1]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """The share of the longer text's words that the other has, in order: 1 for equal texts. Long
    texts are aligned at the shingles they share and between them, however far these have moved."""
    longer = max(len(a), len(b))
    if not longer:
        return 1.0
    same = a[:min(len(a), len(b))] == b[:min(len(a), len(b))]
    common = len(same) if same.all() else int(same.argmin())
    a, b = a[common:], b[common:]
    anchors = _anchors(a, b) if max(len(a), len(b)) > WHOLE_WORDS else []
    i = j = 0
    for next_i, next_j in [*anchors, (len(a), len(b))]:
        if i < next_i and j < next_j:
            common += int(_common_prefixes(a[i:next_i].tolist(), b[j:next_j].tolist()).sum())
        i, j = next_i + 1, next_j + 1
    return (common + len(anchors)) / longer


def most_similar(a: np.ndarray, b: np.ndarray) -> float:
    """The similarity that two texts would have with their common words in the same order."""
    (in_a, times_a), (in_b, times_b) = (np.unique(x, return_counts=True) for x in (a, b))
    _, i, j = np.intersect1d(in_a, in_b, assume_unique=True, return_indices=True)
    return np.minimum(times_a[i], times_b[j]).sum() / max(len(a), len(b), 1)


# ---- classes ----

def near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, bands: int = BANDS,
                    min_shingle_similarity: float = 0.0) -> DataFrame:
    """`docs` with `class_id`, the smallest doc_id of a row's class, and `first`, true for one
    row of each class (that of the smallest doc_id)."""
    spark = docs.sparkSession
    folder = run_dir(spark, "near")
    docs, given = set_aside(docs, "doc_id", "text")
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    add_columns(rows, lambda batch: _sketch(batch, bands), {
        "_digest": BinaryType(), "_keys": ArrayType(LongType()), "_words": BinaryType(), "_size": LongType()}).write.parquet(folder)
    stored = spark.read.parquet(folder)

    texts = stored.groupBy("_digest").agg(F.min("_row").alias("_text"))
    sketches = stored.join(texts.select("_text"), F.col("_row") == F.col("_text")).select("_text", "_keys", "_size")
    words = stored.select("_row", "_words")

    def compare(batch: pa.RecordBatch) -> dict[str, list[float]]:
        return {"similarity": [_at_least(a, b, min_similarity, min_shingle_similarity) for a, b in zip(
            batch.column("a").to_pylist(), batch.column("b").to_pylist())]}

    pairs = _candidates(sketches, bands, f"{folder}-keys").join(words.toDF("_b", "b"), "_b").join(words.toDF("_a", "a"), "_a")
    links = add_columns(pairs, compare, {"similarity": DoubleType()}).where(F.col("similarity") >= min_similarity)
    groups = connected_components(links.select(F.col("_a").alias("a"), F.col("_b").alias("b")))
    groups.write.parquet(f"{folder}-groups")
    groups = spark.read.parquet(f"{folder}-groups")
    groups = _joined(groups, _links_between(sketches, words, groups, min_similarity, min_shingle_similarity, folder))

    member = texts.join(groups, texts["_text"] == groups["node"], "left").select("_digest", F.coalesce("component", "_text").alias("_group"))
    placed = stored.select("_row", "_digest", "doc_id").join(member, "_digest").select("_row", "doc_id", "_group")
    # Written before the join, so that a group of very many copies is split between tasks.
    placed.groupBy("_group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("best")).write.parquet(f"{folder}-best")
    best = spark.read.parquet(f"{folder}-best")
    classes = placed.join(best, "_group").select("_row", F.col("best.doc_id").alias("class_id"), (F.col("best._row") == F.col("_row")).alias("first"))
    return stored.join(classes, "_row").select(*(c for name, c in given.items() if name not in ("class_id", "first")), "class_id", "first")


def _candidates(sketches: DataFrame, bands: int, folder: str) -> DataFrame:
    """(_a, _b): each text with the first text of each of its keys and with those next to it."""
    after = [F.shiftrightunsigned(F.get("_keys", (F.col("band") + i) % bands), 48) for i in (1, 2)]
    keys = sketches.select("_text", "_keys", F.posexplode("_keys").alias("band", "key")).select(
        "_text", "key", (after[0] * 65536 + after[1]).alias("after"))
    keys.groupBy("key").agg(F.min("_text").alias("first"), F.count("*").alias("n")).where("n > 1").write.parquet(folder)
    firsts = sketches.sparkSession.read.parquet(folder)
    part = F.when(F.col("n") > COMMON_KEY, F.floor(F.col("after") * PARTS / 2**32)).otherwise(0)
    in_order = W.partitionBy("key", "part").orderBy("after", "_text")
    others = F.array("first", *(F.lag("_text", i).over(in_order) for i in range(1, NEXT_TO + 1)))
    return keys.join(firsts, "key").withColumn("part", part).select("_text", others.alias("others")).select(
        "_text", F.explode(F.array_distinct("others")).alias("other")).where("_text != other").select(
            F.least("_text", "other").alias("_a"), F.greatest("_text", "other").alias("_b")).distinct()


def _links_between(sketches: DataFrame, words: DataFrame, groups: DataFrame, least: float, least_shingles: float, folder: str) -> DataFrame:
    """(_a, _b): links that put together all `groups` with a link between texts of a common key. Up to
    NEXT_TO + 1 texts of a key have all been compared. More are divided into parts, and each
    two parts meet in one task."""
    read = sketches.sparkSession.read.parquet
    crowded = read(f"{folder}-keys").where(F.col("n") > NEXT_TO + 1).select("key")
    sketches.join(groups.toDF("_text", "component"), "_text", "left").select(
        "_text", "_size", F.coalesce("component", "_text").alias("group"), F.explode(F.array_distinct("_keys")).alias("key")).join(
            crowded, "key").write.parquet(f"{folder}-crowded")
    keyed = read(f"{folder}-crowded")
    parts = F.greatest(F.ceil(F.count("*") / COUNTED_AT_ONCE), F.ceil(F.sum("_size") / WORDS_AT_ONCE)).cast("int")
    divided = keyed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), parts.alias("parts")).where(
        "low < high").select("key", "parts")
    keyed.join(divided, "key").groupBy("_text", "group").agg(F.collect_list(F.struct("key", "parts")).alias("of")).write.parquet(f"{folder}-divided")
    part, other = F.pmod(F.xxhash64("_text"), "parts").cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    met = words.toDF("_text", "words").join(read(f"{folder}-divided"), "_text").select(
        "_text", "group", "words", F.col("of.key").alias("keys"), F.inline("of")).withColumn("part", part).withColumn("other", other)
    met = met.withColumn("one", F.least("part", "other")).withColumn("two", F.greatest("part", "other")).drop("parts", "other")
    met.groupBy("key", "one", "two").applyInArrow(lambda texts: _link(texts, least, least_shingles), "_a long, _b long").write.parquet(f"{folder}-between")
    return read(f"{folder}-between")


def _word_counts(words: list[bytes]) -> np.ndarray:
    counts = np.empty((len(words), COUNTS), np.uint8)
    for i, w in enumerate(words):
        counts[i] = np.minimum(np.bincount(np.frombuffer(w, "<u2") % COUNTS, minlength=COUNTS), 255)
    return counts


def _meet_here(row: np.ndarray, keys: np.ndarray, i: int, with_: np.ndarray, key: np.uint64) -> np.ndarray:
    """Whether `key` is the one of their common keys under which text i and each of `with_` are compared."""
    common = (keys[with_][:, :, None] == keys[i][keys[i] != 0]).any(2)
    turn = mix(keys[with_] + mix(row[with_] ^ row[i])[:, None])  # spreads the pairs of a group over its keys
    first = np.where(common, turn, _LAST).argmin(1)
    return keys[with_, first] == key


def _link(texts: pa.Table, least: float, least_shingles: float) -> pa.Table:
    """Links between texts of different groups and, if there are two parts, of both, until no more
    would put groups together. In a link at least `least` of the longer text's words are common,
    so only the others can make counts differ."""
    words = texts["words"].to_pylist()
    size = np.array([len(w) // 2 for w in words])
    order = np.argsort(size, kind="stable")
    size, words = size[order], [words[i] for i in order]
    row, group, part = (texts[name].to_numpy()[order] for name in ("_text", "group", "part"))
    of = texts["keys"].to_pylist()
    keys = np.zeros((len(row), max(map(len, of))), np.int64)
    for i, n in enumerate(order):
        keys[i, :len(of[n])] = of[n]
    keys, key, number = keys.view(np.uint64), np.int64(texts["key"][0].as_py()).view(np.uint64), row.view(np.uint64)
    counts, group = _word_counts(words), group.copy()
    two_parts = texts["one"][0] != texts["two"][0]
    shortest = np.searchsorted(size, size * least - 1e-6)
    links = []
    for i in range(1, len(row)):
        before = slice(shortest[i], i)
        with_ = shortest[i] + np.flatnonzero((group[before] != group[i]) & (part[before] != part[i] if two_parts else True))
        differ = (np.maximum(counts[with_], counts[i]) - np.minimum(counts[with_], counts[i])).sum(1, dtype=np.int64)
        near = differ <= size[with_] + size[i] - 2 * least * size[i] + 1e-6
        with_, differ = with_[near], differ[near]
        here = _meet_here(number, keys, i, with_, key)
        for j in with_[here][np.argsort(differ[here], kind="stable")].tolist():
            a, b = (i, j) if row[i] < row[j] else (j, i)
            if group[a] != group[b] and _at_least(words[a], words[b], least, least_shingles) >= least:
                links.append((row[a], row[b]))
                group[group == group[j]] = group[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"_a": pa.array(a, pa.int64()), "_b": pa.array(b, pa.int64())})


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """`groups` after more links between their nodes, or nodes that were in none."""
    stars = groups.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(stars.unionByName(links.toDF("a", "b")))


def _at_least(a: bytes, b: bytes, least: float, least_shingles: float) -> float:
    """The similarity, or 0 where lengths, words or shingles rule out a link."""
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    a, b = np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2")
    if len(a) and most_similar(a, b) < least or least_shingles and shingle_similarity(a, b) < least_shingles:
        return 0.0
    return similarity(a, b)
