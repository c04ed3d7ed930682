"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint holds the k smallest distinct hashes of a text's five-word shingles, so two
of them estimate how much the texts resemble or contain each other and how many distinct
shingles each has, without the texts. Fingerprints of parts merge into that of the whole.

Words are runs of digits, letters and non-ASCII characters, compared without ASCII case. A
text of fewer than five words has one shingle; a text without words (null, empty,
punctuation) has the empty fingerprint "", which fully resembles only another empty one.
Equal texts, repeated rows included, have equal fingerprints.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from contactflow.llm.arrow import add_columns, prepare
from contactflow.llm.words import find_words, shingles, text_blocks

SIZE = 128
SHINGLE_WORDS = 5


def pack(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").tobytes()).decode()


def unpack(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), ">u8").astype(np.uint64)


def sketch_texts(column: pa.Array, size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> list[str]:
    made = []
    for _, data, offsets in text_blocks(column):
        hashes, at = shingles(find_words(data, offsets), shingle_words)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            made.append(pack(np.unique(hashes[a:b])[:size]))
    return made


def merge_sketches(fingerprints: Sequence[str | None], size: int = SIZE) -> str:
    """The fingerprint of all shingles behind the given fingerprints together."""
    return pack(np.unique(np.concatenate([unpack(f) for f in fingerprints] or [np.zeros(0, np.uint64)]))[:size])


def compare(a: str | None, b: str | None, size: int = SIZE) -> tuple[float, float]:
    """(resemblance, containment): estimated shares of shingles that both texts have, among
    those of either text and among those of `a`."""
    x, y = unpack(a), unpack(b)
    if not len(x) or not len(y):
        return float(len(x) == len(y)), float(not len(x))
    union = np.union1d(x, y)[:size]
    both = np.isin(union, x) & np.isin(union, y)
    of_a = np.isin(union, x).sum()
    return float(both.mean()), float(both.sum() / of_a) if of_a else 0.0


def distinct_shingles(fingerprint: str | None, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below `size`."""
    hashes = unpack(fingerprint)
    return float(len(hashes)) if len(hashes) < size else (size - 1) / (float(hashes[-1]) / 2.0**64)


def with_fingerprints(docs: DataFrame, names: Mapping[str, str], likeness: Mapping[str, tuple[str, str]] | None = None,
                      size: int = SIZE) -> DataFrame:
    """`docs` with fingerprints of text columns, {text column: name of its fingerprint}, and
    the resemblance of pairs of them, {name: (fingerprint, fingerprint)}, in the same pass."""

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        made = {name: sketch_texts(batch.column(text), size) for text, name in names.items()}
        return made | {name: [compare(x, y, size)[0] for x, y in zip(made[a], made[b])]
                       for name, (a, b) in (likeness or {}).items()}

    return add_columns(docs, run, {name: StringType() for name in names.values()} | {
        name: DoubleType() for name in likeness or {}})


def with_likeness(df: DataFrame, pairs: Mapping[str, tuple[str, str]], contained: bool = False,
                  size: int = SIZE) -> DataFrame:
    """`df` with a column per entry {name: (a, b)}: the estimated resemblance of fingerprints
    `a` and `b`, or how much of `a` is contained in `b`."""

    def run(batch: pa.RecordBatch) -> dict[str, list[float]]:
        return {name: [compare(x, y, size)[contained] for x, y in zip(
            batch.column(a).to_pylist(), batch.column(b).to_pylist())] for name, (a, b) in pairs.items()}

    return add_columns(df, run, {name: DoubleType() for name in pairs})


def merged_fingerprints(df: DataFrame, key: str, name: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """(key, fingerprint, distinct_shingles) of all rows of each key, null included.

    Each task first merges its own rows, so a key reaches the grouping with one row per task."""

    def partly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            groups: dict = {}
            for k, f in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                groups.setdefault(k, [merged[k]] if k in merged else []).append(f)
            merged |= {k: merge_sketches(fs, size) for k, fs in groups.items()}
        if merged:
            yield pa.RecordBatch.from_arrays([pa.array(merged.keys(), schema.field(0).type), pa.array(
                merged.values(), schema.field(1).type)], schema=schema)

    def fully(group: pa.Table) -> pa.Table:
        f = merge_sketches(group.column(1).to_pylist(), size)
        return pa.table({key: group.column(0)[:1], name: [f], "distinct_shingles": [distinct_shingles(f, size)]})

    prepare(df.sparkSession)
    kind = df.schema[key].dataType.simpleString()
    parts = df.select(F.col(key), F.col(name)).mapInArrow(partly, f"`{key}` {kind}, `{name}` string")
    return parts.groupBy(key).applyInArrow(fully, f"`{key}` {kind}, `{name}` string, distinct_shingles double")
