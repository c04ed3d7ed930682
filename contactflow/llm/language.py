"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (one to three letters, word borders
included) in order. A text's own list is compared with each profile: every n-gram counts by
how many places it is out of place, or by the profile's length if the profile lacks it. The
language with the least distance wins; of equal ones the first in alphabetical order. The
score is how much nearer the best language is than the second best, 0 to 1.

A text without letters (null, empty, digits only) is "und" with score 0. Repeated rows get
the same answer; in training each counts. Without any labelled text all are "und".
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from contactflow.llm.arrow import add_columns, prepare

PROFILE_GRAMS = 300
UNKNOWN = "und"

_letters = np.zeros(0, bool)


def _is_letter(points: np.ndarray) -> np.ndarray:
    global _letters
    if not len(_letters):
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _letters[points]


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram, occurrences) of a text; an n-gram is up to three code points of 21 bits, 0
    standing for a word border."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    points = np.concatenate(([0], np.where(_is_letter(points), points, 0), [0]))
    points = points[np.concatenate(([True], (points[1:] != 0) | (points[:-1] != 0)))]
    pairs = points[:-1] << 21 | points[1:]
    triples = pairs[:-1] << 21 | points[2:]
    return np.unique(np.concatenate((points[points != 0], pairs, triples[points[1:-1] != 0])), return_counts=True)


def top_grams(text: str | None, size: int = PROFILE_GRAMS) -> np.ndarray:
    """The most frequent n-grams first, equally frequent ones by code point."""
    grams, counts = gram_counts(text)
    if len(grams) < 2:  # a lone word border
        return grams[:0]
    return grams[np.lexsort((grams, -counts))[:size]]


class Profiles:
    """Ranks of n-grams in each language's profile."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_GRAMS):
        self.languages, self.size = sorted(profiles), size
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1)
        for i, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[language]), i] = np.arange(len(profiles[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        top = top_grams(text, self.size)
        if not len(top) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, top)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != top)] = len(self.grams)
        ranks = self.ranks[at]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(0)
        best = int(apart.argmin())
        second = np.delete(apart, best).min(initial=self.size * len(top))
        return self.languages[best], float(1 - apart[best] / second) if second else 0.0


def learn_profiles(docs: DataFrame, size: int = PROFILE_GRAMS) -> Profiles:
    """Profiles from every row of `docs` (text, lang) with a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for text, language in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                parts = totals.setdefault(language, [])
                parts.append(gram_counts(text))
                if len(parts) == 200:
                    totals[language] = [_sum(parts)]
        for language, parts in totals.items():
            grams, counts = _sum(parts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                             names=["lang", "gram", "n"])

    prepare(docs.sparkSession)
    counted = docs.select("text", "lang").where("lang IS NOT NULL").mapInArrow(count, "lang string, gram bigint, n bigint")
    total = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).where("gram != 0")
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = total.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for row in best:
        profiles.setdefault(row.lang, []).append(row.gram)
    return Profiles(profiles, size)


def _sum(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, which = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(which, np.concatenate([n for _, n in parts])).astype(np.int64)


def identify(docs: DataFrame, profiles: Profiles, text: str = "text", language: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """`docs` with the predicted language of each text and its score."""

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        found = [profiles.predict(t) for t in batch.column(text).to_pylist()]
        return {language: [f[0] for f in found], score: [f[1] for f in found]}

    return add_columns(docs, run, {language: StringType(), score: DoubleType()})
