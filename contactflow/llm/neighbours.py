"""Quality classifier: votes of the nearest labelled documents in a latent-semantic space.

A text is described by its terms: each word without case, each word's outline (capitals,
small letters, digits and signs, runs written once, as "Aa." or "A!"), and a term for a word
that repeats the one before it. A truncated singular value decomposition of the weighted
term counts of a labelled sample gives the latent space. The sample's vectors are broadcast
(`sample_docs` x `dimensions` numbers, whatever the corpus size); tasks multiply blocks of
document vectors with all of them, and the most similar vote with their similarity.

A text without known terms (null, empty, white space) resembles nothing and scores 0.
Repeated rows score the same. Without labelled rows every score is 0. Of equally similar
neighbours the first in the order of the sample votes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DoubleType

from contactflow.llm.arrow import add_columns
from contactflow.llm.samples import labelled_sample
from contactflow.llm.words import LOWER, NOT_SPACE, find_words, mix, range_hashes, text_blocks

SAMPLE_DOCS = 3000
TERMS = 1024
DIMENSIONS = 48
NEIGHBOURS = 15

_OUTLINE = np.arange(256, dtype=np.uint8)  # capitals as A, other letters as a, digits as 0
for _first, _last in (("A", "Z"), ("a", "z"), ("0", "9")):
    _OUTLINE[ord(_first):ord(_last) + 1] = ord(_first)
_OUTLINE[0x80:] = ord("a")
_REPEAT = np.uint64(1)


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, term hash) for every term of every word."""
    words = find_words(data, offsets, NOT_SPACE, LOWER)
    text = np.repeat(np.arange(len(offsets) - 1), words.counts)
    outline = _OUTLINE[data]
    kept = np.ones(len(data), bool)
    kept[1:] = outline[1:] != outline[:-1]
    kept[words.starts] = True
    at = np.concatenate(([0], np.cumsum(kept)))
    outlines = mix(range_hashes(outline[kept], at[words.starts], at[words.ends]) + np.uint64(1))
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])) + 1
    return (np.concatenate((text, text, text[again])),
            np.concatenate((words.hashes, outlines, np.full(len(again), _REPEAT))))


@dataclass
class Neighbours:
    terms: np.ndarray  # sorted hashes
    weights: np.ndarray  # per term
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, of length 1
    labels: np.ndarray

    def embed(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A vector of length 1 per text, or of zeros if it has no known term."""
        return _unit(self._weighted(*terms_of(data, offsets), len(offsets) - 1) @ self.axes)

    def _weighted(self, text: np.ndarray, term: np.ndarray, texts: int) -> np.ndarray:
        if not len(self.terms):
            return np.zeros((texts, 0))
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        known = self.terms[at] == term
        counts = np.bincount(text[known] * len(self.terms) + at[known], minlength=texts * len(self.terms))
        return _unit(np.sqrt(counts.reshape(texts, -1)) * self.weights)

    def vote(self, vectors: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        if not len(self.labels):
            return np.zeros(len(vectors))
        alike = np.round(np.maximum(vectors @ self.vectors.T, 0), 9)  # equal texts differ in the last digits
        k = min(neighbours, len(self.labels))
        least = np.partition(alike, -k, axis=1)[:, -k, None]
        equal = alike == least
        above = alike > least
        chosen = above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(1, keepdims=True))
        votes = np.where(chosen, alike, 0) ** 4
        return np.minimum(votes @ self.labels / np.maximum(votes.sum(1), 1e-300), 1.0)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit(texts: list[str], labels: list[int], terms: int = TERMS, dimensions: int = DIMENSIONS) -> Neighbours:
    """The latent space of `texts`, by the eigenvectors of their terms' products. Its terms are
    those in most texts; a term weighs more the fewer texts have it."""
    empty = Neighbours(np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, dimensions)), np.zeros((0, dimensions)), np.zeros(0))
    found = [(i, *terms_of(d, o)) for i, d, o in text_blocks(pa.array(texts, pa.string()))]
    if not sum(len(t) for _, t, _ in found):
        return empty
    text, term = np.concatenate([t + i for i, t, _ in found]), np.concatenate([h for *_, h in found])
    all_terms, which = np.unique(term, return_inverse=True)
    having = np.bincount(np.unique(which * len(texts) + text) // len(texts), minlength=len(all_terms))
    chosen = np.sort(np.lexsort((all_terms, -having))[:terms])
    model = Neighbours(all_terms[chosen], np.log1p(len(texts) / having[chosen]), empty.axes, empty.vectors, empty.labels)
    counts = model._weighted(text, term, len(texts))
    model.axes = np.linalg.eigh(counts.T @ counts)[1][:, ::-1][:, :dimensions]
    model.vectors, model.labels = _unit(counts @ model.axes), np.array(labels, float)
    return model


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", where: Column | None = None,
          sample_docs: int = SAMPLE_DOCS) -> Neighbours:
    """Fitted on up to `sample_docs` labelled documents, of those that `where` allows."""
    sample = labelled_sample(docs, labels, label, sample_docs, where).orderBy("doc_id").collect()
    return fit([r.text for r in sample], [r.label for r in sample])


def score(docs: DataFrame, model: Neighbours, text: str = "text", name: str = "score") -> DataFrame:
    """`docs` with the share of good labels among the neighbours of each text, 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return {name: np.concatenate([shared.value.vote(shared.value.embed(data, offsets))
                                      for _, data, offsets in text_blocks(batch.column(text))])}

    return add_columns(docs, run, {name: DoubleType()})
