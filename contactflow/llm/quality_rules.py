"""Quality rules: count-based limits, then line labelling by a linear-chain CRF.

Every line of a text gets two scores from its measurements (capitals, symbols, punctuation,
digits, repeats), and the chain of lines a score for each change between content and
boilerplate. Viterbi decoding picks the best labelling of all lines together, so a line
that could be either follows its neighbours. A document is kept if it passes the count
limits and enough of its words stand in content lines.

The chain is fitted on labelled documents by maximum likelihood, every line taking its
document's label; passages that good and bad documents share thereby count as content.

A null or empty text has no words, fails the limits and is not kept. Repeated rows get the
same result each. Without labelled rows every line is content and only the limits decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType

from contactflow.llm.arrow import add_columns
from contactflow.llm.samples import labelled_sample
from contactflow.llm.words import NOT_SPACE, SAME, find_words, mix, range_hashes, text_blocks

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
SAMPLE_DOCS = 1500  # labelled documents the chain is fitted on
SAMPLE_LINES = 100  # longer ones are left out of the fit


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = _bytes("#*$%&|<>")
CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _bytes("0123456789")
PUNCTUATION = _bytes("!?;:()[]{}=+/\\@^~_\"'")
CHARACTER_STARTS = np.arange(256) & 0xC0 != 0x80
FEATURES = 8


@dataclass
class Lines:
    """Measurements of a block of texts: `first[i]` is text i's first line."""

    first: np.ndarray
    words: np.ndarray
    features: np.ndarray
    counts: dict[str, np.ndarray]  # per text


def _within(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[ends] - sums[starts]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[which] > 1


def measure_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    texts = len(offsets) - 1
    breaks = np.flatnonzero(data == ord("\n"))
    starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
    text = np.sort(np.concatenate((np.arange(texts), np.searchsorted(offsets, breaks, "right") - 1)), kind="stable")
    first = np.searchsorted(text, np.arange(texts + 1))
    ends = np.concatenate((starts[1:] - 1, [len(data)]))
    ends[first[1:] - 1] = offsets[1:]
    salt = mix(np.arange(texts, dtype=np.uint64))

    found = find_words(data, offsets, NOT_SPACE, SAME)
    of = np.repeat(np.arange(texts), found.counts)
    again = np.zeros(len(of), bool)
    again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (of[1:] == of[:-1])
    covered = np.zeros(len(of), bool)
    if len(of) > 2:
        h = found.hashes
        inside = np.flatnonzero(of[2:] == of[:-2])
        windows = mix(mix(h[:-2] + salt[of[:-2]]) + h[1:-1]) + h[2:]
        twice = inside[_repeated(windows[inside])]
        for j in range(3):
            covered[twice + j] = True

    line_first, line_last = np.searchsorted(found.starts, starts), np.searchsorted(found.starts, ends)
    words = line_last - line_first
    filled = np.flatnonzero(words)
    keys = mix(range_hashes(data, starts, ends)[filled] + salt[text[filled]])
    _, leaders = np.unique(keys, return_index=True)
    duplicate = np.zeros(len(starts), bool)
    duplicate[filled] = True
    duplicate[filled[leaders]] = False

    per_word = 1 / np.maximum(words, 1)
    letters = 1 / np.maximum(_within(NOT_SPACE[data], starts, ends), 1)
    features = np.stack([
        np.ones(len(starts)),
        np.minimum(np.log1p(words) / 5, 2),
        _within(CAPITALS[data], starts, ends) * letters,
        np.minimum(_within(SYMBOLS[data], starts, ends) * per_word, 2),
        np.minimum(_within(PUNCTUATION[data], starts, ends) * per_word, 2),
        _within(DIGITS[data], starts, ends) * letters,
        _within(again, line_first, line_last) * per_word,
        duplicate,
    ], 1)
    low, high = offsets[:-1], offsets[1:]
    spaces = _within(~NOT_SPACE[data], low, high)
    return Lines(first, words, features, {
        "n_words": found.counts,
        "word_chars": _within(CHARACTER_STARTS[data], low, high) - spaces,
        "n_symbols": _within(SYMBOLS[data], low, high),
        "n_dup_lines": _within(duplicate, first[:-1], first[1:]),
        "n_repeat_words": _within(covered, found.first[:-1], found.first[1:]),
    })


@dataclass
class Chain:
    """Scores of a labelling: a weight per feature for content over boilerplate, and one per
    pair of neighbouring labels (0 boilerplate, 1 content)."""

    weights: np.ndarray
    moves: np.ndarray

    def content(self, features: np.ndarray) -> list[bool]:
        """The best labelling of a text's lines, of which it has one at least, by Viterbi decoding.
        A tie is content."""
        (aa, ab), (ba, bb) = self.moves.tolist()
        first, *others = (features @ self.weights).tolist()
        bad, good = 0.0, first
        back = []
        for score in others:
            back.append((aa + bad <= ba + good, ab + bad <= bb + good))
            bad, good = max(aa + bad, ba + good), max(ab + bad, bb + good) + score
        labels = [good >= bad]
        for came_from in reversed(back):
            labels.append(came_from[labels[-1]])
        return labels[::-1]


NEUTRAL = Chain(np.zeros(FEATURES), np.zeros((2, 2)))


def fit_chain(texts: list[np.ndarray], labels: list[int], steps: int = 120, rate: float = 0.1,
              penalty: float = 1e-3) -> Chain:
    """Maximum-likelihood chain for texts given by their lines' features, all lines of a text
    having its label. The gradient is what the labelling has of each feature and move less
    what the model expects, from forward and backward sums over all texts at once."""
    if len(set(labels)) < 2:
        return NEUTRAL
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order])
    y = np.array([labels[i] for i in order])
    n, most = len(order), lengths[0]
    x = np.zeros((most, n, FEATURES))
    for k, i in enumerate(order):
        x[:lengths[k], k] = texts[i]
    live = [int((lengths > t).sum()) for t in range(most)]
    total = lengths.sum()
    share = np.where(y == 1, 0.5 / max(lengths[y == 1].sum(), 1), 0.5 / max(lengths[y == 0].sum(), 1)) * total
    seen = np.einsum("tnf,n->f", x, y * share)
    seen_moves = np.diag([((lengths - 1) * share)[y == 0].sum(), ((lengths - 1) * share)[y == 1].sum()])
    theta, m, v = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for step in range(1, steps + 1):
        score, moves = np.exp(np.clip(x @ theta[:FEATURES], -30, 30)), np.exp(theta[FEATURES:].reshape(2, 2))
        forward, backward = np.ones((most, n, 2)), np.ones((most, n, 2))
        for t in range(most):
            k = live[t]
            if t:
                forward[t, :k] = forward[t - 1, :k] @ moves
            forward[t, :k, 1] *= score[t, :k]
            forward[t, :k] /= forward[t, :k].sum(1, keepdims=True)
        expected_moves = np.zeros((2, 2))
        for t in range(most - 2, -1, -1):
            k = live[t + 1]
            ahead = backward[t + 1, :k].copy()
            ahead[:, 1] *= score[t + 1, :k]
            joint = forward[t, :k, :, None] * moves * ahead[:, None, :]
            expected_moves += (joint / joint.sum((1, 2), keepdims=True) * share[:k, None, None]).sum(0)
            backward[t, :k] = ahead @ moves.T
            backward[t, :k] /= backward[t, :k].sum(1, keepdims=True)
        both = forward * backward
        content = both[..., 1] / both.sum(2)
        gradient = np.concatenate((seen - np.einsum("tnf,tn,n->f", x, content, share),
                                   (seen_moves - expected_moves).ravel())) / total - penalty * theta
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        theta += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Chain(theta[:FEATURES], theta[FEATURES:].reshape(2, 2))


def learn_chain(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_DOCS) -> Chain:
    """The chain fitted on up to `rows` labelled documents of at most SAMPLE_LINES lines."""
    sample = [r for r in labelled_sample(docs, labels, label, rows).orderBy("doc_id").toLocalIterator()
              if r.text and r.text.count("\n") < SAMPLE_LINES]
    lines = [measure_lines(np.frombuffer(r.text.encode(), np.uint8), np.array([0, len(r.text.encode())])) for r in sample]
    return fit_chain([x.features for x in lines], [int(r.label) for r in sample])


def apply_rules(docs: DataFrame, chain: Chain, text: str = "text", min_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """`docs` with the counts, `base_failed`, `content_share` (of words) and `kept`."""
    kinds = {n: LongType() for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}

    def run(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        parts, shares = [], []
        for _, data, offsets in text_blocks(batch.column(text)):
            lines = measure_lines(data, offsets)
            parts.append(lines.counts)
            for a, b in zip(lines.first[:-1].tolist(), lines.first[1:].tolist()):
                words = lines.words[a:b]
                shares.append(float(words[chain.content(lines.features[a:b])].sum() / max(words.sum(), 1)))
        counts = {n: np.concatenate([p[n] for p in parts]) for n in kinds}
        failed = (counts["n_words"] < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
        return counts | {"base_failed": failed, "content_share": np.array(shares),
                         "kept": ~failed & (np.array(shares) >= min_share)}

    return add_columns(docs, run, kinds | {"base_failed": BooleanType(), "content_share": DoubleType(),
                                           "kept": BooleanType()})
