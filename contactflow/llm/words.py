"""Words and shingles of whole Arrow batches of texts, hashed with NumPy.

Texts are read straight from the Arrow string buffer as UTF-8 bytes. A word is a run of
bytes that a 256-entry table marks; its hash is a polynomial over its bytes, taken from
prefix sums, so a batch costs a few array passes whatever its number of words. All bytes
of non-ASCII characters are 0x80 or more, so a table over bytes can state any rule on
ASCII characters exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 17  # texts hashed at once; a longer text is a block of its own
BLOCK_ROWS = 512

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

ALNUM = np.zeros(256, bool)  # 0-9, A-Z, a-z and every non-ASCII character
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    ALNUM[ord(_first):ord(_last) + 1] = True
ALNUM[0x80:] = True
NOT_SPACE = np.ones(256, bool)  # everything but space and tab to carriage return
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)  # A-Z to a-z, other bytes unchanged
LOWER[ord("A"):ord("Z") + 1] += 32
SAME = np.arange(256, dtype=np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(base: int, length: int) -> np.ndarray:
    if len(_powers[base]) < length:
        steps = np.full(max(length, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        made = np.cumprod(steps, dtype=np.uint64)
        if length > 4 * BLOCK_BYTES:
            return made  # a very long text's table is not kept
        _powers[base] = made
    return _powers[base][:length]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES, most_rows: int = BLOCK_ROWS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, byte offset of each row and the end) for runs of up to `most_rows` rows of
    `column` that hold up to `limit` bytes, or one longer text. Null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = min(start + most_rows, max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1))
        yield start, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


@dataclass
class Words:
    """Words of several texts in order. Text i has words first[i] to first[i + 1] - 1."""

    starts: np.ndarray  # byte positions
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = SAME) -> np.ndarray:
    """A 64-bit hash of each byte range, after mapping bytes with `fold`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((fold[data].astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = ALNUM,
               fold: np.ndarray = LOWER) -> Words:
    """Every maximal run of `word_bytes` within a text, hashed after `fold`."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    opens[heads] = inside[heads]
    closes = inside[:-1] & ~inside[1:]
    tails = offsets[1:][offsets[1:] > 0] - 1
    closes[tails] = inside[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(starts, ends, range_hashes(data, starts, ends, fold), np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` consecutive words of a text, in order, and the position
    of each text's first one. A text with fewer words, but any, has one shingle of them all."""
    counts, first, hashes = words.counts, words.first, words.hashes
    made = np.where(counts >= size, counts - size + 1, counts > 0)
    at = np.concatenate(([0], np.cumsum(made)))
    whole = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for j in range(size):
        whole = whole * np.uint64(_BASE) + hashes[j:j + len(whole)]
    text = np.repeat(np.arange(len(counts)), counts)
    out, short = np.zeros(at[-1], np.uint64), np.flatnonzero((counts > 0) & (counts < size))
    is_short = np.zeros(at[-1], bool)
    is_short[at[short]] = True
    out[~is_short] = whole[text[:len(whole)] == text[size - 1:]] if len(whole) else 0
    few = np.zeros(len(short), np.uint64)
    for j in range(size - 1):
        more = counts[short] > j
        few[more] = few[more] * np.uint64(_BASE) + hashes[first[short][more] + j]
    out[at[short]] = few
    return mix(out), at
