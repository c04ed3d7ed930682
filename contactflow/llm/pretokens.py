"""Token ids of Arrow batches of texts, looking up each distinct word once per batch.

The tokenizer file splits a text into runs of letters, single digits, English contractions
and runs of other characters, and encodes each by itself. For texts of ASCII characters
and Latin letters these pieces are found with array operations on the bytes; their distinct
hashes are looked up in a table of encoded words, which a process keeps between batches.
Any other text, or one that may name a special token, is encoded whole by `encode_text`.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from contactflow.llm.words import LOWER, range_hashes, text_blocks

KEPT_WORDS = 400_000  # encoded words a process keeps; it then starts afresh

_SPACE, _LETTER, _DIGIT, _OTHER = range(4)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KIND[ord("0"):ord("9") + 1] = _DIGIT
for _first, _last in (("A", "Z"), ("a", "z")):
    _KIND[ord(_first):ord(_last) + 1] = _LETTER
_KIND[0x80:] = _LETTER
_PLAIN = np.zeros(256, bool)  # ASCII without control characters, and the two-byte Latin letters
_PLAIN[[*range(0x09, 0x0E), *range(0x20, 0x7F), *range(0x80, 0xC0), 0xC3, 0xC4, 0xC5]] = True


def _next(values: np.ndarray, step: int = 1) -> np.ndarray:
    return np.concatenate((values[step:], np.zeros(min(step, len(values)), values.dtype)))


def unusual_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts with characters whose words the byte rules may miss: control characters, letters
    beyond U+017F, signs among the Latin letters, a capital that lower-cases to two
    characters, and `<|`, which opens the special tokens."""
    following = _next(data)
    odd = ~_PLAIN[data]
    odd |= (data == 0xC3) & ((following == 0x97) | (following == 0xB7)) | (data == 0xC4) & (following == 0xB0)
    odd |= (data == ord("<")) & (following == ord("|"))
    found = np.zeros(len(offsets) - 1, bool)
    found[np.searchsorted(offsets, np.flatnonzero(odd), "right") - 1] = True
    return found


def find_pretokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of the pieces of all texts, in order."""
    kind = _KIND[data]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    opens = kind == _DIGIT
    opens[1:] |= kind[1:] != kind[:-1]
    opens[heads] = True
    folded = LOWER[data]
    quotes = np.flatnonzero((folded == ord("'")) & opens)
    if len(quotes):
        text_end = offsets[np.searchsorted(offsets, quotes, "right")]
        one, two = _next(folded)[quotes], _next(folded, 2)[quotes]
        single = np.isin(one, list(b"stmd")) & (quotes + 1 < text_end)
        double = np.isin(one * np.int64(256) + two, [int.from_bytes(x) for x in (b"re", b"ve", b"ll")]) & (
            quotes + 2 < text_end)
        short = single | double
        opens[quotes[short] + 1] = False
        after = (quotes + 2 + double)[short]
        opens[after[after < text_end[short]]] = True
    opens &= kind != _SPACE
    starts = np.flatnonzero(opens)
    closes = kind != _SPACE
    closes[:-1] &= opens[1:] | (kind[1:] == _SPACE)
    return starts, np.flatnonzero(closes) + 1


def encode_column(column: pa.Array, known: dict[int, bytes], encode_words: Callable[[list[str]], list[bytes]],
                  encode_text: Callable[[str], bytes]) -> list[np.ndarray]:
    """Ids of every text of `column`. `known` maps word hashes to ids as little-endian
    unsigned 32-bit integers; `encode_words` adds what it lacks."""
    made: list[np.ndarray] = []
    for _, data, offsets in text_blocks(column):
        unusual = unusual_texts(data, offsets)
        starts, ends = find_pretokens(data, offsets)
        text = np.searchsorted(offsets, starts, "right") - 1
        usual = ~unusual[text]
        starts, ends, text = starts[usual], ends[usual], text[usual]
        hashes, sample, which = np.unique(
            range_hashes(data, starts, ends, LOWER), return_index=True, return_inverse=True)
        if len(known) > KEPT_WORDS:
            known.clear()
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in known]
        raw = data.tobytes()
        words = [raw[a:b].decode() for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())]
        known.update(zip((keys[i] for i in new), encode_words(words)))
        parts = [known[key] for key in keys]
        flat = np.frombuffer(b"".join(parts), "<u4")
        sizes = np.fromiter((len(p) // 4 for p in parts), np.int64, len(parts))
        begins = np.cumsum(sizes) - sizes
        each = sizes[which]
        until = np.cumsum(each)
        ids = flat[np.repeat(begins[which] - (until - each), each) + np.arange(until[-1] if len(until) else 0)]
        at = np.concatenate(([0], until))[np.searchsorted(text, np.arange(len(offsets)))].tolist()
        for i, odd in enumerate(unusual.tolist()):
            made.append(np.frombuffer(encode_text(raw[offsets[i]:offsets[i + 1]].decode()), "<u4") if odd
                        else ids[at[i]:at[i + 1]])
    return made
