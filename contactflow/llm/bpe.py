"""Exact byte-pair encoding and decoding of whole texts, by dynamic programming on prefixes.

Every prefix of a word has one encoding, and its last token is the only token that both
ends the prefix and may stand next to the last token of what comes before it. So one pass
over the matches of an automaton of all tokens stores that last token for every prefix,
and following the stored tokens back from the end gives the ids. Two tokens may stand side
by side if no merge across their border would have happened before the merges that made
them; the answer is kept per pair.

Words come from the tokenizer file's own normaliser and splitting rule, or for texts of ASCII
and Latin letters from array operations that find the same words. A null or empty text has no ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType
from tokenizers import Tokenizer

from contactflow.llm.arrow import add_columns
from contactflow.llm.pretokens import encode_column

TOKENIZER_FILE = "word_bpe_49k.json"

_END = "Ā"  # closes a word; words are bytes written as the characters U+0000 to U+00FF


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file's content; by default that of TOKENIZER_FILE in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order,
    as the characters from U+0100 on: {that character: the byte}."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in shown]
    return dict(zip([*shown, *range(0x100, 0x100 + len(hidden))], [*shown, *hidden]))


class _PerPair(dict):
    """Whether token b may follow token a, by a << 32 | b."""

    def __init__(self, coder: WordCoder):
        self.coder = coder

    def __missing__(self, pair: int) -> bool:
        self[pair] = made = self.coder.may_follow(pair >> 32, pair & 0xFFFFFFFF)
        return made


class WordCoder:
    """Encodes words and texts to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, spec: str):
        file = json.loads(spec)
        model, letters = file["model"], byte_letters()
        self.spec, self.letters = spec, letters
        self.vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.added = {t["content"]: t["id"] for t in file["added_tokens"]}
        text = {}
        for letter, byte in letters.items():
            text[self.vocab[chr(letter)]] = chr(byte)
            text[self.vocab[chr(letter) + suffix]] = chr(byte) + _END
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = self.vocab[left], self.vocab[right], self.vocab[left + right]
            self.merges[a, b] = rank
            self.parts.setdefault(whole, (a, b, rank))
            text.setdefault(whole, text[a] + text[b])
        self.matches = ahocorasick.Automaton()
        for token, word in text.items():
            self.matches.add_word(word, (token, len(word)))
        self.matches.make_automaton()
        self.neighbours = _PerPair(self)
        self.edges: tuple[dict, dict] = ({}, {})
        self.known: dict[int, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one end of `token` while it was merged, each with the
        rank of the merge that took it in."""
        if token in self.edges[side]:
            return self.edges[side][token]
        edge, until = [(token, float("inf"))], token
        while until in self.parts:
            *pair, rank = self.parts[until]
            until = pair[side]
            edge.append((until, rank))
        self.edges[side][token] = edge
        return edge

    def may_follow(self, a: int, b: int) -> bool:
        """No merge across the border comes before both sides are done. Of equal merges the
        leftmost comes first."""
        left, right = self._edge(a, 1), self._edge(b, 0)
        for x, x_taken in left:
            for y, y_taken in right:
                rank = self.merges.get((x, y))
                if rank is not None and rank < x_taken and rank <= y_taken:
                    return False
        return True

    def encode_word(self, letters: str) -> list[int]:
        """Ids of a word given as one character per byte and the closing one."""
        last, before, done = [0] * len(letters), [0] * len(letters), -1
        may_follow = self.neighbours
        for end, (token, length) in self.matches.iter(letters):
            if end != done:
                start = end - length
                if start < 0 or may_follow[last[start] << 32 | token]:
                    last[end], before[end], done = token, start, end
        ids, at = [], len(letters) - 1
        while at >= 0:
            ids.append(last[at])
            at = before[at]
        return ids[::-1]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Words of Latin letters, digits or signs, as the splitting rule leaves them."""
        return [np.array(self.encode_word(w.lower().encode().decode("latin-1") + _END), "<u4").tobytes() for w in words]

    @cached_property
    def rules(self) -> Tokenizer:
        return Tokenizer.from_str(self.spec)

    @cached_property
    def _between_added(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")

    def encode_text(self, text: str) -> bytes:
        """Any text, by the file's own normaliser and splitting rule."""
        out = []
        for part in self._between_added.split(text):
            if part in self.added:
                out.append(np.array([self.added[part]], "<u4").tobytes())
            elif part:
                normal = self.rules.normalizer.normalize_str(part)
                for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal):
                    out.append(np.array(self.encode_word(word.translate(self.letters) + _END), "<u4").tobytes())
        return b"".join(out)

    def encode_column(self, column: pa.Array) -> list[np.ndarray]:
        return encode_column(column, self.known, self.encode_words, self.encode_text)


_coders: dict[str, WordCoder] = {}


def word_coder(spec: str) -> WordCoder:
    """This process's coder for a tokenizer file's content."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _coders:
        _coders[key] = WordCoder(spec)
    return _coders[key]


def encode(docs: DataFrame, path: str | None = None, text: str = "text", ids: str = "ids",
           count: str = "n_tokens") -> DataFrame:
    """`docs` with the ids of column `text` as little-endian unsigned 32-bit integers, and
    their number."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_text(path))

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        made = word_coder(spec.value).encode_column(batch.column(text))
        return {ids: [m.tobytes() for m in made], count: [len(m) for m in made]}

    return add_columns(docs, run, {ids: BinaryType(), count: LongType()})


def decode(docs: DataFrame, path: str | None = None, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """`docs` with the tokens of column `ids` as text. The vocabulary has no decoding rule, so
    tokens stand as they are written, between single spaces, as its library has them."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_text(path))

    def run(batch: pa.RecordBatch) -> dict[str, list[str]]:
        tokens = _token_names(spec.value)
        return {text: [" ".join(map(tokens.__getitem__, np.frombuffer(i or b"", "<u4").tolist()))
                       for i in batch.column(ids).to_pylist()]}

    return add_columns(docs, run, {text: StringType()})


_names: dict[str, dict[int, str]] = {}


def _token_names(spec: str) -> dict[int, str]:
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _names:
        file = json.loads(spec)
        _names[key] = {i: t for t, i in file["model"]["vocab"].items()} | {t["id"]: t["content"] for t in file["added_tokens"]}
    return _names[key]
