"""Exact SentencePiece encoding and decoding of whole texts, for BPE models with byte fallback.

Such a model merges any two neighbouring pieces whose joined text is a piece too, the one with
the highest score first and the leftmost of equals. Every prefix of a text has one encoding,
so it has one last token: the only piece that ends the prefix and may stand next to the last
token of what comes before it. One pass over the matches of an automaton of the pieces
stores that token for every prefix, and following the stored tokens back from the end gives
the ids. Two pieces may stand side by side if no merge across their border comes before the
merges that made them; the answer is kept per pair. A character without a piece becomes its UTF-8 bytes.

Texts are cut where no piece of the model reaches across, as in front of a space, and the ids
of a part are kept for its next use. The model's own normaliser comes first. A null or empty text has no ids but the closing one, if that is asked for.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType
from sentencepiece import SentencePieceProcessor

from contactflow.llm.arrow import add_columns

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
UNKNOWN = " ⁇ "
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
# Ways to cut a text into parts, finest first. Where a cut falls depends on the two characters
# beside it, so a way is safe for a model if it leaves every piece whole.
PARTS = [re.compile(pattern) for pattern in (
    f"{SPACE}*(?:[{_LATIN}]+|[^{_LATIN}{SPACE}0-9]+)|{SPACE}+|[0-9]",
    f"{SPACE}*(?:[{_LATIN}]+|[^{_LATIN}{SPACE}]+)|{SPACE}+",
    f"{SPACE}*[^{SPACE}]+|{SPACE}+",
    "(?s:.+)")]
SLICE = 1 << 20  # characters of a long text that are cut into parts at once
KEPT = 400_000  # encoded parts, and answers on pairs, that a process keeps
NEVER = float("-inf")

codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


def model_bytes(path: str | None = None) -> bytes:
    """The model file's content; by default that of MODEL_FILE in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class _Kept(dict):
    """Answers by key, worked out when first asked for. It starts afresh when it is full."""

    def __init__(self, answer: Callable, largest: int = KEPT):
        self.answer, self.largest = answer, largest

    def __missing__(self, key):
        if len(self) >= self.largest:
            self.clear()
        self[key] = made = self.answer(key)
        return made


class PieceCoder:
    """Encodes and decodes texts with one model."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        size = len(self.model)
        if any(self.model.is_unused(i) for i in range(size)):
            raise ValueError("models with unused pieces are not supported")
        self.names = [self.model.id_to_piece(i) for i in range(size)]
        self.closing_id = self.model.eos_id()
        self.byte_ids = {int(self.names[i][1:-1], 16): i for i in range(size) if self.model.is_byte(i)}
        silent = {i for i in range(size) if self.model.is_control(i)}
        apart = silent | set(self.byte_ids.values()) | {self.model.unk_id()}
        self.ids = {name: i for i, name in enumerate(self.names) if i not in apart}
        self.scores = {name: self.model.get_score(i) for name, i in self.ids.items()}
        self.bytes = [b"" if i in silent else UNKNOWN.encode() if i == self.model.unk_id() else name.replace(SPACE, " ").encode()
                      for i, name in enumerate(self.names)]
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        self.silent, self.spaced = silent, {i for name, i in self.ids.items() if name.startswith(SPACE)}
        self.matches = ahocorasick.Automaton()
        for name, i in self.ids.items():
            if len(name) > 1:  # a prefix that none of these ends has its last character as last token
                self.matches.add_word(name, (i, len(name)))
        self.matches.make_automaton()
        self.part = next(p for p in PARTS if all(p.fullmatch(name) and len(p.findall(name)) == 1 for name in self.ids))
        self.border = re.compile(f"(?<=[^{SPACE}]){SPACE}") if self.part != PARTS[-1] else None
        self.characters = _Kept(lambda c: self.ids.get(c, size + ord(c)))
        self.steps = _Kept(self.merges)
        self.pairs = _Kept(lambda pair: self.may_follow(pair >> 32, pair & 0xFFFFFFFF))
        self.parts = _Kept(lambda part: array("i", self.encode_part(part)).tobytes())

    # ---- encoding ----

    def _text(self, token: int) -> str:
        return self.names[token] if token < len(self.names) else chr(token - len(self.names))

    def merges(self, token: int) -> tuple[list[float], list[str], list[str]] | None:
        """How a token's characters merge: the score of every step and, before each step and
        at the end, the first and the last piece. None if they do not end up as one piece."""
        pieces, scores = list(self._text(token)), []
        firsts, lasts = [pieces[0]], [pieces[-1]]
        while len(pieces) > 1:
            joined = [self.scores.get(a + b, NEVER) for a, b in zip(pieces, pieces[1:])]
            best = max(joined)
            if best == NEVER:
                return None
            at = joined.index(best)
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
            scores.append(best)
            firsts.append(pieces[0])
            lasts.append(pieces[-1])
        return [*scores, NEVER], firsts, lasts

    def may_follow(self, a: int, b: int) -> bool:
        """Whether token `b` stays whole and apart behind token `a`: both sides' steps are taken
        in the order of their scores, and none may come after a merge across the border."""
        if self.steps[a] is None or self.steps[b] is None:
            return False
        (left, _, lasts), (right, firsts, _) = self.steps[a], self.steps[b]
        i = j = 0
        while True:
            across = self.scores.get(lasts[i] + firsts[j], NEVER)
            best = max(left[i], across, right[j])
            if best == NEVER:
                return True
            if left[i] == best:
                i += 1
            elif across == best:
                return False
            else:
                j += 1

    def encode_part(self, text: str) -> list[int]:
        last, before, done = list(map(self.characters.__getitem__, text)), list(range(-1, len(text) - 1)), -1
        pairs, steps = self.pairs, self.steps
        for end, (token, length) in self.matches.iter(text):
            if end != done and (pairs[last[end - length] << 32 | token] if length <= end else steps[token]):
                last[end], before[end], done = token, end - length, end
        ids: list[int] = []
        at = len(text) - 1
        while at >= 0:
            token = last[at]
            if token < len(self.names):
                ids.append(token)
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in reversed(text[at].encode()))
            else:
                ids.append(self.model.unk_id())
            at = before[at]
        return ids[::-1]

    def slices(self, text: str) -> Iterator[str]:
        """A text in parts that are encoded alike by themselves; all but the first begin with a space."""
        start = 0
        while self.border and len(text) - start > SLICE and (border := self.border.search(text, start + SLICE)):
            yield text[start:border.start()]
            start = border.start()
        yield text[start:]

    def encode(self, text: str | None) -> np.ndarray:
        return self.encode_normal(self.model.normalize(text or ""))

    def encode_normal(self, text: str) -> np.ndarray:
        """Ids of a text as the model's normaliser leaves it."""
        return np.frombuffer(b"".join(
            b"".join(map(self.parts.__getitem__, self.part.findall(piece))) for piece in self.slices(text)), "<i4")

    # ---- decoding ----

    def decode(self, ids: list[int]) -> str:
        """The text of any ids. The space that encoding puts in front is taken off, and bytes
        that are no character are replaced one by one. Control ids stand between characters."""
        cuts = [n for n, i in enumerate(ids) if i in self.silent]
        text = [b"".join(map(self.bytes.__getitem__, ids[a:b])) for a, b in zip([0, *cuts], [*cuts, len(ids)])]
        first = next((i for i in ids if i not in self.silent), None)
        if first in self.spaced:
            at = next(n for n, part in enumerate(text) if part)
            text[at] = text[at][1:]
        return "".join(part.decode(errors="each_byte") for part in text)


_coders: dict[str, PieceCoder] = {}


def piece_coder(model: bytes) -> PieceCoder:
    """This process's coder for a model file's content."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _coders:
        _coders[key] = PieceCoder(model)
    return _coders[key]


def list_array(values: list[np.ndarray]) -> pa.Array:
    """An Arrow column of lists from one array per row."""
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(values) if values else np.zeros(0, np.int32))


def encode(docs: DataFrame, path: str | None = None, text: str = "text", ids: str = "ids", count: str = "n_tokens",
           closing: bool = True) -> DataFrame:
    """`docs` with the ids of column `text`, by default with the closing id, and their number.
    Columns of `docs` with the same names are replaced, all others stay."""
    model = docs.sparkSession.sparkContext.broadcast(model_bytes(path))

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array | list]:
        coder = piece_coder(model.value)
        end = np.array([coder.closing_id] * closing, "<i4")
        made = [np.concatenate((coder.encode(t), end)) for t in batch.column(text).to_pylist()]
        return {ids: list_array(made), count: [len(m) for m in made]}

    return add_columns(docs, run, {ids: ArrayType(IntegerType()), count: LongType()})


def decode(docs: DataFrame, path: str | None = None, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """`docs` with the text of column `ids`; null ids give an empty text."""
    model = docs.sparkSession.sparkContext.broadcast(model_bytes(path))

    def run(batch: pa.RecordBatch) -> dict[str, list[str]]:
        coder = piece_coder(model.value)
        return {text: [coder.decode(i or []) for i in batch.column(ids).to_pylist()]}

    return add_columns(docs, run, {text: StringType()})
