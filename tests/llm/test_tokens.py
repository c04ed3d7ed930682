from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from contactflow.llm import bpe, packing

SPEC = bpe.tokenizer_text()
LIBRARY = Tokenizer.from_str(SPEC)
CODER = bpe.WordCoder(SPEC)
PIECES = st.sampled_from(["'s", "'", "re", "don't", " ", "\n", "!", "12", "É", "ß", "İ", "Σ", "the", "ing", "aaaa", "<|endoftext|>", "<|", "\x1c",
                          "é", "—", "日本"])


def ids(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(PIECES, st.text(max_size=8)), max_size=12).map("".join))
def test_ids_equal_the_tokenizers_library(text):
    assert CODER.encode_column(pa.array([text, text]))[1].tolist() == ids(text)
    assert np.frombuffer(CODER.encode_text(text), "<u4").tolist() == ids(text)


def test_round_trip_of_odd_texts(documents, odd_texts):
    rows = bpe.decode(bpe.encode(documents(*odd_texts))).orderBy("doc_id").collect()
    for row, text in zip(rows, odd_texts, strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == ids(text or "")
        assert row.decoded == LIBRARY.decode(ids(text or ""), skip_special_tokens=False)


def best_fit(lengths):
    """Sequences that best-fit decreasing, one piece at a time, needs."""
    free, opened = [], 0
    for length in sorted(map(int, lengths), reverse=True):
        at = bisect_left(free, length)
        opened += at == len(free)
        room = free.pop(at) if at < len(free) else 4096
        insort(free, room - length)
    return opened


@pytest.mark.parametrize("lengths", [[], [5], [1366] * 100, [4096, 1, 4095, 7], list(np.random.default_rng(0).integers(1, 4097, 3000)),
                                     list(np.clip(np.random.default_rng(1).lognormal(6.3, 1, 20_000), 1, 4096).astype(int))])
def test_layout_places_every_piece_once_without_gaps(lengths):
    histogram = {int(k): int(n) for k, n in zip(*np.unique(np.array(lengths, int), return_counts=True))}
    rules, placed, at = packing.lay_out(histogram), {k: [] for k in histogram}, {}
    for length, piece, count, sequence, offset in zip(*(x.tolist() for x in vars(rules).values())):
        placed[length].extend(range(piece, piece + count))
        for i in range(count):
            at.setdefault(sequence + i, []).append((offset, length))
    assert all(sorted(placed[k]) == list(range(n)) for k, n in histogram.items())
    for members in at.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(at) <= best_fit(lengths) * 1.002 + 1


def test_packed_sequences_hold_the_documents(documents, odd_texts):
    docs = documents(*odd_texts)
    pieces = packing.pack(docs).collect()
    joined = {r.sequence_id: r.ids for r in packing.sequences(packing.pack(docs)).collect()}
    assert {r.doc_id for r in pieces} == set(range(len(odd_texts)))
    assert sum(len(x) for x in joined.values()) == 4 * sum(r.length for r in pieces)
    for i, text in enumerate(odd_texts):
        own = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*ids(text or ""), 1]
        assert all(r.length == 4096 for r in own[:-1])
    assert packing.pack(docs.limit(0)).count() == 0
