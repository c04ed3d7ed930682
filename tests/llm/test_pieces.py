import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from contactflow.llm import pieces

MODEL = pieces.model_bytes()
LIBRARY = SentencePieceProcessor(model_proto=MODEL)
CODER = pieces.PieceCoder(MODEL)
PARTS = st.sampled_from([" ", "  ", " " * 15, " " * 40, "\n", "▁", "the", "ing", "aaaa", "://", "1999", "É", "ß", "日本", "語", "𐍈", "\x00", "<s>", "<0x41>",
                         "</s>", "ation", "....", "tion s", "é"])


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.one_of(PARTS, st.text(max_size=8)), max_size=12).map("".join))
def test_ids_equal_the_library(text):
    ids = LIBRARY.encode(text)
    assert CODER.encode(text).tolist() == ids
    assert CODER.decode(ids) == LIBRARY.decode(ids)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 31_999), st.integers(0, 262)), max_size=12))
def test_any_ids_decode_as_the_library_does(ids):
    assert CODER.decode(ids) == LIBRARY.decode(ids)


def test_a_control_id_ends_a_character():
    assert CODER.decode([197, 1, 131]) == LIBRARY.decode([197, 1, 131]) == "\ufffd\ufffd"


def test_every_piece_is_encoded_as_the_library_does():
    for name in CODER.ids:
        assert CODER.encode(name).tolist() == LIBRARY.encode(name)


def test_long_texts_are_cut_without_a_trace(monkeypatch):
    text = "some words  and   more " * 40 + "x" * 500 + " " * 70 + "end"
    monkeypatch.setattr(pieces, "SLICE", 7)
    assert CODER.encode(text).tolist() == LIBRARY.encode(text)


def test_round_trip_of_odd_texts(documents, odd_texts):
    docs = documents(*odd_texts).withColumnRenamed("source", "decoded")
    rows = pieces.decode(pieces.encode(docs)).orderBy("doc_id").collect()
    for row, text in zip(rows, odd_texts, strict=True):
        want = LIBRARY.encode(text or "", add_eos=True)
        assert (row.ids, row.n_tokens, row.decoded) == (want, len(want), LIBRARY.decode(want))
    assert pieces.encode(docs.limit(0)).count() == 0
    assert pieces.encode(documents(None), closing=False).first().ids == []


def test_lists_keep_their_rows():
    assert pieces.list_array([np.array([1, 2], "<i4"), np.array([], "<i4")]).to_pylist() == [[1, 2], []]
    assert len(pieces.list_array([])) == 0 and isinstance(pieces.list_array([]), pa.ListArray)
