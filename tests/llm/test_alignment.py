import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from contactflow.llm import alignment, bpe, pieces
from contactflow.llm.pieces import model_bytes


def by_hand(texts):
    """Groups, links and corpus counts of two public tokenizers, one token after the other."""
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], alignment.BYTE_TOKENIZER_FILE))
    a.encode_special_tokens = True
    b, letters = SentencePieceProcessor(model_proto=model_bytes()), bpe.byte_letters()
    all_groups = []
    for text in texts:
        groups, raw = [], f" {text or ''}".encode()
        ids = a.encode(f" {text or ''}", add_special_tokens=False).ids, b.encode(text or "")
        sizes = ([len(bytes(letters[ord(c)] for c in a.id_to_token(i))) for i in ids[0]],
                 [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids[1]])
        if text and sum(sizes[1]) == len(raw) and "▁" not in text:
            ends = [np.cumsum(s).tolist() for s in sizes]
            start = [0, 0]
            for end in sorted(set(ends[0]) & set(ends[1])):
                until = [e.index(end) + 1 for e in ends]
                groups.append((ids[0][start[0]:until[0]], ids[1][start[1]:until[1]]))
                start = until
        all_groups.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in all_groups]
    count = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return [(sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), found.total(),
             sum(n for (x, y), n in found.items() if count[x, y] == best[x]), sum(n * count[p] for p, n in found.items()),
             ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups))
            for groups, found in zip(all_groups, links)]


SIDES = alignment._Sides(bpe.tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], alignment.BYTE_TOKENIZER_FILE)), model_bytes())
TEXTS = ["The tokenisers disagree, don't they?", "The tokenisers agree", "aaaaaaa" * 40, "日本語 テキスト\n\n\n  x", "a▁b", "<|endoftext|> <s>",
         "  two  spaces", "same words here", "same words here", "!" * 999, "naïve café 12345 — ﬁ"]


@pytest.mark.parametrize("rows_at_once", [10_000, 3])
def test_groups_links_and_counts(spark, documents, odd_texts, monkeypatch, rows_at_once):
    monkeypatch.setattr(alignment, "WIDE_GROUP", 100)
    texts = [*TEXTS, *(t and t[:3_000] for t in odd_texts)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
    try:
        rows = alignment.align(documents(*texts)).orderBy("doc_id").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for row, want, text in zip(rows, by_hand(texts), texts, strict=True):
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups) == want, text


@settings(max_examples=500, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(["'s", "'", "'ll", "don't", " ", "  ", "\n", "\t\n ", "!", "12", "É", "ǅ", "×", "²", "\x1c", "\x85", "\xa0", "<|endoftext|>"]),
                          st.text(max_size=5)), max_size=12).map("".join))
def test_words_kept_between_texts_give_the_same_ids(text):
    assert SIDES._first([text, "other words", text])[2].tolist() == SIDES.a.encode(text, add_special_tokens=False).ids


def test_many_new_words_are_encoded_at_once(monkeypatch):
    sides = alignment._Sides(SIDES.a.to_str(), model_bytes())
    text = " ".join(f"{a}{b}é{c}" for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyzabcd") + " 12 don't!"
    asked = []

    class Counting:
        def encode_batch_fast(self, texts, **how):
            asked.extend(texts)
            return SIDES.a.encode_batch_fast(texts, **how)

    monkeypatch.setattr(sides, "a", Counting())
    assert sides._first([text])[0].tolist() == SIDES.a.encode(text, add_special_tokens=False).ids
    assert len(asked) < 10


def test_long_texts_are_encoded_in_parts(monkeypatch):
    monkeypatch.setattr(pieces, "SLICE", 20)
    text = "words of a longer text, \n in   parts — 12 " * 20 + "end"
    assert SIDES._second(SIDES.b.model.normalize(text)).tolist() == SIDES.b.model.encode(text)


def test_other_columns_stay(documents, odd_texts):
    docs = documents(*odd_texts).withColumnRenamed("lang", "_block").withColumnRenamed("source", "groups")
    aligned = alignment.align(docs)
    assert aligned.columns == ["doc_id", "_block", "n_chars", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert sorted((r.doc_id, r._block) for r in aligned.collect()) == [(i, "en") for i in range(len(odd_texts))]
    assert alignment.align(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 1 << 16])
def test_cut_merge_finds_all_common_ends(size):
    rng = np.random.default_rng(size)
    for n in (0, 1, 5, 200):
        a, b = (np.unique(rng.integers(0, 300, n)) for _ in range(2))
        in_a, in_b = alignment.common_ends(a, b, size)
        assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
        cuts = alignment.merge_path(a, b, size)
        assert all(i + j == min(k * size, len(a) + len(b)) for k, (i, j) in enumerate(zip(*cuts)))
