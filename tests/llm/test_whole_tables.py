"""Operators on texts against plain versions that compare everything, over whole document tables."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

from contactflow.llm import fingerprints, near_dedup, queries
from contactflow.sources.tables import table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WHITE = " \t\n\x0b\x0c\r"


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _texts(spark, tables_dir):
    return [(r.doc_id, r.text) for r in table(spark, tables_dir, "documents").select("doc_id", "text").collect()]


def test_lines_of_many_documents(spark, sf001):
    keyed = [(i, [(_lower(line.strip(WHITE)), line) for line in (t or "").split("\n")]) for i, t in _texts(spark, sf001)]
    having = Counter(key for _, lines in keyed for key in {k for k, _ in lines if k})
    want = []
    for i, lines in keyed:
        kept = [line for key, line in lines if having[key] < 10]
        want.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    got = [(r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.deduplicated_lines(spark, sf001).collect()]
    assert sum(n for _, _, n, _ in want) and sorted(got) == sorted(want)


def test_resemblance_is_near_the_share_of_common_shingles(spark, sf001):
    docs = table(spark, sf001, "documents").select("doc_id", "text")
    rows = sorted((r.doc_id, r.text, r.f) for r in fingerprints.with_fingerprints(docs, {"text": "f"}).where("text != ''").collect())
    made = []
    for (_, a, fa), (_, b, fb) in zip(rows, rows[1:]):
        for text, sketch in ((b, fb), (a + " " + b, fingerprints.merge_sketches([fa, fb]))):
            x, y = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (WORD.findall(_lower(a)), WORD.findall(_lower(text))))
            made.append((len(x & y) / len(x | y), fingerprints.compare(fa, sketch)[0]))
    exact, estimated = np.array(made).T
    assert abs(exact - estimated).max() < 0.25 and abs((exact - estimated).mean()) < 0.01


def test_near_duplicates_equal_comparing_all_pairs(spark, sf0001):
    numbers: dict[str, int] = {}
    texts = {i: np.array([numbers.setdefault(w, len(numbers)) for w in WORD.findall(_lower(t))], np.int64) for i, t in _texts(spark, sf0001)}
    ids, group = sorted(texts), {i: i for i in texts}
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            shorter, longer = sorted((len(texts[a]), len(texts[b])))
            if shorter >= 0.9 * longer and near_dedup.most_similar(texts[a], texts[b]) >= 0.9 and near_dedup.similarity(texts[a], texts[b]) >= 0.9:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    want, got = defaultdict(set), defaultdict(set)
    for i, g in group.items():
        want[g].add(i)
    for r in near_dedup.near_duplicates(table(spark, sf0001, "documents")).collect():
        got[r.class_id].add(r.doc_id)
    assert len(want) < len(texts) and got == want
