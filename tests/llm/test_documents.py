import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from contactflow.llm import fingerprints, language, licenses, line_dedup, near_dedup, neighbours, quality_rules, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed, n=200):
    """Made-up text of invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["an", "to", "re", "li", "so", "ve"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_words_match_the_pattern(odd_texts):
    texts = [*odd_texts, "Ab cd", "ab", "", "9é-x"]
    seen = {}
    for first, data, offsets in words.text_blocks(pa.array(texts), 64):
        found = words.find_words(data, offsets)
        for i, (a, b) in enumerate(zip(found.first, found.first[1:])):
            want = WORD.findall(lower(texts[first + i]))
            assert b - a == len(want)
            for word, key in zip(want, found.hashes[a:b].tolist()):
                assert seen.setdefault(word, key) == key
    assert len(set(seen.values())) == len(seen)


def test_fingerprints_estimate_shared_shingles(spark, documents, odd_texts):
    a, b = prose(1, 600), prose(2, 600)
    rows = fingerprints.with_fingerprints(documents(a, a, a[:len(a) // 2] + b[len(b) // 2:], b, *odd_texts), {"text": "f"})
    f = [r.f for r in rows.orderBy("doc_id").collect()]
    assert f[0] == f[1] and fingerprints.compare(f[0], f[1]) == (1, 1)
    resemblance, containment = fingerprints.compare(f[0], f[2])
    assert abs(resemblance - 1 / 3) < 0.13 and abs(containment - 1 / 2) < 0.15
    assert fingerprints.compare(f[0], f[3])[0] < 0.05
    assert abs(fingerprints.distinct_shingles(f[0]) / 596 - 1) < 0.3
    assert f[4] == f[5] == "" and fingerprints.compare("", "") == (1, 1) and fingerprints.compare("", f[0])[0] == 0
    merged = fingerprints.merged_fingerprints(rows.where("doc_id IN (0, 3)"), "source", "f").first()
    assert merged.f == fingerprints.merge_sketches([f[0], f[3]])


def count_by_hand(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    covered = {i + j for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for j in range(3)}
    return [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)]


def test_quality_rules_count_exactly_and_learn_junk(spark, documents, odd_texts):
    good = [prose(i) for i in range(40)]
    bad = ["\n".join(re.sub(" ", "*** ", prose(100 + i, 20)).upper() for _ in range(9)) for i in range(40)]
    docs = documents(*good, *bad, *odd_texts)
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(0, 80, 2)], "doc_id bigint, quality int")
    rows = quality_rules.apply_rules(docs, quality_rules.learn_chain(docs, labels)).orderBy("doc_id").collect()
    for row, text in zip(rows, [*good, *bad, *odd_texts], strict=True):
        assert [row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words] == count_by_hand(text)
    assert all(r.kept for r in rows[:40]) and not any(r.content_share > 0.5 for r in rows[40:80])
    assert not rows[80].kept and rows[80].base_failed
    assert quality_rules.learn_chain(docs, labels.limit(0)).content(np.ones((3, quality_rules.FEATURES))) == [True] * 3


@pytest.mark.parametrize("lines", [1, 2, 5])
def test_viterbi_finds_the_best_labelling(lines):
    rng = np.random.default_rng(lines)
    every = [[i >> t & 1 for t in range(lines)] for i in range(2**lines)]
    for _ in range(300):
        chain = quality_rules.Chain(rng.normal(size=quality_rules.FEATURES), rng.normal(size=(2, 2)))
        x = rng.normal(size=(lines, quality_rules.FEATURES))

        def value(y):
            return sum(x[t] @ chain.weights * y[t] for t in range(lines)) + sum(chain.moves[y[t], y[t + 1]] for t in range(lines - 1))

        assert [int(v) for v in chain.content(x)] == max(every, key=value)


def test_classifier_separates_held_out_documents(spark, documents, odd_texts):
    texts = [prose(i) if i % 2 else re.sub(" ", "!! ", prose(i)).upper() for i in range(120)]
    docs = documents(*texts, *odd_texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id bigint, quality int")
    scores = [r.score for r in neighbours.score(docs, neighbours.learn(docs, labels)).orderBy("doc_id").collect()]
    assert all((s >= 0.5) == i % 2 for i, s in enumerate(scores[:120])) and all(0 <= s <= 1 for s in scores)
    assert scores[120] == scores[121] == 0
    assert {r.score for r in neighbours.score(docs, neighbours.learn(docs, labels.limit(0))).collect()} == {0}


def test_votes_equal_comparing_with_every_labelled_text():
    rng = np.random.default_rng(6)
    vectors, labels = neighbours._unit(rng.normal(size=(300, 8))), rng.integers(0, 2, 300).astype(float)
    model = neighbours.Neighbours(np.zeros(0), np.zeros(0), np.zeros((0, 8)), vectors, labels)
    for one, vote in zip(vectors[:50] + 0.1, model.vote(vectors[:50] + 0.1)):
        alike = sorted(((max(float(one @ v), 0), -i) for i, v in enumerate(vectors)), reverse=True)[:neighbours.NEIGHBOURS]
        assert vote == pytest.approx(sum(a**4 * labels[-i] for a, i in alike) / sum(a**4 for a, _ in alike))


def test_the_first_of_equal_neighbours_vote():
    vectors = np.repeat(neighbours._unit(np.array([[0.3, 0.7, 0.2]])), 3_000, axis=0)
    labels = np.array([1.0] * neighbours.NEIGHBOURS + [0.0] * (3_000 - neighbours.NEIGHBOURS))
    model = neighbours.Neighbours(np.zeros(0), np.zeros(0), np.zeros((0, 3)), vectors, labels)
    assert model.vote(vectors[:40]).tolist() == pytest.approx([1.0] * 40)


def test_language_of_unseen_texts(documents, odd_texts):
    en, de = "the house and the garden with a river ", "das haus und der garten mit einem fluss "
    train = documents(*[en * 5] * 3).unionByName(documents(*[de * 5] * 3, lang="de")).unionByName(documents("zz", lang=None))
    found = language.identify(documents("The river and the house", "Der Fluss und das Haus", *odd_texts), language.learn_profiles(train))
    rows = found.orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:5]] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in rows)
    assert language.identify(train, language.learn_profiles(train.limit(0))).first().lang_pred == "und"


@pytest.mark.parametrize("batches", [1, 5])
def test_frequent_lines_go_everywhere(documents, odd_texts, batches):
    texts = [f"own {i}\n  Shared LINE\t\n\nrare {i // 5}" for i in range(12)] + [None, "", " \n", "shared line", "shared line"]
    rows = line_dedup.drop_frequent_lines(documents(*texts, *odd_texts), 10, batches).orderBy("doc_id").collect()
    assert [r.kept_text for r in rows[:12]] == [f"own {i}\n\nrare {i // 5}" for i in range(12)]
    assert [(r.kept_text, r.n_lines, r.n_dropped) for r in rows[12:16]] == [("", 1, 0), ("", 1, 0), (" \n", 2, 0), ("", 1, 1)]
    assert line_dedup.drop_frequent_lines(documents("a").limit(0)).count() == 0


def test_near_duplicates_join_copies_and_edits(documents, odd_texts):
    base = prose(7, 400)
    edited = " ".join("new" if i % 40 == 9 else w for i, w in enumerate(base.split()))
    other = prose(8, 400)
    reordered = " ".join(base.split()[200:] + base.split()[:200])
    rows = near_dedup.near_duplicates(documents(base, base.upper(), edited, other, reordered, (None, other), *odd_texts)).collect()
    group = {(r.doc_id, r.text): r.class_id for r in rows}
    assert len(rows) == 6 + len(odd_texts)
    assert group[0, base] == group[1, base.upper()] == group[2, edited] == 0
    assert group[3, other] == group[None, other] == 3 and group[4, reordered] == 4
    assert sum(r["first"] for r in rows) == len({r.class_id for r in rows})
    assert near_dedup.near_duplicates(documents("a").limit(0)).count() == 0


def test_near_copies_are_found_among_texts_of_common_passages(documents):
    rng = random.Random(4)
    passages = [[prose(10 * i + j, 12) for j in range(5)] for i in range(10)]
    texts = [" ".join(rng.choice(p) for p in passages) for _ in range(3_000)]
    for i in range(60):
        same = " ".join(rng.choice(p) for p in passages[:9])
        texts += [f"{same} {prose(1_000 + i, 12)}", f"{same} {prose(2_000 + i, 12)}"]
    group = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(documents(*texts)).collect()}
    assert [i for i in range(3_000, 3_120, 2) if group[i] != group[i + 1]] == []


def texts_of_common_passages():
    rng = random.Random(6)
    passages = [[prose(10 * i + j, 12) for j in range(3)] for i in range(10)]
    return list(dict.fromkeys(" ".join(rng.choice(p) for p in passages) for _ in range(900)))


def classes_of_all_candidates(texts, bands):
    """The first text of each text's class, from comparing all texts with a common key."""
    keys = [set(row.tolist()) for _, data, offsets in words.text_blocks(pa.array(texts))
            for row in near_dedup.order_min_hashes(*words.shingles(words.find_words(data, offsets), 5), bands)]
    numbers = {w: i for i, w in enumerate(sorted(set(" ".join(texts).split())))}
    numbered = [np.array([numbers[w] for w in t.split()]) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if group[a] != group[b] and keys[a] & keys[b] and near_dedup.similarity(numbered[a], numbered[b]) >= 0.9:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("at_once", [1024, 50])
def test_classes_equal_comparing_all_texts_with_a_common_key(documents, monkeypatch, at_once):
    monkeypatch.setattr(near_dedup, "COUNTED_AT_ONCE", at_once)
    texts = texts_of_common_passages()
    group = classes_of_all_candidates(texts, 4)
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(documents(*texts), bands=4).collect()}
    assert 1 < len(set(group)) < len(texts) and got == dict(enumerate(group))


def test_a_large_group_of_near_copies_has_fewer_links_than_texts():
    rng = np.random.default_rng(7)
    copies = np.repeat(rng.integers(0, 3_000, (1, 200)), 80, axis=0)
    copies[np.arange(80), rng.integers(0, 200, 80)] = 5_000 + np.arange(80)
    group, rows = np.arange(80), {"_text": range(80), "group": range(80), "words": [c.astype("<u2").tobytes() for c in copies],
                                  "keys": [[3, -4]] * 80, "part": [0] * 80, "one": [0] * 80, "two": [0] * 80}
    for key in (3, -4):
        links = near_dedup._link(pa.table(rows | {"key": [key] * 80}), 0.9, 0.0).to_pylist()
        assert 0 < len(links) < 80
        for link in links:
            group[group == group[link["_a"]]] = group[link["_b"]]
    assert len(set(group.tolist())) == 1


def test_two_texts_are_compared_under_one_of_their_common_keys():
    rng = np.random.default_rng(8)
    row, keys = np.arange(40, dtype=np.uint64), np.array([[*rng.permutation(np.arange(1, 7))[:4], 0] for _ in range(40)], np.uint64)
    for i in range(1, 40):
        with_ = np.arange(i)
        having = [keys[with_] == key for key in keys[i][:4]]
        met = [near_dedup._meet_here(row, keys, i, with_, key) for key in keys[i][:4]]
        assert (np.sum(met, 0) == 1).all() and not any((m & ~h.any(1)).any() for m, h in zip(met, having))


def test_alignment_equals_the_longest_common_subsequence():
    rng = random.Random(5)
    for n in (0, 1, 30, 300):
        a = [rng.randint(0, 50) for _ in range(n)]
        b = [x for x in a if rng.random() > 0.1] + [rng.randint(0, 50) for _ in range(n // 20)]
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        want = row[-1] / max(len(a), len(b)) if a or b else 1
        assert near_dedup.similarity(np.array(a, "<u2"), np.array(b, "<u2")) == pytest.approx(want)


@pytest.mark.parametrize("at", [0, 300, 9_000, 20_000])
def test_alignment_goes_on_after_a_long_insertion(at):
    rng = np.random.default_rng(at)
    text, added = rng.integers(0, 3_000, 20_000).astype("<u2"), rng.integers(0, 3_000, 2_000).astype("<u2")
    longer = np.concatenate((text[:at], added, text[at:]))
    for a, b in ((text, longer), (longer, text)):
        assert near_dedup.similarity(a, b) == pytest.approx(20_000 / 22_000)


def test_license_phrases_and_notices(documents, odd_texts):
    notice = "Permission is hereby granted, free of charge, to any person obtaining one copy of this software and associated documentation files"
    rows = licenses.scan(documents("The MIT License; mit license. Apache\nLicense", notice, "General Public license?", *odd_texts)).orderBy("doc_id").collect()
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels, rows[0].labels) == (3, 1, 5, "apache,mit", "apache,mit")
    assert (rows[1].n_base, rows[1].first_word, rows[1].labels) == (0, None, "mit") and 0.7 < rows[1].score < 1
    assert (rows[2].n_words, rows[2].base_labels) == (3, "gpl")
    assert [r.n_words for r in rows[3:]] == [len(WORD.findall(lower(t))) for t in odd_texts]
    assert "Python" not in licenses.scan(documents("a"))._jdf.queryExecution().executedPlan().toString()


def test_words_before_rare_line_ends_count(documents):
    texts = ["abc \u2028", "abc\u2029", "abc \x85", "\u2028", "abc \n", "mit license.\u2028"]
    rows = licenses.scan(documents(*texts)).orderBy("doc_id").collect()
    assert [r.n_words for r in rows] == [len(WORD.findall(t)) for t in texts] == [2, 1, 2, 1, 1, 3]


def test_license_notices_with_words_put_in_are_found(documents):
    notice = "Permission is hereby granted, free of charge, to any person {}obtaining a copy of this software and associated documentation files"
    half = "permission is hereby granted free of charge to any person"
    rows = licenses.scan(documents(notice.format("or legal entity "), f"{half} {half}")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["mit", ""] and 0.9 < rows[0].score < 1
