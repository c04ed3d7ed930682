"""Every stage on made-up documents at the edges, beside columns named like the stages' own."""

from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from contactflow.llm import near_dedup
from tests.llm.test_documents import classes_of_all_candidates, texts_of_common_passages

CLASHING = ["_row", "_text", "_digest", "_dropped", "_id", "_hash", "_part", "key", "band", "first", "class_id", "kept", "score",
            "kept_text", "n_words", "ids", "length", "_column0", "a.b", "TEXT_"]
GOOD = " ".join(f"word{i % 97} and other{i % 89}" for i in range(100))


@pytest.fixture(scope="module")
def docs(documents, odd_texts):
    rows = documents(*odd_texts, GOOD, GOOD, GOOD + " more", (3, "a"), (None, GOOD), (None, None))
    return rows.withColumn("lang", F.lit(None).cast("string")).select("*", *(F.lit(f"own {c}").alias(c) for c in CLASHING))


@pytest.fixture(scope="module")
def tables(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(10, 1), (6, 0), (None, 1), (11, None)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_other_columns_as_they_are(spark, docs, tables, name, stage):
    kept = stage(spark, docs, tables)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert GOOD in [r.text for r in rows]
    assert all(r[c] == f"own {c}" for r in rows for c in CLASHING)
    assert stage(spark, docs.limit(0), tables).collect() == []


def test_documents_run_through_all_stages(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert [r.doc_id for r in pieces] == [10]  # all good texts are near copies of this one


def test_documents_with_much_text_of_their_own_stay(spark, documents, tables):
    text = [f"w{i * i % 9973}" for i in range(400)]
    longer = text + [f"own{i}" for i in range(180)]
    reworded = [f"new{i}" if i % 7 == 3 else w for i, w in enumerate(text)]
    copy = ["new", *text[1:]]
    rows = documents(*(" ".join(t) for t in (text, longer, reworded, copy)))
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, rows, tables).collect()) == [0, 1, 2]


def test_bad_documents_that_the_rules_keep_go_by_their_neighbours(spark, documents, tmp_path):
    good = [" ".join(f"word{(i * j) % 97} and other{(i + j) % 89}" for j in range(40)) for i in range(1, 41)]
    bad = [" ".join(f"offer{(i * j) % 23} now{(i + j) % 19}" for j in range(20)) for i in range(1, 41)]  # too short for the rules
    missed = " ".join(f"offer{j % 23} now{j % 19}" for j in range(60))
    rows = documents(*good, *bad, missed)
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_by_rules(spark, rows, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(40), 80]
    assert sorted(r.doc_id for r in corpus_pipeline.keep_by_neighbours(spark, kept, str(tmp_path)).collect()) == [*range(40)]


def test_one_document_stays_of_all_near_copies_with_a_common_key(spark, documents, tables, monkeypatch):
    monkeypatch.setattr(near_dedup, "near_duplicates", partial(near_dedup.near_duplicates, bands=4))
    texts = texts_of_common_passages()
    kept = corpus_pipeline.keep_one_of_each(spark, documents(*texts), tables).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(classes_of_all_candidates(texts, 4)))
