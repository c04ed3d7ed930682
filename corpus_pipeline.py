"""From raw documents to packed training sequences.

`run` applies the stages in order. Each stage reads all documents that the one before kept,
from Parquet in the session's shared folder, so a lost executor never repeats an earlier
stage. All stages but the last return the columns of `documents`, additional ones unchanged
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm import line_dedup, near_dedup, neighbours, packing, quality_rules
from contactflow.llm.arrow import set_aside
from contactflow.session import run_dir
from contactflow.sources.tables import table

MIN_QUALITY = 0.3


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the count limits and consist mostly of content lines."""
    chain = quality_rules.learn_chain(docs, table(spark, sf_dir, "labels"))
    rows, given = set_aside(docs, "text")
    return quality_rules.apply_rules(rows, chain).where("kept").select(*given.values())


def keep_by_neighbours(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose most similar labelled documents are good ones. Learned from the whole
    table, since `docs` has lost most bad examples."""
    model = neighbours.learn(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    if not len(model.labels):  # nothing to compare with
        return docs
    rows, given = set_aside(docs, "text")
    return neighbours.score(rows, model).where(F.col("score") >= MIN_QUALITY).select(*given.values())


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the lines that many documents have."""
    rows, given = set_aside(docs, "doc_id", "text")
    changed = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("bigint")}
    return line_dedup.drop_frequent_lines(rows).select(*(changed[name].alias(name) if name in changed else c for name, c in given.items()))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate class, that with the smallest doc_id."""
    rows, given = set_aside(docs, "doc_id", "text")
    classes = near_dedup.near_duplicates(rows)
    return classes.where("first").select(*given.values())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_neighbours),
    ("line dedup", drop_shared_lines),
    ("near dedup", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    folder, docs = run_dir(spark, "corpus"), table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
