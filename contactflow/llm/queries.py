"""One query per operator over the whole tables of a folder: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm import alignment, bpe, language, licenses, line_dedup, near_dedup, neighbours, packing, pieces, quality_rules
from contactflow.sources.tables import table


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, limits and verdict of the quality rules for every document."""
    docs = table(spark, sf_dir, "documents")
    chain = quality_rules.learn_chain(docs, table(spark, sf_dir, "labels"))
    return quality_rules.apply_rules(docs.select("doc_id", "text"), chain).drop("text")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and text."""
    coded = bpe.decode(bpe.encode(table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return packing.pack(table(spark, sf_dir, "documents")).drop("ids")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that at least 10 documents have."""
    kept = line_dedup.drop_frequent_lines(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def _remainder(divisor: int) -> Column:
    """Splits documents into `divisor` parts that stay the same on every run."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is never learned from."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    model = neighbours.learn(docs, table(spark, sf_dir, "labels"), where=_remainder(5) != 0)
    return neighbours.score(docs, model).select("doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), "score", (
        F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a fourth of the documents is never learned from."""
    docs = table(spark, sf_dir, "documents")
    profiles = language.learn_profiles(docs.where(_remainder(4) != 2))
    return language.identify(docs.select("doc_id", "text"), profiles).select(
        "doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def license_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan(table(spark, sf_dir, "documents")).drop("spans")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicates(table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded to pieces and decoded again: token count and digests of both."""
    coded = pieces.decode(pieces.encode(table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text"))
    return coded.select("doc_id", "n_tokens", F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how common that is."""
    def digest(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    aligned = alignment.align(table(spark, sf_dir, "documents").select("doc_id", "text"), keep=digest)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
