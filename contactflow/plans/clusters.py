"""Identity clusters of lead phones: people and households.

Phones are linked when one workbook row holds both or when rows holding them share an
identification number, transitively. Rows become stars around their smallest phone and IDs
stars around their smallest phone (no pairs are enumerated), and connected components of
that phone graph are the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow import settings as S
from contactflow.functions.phones import normalize_phone
from contactflow.operators.graph import connected_components
from contactflow.operators.leads import included_files
from contactflow.session import shared_dir
from contactflow.sources.tables import table


def clean_id(raw: F.Column) -> F.Column:
    """An identification number with spaces trimmed and a trailing '.0' removed; NULL if empty."""
    cleaned = F.regexp_replace(F.trim(raw), r"\.0$", "")
    return F.when(cleaned != "", cleaned)


def row_phone_sets(rows: DataFrame) -> DataFrame:
    """Per lead row of an intake workbook: its cleaned ID and the distinct valid phones of its
    seven slots, computed within the record (no shuffle)."""
    slots = F.array(*[normalize_phone(F.col(s)) for s in S.LEAD_PHONE_SLOTS])
    phones = F.array_distinct(F.filter(slots, lambda p: p.isNotNull() & (p != "")))
    return (included_files(rows)
            .select(clean_id(F.col("numeroidentificacion")).alias("ident"), phones.alias("phones"))
            .where(F.size("phones") > 0))


def _as_number(phone: F.Column) -> F.Column:
    """A valid phone (10 digits, never a leading zero) as a bigint: same order, same identity,
    and fixed-width, so every aggregation over nodes stays a hash aggregation."""
    return phone.cast("bigint")


def clusters(rows: DataFrame) -> DataFrame:
    # Checkpointed once: the edges, the phones and the ID counts all read these sets.
    sets = row_phone_sets(rows).select(
        "ident", F.transform("phones", _as_number).alias("phones")).checkpoint()
    # Each row becomes a star around its smallest phone; each ID a star around its smallest.
    row_edges = sets.select(F.explode("phones").alias("a"), F.array_min("phones").alias("b"))
    id_phone = sets.where(F.col("ident").isNotNull()).select("ident", F.explode("phones").alias("phone")).distinct()
    id_min = id_phone.groupBy("ident").agg(F.min("phone").alias("b"))
    id_edges = id_phone.join(id_min, on="ident").select(F.col("phone").alias("a"), "b")
    labels = connected_components(row_edges.unionByName(id_edges))
    phones = sets.select(F.explode("phones").alias("phone")).distinct()
    labelled = phones.join(labels.withColumnRenamed("node", "phone"), on="phone", how="left").select(
        "phone", F.coalesce(F.col("component"), F.col("phone")).alias("cluster_id"))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_phones"))
    # All phones of an ID lie in one cluster, so its smallest phone places it.
    idents = (id_min.join(labelled, id_min["b"] == labelled["phone"]).groupBy("cluster_id")
              .agg(F.count(F.lit(1)).alias("cluster_ids")))
    return (labelled.join(sizes, on="cluster_id").join(idents, on="cluster_id", how="left")
            .select(F.col("phone").cast("string").alias("phone"), F.col("cluster_id").cast("string").alias("cluster_id"),
                    "cluster_phones", F.coalesce(F.col("cluster_ids"), F.lit(0)).cast("bigint").alias("cluster_ids")))


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid lead phone with its cluster (smallest phone), cluster size and distinct IDs."""
    shared_dir(spark)
    return clusters(table(spark, tables_dir, "lead_rows"))
