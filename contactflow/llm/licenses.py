"""License scan by diagonal voting, with Spark expressions only.

Every pair of neighbouring words of every text is hashed and joined to the pairs of the
license phrases and notices below. A match votes for the diagonal "place in the text less
place in the template"; a template that stands in the text unchanged gets all its votes on
one diagonal, one with words added or left out on a few neighbouring ones, which are
merged. A span counts if enough of its template's pairs were found, each compared word by
word. Phrases must match in full, and every place of one is reported.

Words are runs of digits, letters and non-ASCII characters of the lower-cased text. (Only
two characters outside A-Z lower-case to ASCII ones, K and I with a sign, and neither makes
a word of the phrases.) A null or empty text has no words. Repeated rows get the same
result each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Phrases that name a license, and its label.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
# Notices of widely used licenses, in lower case without punctuation, and their labels.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
     "free software foundation", "gpl"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("licensed under a creative commons attribution", "cc"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     "isc"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
)
MIN_SHARE = 0.75  # of a notice's word pairs
MAX_SHIFT = 2  # places between diagonals that are merged; more for long notices, as many as pairs may be missing

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _pairs(spark: SparkSession) -> DataFrame:
    """(template, label, phrase, pairs, place, a, b) for every word pair of every template."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(i < len(PHRASES)).alias("phrase"),
                     F.lit(len(text.split()) - 1).alias("pairs"), F.lit(place).alias("place"), F.lit(a).alias("a"), F.lit(b).alias("b"))
            for i, (text, label) in enumerate(PHRASES + NOTICES)
            for place, (a, b) in enumerate(zip(text.split(), text.split()[1:]))]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _words(text: Column) -> Column:
    """Words of a text, with an empty one in front if it begins with something else."""
    return F.split(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN + r"\z", ""), _BETWEEN)


def scan(docs: DataFrame, min_share: float = MIN_SHARE, max_shift: int = MAX_SHIFT) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, spans) per row
    of `docs`. The base columns are about the phrases; `spans` lists every place found."""
    key = ["_id", "_text"]
    rows = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"), _words(F.col("text")).alias("words"))
    lead = F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0)  # the empty word in front
    counted = rows.select(*key, (F.size("words") - lead).cast("bigint").alias("n_words"))

    nexts = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = rows.select(*key, lead.alias("lead"), F.posexplode(F.arrays_zip(F.col("words").alias("a"), nexts.alias("b"))))
    pairs = pairs.select(*key, (F.col("pos") - F.col("lead")).alias("at"), F.col("col.a").alias("a"), F.col("col.b").alias("b"))
    templates = F.broadcast(_pairs(docs.sparkSession))  # the constants above
    same = (F.xxhash64(pairs["a"], pairs["b"]) == F.xxhash64(templates["a"], templates["b"])) & (
        pairs["a"] == templates["a"]) & (pairs["b"] == templates["b"])
    votes = pairs.join(templates, same).groupBy(*key, "template", "label", "phrase", "pairs", (F.col("at") - F.col("place")).alias(
        "diagonal")).agg(F.collect_set("place").alias("places")).withColumn("votes", F.size("places"))

    exact = votes.where(F.col("phrase") & (F.col("votes") == F.col("pairs"))).select(
        *key, "label", "phrase", F.col("diagonal").cast("bigint").alias("first_word"), F.lit(1.0).alias("share"))
    in_order = W.partitionBy(*key, "template").orderBy("diagonal")
    shift = F.greatest(F.lit(max_shift), F.floor(F.col("pairs") * (1 - min_share)))
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > shift, F.lit(True))
    near = votes.where(~F.col("phrase")).withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(in_order))
    share = F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.first("pairs")
    merged = near.groupBy(*key, "template", "label", "phrase", "span").agg(
        F.greatest(F.min_by("diagonal", -F.col("votes")), F.lit(0)).cast("bigint").alias("first_word"), share.alias("share"))
    spans = exact.unionByName(merged.where(F.col("share") >= min_share).drop("template", "span"))

    found = spans.groupBy(*key).agg(
        F.count_if("phrase").alias("n_base"), F.min(F.when(F.col("phrase"), F.col("first_word"))).alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("first_word"))).alias("last_word"),
        F.collect_set(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"), F.collect_set("label").alias("labels"),
        F.max("share").alias("score"), F.sort_array(F.collect_list(F.struct("first_word", "label", "share"))).alias("spans"))
    at = counted["_id"].eqNullSafe(found["_id"]) & (counted["_text"] == found["_text"])
    names = {n: F.array_join(F.sort_array(F.coalesce(F.col(n), F.array().cast("array<string>"))), ",") for n in ("base_labels", "labels")}
    return counted.join(found, at, "left").select(
        counted["_id"].alias("doc_id"), "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"), "first_word",
        "last_word", names["base_labels"].alias("base_labels"), names["labels"].alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"), "spans")
