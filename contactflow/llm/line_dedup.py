"""Dropping lines that many documents share, with a levelled index of sorted runs.

The index holds, per line key, in how many documents it occurs, as Parquet runs sorted by
key. Documents arrive in batches. A batch is anti-joined with the keys that the runs
already know to be frequent, whose count no longer matters, and its other counts become a
new run of level 0. When a level has `fanout` runs they are merged into one of the next
level, so a key lies in few runs and every row is rewritten a few times at most. An index
can be kept and go on taking batches.

A line's key is the line without white space (space, tab to carriage return) at its ends
and with A-Z in lower case, as a 128-bit hash. Empty keys are never dropped. A null or
empty text is one empty line. Repeated rows count as documents of their own. A frequent
key loses all its lines, so a document can end up empty; it is still returned. Columns of the
input pass through, but for any named like one of the three that are added.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType
from xxhash import xxh3_128_digest

from contactflow.llm.arrow import add_columns, prepare, set_aside
from contactflow.session import run_dir

MIN_DOCUMENTS = 10
BATCHES = 4
FANOUT = 2


def line_keys(text: str | None) -> list[bytes | None]:
    """The key of every line of `text`; None for a line of white space."""
    stripped = [line.strip().lower() for line in (text or "").encode().split(b"\n")]
    return [xxh3_128_digest(line) if line else None for line in stripped]


class LineRuns:
    """Document counts per line key in levelled sorted runs below `folder`."""

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = MIN_DOCUMENTS, fanout: int = FANOUT):
        self.spark, self.folder, self.min_documents, self.fanout = spark, folder, min_documents, fanout
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level={level}/run={self.written}"
        counts.sortWithinPartitions("key").write.parquet(path)
        self.written += 1
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("key binary, n bigint").parquet(*paths).groupBy("key").agg(F.sum("n").alias("n"))

    def add(self, keys: DataFrame) -> None:
        """Take a batch: one row `key` per document and distinct line."""
        counts = keys.groupBy("key").agg(F.count("*").alias("n"))
        if runs := [path for level in self.levels for path in level]:
            known = self.spark.read.schema("key binary, n bigint").parquet(*runs).where(F.col("n") >= self.min_documents)
            counts = counts.join(known.select("key"), "key", "left_anti")
        self._write(counts, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._write(merged, level + 1)
            level += 1

    def frequent(self) -> DataFrame:
        """Keys found in at least `min_documents` documents over all batches."""
        return self._merged([path for level in self.levels for path in level]).where(
            F.col("n") >= self.min_documents).select("key")


def drop_frequent_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """`docs` with `kept_text` (the lines that stay, joined by line breaks), `n_lines` (before)
    and `n_dropped`. `docs` needs doc_id and text."""
    spark = docs.sparkSession
    prepare(spark)
    folder = run_dir(spark, "lines")
    docs, given = set_aside(docs, "doc_id", "text")
    document = {"_id": F.col("doc_id"), "_hash": F.xxhash64("text")}

    def explode(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            rows, keys = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                distinct = set(line_keys(text)) - {None}
                rows.extend([i] * len(distinct))
                keys.extend(distinct)
            taken = batch.select(["_id", "_hash", "_batch"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(keys, pa.binary())],
                                             names=["_id", "_hash", "_batch", "key"])

    keyed = docs.select(document["_id"].alias("_id"), document["_hash"].alias("_hash"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).cast("int").alias("_batch"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed.mapInArrow(explode, f"_id {kind}, _hash bigint, _batch int, key binary").write.partitionBy("_batch").parquet(
        f"{folder}/keys")
    lines = spark.read.schema(f"_id {kind}, _hash bigint, key binary, _batch int").parquet(f"{folder}/keys")

    runs = LineRuns(spark, f"{folder}/runs", min_documents)
    for batch in range(batches):
        runs.add(lines.where(F.col("_batch") == batch).select("key"))
    # Written before the join, so that a very common line is split between tasks.
    runs.frequent().write.parquet(f"{folder}/frequent")
    dropped = lines.join(spark.read.schema("key binary").parquet(f"{folder}/frequent"), "key").groupBy("_id", "_hash").agg(F.collect_set("key").alias("_dropped"))

    def keep(batch: pa.RecordBatch) -> dict[str, list]:
        texts, counts, gone = [], [], []
        for text, drop in zip(batch.column("text").to_pylist(), batch.column("_dropped").to_pylist()):
            lines = (text or "").split("\n")
            if drop:
                drop = set(drop)
                kept = [line for line, key in zip(lines, line_keys(text)) if key not in drop]
            else:
                kept = lines
            texts.append("\n".join(kept))
            counts.append(len(lines))
            gone.append(len(lines) - len(kept))
        return {"kept_text": texts, "n_lines": counts, "n_dropped": gone}

    marked = docs.join(dropped.hint("shuffle_hash"), document["_id"].eqNullSafe(dropped["_id"]) & document["_hash"].eqNullSafe(
        dropped["_hash"]), "left").select(*(docs[c] for c in docs.columns), "_dropped")
    new = {"kept_text": StringType(), "n_lines": LongType(), "n_dropped": LongType()}
    return add_columns(marked, keep, new).select(*(c for name, c in given.items() if name not in new), *new)
