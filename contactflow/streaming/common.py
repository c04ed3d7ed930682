"""Shared plumbing for the streaming jobs: file-table sources, per-batch sinks and reads of
what earlier batches wrote.

Each micro-batch writes its own folder, so a replayed batch overwrites exactly its own
rows. Folders are grouped in epochs of a fixed number of batches, and at the end of each
epoch the log is folded into a snapshot (all rows, or the latest row per key). A batch that
needs what came before reads the newest snapshot and at most the current epoch's folders,
so its cost does not grow with the age of the stream."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.sources import files

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large aggregation state off the JVM heap unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table `<folder>/<name>.parquet` read as a stream of arriving files. The
    table may be a folder of part files (new parts are picked up as they land) or one file."""
    path = os.path.join(folder, f"{name}.parquet")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if files.is_dir(path):
        return reader.parquet(path)
    # A single file: address it through a glob so the source has a directory to list.
    return reader.option("basePath", folder).parquet(os.path.join(folder, f"{name}.parque[t]"))


BATCHES_PER_EPOCH = 100
EPOCH = "epoch_start"


def _epoch_start(batch_id: int, every: int = BATCHES_PER_EPOCH) -> int:
    return (batch_id // every) * every


def batch_path(root: str, batch_id: int, every: int = BATCHES_PER_EPOCH) -> str:
    """`<root>/epoch_start=<first batch of its epoch>/batch_id=<id>`: batches are grouped in
    epochs of `every`, so a reader lists a few epoch folders, never every batch ever run."""
    return f"{root}/{EPOCH}={_epoch_start(batch_id, every)}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, every: int = BATCHES_PER_EPOCH) -> None:
    """Write one micro-batch's rows to its own folder; a replay of the batch overwrites it."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id, every))


def _epoch_starts(root: str) -> list[int]:
    prefix = f"{EPOCH}="
    return sorted(int(n[len(prefix):]) for n in files.child_names(root) if n.startswith(prefix))


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None,
                 after: int | None = None) -> DataFrame:
    """Rows written by batches with after < batch_id < before (either bound optional), with
    batch_id. Only the epoch folders that can hold such batches are listed and read."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    starts = _epoch_starts(root)
    chosen = []
    for i, start in enumerate(starts):
        end = starts[i + 1] if i + 1 < len(starts) else None  # batches of this epoch are < end
        if before is not None and start >= before:
            continue
        if after is not None and end is not None and end <= after + 1:
            continue
        chosen.append(f"{root}/{EPOCH}={start}/batch_id=*")
    if not chosen:
        return spark.createDataFrame([], full)
    with_epoch = T.StructType(list(full.fields) + [T.StructField(EPOCH, T.LongType())])
    df = spark.read.schema(with_epoch).option("basePath", root).parquet(*chosen).drop(EPOCH)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    if after is not None:
        df = df.where(F.col("batch_id") > after)
    return df


def latest_per_key(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last written row of every key of an update-mode changelog (an aggregate over
    (batch_id, values), so no group is ever held whole)."""
    values = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    last = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values])).alias("_l")
    return changelog.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in values])


def run_until_caught_up(writer_start: Callable[[], object]) -> None:
    """Start a query (built with trigger(availableNow=True)) and wait until it has processed
    everything available."""
    query = writer_start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ compaction

SNAPSHOTS = "_snapshots"

# A reduction folds the rows of many batches (with batch_id) into the rows a snapshot keeps,
# again with batch_id; it is given the last batch the snapshot covers.
Reduce = Callable[[DataFrame, int], DataFrame]


def keep_all(rows: DataFrame, upto: int) -> DataFrame:
    """Keep every row as written, with its own batch_id."""
    return rows


def keep_latest(keys: Sequence[str]) -> Reduce:
    """Keep the last written row of each key (dated as the snapshot's last batch)."""
    def reduce(rows: DataFrame, upto: int) -> DataFrame:
        return latest_per_key(rows, keys).withColumn("batch_id", F.lit(upto).cast("long"))
    return reduce


def _snapshot_ids(root: str) -> list[int]:
    folder = f"{root}/{SNAPSHOTS}"
    return sorted(int(n.split("=", 1)[1]) for n in files.child_names(folder) if n.startswith("upto=") and
                  files.exists(f"{folder}/{n}/_SUCCESS"))


def read_log(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None,
             snapshot_before: int | None = None) -> DataFrame:
    """Rows (with batch_id) of every batch before `before`: the newest complete snapshot
    covering only such batches (and ending before `snapshot_before`, when given), plus the
    batches written after it."""
    limit = before if snapshot_before is None else snapshot_before
    snaps = [u for u in _snapshot_ids(root) if limit is None or u < limit]
    if not snaps:
        return read_batches(spark, root, schema, before=before)
    upto = snaps[-1]
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    snap = spark.read.schema(full).parquet(f"{root}/{SNAPSHOTS}/upto={upto}")
    return snap.unionByName(read_batches(spark, root, schema, before=before, after=upto))


def read_latest(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Latest row per key of an update-mode changelog."""
    return latest_per_key(read_log(spark, root, schema), keys)


def compact(spark: SparkSession, root: str, schema: T.StructType, reduce: Reduce, upto: int) -> None:
    """Fold every batch up to `upto` into one snapshot (the previous snapshot plus the batches
    after it), so reads stop growing with the number of micro-batches. A replayed batch
    rebuilds the same snapshot; a snapshot is only used once complete (its _SUCCESS marker
    exists). Batch folders stay where they are."""
    # Never from the snapshot being written: a replayed batch rebuilds it from the one before.
    rows = read_log(spark, root, schema, before=upto + 1, snapshot_before=upto)
    folded = reduce(rows, upto).select(*schema.fieldNames(), "batch_id")
    folded.write.mode("overwrite").parquet(f"{root}/{SNAPSHOTS}/upto={upto}")


def batch_log_writer(spark: SparkSession, root: str, schema: T.StructType, reduce: Reduce = keep_all,
                     every: int = BATCHES_PER_EPOCH, keep_old: bool = True):
    """Function appending a micro-batch's rows to the log under `root` and compacting the log
    at the end of every epoch of `every` batches.

    Without `keep_old`, the two newest snapshots stay, and of what this writer itself wrote, the
    older snapshots and the epochs that both cover are removed. A replayed batch needs no more.
    What an earlier run of the stream wrote is left alone."""
    epochs: list[int] = []
    snapshots: list[int] = []

    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(df, root, batch_id, every)
        if not every:
            return
        if batch_id % every == 0 and batch_id not in epochs:
            epochs.append(batch_id)
        if batch_id % every == every - 1:
            compact(spark, root, schema, reduce, batch_id)
            if batch_id not in snapshots:
                snapshots.append(batch_id)
            if not keep_old:
                remove_covered()

    def remove_covered() -> None:
        while len(snapshots) > 2:
            files.remove_dir(f"{root}/{SNAPSHOTS}/upto={snapshots.pop(0)}")
        while len(snapshots) == 2 and epochs and epochs[0] <= snapshots[0]:
            files.remove_dir(f"{root}/{EPOCH}={epochs.pop(0)}")

    return handle


def changelog_writer(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str],
                     compact_every: int = BATCHES_PER_EPOCH, keep_old: bool = True):
    """foreachBatch function appending a micro-batch's updated keys to the changelog and
    folding it to the latest row per key every `compact_every` batches."""
    return batch_log_writer(spark, root, schema, keep_latest(keys), compact_every, keep_old)
