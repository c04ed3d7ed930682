"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "contactflow", master: str | None = None,
                  shuffle_partitions: int | None = None, advisory_partition_size: str = "256m") -> SparkSession:
    """Session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins at run time (broadcasting a side only when its
    measured size is under the threshold) and splits skewed shuffle partitions. Shuffle
    output is coalesced toward `advisory_partition_size` per task rather than toward the
    most tasks, so a large cluster runs a few thousand right-sized tasks instead of
    many tiny ones; `shuffle_partitions` is the upper bound it starts from. Checkpoints are
    removed once nothing refers to them.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_size)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


class MissingSharedFolderError(RuntimeError):
    pass


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Lineage cuts, streaming checkpoints and job outputs without an explicit location go
    below this folder, so on a cluster they land on shared storage that survives the loss
    of an executor. Only a local-mode session without the setting gets a fresh folder of
    its own; on a cluster a missing setting is an error, never a machine-local folder.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise MissingSharedFolderError(
                "set spark.checkpoint.dir to a folder on shared storage that every executor can reach")
        current = tempfile.mkdtemp(prefix="contactflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current[len("file:"):] if current.startswith("file:") and "://" not in current else current


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder path below the shared folder, unique to one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Jobs that run Python inside tasks (workbook codecs, grouped Arrow functions) call this;
    when the package is already installed on the executors the shipped copy is harmless."""
    import io
    import zipfile

    import contactflow
    from contactflow.sources.files import write_bytes

    sc = spark.sparkContext
    if getattr(sc, "_contactflow_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(contactflow.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    archive = f"{run_dir(spark, 'pyfiles')}/contactflow.zip"
    write_bytes(archive, buffer.getvalue())
    sc.addPyFile(archive)
    sc._contactflow_shipped = True
