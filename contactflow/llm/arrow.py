"""Adding columns computed from Arrow batches to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from contactflow.session import ship_package

Columns = Mapping[str, pa.Array | list]


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare(spark: SparkSession) -> None:
    """Let tasks import this package, and hand them texts in batches of about 8 MB unless the
    session has a limit of its own: Spark's default of 64 MB takes several times that in
    every Python worker."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES).lower() in ("67108864b", "64m", "64mb"):
        spark.conf.set(BATCH_BYTES, "8m")


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, dict[str, Column]]:
    """`docs` with every column not in `used` under a neutral name, so that no working column
    can clash with it, and the expressions that give all columns back, by their names."""
    names = [c if c in used else f"_column{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), {c: F.col(name).alias(c) for c, name in zip(docs.columns, names)}


def _typed(values: pa.Array | list, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def _slices(batch: pa.RecordBatch, most: int | None) -> Iterator[pa.RecordBatch]:
    """A batch's rows in equal numbers, as many times as `most` bytes fit into it."""
    rows = -(-batch.num_rows // max(1, -(-batch.nbytes // most))) if most else batch.num_rows
    for start in range(0, batch.num_rows, max(1, rows)):
        yield batch.slice(start, rows)


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], Columns], new: Mapping[str, DataType],
                most: int | None = None) -> DataFrame:
    """`df` with the columns named in `new` computed per Arrow batch by `compute`, for results much
    larger than their rows in slices of about `most` bytes.

    Columns of `df` with the same names are replaced; all others pass through unchanged."""
    kept = [f for f in df.schema.fields if f.name not in new]
    schema = StructType([*kept, *(StructField(name, kind) for name, kind in new.items())])
    names, kinds = [f.name for f in kept], {name: to_arrow_type(kind) for name, kind in new.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, most):
                made = compute(part)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in names), *(_typed(made[n], kinds[n]) for n in kinds)],
                    names=[*names, *kinds])

    prepare(df.sparkSession)
    return df.mapInArrow(run, schema)
