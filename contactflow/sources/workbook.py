"""Workbook folders as DataFrames, and DataFrames as workbook files.

Reading lists the folder's names (Spark's own listing hides those that start with `_` or
`.`), spreads them over tasks, and opens and decodes each workbook inside its task with
`mapInArrow`; every file is decoded in parallel and no bytes pass through the driver. All
workbooks of a folder are read, whoever wrote them. Writing numbers the rows in a global order,
sends each file's rows to one task and writes them there, row by row, under a name fixed by the
data, so a retried task rewrites the same file. When all tasks are done, the commit lists the
export's files beside them; an export can be read back by that list, whatever else is in the
folder. Files go through Arrow's filesystem layer, so the destination may be a local folder or a
distributed-storage URI.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from contactflow.operators.sequence import number_rows
from contactflow.sources.files import child_names, local_path, make_dirs, read_bytes, read_text, write_bytes

SHEET_ROW_LIMIT = 1_048_576
EXPORT_LIST = "_export.json"
EXPORT_SCHEMA = "file_name string, rows long, first_row long, last_row long"


class MissingHeaderError(ValueError):
    pass


def read_workbooks(spark: SparkSession, folder: str, columns: Sequence[str], glob: str = "*.xlsx",
                   header_names: dict[str, str] | None = None, file_column: str | None = "source_file",
                   row_column: str | None = "source_row", batch_rows: int = 8192, exported: bool = False) -> DataFrame:
    """First-sheet rows of every workbook in `folder` whose name matches `glob` (letter case
    counts), with `file_column` (the file name) and `row_column` (the sheet row; row 1 holds
    the headers). Every cell is text; a blank cell is NULL. Headers are matched per file,
    optionally renamed through `header_names`; a file lacking one of `columns` fails the job.
    Extra columns are ignored. Rows without any cell are skipped. With `exported`, only the
    workbooks of the folder's latest export are read."""
    import pyarrow as pa

    from contactflow.session import ship_package
    from contactflow.sources import xlsx

    ship_package(spark)
    wanted = list(columns)
    rename = dict(header_names or {})
    lead = [(file_column, T.StringType(), pa.string()), (row_column, T.LongType(), pa.int64())]
    lead = [x for x in lead if x[0]]
    schema = T.StructType([T.StructField(n, t) for n, t, _ in lead] + [T.StructField(c, T.StringType()) for c in wanted])
    arrow_schema = pa.schema([(n, a) for n, _, a in lead] + [(c, pa.string()) for c in wanted])
    width = len(lead) + len(wanted)

    def decode(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                name = posixpath.basename(path)
                header = None
                out = [[] for _ in range(width)]
                for row_no, cells in xlsx.iter_sheet(read_bytes(path)):
                    if header is None:
                        found = {rename.get(v, v): k for k, v in cells.items()}
                        missing = [c for c in wanted if c not in found]
                        if missing:
                            raise MissingHeaderError(f"{name}: missing headers {missing}")
                        header = [found[c] for c in wanted]
                        continue
                    values = [name if n == file_column else row_no for n, _, _ in lead]
                    values += [cells.get(k) for k in header]
                    for col, v in zip(out, values):
                        col.append(v)
                    if len(out[0]) >= batch_rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(out, arrow_schema)],
                                                         schema=arrow_schema)
                        out = [[] for _ in range(width)]
                if header is None:
                    raise MissingHeaderError(f"{name}: no header row")
                if out[0]:
                    yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(out, arrow_schema)],
                                                     schema=arrow_schema)

    return _workbook_paths(spark, folder, glob, exported).mapInArrow(decode, schema)


def read_sheets(spark: SparkSession, folder: str, glob: str = "*.xlsx", batch_rows: int = 8192) -> DataFrame:
    """First-sheet rows of every workbook in `folder` by position: the file's name, the sheet
    row and its cells as text, NULL where blank. Rows without any cell are skipped; a workbook
    needs no headers."""
    import pyarrow as pa

    from contactflow.session import ship_package
    from contactflow.sources import xlsx

    ship_package(spark)
    schema = pa.schema([("source_file", pa.string()), ("row_no", pa.int32()), ("cells", pa.list_(pa.string()))])

    def decode(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                name, out = posixpath.basename(path), []
                for row_no, cells in xlsx.iter_sheet(read_bytes(path)):
                    out.append((name, row_no, [cells.get(i) for i in range(max(cells) + 1)]))
                    if len(out) >= batch_rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                        out = []
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return _workbook_paths(spark, folder, glob).mapInArrow(decode, "source_file string, row_no int, cells array<string>")


def _workbook_paths(spark: SparkSession, folder: str, glob: str, exported: bool = False) -> DataFrame:
    """The paths of the folder's workbooks, or of those of its latest export, spread over tasks."""
    root = local_path(folder).rstrip("/")
    names = [r["file_name"] for r in _export_list(root)] if exported else child_names(root)
    paths = spark.createDataFrame([(f"{root}/{n}",) for n in sorted(names) if fnmatchcase(n, glob)], "path string")
    return paths.repartition(max(1, min(len(names), 10_000)))


# ---- writing ----

def _export_list(folder: str) -> list[dict]:
    return json.loads(read_text(f"{folder}/{EXPORT_LIST}"))


@dataclass
class Written(WriterCommitMessage):
    files: list[dict]


class WorkbookWriter(DataSourceArrowWriter):
    """Writes each file of a partition, whose rows come in the order of `_file`, row by row. Files
    count as exported once the list names them, which happens when all tasks are done."""

    def __init__(self, folder: str, prefix: str, columns: list[str]):
        self.folder, self.prefix, self.columns = folder, prefix, columns

    def write(self, iterator: Iterator) -> Written:
        from contactflow.sources import xlsx

        def rows() -> Iterator[tuple]:
            for batch in iterator:
                yield from zip(*(batch.column(c).to_pylist() for c in ("_file", "_seq", *self.columns)))

        files = []
        for number, members in groupby(rows(), key=itemgetter(0)):
            name, first = f"{self.prefix}_{number:06d}.xlsx", next(members)
            n = xlsx.write_workbook(posixpath.join(self.folder, name), self.columns, (r[2:] for r in chain([first], members)))
            files.append({"file_name": name, "rows": n, "first_row": first[1], "last_row": first[1] + n - 1})
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        files = sorted((f for m in messages if m for f in m.files), key=itemgetter("file_name"))
        write_bytes(f"{self.folder}/{EXPORT_LIST}", json.dumps(files).encode())


class WorkbookSink(DataSource):
    """`df.write.format("workbooks")` for rows with their file's number `_file` and their own, `_seq`."""

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def writer(self, schema: T.StructType, overwrite: bool) -> WorkbookWriter:
        return WorkbookWriter(self.options["path"], self.options["prefix"], [c for c in schema.names if c not in ("_file", "_seq")])


def write_workbooks(df: DataFrame, dest_dir: str, prefix: str, rows_per_file: int,
                    order_by: Sequence[str]) -> DataFrame:
    """Write `df` as workbooks `{prefix}_{n:06d}.xlsx` of at most `rows_per_file` data rows,
    column names in row 1, rows in `order_by` order (which must be unique). Returns the list of
    the files written, which is saved beside them: `read_workbooks` with `exported` reads it."""
    from contactflow.session import ship_package

    spark = df.sparkSession
    ship_package(spark)
    if rows_per_file > SHEET_ROW_LIMIT - 1:
        raise ValueError(f"a sheet holds at most {SHEET_ROW_LIMIT - 1} data rows")
    dest = local_path(dest_dir).rstrip("/")
    make_dirs(dest)
    numbered = number_rows(df, list(order_by), "_seq").withColumn("_file", F.floor((F.col("_seq") - 1) / rows_per_file).cast("int"))
    files = numbered.agg(F.max("_file")).first()[0]
    spark.dataSource.register(WorkbookSink)
    by_file = numbered.repartitionById((files or 0) + 1, "_file").sortWithinPartitions("_file", "_seq")
    by_file.write.format("workbooks").option("prefix", prefix).mode("append").save(dest)
    return spark.createDataFrame([tuple(f.values()) for f in _export_list(dest)], EXPORT_SCHEMA)
