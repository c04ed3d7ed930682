"""Small file operations on any filesystem Arrow knows: local paths and `file:`, `hdfs:`,
`s3:` and `gs:` URIs.

Workbook files, a versioned table's pointer and the shipped package archive are written
here rather than with Python's own file calls, so the same code runs on a laptop and on a
cluster whose shared folder lives on distributed storage. Every write goes to a temporary
name first and is then moved over the final name, so a retried task replaces a file whole
and a reader never sees half of one.
"""

from __future__ import annotations

import os
import posixpath
import uuid


def _resolve(path: str):
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path[len("file:"):]
    return fs.LocalFileSystem(), path


def local_path(path: str) -> str:
    """The path with a bare `file:` prefix removed; other URIs are returned as they are."""
    return path[len("file:"):] if path.startswith("file:") and "://" not in path else path


class InputOverwriteError(ValueError):
    pass


def _real(path: str) -> str:
    """One spelling per location: no `file:` prefix, links, dots or doubled slashes."""
    if not path.startswith("file:") and "://" in path:
        scheme, rest = path.split("://", 1)
        return f"{scheme}://{posixpath.normpath(rest)}"
    return os.path.realpath("/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path)


def require_new_location(tables_dir: str, *outputs: str) -> None:
    """Refuse an output that is, contains or lies inside an input table of `tables_dir`."""
    folder = tables_dir.rstrip("/")
    inputs = [_real(f"{folder}/{name}") for name in child_names(folder) if name.endswith(".parquet")] + [_real(folder) + "/."]
    for output in outputs:
        out = _real(output)
        for table in inputs:
            if out == table or table.startswith(out + "/") or out.startswith(table + "/"):
                raise InputOverwriteError(f"{output} overlaps an input table of {tables_dir}; write to a new location")


def make_dirs(path: str) -> None:
    filesystem, p = _resolve(path)
    filesystem.create_dir(p, recursive=True)


def remove_dir(path: str) -> None:
    """Remove a folder with all it holds; callers pass only folders that they made themselves."""
    filesystem, p = _resolve(path)
    filesystem.delete_dir(p)


def exists(path: str) -> bool:
    from pyarrow import fs

    filesystem, p = _resolve(path)
    return filesystem.get_file_info(p).type != fs.FileType.NotFound


def is_dir(path: str) -> bool:
    from pyarrow import fs

    filesystem, p = _resolve(path)
    return filesystem.get_file_info(p).type == fs.FileType.Directory


def write_bytes(path: str, data: bytes) -> None:
    """Write `data` to `path` through a temporary sibling and a move."""
    filesystem, p = _resolve(path)
    parent = posixpath.dirname(p)
    if parent:
        filesystem.create_dir(parent, recursive=True)
    tmp = f"{p}.tmp-{uuid.uuid4().hex[:12]}"
    with filesystem.open_output_stream(tmp) as out:
        out.write(data)
    filesystem.move(tmp, p)


def read_bytes(path: str) -> bytes:
    filesystem, p = _resolve(path)
    with filesystem.open_input_stream(p) as fh:
        return fh.read()


def read_text(path: str) -> str:
    filesystem, p = _resolve(path)
    with filesystem.open_input_stream(p) as fh:
        return fh.read().decode("utf-8")


def child_names(path: str) -> list[str]:
    """Names of the entries directly below `path` (empty when it does not exist)."""
    from pyarrow import fs

    filesystem, p = _resolve(path)
    if filesystem.get_file_info(p).type != fs.FileType.Directory:
        return []
    return [posixpath.basename(info.path) for info in filesystem.get_file_info(fs.FileSelector(p))]
