"""File helpers used for workbooks, table pointers and shipped archives."""

import os

import pytest
from contactflow.sources import files


def test_write_read_and_list(tmp_path):
    root = str(tmp_path / "a" / "b")
    files.write_bytes(f"{root}/x.txt", "héllo".encode())
    files.write_bytes(f"file:{root}/y.txt", b"second")
    assert files.read_text(f"{root}/x.txt") == "héllo"
    assert files.exists(f"file://{root}/y.txt")
    assert files.is_dir(root) and not files.is_dir(f"{root}/x.txt")
    # Temporary siblings are moved away, never left behind.
    assert sorted(files.child_names(root)) == ["x.txt", "y.txt"]
    assert files.child_names(str(tmp_path / "missing")) == []


def test_overwrite_replaces_whole_file(tmp_path):
    path = str(tmp_path / "f.bin")
    files.write_bytes(path, b"0123456789")
    files.write_bytes(path, b"ab")
    with open(path, "rb") as fh:
        assert fh.read() == b"ab"


class _StubContext:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self._dir = checkpoint_dir

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path


class _StubConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _StubSession:
    def __init__(self, master, conf):
        self.sparkContext = _StubContext(master)
        self.conf = _StubConf(conf)


def test_cluster_session_needs_a_shared_folder():
    from contactflow.session import MissingSharedFolderError, shared_dir

    with pytest.raises(MissingSharedFolderError):
        shared_dir(_StubSession("yarn", {}))
    # A configured folder is used as given; this object-store URI is made up for the test.
    configured = _StubSession("yarn", {"spark.checkpoint.dir": "s3a://bucket/checkpoints"})
    assert shared_dir(configured) == "s3a://bucket/checkpoints"
    assert configured.sparkContext.getCheckpointDir() == "s3a://bucket/checkpoints"
