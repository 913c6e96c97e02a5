"""Direct file I/O between tasks and shared storage, for formats that Spark cannot write."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for sequential or random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so a failed task never leaves partial output at ``uri``."""
    fs, path = _resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + location.lstrip("/")
    return FileSystem.from_uri(f"s3:{location}" if scheme in ("s3a", "s3n") else uri)
