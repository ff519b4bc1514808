"""Binary files that tasks write to and read from shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI (``file``, ``s3``, ``s3a``, ``gs``, ``hdfs``, ``abfs``) or local path."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, BinaryIO]]:
    """A new file with a unique name in ``folder``: its name, and a stream to write it.

    Each attempt of a task writes a file of its own. Readers follow the names that successful
    attempts returned, so files of lost or repeated attempts are never read.
    """
    name = f"{uuid.uuid4().hex}{suffix}"
    files, path = filesystem(folder)
    files.create_dir(path, recursive=True)
    with files.open_output_stream(f"{path}/{name}", compression=None) as stream:
        yield name, stream


@contextmanager
def open_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """A seekable stream to read ``name`` in ``folder``."""
    files, path = filesystem(folder)
    with files.open_input_file(f"{path}/{name}") as stream:
        yield stream
