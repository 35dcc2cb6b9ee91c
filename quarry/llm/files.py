"""Binary files that tasks write to and read from the shared store."""

from __future__ import annotations

from pyarrow import fs


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a URI (``file:``, ``hdfs:``, ``s3:`` ...) or local path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def read_range(path: str, offset: int, size: int) -> bytes:
    store, name = store_of(path)
    with store.open_input_file(name) as file:
        file.seek(offset)
        return file.read(size)
