"""Small file writes to whatever filesystem a path names (local, HDFS, object stores).

Job data goes through Spark's readers and writers; these helpers are for the few side files a
task or the driver writes itself, such as a record sink's output or the package archive
shipped to executors. The filesystem is resolved from the path, so the same code writes to a
local folder in tests and to shared cluster storage in production.
"""

from __future__ import annotations

import posixpath

import pyarrow.fs as pafs


def resolve(path: str) -> tuple[pafs.FileSystem, str]:
    """The filesystem a path (or URI) names, and the path within it."""
    return pafs.FileSystem.from_uri(path)


def open_output(path: str):
    """A new binary output stream at ``path``, replacing any file there; parents are created."""
    fs, inner = resolve(path)
    fs.create_dir(posixpath.dirname(inner), recursive=True)
    return fs.open_output_stream(inner)


def write_bytes(path: str, data: bytes) -> None:
    """Write ``data`` as the whole content of ``path``."""
    with open_output(path) as out:
        out.write(data)


def read_bytes(path: str) -> bytes:
    """The whole content of the file at ``path``."""
    fs, inner = resolve(path)
    with fs.open_input_stream(inner) as data:
        return data.read()


def remove_folder(path: str) -> None:
    """Remove a folder that the caller has written itself, with all it holds."""
    fs, inner = resolve(path)
    fs.delete_dir(inner)
