"""Byte-level I/O and listing on shared storage, for file formats that Spark does not support."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs

BUFFER_BYTES = 1 << 20

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@cache
def _get_filesystem(scheme: str, host: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/")


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (optional scheme and host, unescaped) to a filesystem and path."""
    scheme, host = urlsplit(path)[:2]
    bare_path = path.removeprefix(f"{scheme}:").removeprefix(f"//{host}")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), posixpath.abspath(bare_path)
    filesystem, root = _get_filesystem(scheme, host)
    return filesystem, root.rstrip("/") + bare_path.rstrip("/")


def list_entries(path: str, recursive: bool) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield ``(path, info)`` for a file, or for each directory entry, including hidden ones."""
    filesystem, fs_path = _resolve_path(path)
    if (info := filesystem.get_file_info(fs_path)).is_file:
        yield path, info
    else:
        for entry in filesystem.get_file_info(
            fs.FileSelector(fs_path, recursive=recursive)
        ):
            yield path.rstrip("/") + entry.path.removeprefix(fs_path), entry


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, fs_path = _resolve_path(path)
    return filesystem.open_input_file(fs_path)


def require_empty_folder(directory: str) -> None:
    """Raise ``FileExistsError`` if the directory is not empty, to avoid mixing runs' output."""
    filesystem, fs_path = _resolve_path(directory)
    if filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True)):
        raise FileExistsError(f"{directory} is not empty")


def create_folder(directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, fs_path = _resolve_path(directory)
    filesystem.create_dir(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``path`` on success.

    A failed task leaves no partial file at the final path, and its retry writes the same file.
    """
    filesystem, fs_path = _resolve_path(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = posixpath.join(parent_dir, f".{uuid.uuid4().hex}.draft")
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
