"""File operations on local, HDFS or object storage, using the same paths as Spark.

Paths without a scheme are treated as local, so resolve user-supplied paths with `session.qualify_path` first.
"""

import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

_URI_PATTERN = re.compile(
    r"(?P<scheme>[A-Za-z][A-Za-z0-9+.-]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)?",
    re.DOTALL,
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_COPY_BUFFER_BYTES = 1 << 20


def join(folder: str, *parts: str) -> str:
    """Append path segments to a folder."""
    return "/".join([folder.rstrip("/"), *parts])


def open_file(path: str) -> pa.NativeFile:
    """Open a file for sequential or ranged reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def file_size(path: str) -> int | None:
    """Return the size of a file in bytes, or None if it doesn't exist."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.get_file_info(fs_path).size


def list_names(folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it doesn't exist."""
    filesystem, fs_path = _resolve_filesystem(folder)
    return sorted(
        info.base_name
        for info in filesystem.get_file_info(fs.FileSelector(fs_path, True))
    )


def make_folder(folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    filesystem, fs_path = _resolve_filesystem(folder)
    filesystem.create_dir(fs_path)


def write_atomically(path: str, content: BinaryIO) -> int:
    """Copy a stream to a file atomically and return the number of bytes written."""
    with new_file(path) as output:
        shutil.copyfileobj(content, output, _COPY_BUFFER_BYTES)
        return output.tell()


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and move it to `path` if the block exits without an exception.

    Each attempt writes to its own hidden file, so task retries and speculative execution are safe.
    """
    filesystem, fs_path = _resolve_filesystem(path)
    folder = posixpath.dirname(fs_path)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.part")
    filesystem.create_dir(folder)
    output = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with output:
            yield output
        filesystem.move(temp_path, fs_path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise


def get_path_component(path: str) -> str:
    """Return the absolute path without its scheme and authority."""
    return posixpath.normpath(_split_uri(path)[2])


def canonicalize_path(path: str) -> str:
    """Return the canonical URI with a trailing '/', so that folder containment can be tested with a prefix check."""
    scheme, authority, uri_path = _split_uri(path)
    uri_path = (
        os.path.realpath(uri_path) if scheme == "file" else posixpath.normpath(uri_path)
    )
    return f"{scheme}://{authority}{uri_path.rstrip('/')}/"


class UniqueFolder:
    """A new, uniquely named folder. Only its creator knows the name, so it is safe to delete."""

    def __init__(self, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)

    def remove(self) -> None:
        """Delete the folder if it exists."""
        filesystem, fs_path = _resolve_filesystem(self.path)
        if filesystem.get_file_info(fs_path).type == fs.FileType.Directory:
            filesystem.delete_dir(fs_path)


def _split_uri(path: str) -> tuple[str, str, str]:
    """Split a URI into scheme, authority and path. As in Hadoop, the path is literal and is not percent-decoded."""
    uri = _URI_PATTERN.fullmatch(path)
    if uri is None:
        return "file", "", os.path.abspath(path)
    scheme = uri["scheme"].lower()
    return (
        _ARROW_SCHEMES.get(scheme, scheme),
        uri["authority"] or "",
        uri["path"] or "/",
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, uri_path = _split_uri(path)
    if scheme == "file":
        return fs.LocalFileSystem(), uri_path
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, root.rstrip("/") + uri_path
