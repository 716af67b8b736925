"""Byte-range reads inside tasks. Spark's binary file source can only read whole files."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


class FileBytes:
    """A file wrapper with ``bytes``-style ``len()`` and slicing that reads ranges on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        return self._file.read_at(max(stop - start, 0), start)


def can_read_ranges(folder: str) -> bool:
    """Return whether Arrow has a client and credentials for a fully qualified folder."""
    try:
        filesystem, path = _resolve(folder)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


@contextmanager
def opened(paths: Iterable[str]) -> Iterator[list[FileBytes]]:
    """Open files for range reads. Paths must be fully qualified, in the form Spark lists them."""
    with ExitStack() as stack:
        yield [FileBytes(stack.enter_context(_open(path))) for path in paths]


def _open(path: str) -> pa.NativeFile:
    folder, _, name = path.rpartition("/")
    filesystem, folder_path = _resolve(folder)
    return filesystem.open_input_file(f"{folder_path}/{name}")


@lru_cache
def _resolve(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path.

    Hadoop does not URL-encode paths and uses its own ``s3a`` scheme for S3.
    """
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), safe="/:@"))
