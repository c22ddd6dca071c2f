"""Multi-member gzip files with random access to each member by offset and length.

Tasks read and write these files through PyArrow, so the folder must be on a file system it supports,
such as a shared mount, HDFS or S3. Each task attempt writes to unique file names, and a file is valid
only once a table committed by Spark references it. Orphaned files from lost executors are never read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from tillhouse.llm.batches import run_start_mask

# Contiguous members that start in the same aligned range of this size are coalesced into one read.
READ_RANGE_BYTES = 4 << 20

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3


class GzipMemberWriter:
    """Appends gzip members to an open file. ``name`` is relative to the file's folder."""

    def __init__(self, name: str, stream: pa.NativeFile) -> None:
        self.name = name
        self._stream = stream
        self._size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Write ``content`` as a new gzip member and return its offset and compressed length."""
        member = zlib.compress(content, _GZIP_LEVEL, _GZIP_WBITS)
        self._size += self._stream.write(member)
        return self._size - len(member), len(member)


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[GzipMemberWriter]:
    """Yield a writer for a uniquely named file, which has an ``.open`` suffix until it is complete."""
    fs, path = _resolve_file_system(folder)
    name = f"{uuid4().hex}{suffix}"
    fs.create_dir(path)
    with fs.open_output_stream(
        f"{path}/{name}.open", compression=None, buffer_size=1 << 20
    ) as stream:
        yield GzipMemberWriter(name, stream)
    fs.move(f"{path}/{name}.open", f"{path}/{name}")


def read_members(folder: str, locations: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the decompressed member at each ``(file, offset, length)``, in input order.

    Locations should be sorted by file and offset so that reads can be coalesced.
    """
    fs, path = _resolve_file_system(folder)
    file_names, offsets, lengths = (
        locations[name].to_numpy(zero_copy_only=False)
        for name in ("file", "offset", "length")
    )
    ends = offsets + lengths
    is_range_start = run_start_mask(file_names, offsets // READ_RANGE_BYTES) | (
        offsets != np.roll(ends, 1)
    )
    for first, stop in pairwise([*np.flatnonzero(is_range_start), len(file_names)]):
        with fs.open_input_file(f"{path}/{file_names[first]}") as file:
            data = memoryview(
                file.read_at(ends[stop - 1] - offsets[first], offsets[first])
            )
        for start, end in zip(
            offsets[first:stop] - offsets[first], ends[first:stop] - offsets[first]
        ):
            yield zlib.decompress(data[start:end], _GZIP_WBITS)


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, rest = folder.partition(":")
    if scheme == "file":
        return FileSystem.from_uri("/" + rest.lstrip("/"))
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else folder)
