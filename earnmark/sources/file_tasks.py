"""Executor-side file I/O: listing folders, and reading and writing bytes.

Spark's built-in file sources skip names that start with ``_``, treat ``[`` and ``*`` as glob
patterns, and cannot split files with multiline records. Input files hit all three limitations.
"""

import functools
import itertools
import os
import posixpath
import re
import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from earnmark.functions.csv import OPEN_QUOTE

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

FILE_CHANGED_ERROR = "the file changed after it was listed"
FILES_PER_BATCH = 10_000

_ARROW_SCHEMES = {"s3a": "s3"}
_SCAN_BYTES = 1 << 16
_BATCH_BYTES = 1 << 21
_BLOCK_SCHEMA = pa.schema(
    {
        "file_id": "int64",
        "dataset": "string",
        "has_header": "bool",
        "content": "binary",
        "fault": "string",
    }
)


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a pyarrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def is_supported_uri(uri: str) -> bool:
    """Return whether pyarrow can resolve the URI. It supports fewer file systems than Hadoop."""
    try:
        open_file_system(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def list_folders(
    uri: str, recursive: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """List the files in each ``folder``, in bounded batches. An empty name means the root."""
    filesystem, root = open_file_system(uri)
    for row in _rows(batches):
        folder = posixpath.join(root, row["folder"])
        listing = _iter_files(filesystem, folder, recursive and row["folder"] != "")
        for entries in itertools.batched(listing, FILES_PER_BATCH):
            yield pa.record_batch(
                {
                    "path": [file.path[len(root) :].lstrip("/") for file in entries],
                    "size": [file.size for file in entries],
                    "modified_at": pa.array(
                        [f.mtime_ns // 1000 for f in entries], "timestamp[us]"
                    ),
                }
            )


def split_contents(block_bytes: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split files whose ``content`` is already loaded into blocks, as ``read_blocks`` does."""
    return _build_block_batches(
        ({**file, "start": 0} for file in _rows(batches)), block_bytes
    )


def count_quotes(uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Append a ``quotes`` column with the number of quote characters in each byte range."""
    filesystem, root = open_file_system(uri)

    def count_span_quotes(span: dict) -> int:
        with _open_if_unchanged(filesystem, root, span) as file:
            length = span["stop"] - span["start"]
            return (
                0 if file is None else file.read_at(length, span["start"]).count(b'"')
            )

    for batch in batches:
        counts = pa.array(
            [count_span_quotes(span) for span in batch.to_pylist()], pa.int64()
        )
        yield batch.append_column("quotes", counts)


def read_blocks(
    uri: str, block_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Read the records that start in each byte range, in blocks of about ``block_bytes``.

    Every range yields at least one block, which is empty if the file has a known ``fault``.
    """
    filesystem, root = open_file_system(uri)

    def read_span(span: dict) -> dict:
        with _open_if_unchanged(filesystem, root, span) as file:
            if file is None or span["quoted_at_eof"]:
                return {
                    **span,
                    "content": b"",
                    "fault": FILE_CHANGED_ERROR if file is None else OPEN_QUOTE,
                }
            return {**span, "content": _read_complete_records(file, span)}

    return _build_block_batches(map(read_span, _rows(batches)), block_bytes)


def write_files(uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Write each row's ``content`` to its ``path``. Task retries are idempotent."""
    filesystem, root = open_file_system(uri)
    ensure_folder = functools.cache(filesystem.create_dir)
    for batch in batches:
        for row in batch.to_pylist():
            if {"", ".", ".."} & set(row["path"].split("/")):
                raise ValueError(f"not a plain relative path: {row['path']!r}")
            target_path = posixpath.join(root, row["path"])
            ensure_folder(posixpath.dirname(target_path))
            with filesystem.open_output_stream(target_path, compression=None) as file:
                file.write(row["content"])
        yield batch.select(["path"])


def _iter_files(
    files: fs.FileSystem, folder: str, recursive: bool
) -> Iterator[fs.FileInfo]:
    """Yield the files in ``folder``.

    Local listings are streamed. pyarrow can only fetch remote listings one level at a time.
    """
    if isinstance(files, fs.LocalFileSystem):
        entries = (files.get_file_info(entry.path) for entry in os.scandir(folder))
    else:
        entries = files.get_file_info(fs.FileSelector(folder))
    for entry in entries:
        if entry.is_file:
            yield entry
        elif recursive and entry.type == fs.FileType.Directory:
            yield from _iter_files(files, entry.path, recursive)


def _build_block_batches(
    spans: Iterable[dict], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for span in spans:
        content = span["content"]
        for index, block in enumerate(
            _split_into_blocks(content, block_bytes) if content else [content]
        ):
            buffer.append(
                {**span, "has_header": span["start"] == index == 0, "content": block}
            )
            buffered_bytes += len(block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


@contextmanager
def _open_if_unchanged(
    files: fs.FileSystem, root: str, span: dict
) -> Iterator[pa.NativeFile | None]:
    """Yield the open file, or ``None`` if deleted or resized since listing (e.g. mid-upload)."""
    try:
        file = files.open_input_file(posixpath.join(root, span["path"]))
    except FileNotFoundError:
        yield None
        return
    with file:
        yield file if file.size() == span["size"] else None


def _read_complete_records(file: pa.NativeFile, span: dict) -> bytes:
    size = span["size"]
    start = span["start"] and _find_next_record_offset(
        file, span["start"], span["quoted_at_start"], size
    )
    end = _find_next_record_offset(file, span["stop"], span["quoted_at_end"], size)
    return file.read_at(end - start, start) if end > start else b""


def _split_into_blocks(records: bytes, block_bytes: int) -> Iterator[bytes]:
    reader, start = pa.BufferReader(records), 0
    while start < len(records):
        in_quotes = records.count(b'"', start, start + block_bytes) % 2 == 1
        stop = _find_next_record_offset(
            reader, start + block_bytes, in_quotes, len(records)
        )
        yield records[start:stop]
        start = stop


def _find_next_record_offset(
    file: pa.NativeFile, position: int, in_quotes: bool, size: int
) -> int:
    """Return the offset just past the first unquoted line ending at or after ``position``."""
    for offset in range(position, size, _SCAN_BYTES):
        chunk = file.read_at(min(_SCAN_BYTES, size - offset), offset)
        for match in re.finditer(rb'["\r\n]', chunk):
            if match[0] == b'"':
                in_quotes = not in_quotes
            elif not in_quotes:
                line_end = offset + match.start()
                return line_end + (2 if file.read_at(2, line_end) == b"\r\n" else 1)
    return size
