"""Numpy arrays as files in the shared work folder, mapped into memory by workers."""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache
from typing import BinaryIO
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs

# Schemes that Spark knows under other names than the file layer used here.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; one without scheme is a mounted folder."""
    scheme, path = urlparse(uri).scheme, urlparse(uri).path
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    if scheme == "dbfs":
        return fs.LocalFileSystem(), "/dbfs" + path
    return fs.FileSystem.from_uri(_SCHEMES.get(scheme, scheme) + uri[len(scheme) :])


def write_arrays(uri: str, **arrays: np.ndarray) -> None:
    """Write named arrays into one file. It appears whole, also if a task is repeated."""
    files, path = _located(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    columns = [pa.LargeListArray.from_arrays(pa.array([0, len(a)], pa.int64()), pa.array(a)) for a in arrays.values()]
    batch = pa.RecordBatch.from_arrays(columns, list(arrays))
    unfinished = f"{path}.{uuid.uuid4().hex}"
    with files.open_output_stream(unfinished) as out, pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)
    files.move(unfinished, path)


@lru_cache(maxsize=4096)
def _copied(uri: str) -> BinaryIO:
    """A local copy of a file, made once per worker; it has no name and goes with the worker."""
    files, path = _located(uri)
    copy = tempfile.TemporaryFile()
    with files.open_input_stream(path) as source:
        while part := source.read(1 << 24):
            copy.write(part)
    copy.flush()
    return copy


def map_arrays(uri: str) -> dict[str, np.ndarray]:
    """The arrays in a file, read as they are used; none if there is no such file.

    A file in a mounted folder is mapped in place, one in another store is copied first.
    """
    files, path = _located(uri)
    if files.get_file_info(path).type == fs.FileType.NotFound:
        return {}
    mapped = np.memmap(path if isinstance(files, fs.LocalFileSystem) else _copied(uri), np.uint8, "r")
    batch = pa.ipc.open_file(pa.py_buffer(mapped)).get_batch(0)
    return {name: column.values.to_numpy() for name, column in zip(batch.schema.names, batch.columns)}
