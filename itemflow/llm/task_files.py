"""Streaming binary I/O between tasks and shared storage, for formats that Spark has no writer for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from itemflow.sources.files import Location


def require_empty_folder(spark: SparkSession, path: str) -> Location:
    """Return the output folder, which must be empty or missing because existing data is never overwritten."""
    folder = Location(spark, path)
    if folder.names():
        raise FileExistsError(f"{folder.uri} is not empty")
    return folder


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, and rename it on success.

    A failed task therefore leaves no visible partial file, and a task that runs twice produces a single file.
    """
    filesystem, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path. Hadoop leaves paths unescaped and uses ``s3a`` for S3."""
    scheme = urlsplit(uri).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), uri.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(
        uri.replace("s3a:", "s3:", 1) if scheme == "s3a" else uri
    )
