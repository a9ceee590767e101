"""Helpers for files on shared storage that tasks open directly, such as models and indexes."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession


def distribute(spark: SparkSession, folder: str) -> None:
    """Distribute a folder to all executors, unless it is mounted. Its basename must be unique.

    The folder must outlive the session, because executors that join later also fetch it.
    """
    if _mounted_path(folder) is None:
        spark.sparkContext.addFile(folder, recursive=True)


def get_executor_path(folder: str) -> str:
    """Return the executor-local path of a distributed folder."""
    if mounted_path := _mounted_path(folder):
        return mounted_path
    local_path = Path(SparkFiles.get(folder.rpartition("/")[2]))
    # An isolated session resolves to a subdirectory of the application's files directory.
    return str(
        local_path if local_path.exists() else local_path.parents[1] / local_path.name
    )


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI for PyArrow, which only supports the `s3://` scheme for S3."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem for a URI and the path within it."""
    path = _mounted_path(uri)
    return (
        (fs.LocalFileSystem(), path)
        if path
        else fs.FileSystem.from_uri(to_arrow_uri(uri))
    )


@contextmanager
def created(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a new file for an atomic write, so that the task can be retried safely."""
    filesystem, folder = resolve_filesystem(folder)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")


def _mounted_path(uri: str) -> str | None:
    """Return the local path of a `file:` URI, or None for any other filesystem."""
    return (
        "/" + uri.removeprefix("file:").lstrip("/") if uri.startswith("file:") else None
    )
