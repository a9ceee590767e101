"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop FileSystem. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._make_path = self._hadoop.Path
        self._path = self._make_path(str(path))
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path.getFileSystem(self._settings)

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return (
            self._files.exists(self._path)
            and self._files.getFileStatus(self._path).isFile()
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with the given name."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's files and subfolders."""
        entries = self._files.listStatus(self._path)
        return sorted(entries[i].getPath().getName() for i in range(len(entries)))

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        self._files.delete(self._path, True)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises FileExistsError if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(self._child(name).toString())

    def join_files(self, name: str, header: str, part_paths: Iterable[str]) -> None:
        """Concatenate a header and part files into a single file, published atomically.

        Overwrites any existing file with the same name.
        """
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(header.encode())
            for part_path in part_paths:
                with closing(self._files.open(self._make_path(part_path))) as source:
                    source.transferTo(stream)
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(temp_path, self._child(name), options)

    def _child(self, name: str):
        return self._make_path(self._path, name)
