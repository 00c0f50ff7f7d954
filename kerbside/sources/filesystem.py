"""Small-file I/O via the Hadoop FileSystem API, which supports every file system Spark can read."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import NamedTuple, TypeVar

from pyspark.sql import SparkSession

Item, Result = TypeVar("Item"), TypeVar("Result")

# Remote storage requests are I/O-bound, so run many concurrently.
_MAX_CONCURRENT_REQUESTS = 32


class FileEntry(NamedTuple):
    """A file's unencoded ``path``, percent-encoded ``uri``, size in bytes and modification time."""

    path: str
    uri: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark's readers match it literally."""
        return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.path)


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply an I/O-bound function to each item in a thread pool and return the results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, items))


class FileSystemClient:
    """Lists files and reads and writes single-line files, using the session's Hadoop config."""

    def __init__(self, spark: SparkSession):
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._uri = spark._jvm.java.net.URI
        self._io = spark._jvm.java.io

    def _locate(self, location):
        path = self._path(location)
        return path.getFileSystem(self._settings), path

    def qualified(self, location: str) -> str:
        """Return the fully qualified path, including the file system scheme Spark would use."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        fs, path = self._locate(location)
        return fs.exists(path)

    def names_in(self, directory: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        fs, path = self._locate(directory)
        entries = fs.listStatus(path) if fs.exists(path) else []
        return [entry.getPath().getName() for entry in entries]

    def files_in(self, directory: str) -> list[FileEntry]:
        """List files non-recursively, sorted by name, including hidden and empty files."""
        fs, path = self._locate(directory)
        return sorted(
            _to_file_entry(status) for status in fs.listStatus(path) if status.isFile()
        )

    def describe(self, uri: str) -> FileEntry:
        fs, path = self._locate(self._uri(uri))
        return _to_file_entry(fs.getFileStatus(path))

    def last_number(self, directory: str, last_known: int = 0) -> int:
        """Find the last of the files ``1``, ``2``, ... by galloping search from ``last_known``."""
        step = 1
        while step:
            found = self.exists(f"{directory}/{last_known + step}")
            last_known, step = (
                (last_known + step, 2 * step) if found else (last_known, step // 2)
            )
        return last_known

    def first_line(self, location: str) -> str | None:
        """Return a file's first line, or None if the file is empty."""
        fs, path = self._locate(location)
        stream_reader = self._io.InputStreamReader(fs.open(path), "UTF-8")
        with closing(self._io.BufferedReader(stream_reader)) as reader:
            line = reader.readLine()
        return line and line.removeprefix("\N{BYTE ORDER MARK}")

    def publish(self, location: str, line: str) -> None:
        """Create a file atomically. It must not already exist."""
        fs, path = self._locate(location)
        temp_path = self._path(path.getParent(), f".draft-{uuid.uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(line.encode())
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(location)


def _to_file_entry(status) -> FileEntry:
    path = status.getPath()
    size = status.getLen()
    modified = status.getModificationTime()
    return FileEntry(path.toString(), path.toUri().toString(), size, modified)
