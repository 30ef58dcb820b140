"""Executor-side file I/O for formats that Spark has no reader or writer for.

Locations are absolute URIs on a filesystem that Arrow supports: a shared mount, HDFS, S3 or GCS. Each task attempt
writes to a unique file name and reports it in its output rows. Spark keeps the output of only one attempt,
so orphaned files from a lost executor are never referenced or read.
"""

import posixpath
import uuid
from typing import Self

import pyarrow as pa
from pyspark import TaskContext

from foldspar.sources.task_files import locate


def unique_attempt_path(subfolder: str, extension: str) -> str:
    """Return a relative file path that is unique across tasks and attempts."""
    return f"{subfolder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.{extension}"


def create(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for buffered writing."""
    file_system, path = locate(posixpath.join(folder, name))
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


class RangeReader:
    """Reads byte ranges from files in a folder, keeping the most recently used file open."""

    def __init__(self, folder: str) -> None:
        self._file_system, self._folder = locate(folder)
        self._name: str | None = None
        self._file: pa.NativeFile | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        self._name = self._file = None

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read exactly ``length`` bytes from ``offset``, or to EOF by default. Raise ``OSError`` on a short read."""
        if name != self._name:
            self.close()
            self._file, self._name = (
                self._file_system.open_input_file(posixpath.join(self._folder, name)),
                name,
            )
        length = self._file.size() - offset if length is None else length
        content = self._file.read_at(length, offset)
        if len(content) != length:
            raise OSError(f"{name} ends before byte {offset + length}")
        return content
