"""Binary file writes and byte-range reads from Spark tasks, on any PyArrow-supported filesystem.

Each task attempt writes to a unique file name and includes that name in its output. Spark commits
the output of only one attempt, so files from failed or speculative attempts are never listed or
read.
"""

from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark import TaskContext


def new_file_name() -> str:
    """Generate a file name that is unique across task attempts and sorts by partition id."""
    return f"{TaskContext.get().partitionId():06d}-{uuid4().hex[:16]}"


def create(folder: str, name: str) -> BinaryIO:
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    )


class RollingWriter:
    """Appends records, rolling over to a new file once the current one reaches ``file_bytes``."""

    def __init__(self, folder: str, suffix: str, file_bytes: int):
        self._folder = folder
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._stem = new_file_name()
        self._stream = None
        self._name = ""
        self._files = 0
        self._size = 0

    def append(self, record: bytes) -> tuple[str, int, int]:
        """Write a record and return its file name, offset and length."""
        if self._stream is None or self._size >= self._file_bytes:
            self.close()
            self._name = f"{self._stem}-{self._files:05d}{self._suffix}"
            self._stream = create(self._folder, self._name)
            self._files, self._size = self._files + 1, 0
        self._size += self._stream.write(record)
        return self._name, self._size - len(record), len(record)

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()


class RangeReader:
    """Reads byte ranges from the files in a directory."""

    def __init__(self, folder: str):
        self._store, self._path = _resolve_filesystem(folder)

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        with self._store.open_input_file(f"{self._path}/{name}") as file:
            return file.read_at(
                file.size() - offset if length is None else length, offset
            )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )
