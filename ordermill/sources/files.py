"""Hadoop FileSystem operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 2**20


class Location:
    """A file or directory on any Hadoop file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._store = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._store.makeQualified(hadoop_path)
        self._uri = self._path.toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self._store.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._store.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def children(self) -> list[Location]:
        return [self / name for name in self.names()]

    def read_bytes(self) -> bytes:
        with closing(self._store.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. Fail if it already exists."""
        temp_path = self._draft()
        with closing(self._store.create(temp_path, False)) as stream:
            stream.write(content)
        if self.exists() or not self._store.rename(temp_path, self._path):
            raise FileExistsError(str(self))

    def replace_with(self, part_files: Sequence[Location], header: bytes = b"") -> None:
        """Atomically replace this file with the concatenated ``part_files``.

        Their shared header is written once. All bytes stream through the driver, so this suits a
        document or a dimension table, not the order table.
        """
        hadoop = self._spark._jvm.org.apache.hadoop
        temp_path = self._draft()
        # Avoid creating a local checksum file, as it can't be renamed atomically with the data.
        use_raw_fs = self._uri.startswith("file:") and not self._has_checksum_file()
        fs = self._store
        if use_raw_fs:
            fs = hadoop.fs.RawLocalFileSystem()
            fs.initialize(self._store.getUri(), self._store.getConf())
        with closing(fs.create(temp_path, False)) as output:
            output.write(header)
            for part_file in part_files:
                with closing(part_file._store.open(part_file._path)) as stream:
                    stream.seek(len(header))
                    hadoop.io.IOUtils.copyBytes(stream, output, _COPY_BUFFER_BYTES)
        if not use_raw_fs:
            rename_options = self._spark.sparkContext._gateway.new_array(
                hadoop.fs.Options.Rename, 1
            )
            rename_options[0] = hadoop.fs.Options.Rename.OVERWRITE
            file_context = hadoop.fs.FileContext.getFileContext(
                fs.getUri(), fs.getConf()
            )
            file_context.rename(temp_path, self._path, rename_options)
        elif fs.isDirectory(self._path) or not fs.rename(temp_path, self._path):
            raise OSError(f"{self} could not be replaced")

    def _has_checksum_file(self) -> bool:
        return self._sibling(f".{self._path.getName()}.crc").exists()

    def _sibling(self, name: str) -> Location:
        return Location(self._spark, self._path.getParent()) / name

    def _draft(self):
        return self._sibling(f"_draft-{uuid4().hex}")._path


class ScratchFolder(Location):
    """A directory with a unique random name. This is the only location type that can be deleted."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "ordermill-scratch-"
    ):
        super().__init__(spark, f"{parent}/{prefix}{uuid4().hex}")

    def remove(self, subdir: str = "") -> None:
        """Recursively delete this directory, or only ``subdir`` if given."""
        self._store.delete((self / subdir)._path, True)

    def remove_at_exit(self) -> None:
        self._store.deleteOnExit(self._path)
