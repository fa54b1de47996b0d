"""Folder operations on any Hadoop-compatible file system available to the Spark session."""

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder at a local path or URI. Paths are joined as strings to preserve ``scheme://``."""

    spark: SparkSession
    uri: str

    def path(self, name: str) -> str:
        return f"{self.uri.rstrip('/')}/{name}"

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        fs, path = self._resolve(self.path(name))
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        fs, path = self._resolve(self.uri)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self, name: str) -> str:
        fs, path = self._resolve(self.path(name))
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file. The file must not already exist."""
        fs, path = self._resolve(self.path(name))
        _, temp_path = self._resolve(self.path(f".{name}.{uuid.uuid4().hex}"))
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(self.path(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. The target must not already exist."""
        fs, path = self._resolve(self.path(name))
        _, target = self._resolve(self.path(new_name))
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(path, target):
            raise OSError(f"Can't rename {self.path(name)} to {self.path(new_name)}")

    def temporary_child(self, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = TemporaryFolder(self.spark, self.path(f"{prefix}-{uuid.uuid4().hex}"))
        fs, path = self._resolve(folder.uri)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return folder

    def _resolve(self, uri: str):
        fs, make_path = self._hadoop
        return fs, make_path(uri)

    @cached_property
    def _hadoop(self):
        make_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        return (
            make_path(self.uri).getFileSystem(self.spark._jsc.hadoopConfiguration()),
            make_path,
        )


class TemporaryFolder(Folder):
    """A folder created by :meth:`Folder.temporary_child` in this run. Only these can be deleted."""

    def remove(self) -> None:
        fs, path = self._resolve(self.uri)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
