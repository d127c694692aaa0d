"""Basic file operations on any Hadoop-compatible file system that Spark is configured for."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> StoragePath:
        return cls(spark, unquote(uri))

    @property
    def uri(self) -> str:
        """The fully qualified URI, with special characters percent-encoded."""
        return self._fs.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._hadoop_path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Yield the names of the folder's entries matching a glob pattern, in descending order."""
        matches = self._fs.globStatus((self / pattern)._hadoop_path) or []
        for index in reversed(range(len(matches))):
            yield matches[index].getPath().getName()

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        temp_path = StoragePath(
            self.spark, f"{self.path}.{uuid4().hex}.draft"
        )._hadoop_path
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._hadoop_path):
            raise FileExistsError(f"{self.path} was created by another writer")

    def write_over(self, target: StoragePath) -> None:
        """Rename this newly written file to ``target``, overwriting any existing file."""
        gateway = self.spark.sparkContext._gateway
        rename_enum = getattr(gateway.jvm, "org.apache.hadoop.fs.Options$Rename")
        options = gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(gateway.jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_cls.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(self._hadoop_path, target._hadoop_path, options)

    def remove(self) -> None:
        """Delete recursively. Use only on folders that this library created in the current run."""
        self._fs.cancelDeleteOnExit(self._hadoop_path)
        self._fs.delete(self._hadoop_path, True)


class TemporaryFolder(StoragePath):
    """A new, uniquely named folder in ``parent``, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/haulscope-{uuid4().hex}")
        self._fs.mkdirs(self._hadoop_path)
        self._fs.deleteOnExit(self._hadoop_path)
