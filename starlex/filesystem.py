"""File operations used by jobs, for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def matches_any(self, pattern: str) -> bool:
        """Return whether a path or glob pattern matches at least one file or directory."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def glob(self, pattern: str) -> list[str]:
        matches = self._fs.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in matches]

    def names(self, path: str) -> list[str]:
        """Return a directory's sorted entry names, excluding the hidden ones Spark readers skip."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_empty_file(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._fs.create(self._path(path), False).close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def move_into_place(self, source: str, target: str) -> None:
        """Atomically rename a completed file to ``target``, overwriting any existing file."""
        source = self._path(source)
        target = self._path(target)
        if self._fs.isDirectory(target):
            raise IsADirectoryError(target.toString())
        if not self._fs.rename(source, target):
            # HDFS supports rename with overwrite only through the newer FileContext API.
            hadoop = self._gateway.jvm.org.apache.hadoop.fs
            options = self._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(source, target, options)


class RunDirectory(FileSystem):
    """A directory with a unique random name, so it can only contain data from this run.

    It is the only kind of path that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"
        if self.exists(self.path):
            raise FileExistsError(self.path)

    def make_temporary(self) -> str:
        """Create the directory, mark it for deletion on application exit, and return its path."""
        self._fs.mkdirs(self._path(self.path))
        self._fs.deleteOnExit(self._path(self.path))
        return self.path

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)
