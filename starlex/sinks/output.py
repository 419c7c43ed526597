"""Versioned output directories with atomic publishing.

Each run writes a new numbered subdirectory and adds a marker file once the write is complete. Only
the latest published version counts as the output. Readers therefore see either the previous result
or the complete new one, interrupted runs are ignored, and a mistyped path never overwrites data.
Publishing does not rely on renames, so it is also safe on object stores.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starlex.filesystem import FileSystem, RunDirectory

_PUBLISHED_MARKER = "_PUBLISHED"
_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_VERSION_NAME_PATTERN = re.compile(
    rf"v(?P<number>\d{{10}})(?:-(?P<label>{_LABEL_PATTERN}))?-[0-9a-f]+"
)


@dataclass(frozen=True)
class Version:
    """One run's output directory. The label identifies the refresh or micro-batch that wrote it."""

    path: str
    number: int
    label: str | None


class VersionedOutput:
    """A versioned output directory that supports one writer at a time.

    A long-running writer can pass ``keep`` to retain only that many of its latest versions. Only
    versions written by this instance are ever deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = FileSystem(spark, folder)
        self._keep = keep
        self._written: list[RunDirectory] = []

    def _versions(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self._files.names(self.folder))
        )
        return [
            Version(f"{self.folder}/{m[0]}", int(m["number"]), m["label"])
            for m in matches
        ]

    def current(self) -> Version | None:
        """Return the latest published version, if any."""
        newest_first = reversed(self._versions())
        return next(
            (
                v
                for v in newest_first
                if self._files.exists(f"{v.path}/{_PUBLISHED_MARKER}")
            ),
            None,
        )

    def path(self) -> str:
        """Return the path of the current version."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return version.path

    def has_label(self, label: str) -> bool:
        """Return whether the current version was published with ``label``."""
        version = self.current()
        return version is not None and version.label == label

    @contextmanager
    def publishing(self, label: str | None = None) -> Iterator[str]:
        """Yield a new version path to write to, and publish it if the block exits without an error."""
        if label is not None and not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        number = 1 + max((version.number for version in self._versions()), default=0)
        name = f"v{number:010d}" if label is None else f"v{number:010d}-{label}"
        version_dir = RunDirectory(self.spark, self.folder, name)
        yield version_dir.path
        self._files.make_empty_file(f"{version_dir.path}/{_PUBLISHED_MARKER}")
        self._written.append(version_dir)
        if self._keep and len(self._written) > self._keep:
            self._written.pop(0).remove()

    def write_table(
        self, df: DataFrame, partition_by: Sequence[str] = (), label: str | None = None
    ) -> DataFrame:
        """Publish ``df`` as a Parquet table and return the stored copy."""
        with self.publishing(label) as path:
            df.write.parquet(path, partitionBy=list(partition_by))
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def read_table(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version as a Parquet table."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path())
