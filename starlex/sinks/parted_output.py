"""Versioned, partitioned tables whose updates rewrite only the affected partitions."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from starlex.filesystem import FileSystem
from starlex.sinks.output import VersionedOutput

_INDEX_FILE = "_INDEX.json"


def hash_partition(key: str, parts: int) -> Column:
    return pmod(xxhash64(key), lit(parts)).cast("int").alias("part")


class PartedOutput:
    """A snapshot of tables partitioned by an integer ``part`` column, as of when it was opened.

    Each version contains the rewritten partitions and an index that maps every partition to the
    version storing it, so updates are atomic for readers. Old versions must be retained as long as
    an index references them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._output = VersionedOutput(spark, folder)
        self._files = FileSystem(spark, folder)
        version = self._output.current()
        index = (
            json.loads(self._files.read_text(f"{version.path}/{_INDEX_FILE}"))
            if version
            else {}
        )
        self.path: str | None = version and version.path
        self.label: str | None = version and version.label
        self.notes: dict[str, Any] = index.get("notes", {})
        self._homes: dict[str, dict[str, str]] = index.get("homes", {})

    def read(
        self, table: str, schema: str, parts: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) without listing or opening any others."""
        locations = self._homes.get(table, {})
        selected = (
            locations.keys()
            if parts is None
            else locations.keys() & map(_partition_folder_name, parts)
        )
        paths = (
            f"{self._output.folder}/{locations[name]}/{table}/{name}"
            for name in sorted(selected)
        )
        return self._output.spark.read.schema(f"{schema}, part int").parquet(*paths)

    def replace(
        self,
        parts: Iterable[int],
        tables: Mapping[str, DataFrame],
        /,
        label: str | None = None,
        **metadata: Any,
    ) -> "PartedOutput":
        """Overwrite ``parts`` in each table, merge ``metadata`` into ``notes``; return the new snapshot.

        Each partition is written as one file, or several if large, each sorted by the first column.
        """
        replaced = set(map(_partition_folder_name, parts))
        locations = dict(self._homes)
        with self._output.publishing(label) as path:
            for table, df in tables.items():
                rebalanced = df.withColumn("in_part", col("part")).hint(
                    "rebalance", "in_part"
                )
                sorted_df = rebalanced.sortWithinPartitions("in_part", df.columns[0])
                sorted_df.write.partitionBy("in_part").parquet(f"{path}/{table}")
                unchanged = {
                    name: version
                    for name, version in locations.get(table, {}).items()
                    if name not in replaced
                }
                written = self._files.names(f"{path}/{table}")
                locations[table] = unchanged | dict.fromkeys(
                    written, path.rpartition("/")[2]
                )
            index = {"notes": self.notes | metadata, "homes": locations}
            self._files.write_text(f"{path}/{_INDEX_FILE}", json.dumps(index))
        return PartedOutput(self._output.spark, self._output.folder)


def _partition_folder_name(part: int) -> str:
    return f"in_part={part}"
