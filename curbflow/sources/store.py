"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite files that it is reading, and an interrupted overwrite loses data. Each
change is therefore written to a new folder, and a small version file then lists the active folders.
Until that file is committed, readers see the previous version of every table in the store.
"""

import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.sources import versions
from curbflow.sources.folders import Folder

Partition = tuple[int | None, ...]

_WRITE_ID = "write_id"
_WRITERS_PER_PARTITION = 32
# Spark's placeholder for null partition values in folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table definition: its name in the store and its integer partition columns."""

    name: str
    partition_by: tuple[str, ...] = ()

    def touched_partitions(self) -> Column:
        """Return an aggregate expression that collects the distinct partition values."""
        return F.collect_set(F.struct(*self.partition_by))

    def clustered(self, rows: DataFrame, key: str) -> DataFrame:
        """Rebalance rows by partition columns so that tasks do not each write to every partition.

        Salting on a unique ``key`` spreads each partition across several writers, which adaptive
        query execution then splits or coalesces by size.
        """
        salted_df = rows.withColumn(
            "_writer", F.pmod(F.hash(key), _WRITERS_PER_PARTITION)
        )
        return salted_df.hint("rebalance", *self.partition_by, "_writer").drop(
            "_writer"
        )


def partition_of(folder: str) -> Partition:
    """Parse the partition values from a path such as ``trips/write_id=w1f/year=2023/month=1``."""
    values = (segment.partition("=")[2] for segment in folder.split("/")[2:])
    return tuple(None if value == _NULL_PARTITION else int(value) for value in values)


class Store:
    """The latest snapshot of the tables under a path, plus this instance's uncommitted changes.

    Only one writer is supported at a time. Files are deleted only by ``discard_superseded``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        initial_state = {"version": 0, "batch_id": None, "tables": {}}
        self._state = self._published = (
            versions.read_latest_version(self.folder) or initial_state
        )
        self._own_folders: dict[str, list[str]] = {}
        self._own_versions: list[str] = []

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 for a new store."""
        return self._state["version"]

    @property
    def batch_id(self) -> int | None:
        """The ID of the last micro-batch committed to this store, if any."""
        return self._state["batch_id"]

    @property
    def tables(self) -> list[Table]:
        """The tables in this store."""
        return [
            Table(name, tuple(t["partition_by"]))
            for name, t in self._state["tables"].items()
        ]

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._state["tables"]

    def folders(
        self, table: Table, partitions: Iterable[Partition] | None = None
    ) -> dict[str, int]:
        """Map the table's active folders to their sizes in bytes, optionally filtered by partition."""
        folders = (
            self._state["tables"][table.name]["folders"] if self.has(table) else {}
        )
        if partitions is None:
            return folders
        requested = set(map(tuple, partitions))
        return {
            name: size
            for name, size in folders.items()
            if partition_of(name) in requested
        }

    def partitions(self, table: Table) -> set[Partition]:
        """Return the table's non-empty partitions."""
        return set(map(partition_of, self.folders(table)))

    def file_sizes(self, folders: Iterable[str]) -> list[int]:
        """Return the size in bytes of each data file in the given folders."""
        return [size for folder in folders for size in self.folder.file_sizes(folder)]

    def read(
        self, table: Table, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to the given partitions."""
        return self.scan(table, self.folders(table, partitions))

    def scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read the table's rows from the given folders."""
        if not self.has(table):
            raise FileNotFoundError(f"{self.folder.path} holds no table {table.name}")
        schema = StructType.fromJson(self._state["tables"][table.name]["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema)
        reader = reader.option("basePath", f"{self.folder.path}/{table.name}")
        paths = [f"{self.folder.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(*schema.names)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append to the table and return the written rows. Empty input registers no folder."""
        return self.replace_folders(table, rows, [])

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Iterable[Partition] | None = None,
    ) -> DataFrame:
        """Overwrite the table, or only the given partitions, and return the written rows."""
        return self.replace_folders(table, rows, self.folders(table, partitions))

    def replace_folders(
        self, table: Table, rows: DataFrame, folders: Iterable[str]
    ) -> DataFrame:
        """Replace the given folders of the table with ``rows`` and return the written rows."""
        removed = set(folders)
        added = self._write(table, rows)
        retained = {
            name: size
            for name, size in self.folders(table).items()
            if name not in removed
        }
        metadata = {
            "schema": rows.schema.jsonValue(),
            "partition_by": table.partition_by,
            "folders": retained
            | {name: sum(self.file_sizes([name])) for name in added},
        }
        self._state = {
            **self._state,
            "tables": {**self._state["tables"], table.name: metadata},
        }
        return self.scan(table, added)

    def publish(self, batch_id: int | None = None) -> None:
        """Atomically commit all pending changes as a new version."""
        state = {**self._state, "version": self.version + 1}
        if batch_id is not None:
            state["batch_id"] = batch_id
        self._own_versions.append(versions.commit_version(self.folder, state))
        self._state = self._published = state

    @contextmanager
    def transaction(self, batch_id: int | None = None) -> Iterator[None]:
        """Commit the changes made inside the block, or roll them back on failure."""
        try:
            yield
            self.publish(batch_id)
        finally:
            self._state = self._published

    def superseded_folders(self) -> list[str]:
        """List paths not referenced by this version. Expire them only while no writer is active."""
        unreferenced = set()
        for table in self.tables:
            on_disk = self._subfolders(table.name, (_WRITE_ID, *table.partition_by))
            unreferenced |= set(on_disk) - set(self.folders(table))
        return [f"{self.folder.path}/{folder}" for folder in sorted(unreferenced)]

    def discard_superseded(self) -> None:
        """Delete superseded folders and version files that were written by this instance.

        Readers of those versions must have finished. Files from earlier runs are never deleted; see
        ``superseded_folders``.
        """
        tables = [*self._published["tables"].values(), *self._state["tables"].values()]
        in_use = {folder for table in tables for folder in table["folders"]}
        while len(self._own_versions) > 1:
            self.folder.remove(self._own_versions.pop(0))
        for write_dir, folders in list(self._own_folders.items()):
            if in_use.isdisjoint(folders):
                self.folder.remove(write_dir)
                del self._own_folders[write_dir]
            else:
                for folder in set(folders) - in_use:
                    self.folder.remove(folder)

    def _subfolders(self, parent: str, columns: Sequence[str]) -> list[str]:
        folders = [parent]
        for column in columns:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self.folder.names(folder)
                if name.startswith(f"{column}=")
            ]
        return folders

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        """Write rows under a new write ID and return the non-empty output folders."""
        write_dir = f"{table.name}/{_WRITE_ID}=w{uuid.uuid4().hex}"
        path = f"{self.folder.path}/{write_dir}"
        rows.write.partitionBy(*table.partition_by).parquet(path)
        written = self._own_folders[write_dir] = self._subfolders(
            write_dir, table.partition_by
        )
        if (
            not table.partition_by
            and self.spark.read.schema(rows.schema).parquet(path).isEmpty()
        ):
            return []
        return written
