"""Compact the small files produced by appends without changing the data."""

import json
from collections import defaultdict
from collections.abc import Collection, Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from curbflow.session import using_settings
from curbflow.sources.store import Partition, Store, Table, partition_of

# A compacted partition has one folder with at most 1 + (total bytes / SMALL_FILE_BYTES) files.
SMALL_FILE_BYTES = 32 * 2**20
FILE_BYTES = 256 * 2**20
MOST_SMALL_FOLDERS = 16
# By default Spark buffers all of a task's rows to sort them by output folder, even with one folder.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def _group_folders_by_partition(
    table: Table, folders: Iterable[str], collapse: Collection[str] = ()
) -> dict[Partition, list[str]]:
    groups = defaultdict(list)
    for folder in folders:
        partition_spec = zip(table.partition_by, partition_of(folder))
        groups[
            tuple(None if name in collapse else value for name, value in partition_spec)
        ].append(folder)
    return groups


def _checksum(rows: DataFrame) -> Row:
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(28, 0)"
    )
    return rows.agg(F.count("*"), F.sum(row_hash)).first()


def _merge_folders(
    store: Store,
    table: Table,
    groups: dict[Partition, list[str]],
    collapse: Collection[str] = (),
) -> None:
    """Merge each group of folders into one, raising on a row count or checksum mismatch."""
    folders = [folder for group in groups.values() for folder in group]
    rows = store.scan(table, folders)
    rows = rows.withColumns({name: F.lit(None).cast("int") for name in collapse})
    file_counts = {
        ",".join(map(str, partition_key)): max(
            sum(store.file_sizes(group)) // FILE_BYTES, 1
        )
        for partition_key, group in groups.items()
    }
    partition_key = F.array_join(
        F.array(*table.partition_by).cast("array<string>"), ",", str(None)
    )
    file_offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    file_count, file_offset = (
        F.from_json(F.lit(json.dumps(mapping)), "map<string, int>")[partition_key]
        for mapping in (file_counts, file_offsets)
    )
    file_index = file_offset + F.pmod(F.xxhash64(*rows.columns), file_count).cast("int")
    repartitioned = rows.repartitionById(sum(file_counts.values()), file_index)
    with using_settings(store.spark, _UNSORTED_WRITES):
        merged = store.replace_folders(table, repartitioned, folders)
    if _checksum(merged) != _checksum(rows):
        raise RuntimeError(
            f"the merged files of {table.name} do not hold the rows of the old ones"
        )


def compact(store: Store, table: Table, collapse: Collection[str] = ()) -> None:
    """Compact each partition into one folder of a few large files and commit the result.

    Partitions that differ only in the ``collapse`` columns are merged, with those columns set to
    null. Already compacted partitions are skipped, so a second run is a no-op.
    """

    def is_compacted(partition: Partition, folders: list[str]) -> bool:
        if [partition] != list(map(partition_of, folders)):
            return False
        sizes = store.file_sizes(folders)
        return len(sizes) <= 1 + sum(sizes) / SMALL_FILE_BYTES

    groups = _group_folders_by_partition(table, store.folders(table), collapse)
    if to_compact := {
        key: group for key, group in groups.items() if not is_compacted(key, group)
    }:
        with store.transaction():
            _merge_folders(store, table, to_compact, collapse)


def append_with_compaction(store: Store, table: Table, rows: DataFrame) -> DataFrame:
    """Call ``Store.append`` with auto-compaction, for tables that receive many small batches.

    If a partition has accumulated too many small folders, they are merged first. Large folders are
    not rewritten, so the cost per batch does not grow with table size.
    """
    small_folders = [
        folder for folder, size in store.folders(table).items() if size < FILE_BYTES
    ]
    groups = _group_folders_by_partition(table, small_folders)
    to_compact = {
        key: group for key, group in groups.items() if len(group) >= MOST_SMALL_FOLDERS
    }
    if to_compact:
        _merge_folders(store, table, to_compact)
    return store.append(table, rows)
