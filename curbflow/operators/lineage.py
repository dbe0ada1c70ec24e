"""Reliable checkpoints and size-checked broadcast hints."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from curbflow.functions.parsing import quoted
from curbflow.session import using_settings
from curbflow.sources.folders import Folder
from curbflow.sources.workspace import new_temp_path, shared_folder

BROADCAST_BYTES = 64 * 2**20
# Assumed ratio of a table's in-memory size to its compressed file size.
_EXPANSION = 8
_RUNAWAY_ESTIMATE = 1e300
_own_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def estimate_size_bytes(rows: DataFrame) -> float:
    """Return Catalyst's size estimate, which is derived from file sizes and runs no job."""
    return float(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame, byte_count: float | None = None) -> bool:
    """Check whether a DataFrame's measured or estimated size is within the broadcast threshold."""
    if byte_count is None:
        byte_count = estimate_size_bytes(rows) * _EXPANSION
    return byte_count <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, byte_count: float | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small. Larger ones use a shuffle join."""
    return F.broadcast(rows) if fits_broadcast(rows, byte_count) else rows


@dataclass(frozen=True)
class Checkpoint:
    """A DataFrame checkpointed to the shared folder, with metrics observed during the write."""

    rows: DataFrame
    row_count: int
    byte_count: int
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the rows are small enough to broadcast."""
        return self.byte_count <= BROADCAST_BYTES

    def sized(self, rows: DataFrame | None = None) -> DataFrame:
        """Return ``rows`` with a broadcast hint if the checkpoint is small.

        ``rows`` defaults to the checkpointed DataFrame and must be no larger than it.
        """
        return broadcast_if_small(self.rows if rows is None else rows, self.byte_count)


def _row_bytes_sql(rows: DataFrame) -> str:
    sizes = [f"{8 * (len(rows.columns) + 1)}L"]
    for name, data_type in rows.dtypes:
        if data_type.startswith(("string", "binary", "array", "map", "struct")):
            sizes.append(f"coalesce(octet_length(CAST({quoted(name)} AS STRING)), 0)")
    return " + ".join(sizes)


def checkpoint(rows: DataFrame, **metrics: Column) -> Checkpoint:
    """Checkpoint a DataFrame to the shared folder so that it survives executor loss.

    ``metrics`` are aggregated in the same pass, so loops can test convergence without an extra job.
    """
    spark = rows.sparkSession
    shared_folder(spark)
    observation = Observation()
    saved_df = rows.observe(
        observation,
        F.expr("count(*) AS row_count"),
        F.expr(f"coalesce(sum({_row_bytes_sql(rows)}), 0) AS byte_count"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ).checkpoint()
    observed = dict(observation.get)
    # A checkpoint inherits its plan's size estimate, whose digit count multiplies with each
    # self-join until planning stalls. Writing a table resets the estimate to the actual size.
    if estimate_size_bytes(saved_df) >= _RUNAWAY_ESTIMATE:
        saved_df = write_intermediate(saved_df, "loop")
    return Checkpoint(
        saved_df, observed.pop("row_count"), observed.pop("byte_count"), observed
    )


def write_intermediate(
    rows: DataFrame, purpose: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Write rows to the shared folder as Parquet, so that readers benefit from column pruning.

    ``partition_cols`` are boolean columns to partition the table by, so that filters on them scan
    only the matching partitions.
    """
    path = new_temp_path(rows.sparkSession, purpose)
    # One open writer per combination of true, false and null avoids sorting rows by partition.
    writer_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": str(3 ** len(partition_cols) + 1)
    }
    with using_settings(rows.sparkSession, writer_conf if partition_cols else {}):
        rows.write.parquet(path, partitionBy=list(partition_cols) or None)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _own_folders[table] = path
    return table


def delete_intermediates(*tables: DataFrame) -> None:
    """Delete tables returned by ``write_intermediate``. They must not be read afterwards.

    Other DataFrames are ignored, so only folders created by this run can be deleted.
    """
    for table in tables:
        if path := _own_folders.pop(table, None):
            parent, name = path.rsplit("/", 1)
            Folder(table.sparkSession, parent).remove(name)
