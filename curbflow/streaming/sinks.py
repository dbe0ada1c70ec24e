"""Streaming sinks that update a store with exactly-once semantics.

Trips may arrive months late and must still be counted, so a watermark cannot safely evict state.
Aggregations with unbounded state therefore keep it in the target table, and each micro-batch reads
and rewrites only the affected partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbflow.operators.lineage import checkpoint
from curbflow.sources.store import Partition, Store, Table

_CHECKPOINT_DIR = "_progress"


def build_checkpointed_writer(
    stream: DataFrame, path: str, interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that resumes from the checkpoint under ``path``.

    With an ``interval`` such as ``"1 minute"``, the query keeps running on a processing-time
    trigger. Without one, it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", f"{path}/{_CHECKPOINT_DIR}"
    ).trigger(**trigger)


def start_store_sink(
    stream: DataFrame,
    path: str,
    apply_batch: Callable[[Store, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that commits one store version per micro-batch.

    Each version records its batch ID to make writes idempotent. If the query stops between the
    store's commit and Spark's, the replayed batch is detected and not applied twice.
    """
    store = Store(stream.sparkSession, path)
    if store.batch_id is not None and not store.folder.contains(_CHECKPOINT_DIR):
        raise RuntimeError(
            f"{path} has lost its stream's progress; start again in a new folder"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.batch_id is not None and batch_id <= store.batch_id:
            # A stateful query must still run the batch for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction(batch_id):
            apply_batch(store, batch_df)

    writer = build_checkpointed_writer(stream, path, interval)
    return writer.outputMode(output_mode).foreachBatch(commit_batch).start()


@dataclass(frozen=True)
class PartitionOverwrite:
    """The new rows of the overwritten partitions, or of the table if ``partitions`` is None."""

    rows: DataFrame
    partitions: Sequence[Partition] | None


def merge_increments(
    store: Store,
    table: Table,
    increments: DataFrame,
    keys: Sequence[str],
    **derived: Column,
) -> PartitionOverwrite:
    """Add a batch's sums (one row per key) to stored totals and recompute ``derived`` columns."""
    keys = list(dict.fromkeys([*keys, *table.partition_by]))
    totals, partitions = increments, None
    if store.has(table):
        incoming = checkpoint(increments, partitions=table.touched_partitions())
        partitions = incoming.metrics["partitions"]
        totals = (
            store.read(table, partitions)
            .drop(*derived)
            .unionByName(incoming.rows)
            .groupBy(*keys)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in increments.columns
                    if name not in keys
                )
            )
        )
    return PartitionOverwrite(
        store.replace(table, totals.withColumns(derived), partitions), partitions
    )
