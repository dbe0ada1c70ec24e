"""A deduplicated log that stores each message from the at-least-once feed exactly once.

A redelivered message is an exact duplicate, so it has the same ``sent_at`` as the original. However
late it arrives, deduplication only needs to scan the partitions for that date, and no executor has
to hold the full history of IDs.
"""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.dates import date_from_epoch, year_month
from curbflow.functions.parsing import quoted
from curbflow.maintenance.compaction import append_with_compaction, compact
from curbflow.operators.lineage import Checkpoint, broadcast_if_small, checkpoint
from curbflow.operators.partitioning import estimate_task_count
from curbflow.schemas import FEED_SCHEMA
from curbflow.sources.store import Store, Table, partition_of

# Partitioned by the UTC date of sent_at. Monthly compaction sets sent_day to null.
MESSAGE_LOG = Table("message_log", partition_by=("sent_month", "sent_day"))
_BYTES_PER_ID = 16


def filter_new_messages(incoming: Checkpoint, logged: DataFrame) -> DataFrame:
    """Return the incoming messages whose ``message_id`` is not already logged."""
    id_bytes = incoming.row_count * _BYTES_PER_ID
    incoming_ids = broadcast_if_small(incoming.rows.select("message_id"), id_bytes)
    duplicate_ids = logged.select("message_id").join(
        incoming_ids, "message_id", "left_semi"
    )
    return incoming.rows.join(
        broadcast_if_small(duplicate_ids, id_bytes), "message_id", "left_anti"
    )


def stage_messages(store: Store, batch: DataFrame) -> None:
    """Deduplicate the batch and append its new messages to the log without committing."""
    sent_date = date_from_epoch(F.unix_seconds("sent_at"))
    repartitioned = batch.repartition(
        estimate_task_count(batch), *map(quoted, batch.columns)
    )
    messages = repartitioned.distinct().withColumns(
        {"sent_month": year_month(sent_date), "sent_day": F.dayofmonth(sent_date)}
    )
    if store.has(MESSAGE_LOG):
        incoming = checkpoint(messages, days=MESSAGE_LOG.touched_partitions())
        partitions = incoming.metrics["days"]
        logged = store.read(
            MESSAGE_LOG, [*partitions, *((month, None) for month, _ in partitions)]
        )
        messages = filter_new_messages(incoming, logged)
    append_with_compaction(
        store, MESSAGE_LOG, messages.hint("rebalance", *MESSAGE_LOG.partition_by)
    )


def log_messages(store: Store, batch: DataFrame) -> None:
    """Append and commit a batch's new messages. Corrections and voids are logged, not applied."""
    with store.transaction():
        stage_messages(store, batch)


def read_logged_messages(store: Store) -> DataFrame:
    """Read all logged messages as originally received."""
    return store.read(MESSAGE_LOG).select(*FEED_SCHEMA.names)


def _file_sizes_by_month(store: Store) -> dict[int, list[int]]:
    sizes = defaultdict(list)
    for folder in store.folders(MESSAGE_LOG):
        sizes[partition_of(folder)[0]] += store.file_sizes([folder])
    return sizes


def compact_log(store: Store) -> DataFrame:
    """Compact the log by month and return monthly message and file statistics from the result."""
    sizes_before = _file_sizes_by_month(store)
    compact(store, MESSAGE_LOG, collapse=["sent_day"])
    sizes_after = _file_sizes_by_month(store)
    file_stats = store.spark.createDataFrame(
        [
            (month, len(sizes_before[month]), len(sizes), sum(sizes))
            for month, sizes in sizes_after.items()
        ],
        "sent_month int, files_before long, files_after long, bytes_after long",
    )
    message_stats = (
        store.read(MESSAGE_LOG)
        .groupBy("sent_month")
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("trip_id").alias("trip_count"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    return (
        message_stats.join(file_stats, "sent_month")
        .selectExpr("int(sent_month DIV 100) AS year", "sent_month % 100 AS month", "*")
        .drop("sent_month")
    )
