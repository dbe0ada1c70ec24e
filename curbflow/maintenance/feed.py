"""Merge-on-read upserts from the trip feed, which delivers messages at least once, in any order.

The latest message for a trip, ordered by ``sent_at`` then ``message_id``, replaces the whole record
unless its ``change_type`` is ``void``. Voids are stored as tombstones so that an older,
late-arriving message cannot restore the trip.

A merge appends only messages newer than the stored ones to a delta table, so it writes only what
changed. Readers merge the delta table with the base table, and ``compact_recent_messages`` compacts
it into the base table as a separate step.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.maintenance.compaction import append_with_compaction
from curbflow.operators.lineage import broadcast_if_small, checkpoint
from curbflow.operators.ranking import top_k_per_group
from curbflow.schemas import TRIP_COLUMNS
from curbflow.sources.store import Store, Table

_BASE_MESSAGES = Table("deciding_messages", partition_by=("bucket",))
_DELTA_MESSAGES = Table("recent_messages")

# Ranges of consecutive trip IDs share a bucket, so a delivery touches few buckets as long as IDs
# are issued sequentially. These constants are part of the storage layout.
IDS_PER_RANGE = 2**22
BUCKETS = 1024
_BYTES_PER_TRIP = 48


@dataclass(frozen=True)
class MergeResult:
    """Before and after images of the records changed by a delivery, excluding tombstones."""

    before: DataFrame
    after: DataFrame


def filter_upserts(messages: DataFrame) -> DataFrame:
    """Return the messages that insert or update a record, dropping voids."""
    return messages.filter("change_type IS DISTINCT FROM 'void'")


def deciding_messages(messages: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest message for each combination of ``trip_id`` and any ``extra_keys``.

    Each task shuffles only its own latest message per key, so a hot key causes no skew.
    """
    keys = ["trip_id", *extra_keys]
    latest_first = [F.desc("sent_at"), F.desc("message_id")]
    return top_k_per_group(messages, keys, latest_first, 1, F.row_number).drop("rank")


def _resolve_latest_messages(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Return the latest message per trip, without shuffling ``base`` when ``delta`` is small."""
    unchanged = base.join(
        broadcast_if_small(delta.select("trip_id")), "trip_id", "left_anti"
    )
    return deciding_messages(delta).unionByName(unchanged)


def stage_merge(store: Store, delivery: DataFrame) -> MergeResult:
    """Merge a delivery into the store without committing it.

    Change detection reads only IDs and timestamps, and only the affected base table buckets.
    """
    bucket = F.expr(f"int(pmod(trip_id DIV {IDS_PER_RANGE}, {BUCKETS}))")
    delivery = deciding_messages(delivery).withColumn("bucket", bucket)
    if not store.has(_BASE_MESSAGES):
        written = store.replace(
            _BASE_MESSAGES, _BASE_MESSAGES.clustered(delivery, "trip_id")
        )
        return MergeResult(written.limit(0), filter_upserts(written))

    incoming = checkpoint(delivery, buckets=_BASE_MESSAGES.touched_partitions())
    id_bytes = incoming.row_count * _BYTES_PER_TRIP
    stored = store.read(_BASE_MESSAGES, incoming.metrics["buckets"])
    if store.has(_DELTA_MESSAGES):
        stored = stored.unionByName(store.read(_DELTA_MESSAGES))

    def get_latest_stored(messages: DataFrame) -> DataFrame:
        trip_ids = broadcast_if_small(messages.select("trip_id"), id_bytes)
        return deciding_messages(stored.join(trip_ids, "trip_id", "left_semi"))

    version = F.struct("sent_at", "message_id")
    stored_versions = get_latest_stored(incoming.rows).select(
        "trip_id", version.alias("to_beat")
    )
    changes = (
        incoming.rows.join(
            broadcast_if_small(stored_versions, id_bytes), "trip_id", "left"
        )
        .filter(F.col("to_beat").isNull() | (version > F.col("to_beat")))
        .select(*delivery.columns)
    )
    written = append_with_compaction(store, _DELTA_MESSAGES, changes)
    return MergeResult(
        filter_upserts(get_latest_stored(written)), filter_upserts(written)
    )


def compact_recent_messages(store: Store) -> None:
    """Compact the delta table into the base table's buckets to speed up reads and merges."""
    if not store.folders(_DELTA_MESSAGES):
        return
    delta = store.read(_DELTA_MESSAGES)
    buckets = delta.agg(_BASE_MESSAGES.touched_partitions()).first()[0]
    latest = _resolve_latest_messages(store.read(_BASE_MESSAGES, buckets), delta)
    with store.transaction():
        store.replace(
            _BASE_MESSAGES, _BASE_MESSAGES.clustered(latest, "trip_id"), buckets
        )
        store.replace(_DELTA_MESSAGES, delta.limit(0))


def upsert_trips(store: Store, delivery: DataFrame) -> None:
    """Upsert one delivery idempotently. An interrupted run leaves the table unchanged."""
    with store.transaction():
        stage_merge(store, delivery)


def current_trips(store: Store) -> DataFrame:
    """Read the non-voided trips written by ``upsert_trips``, with their latest message metadata."""
    latest = store.read(_BASE_MESSAGES)
    if store.folders(_DELTA_MESSAGES):
        latest = _resolve_latest_messages(latest, store.read(_DELTA_MESSAGES))
    return filter_upserts(latest).select(
        "trip_id", "message_id", "sent_at", *TRIP_COLUMNS
    )


def split_backlog(feed: DataFrame, num_deliveries: int) -> list[DataFrame]:
    """Split the feed into roughly equal deliveries in ``sent_at`` order to limit merge size."""
    if num_deliveries < 1:
        raise ValueError("a backlog needs at least one delivery")
    fractions = [i / num_deliveries for i in range(num_deliveries)]
    boundaries = feed.agg(
        F.percentile_approx(F.unix_micros("sent_at"), fractions, 100)
    ).first()[0]
    splits = []
    for boundary in sorted(set(boundaries or []))[1:]:
        is_earlier = F.col("sent_at") < F.timestamp_micros(F.lit(boundary))
        splits.append(feed.filter(is_earlier))
        feed = feed.filter(~is_earlier)
    return [*splits, feed]
